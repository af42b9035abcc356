"""Daily inflation indices over a calendar range, from the loaded monthly
figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.inflation import daily_index_asof, daily_index_own_month
from cauce.plans.market_loads import INFLATION_LOAD_SQL, inflation_table
from cauce.sources.tables import read_table

# Calendar the index reports cover by default.
DEFAULT_LO = date(2023, 1, 1)
DEFAULT_HI = date(2025, 12, 31)


def _frame(spark: SparkSession, lo: date, hi: date) -> DataFrame:
    return spark.range(1).select(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))


def inflation_index_daily(spark: SparkSession, source_dir: str, lo: date = DEFAULT_LO,
                          hi: date = DEFAULT_HI) -> DataFrame:
    """Index where each month's rate applies to its own days, gaps filled
    forward, 3 percent before any figure."""
    infl = inflation_table(read_table(spark, source_dir, "inflation_feed"))
    return daily_index_own_month(infl, _frame(spark, lo, hi)).select("day", "pct", "imputed", "index")


def inflation_index_asof(spark: SparkSession, source_dir: str, lo: date = DEFAULT_LO,
                         hi: date = DEFAULT_HI) -> DataFrame:
    """Rate and base-100 index where a figure applies from its own date on."""
    infl = inflation_table(read_table(spark, source_dir, "inflation_feed"))
    return daily_index_asof(infl, _frame(spark, lo, hi)).select("day", "pct", "daily_rate", "index")


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

_CALENDAR = f"""
infl AS ({INFLATION_LOAD_SQL}),
cal AS (SELECT CAST(unnest(generate_series(DATE '{DEFAULT_LO}', DATE '{DEFAULT_HI}', INTERVAL 1 DAY)) AS DATE) AS day)
"""

INFLATION_INDEX_DAILY_SQL = f"""
WITH {_CALENDAR},
monthly AS (
    SELECT date_trunc('month', day) AS m, arg_max(CAST(monthly_pct AS DOUBLE), day) AS pct FROM infl GROUP BY 1),
calp AS (
    SELECT cal.day, monthly.pct AS own,
        coalesce(last_value(monthly.pct IGNORE NULLS) OVER (ORDER BY cal.day
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 3.0) AS pct
    FROM cal LEFT JOIN monthly ON monthly.m = date_trunc('month', cal.day))
SELECT day, pct, own IS NULL AS imputed,
    product(pow(1 + pct / 100, 1.0 / 30)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index
FROM calp
"""

INFLATION_INDEX_ASOF_SQL = f"""
WITH {_CALENDAR},
calp AS (
    SELECT cal.day,
        last_value(CAST(infl.monthly_pct AS DOUBLE) IGNORE NULLS)
            OVER (ORDER BY cal.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pct
    FROM cal LEFT JOIN infl ON infl.day = cal.day),
rates AS (SELECT day, pct, pow(1 + pct / 100, 1.0 / 30) - 1 AS daily_rate FROM calp)
SELECT day, pct, daily_rate,
    CASE WHEN daily_rate IS NULL THEN NULL
         ELSE 100 * product(1 + daily_rate) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
        AS index
FROM rates
"""
