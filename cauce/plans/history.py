"""Reports over the stored fund history: constraint checks, latest rows per
fund, compounded yields and the per-wallet yield index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import history as hist
from cauce.sources.tables import read_table

# Rows per fund in the latest-rows report.
EDGE_ROWS = 5


def fund_nav_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows that break the table's declared constraints, one row per
    broken rule."""
    return hist.fund_nav_violations(read_table(spark, source_dir, "fund_nav"))


def fund_series_edges(spark: SparkSession, source_dir: str, n: int = EDGE_ROWS) -> DataFrame:
    """The ``n`` latest stored rows of each fund, newest first."""
    nav = read_table(spark, source_dir, "fund_nav")
    edges = hist.series_edges(nav, "fund", "day", n)
    return edges.select("fund", F.col("rn").cast("int").alias("rn"), "wallet", "day", "nav")


def fund_yields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualized compounded yield of each stored row from the previous row of
    its fund and the calendar gap between them."""
    return hist.fund_yields(read_table(spark, source_dir, "fund_nav")).select(
        "wallet", "fund", "day", "nav", "yield_pct")


def wallet_yield_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per wallet, a base-100 index accruing each row's yield for one day."""
    return hist.wallet_yield_index(hist.fund_yields(read_table(spark, source_dir, "fund_nav")))


def fund_drawdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per wallet, the largest fall of its daily value from a previous peak."""
    return hist.drawdowns(read_table(spark, source_dir, "fund_nav"))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

FUND_NAV_VIOLATIONS_SQL = """
SELECT wallet, fund, day, 'duplicate_key' AS rule FROM fund_nav
QUALIFY count(*) OVER (PARTITION BY fund, day) > 1
UNION ALL
SELECT wallet, fund, day, 'null_required' FROM fund_nav
WHERE wallet IS NULL OR fund IS NULL OR day IS NULL OR nav IS NULL
UNION ALL
SELECT wallet, fund, day, 'too_long' FROM fund_nav
WHERE length(wallet) > 50 OR length(fund) > 200 OR length(horizon) > 20
UNION ALL
SELECT wallet, fund, day, 'non_positive_nav' FROM fund_nav WHERE nav <= 0
"""

FUND_SERIES_EDGES_SQL = """
SELECT fund, CAST(rn AS INTEGER) AS rn, wallet, day, nav FROM (
    SELECT *, row_number() OVER (PARTITION BY fund ORDER BY day DESC) AS rn FROM fund_nav)
WHERE rn <= 5
"""

FUND_YIELDS_SQL = """
SELECT wallet, fund, day, CAST(nav AS DOUBLE) AS nav,
    CASE WHEN lag(nav) OVER w IS NULL OR lag(nav) OVER w = 0 OR nav IS NULL THEN NULL
         ELSE (pow(CAST(nav AS DOUBLE) / CAST(lag(nav) OVER w AS DOUBLE),
                   365.0 / date_diff('day', lag(day) OVER w, day)) - 1) * 100 END AS yield_pct
FROM fund_nav WINDOW w AS (PARTITION BY fund ORDER BY day)
"""

WALLET_YIELD_INDEX_SQL = f"""
WITH y AS ({FUND_YIELDS_SQL}),
f AS (SELECT wallet, fund, day, 1 + coalesce(yield_pct, 0) / 100 / 365 AS factor FROM y)
SELECT wallet, fund, day,
    100 * product(factor) OVER (PARTITION BY wallet ORDER BY day, fund
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / first_value(factor) OVER (PARTITION BY wallet ORDER BY day, fund) AS index
FROM f
"""

FUND_DRAWDOWNS_SQL = """
WITH v AS (SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS value FROM fund_nav WHERE nav > 0 GROUP BY ALL),
p AS (SELECT *, max(value) OVER (PARTITION BY wallet ORDER BY day) AS peak FROM v),
f AS (SELECT wallet, day, (1 - value / peak) * 100 AS fall, peak FROM p),
worst AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY fall DESC, day) = 1)
SELECT w.wallet, worst.fall AS fall_pct,
    CASE WHEN worst.fall > 0 THEN (SELECT max(v.day) FROM v WHERE v.wallet IS NOT DISTINCT FROM w.wallet
                                   AND v.day < worst.day AND v.value = worst.peak) END AS peak_day,
    CASE WHEN worst.fall > 0 THEN worst.day END AS trough_day
FROM (SELECT DISTINCT wallet FROM fund_nav) w LEFT JOIN worst ON worst.wallet IS NOT DISTINCT FROM w.wallet
"""
