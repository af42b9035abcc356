"""The dashboard's headline as of past month ends, and what following it would
have brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators import performance as perf
from cauce.plans.comparisons import MONTHLY_SCOREBOARD_SQL, monthly_scoreboard
from cauce.plans.market_loads import FX_HISTORY_LOAD_SQL, INFLATION_LOAD_SQL
from cauce.plans.panels import Inputs, fund_observations, fx_observations
from cauce.plans.performance import DEFAULT_DAYS, HEADLINE_KIND
from cauce.sources.store import materialize


def headlines_of(inputs: Inputs, days: int = DEFAULT_DAYS, kind: str = HEADLINE_KIND) -> DataFrame:
    obs = fund_observations(inputs.fund_nav).unionByName(fx_observations(inputs.fx_history)).where("value is not null")
    return perf.kpi_summary(perf.month_end_returns(materialize(obs, "headline-obs"), inputs.inflation, days), kind, ["until"])


def kpi_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline at each past month end, from rows dated up to it."""
    return headlines_of(Inputs(spark, source_dir))


def _running_value(pct: Column) -> Column:
    """100 growing by each month's percentage; a month without one adds nothing."""
    # A row per month of the calendar.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return F.lit(100.0) * F.product(F.lit(1.0) + F.coalesce(pct, F.lit(0.0)) / F.lit(100.0)).over(so_far)


def headline_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money moved each month end into the instrument that the headline names
    best, against an even spread over funds and dollars and against inflation."""
    best = kpi_history(spark, source_dir).select(F.date_add("until", 1).alias("month"), "best_class", "best_series")
    board = materialize(monthly_scoreboard(spark, source_dir), "scoreboard").join(F.broadcast(best), "month")
    chosen = (F.col("asset_class") == F.col("best_class")) & F.col("series").eqNullSafe(F.col("best_series"))
    months = board.groupBy("month", "best_class", "best_series").agg(
        F.max(F.when(chosen, F.col("return_pct"))).alias("return_pct"), F.max(F.when(chosen, F.col("place"))).alias("place"),
        F.avg(F.when(F.col("asset_class").isin("fund", "fx"), F.col("return_pct"))).alias("average_pct"),
        F.max("inflation_pct").alias("inflation_pct"))
    return months.select("*", _running_value(F.col("return_pct")).alias("followed_value"), _running_value(F.col("average_pct")).alias("even_value"),
                         _running_value(F.col("inflation_pct")).alias("inflation_value"))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

KPI_HISTORY_SQL = f"""
WITH obs AS MATERIALIZED (
    SELECT 'fund' AS asset_class, wallet AS series, day, avg(CAST(nav AS DOUBLE)) AS value FROM fund_nav GROUP BY wallet, day
    UNION ALL SELECT 'fx', kind, day, CAST(ask AS DOUBLE) FROM ({FX_HISTORY_LOAD_SQL}) WHERE ask IS NOT NULL),
ends AS (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS until
    FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m FROM obs)),
held AS MATERIALIZED (SELECT * FROM ends JOIN obs ON obs.day <= ends.until),
starts AS (
    SELECT until, max(lo) AS start, max(hi) AS last_day
    FROM (SELECT until, asset_class, series, min(day) AS lo, max(day) AS hi FROM held GROUP BY ALL) GROUP BY until),
windows AS (
    SELECT until, any_value(start) AS start, any_value(last_day) AS last_day, min(day) AS first_day
    FROM held JOIN starts USING (until) WHERE day >= greatest(start, last_day - {DEFAULT_DAYS}) GROUP BY until),
returns AS (
    SELECT until, asset_class, series,
        (arg_max(value, day) / nullif(arg_max(value, day) FILTER (day <= first_day), 0) - 1) * 100 AS pct
    FROM held JOIN windows USING (until) GROUP BY ALL),
monthly AS (
    SELECT date_trunc('month', day) AS m, arg_max(CAST(monthly_pct AS DOUBLE), day) AS own
    FROM ({INFLATION_LOAD_SQL}) WHERE monthly_pct IS NOT NULL GROUP BY 1),
days AS (
    SELECT until, first_day, CAST(unnest(generate_series(start, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM windows),
rates AS (
    SELECT until, first_day, day, coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY until ORDER BY day), 3.0) AS pct
    FROM days LEFT JOIN monthly ON m = date_trunc('month', day)),
infl AS (
    SELECT until, (coalesce(product(pow(1 + pct / 100, 1.0 / 30)) FILTER (day > first_day), 1) - 1) * 100 AS inflation_pct
    FROM rates GROUP BY until),
best AS (
    SELECT * FROM returns WHERE pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY until ORDER BY pct DESC, CASE asset_class WHEN 'fund' THEN 0 ELSE 1 END, series) = 1),
blue AS (SELECT until, pct FROM returns WHERE asset_class = 'fx' AND series = '{HEADLINE_KIND}')
SELECT until, inflation_pct, '{HEADLINE_KIND}' AS dollar_kind, coalesce(blue.pct, 0) AS dollar_pct,
    coalesce(blue.pct, 0) - inflation_pct AS dollar_gap, best.asset_class AS best_class, best.series AS best_series,
    best.pct AS best_pct, best.pct - inflation_pct AS best_gap, coalesce(best.pct > inflation_pct, false) AS winning
FROM infl LEFT JOIN best USING (until) LEFT JOIN blue USING (until)
"""

HEADLINE_BACKTEST_SQL = f"""
WITH board AS (SELECT * FROM ({MONTHLY_SCOREBOARD_SQL})),
named AS (SELECT CAST(until + 1 AS DATE) AS month, best_class, best_series FROM ({KPI_HISTORY_SQL})),
months AS (
    SELECT month, best_class, best_series,
        max(return_pct) FILTER (asset_class = best_class AND series = best_series) AS return_pct,
        max(place) FILTER (asset_class = best_class AND series = best_series) AS place,
        avg(return_pct) FILTER (asset_class IN ('fund', 'fx')) AS average_pct, max(inflation_pct) AS inflation_pct
    FROM board JOIN named USING (month) GROUP BY ALL)
SELECT *, 100 * product(1 + coalesce(return_pct, 0) / 100) OVER w AS followed_value,
    100 * product(1 + coalesce(average_pct, 0) / 100) OVER w AS even_value,
    100 * product(1 + coalesce(inflation_pct, 0) / 100) OVER w AS inflation_value
FROM months WINDOW w AS (ORDER BY month)
"""
