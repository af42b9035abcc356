"""Dashboard figures over the consolidated panel: trailing-window returns
against inflation, the headline KPIs, the best fund, real gaps, the base-100
race, per-wallet KPIs and the trailing rates the savings calculators use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import performance as perf
from cauce.plans.market_loads import INFLATION_LOAD_SQL
from cauce.plans.panels import CONSOLIDATED_PANEL_SQL, Inputs, consolidate, consolidated_of, fund_observations, fx_observations

# Default trailing window of the dashboard, the windows its control offers, and
# the dollar kind of the headline.
DEFAULT_DAYS = 90
WINDOW_CHOICES = (7, 30, 90)
HEADLINE_KIND = "Blue"


def _ends(inputs: Inputs, windows: Sequence[int]) -> DataFrame:
    obs = fund_observations(inputs.fund_nav).unionByName(fx_observations(inputs.fx_history))
    return perf.window_ends(obs, inputs.inflation, windows)


def period_returns(spark: SparkSession, source_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each series' return over the trailing window and its gap to inflation."""
    return perf.returns_of_ends(_ends(Inputs(spark, source_dir), [days]))


def period_returns_by_window(spark: SparkSession, source_dir: str,
                             windows: Sequence[int] = WINDOW_CHOICES) -> DataFrame:
    """Returns for several trailing windows in one job."""
    return perf.returns_of_ends(_ends(Inputs(spark, source_dir), windows), ["days"])


def kpi_summary(spark: SparkSession, source_dir: str, days: int = DEFAULT_DAYS,
                kind: str = HEADLINE_KIND) -> DataFrame:
    """The dashboard's headline: best instrument, chosen dollar and inflation."""
    return perf.kpi_summary(period_returns(spark, source_dir, days), kind)


def best_fund(spark: SparkSession, source_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """The wallet fund with the highest trailing return, dollars excluded."""
    return perf.best_fund(period_returns(spark, source_dir, days))


def real_gap(spark: SparkSession, source_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per series and window day, base-100 value minus base-100 inflation."""
    return perf.real_gap(consolidated_of(Inputs(spark, source_dir)), days)


def nominal_race(spark: SparkSession, source_dir: str, days: int = DEFAULT_DAYS,
                 names: Sequence[str] | None = None) -> DataFrame:
    """Base-100 history of every instrument and inflation over the window."""
    return perf.nominal_race(consolidated_of(Inputs(spark, source_dir)), days, names)


def rates_of(inputs: Inputs) -> DataFrame:
    ends = _ends(inputs, [perf.RATE_DAYS]).where(F.col("asset_class") == "fund")
    return perf.rates_of_ends(ends.withColumnRenamed("series", "wallet"))


def trailing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per wallet, the clamped nominal annual rate implied by its last 30 days."""
    return rates_of(Inputs(spark, source_dir))


def wallet_kpis(spark: SparkSession, source_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every wallet's trailing return against inflation on its own panel, so a
    young wallet does not cut the others' history short. All wallets' panels
    run in one job, one window partition per wallet."""
    inputs = Inputs(spark, source_dir)
    obs = fund_observations(inputs.fund_nav).withColumn("wallet", F.col("series"))
    panels = consolidate(obs, inputs.inflation, groups=["wallet"])
    rets = perf.period_returns(panels, days, groups=["wallet"])
    agg = rets.groupBy("wallet").agg(
        F.max(F.when(F.col("asset_class") == "fund", F.col("first_day"))).alias("first_day"),
        F.max(F.when(F.col("asset_class") == "fund", F.col("last_day"))).alias("last_day"),
        F.max(F.when(F.col("asset_class") == "fund", F.col("return_pct"))).alias("return_pct"),
        F.max(F.when(F.col("asset_class") == "inflation", F.col("return_pct"))).alias("inflation_pct"))
    gap = F.col("return_pct") - F.col("inflation_pct")
    return agg.select("wallet", "first_day", "last_day", "return_pct", "inflation_pct", gap.alias("gap_pct"),
                      F.coalesce(gap > 0, F.lit(False)).alias("winning"))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

# Per-series returns over the trailing ``days`` window of the consolidated
# panel, and the gap to inflation.
def _period_returns_sql(days: int) -> str:
    return f"""
WITH cp AS ({CONSOLIDATED_PANEL_SQL}),
win AS (SELECT * FROM cp WHERE day >= CAST((SELECT max(day) FROM cp) - INTERVAL {days} DAY AS DATE)),
per AS (
    SELECT asset_class, series, min(day) AS first_day, max(day) AS last_day,
        (arg_max(value, day) / arg_min(value, day) - 1) * 100 AS return_pct
    FROM win GROUP BY asset_class, series)
SELECT asset_class, series, first_day, last_day, return_pct,
    CASE WHEN asset_class = 'inflation' THEN 0.0
         ELSE return_pct - (SELECT return_pct FROM per WHERE asset_class = 'inflation') END AS gap_pct
FROM per
"""


PERIOD_RETURNS_SQL = _period_returns_sql(DEFAULT_DAYS)

PERIOD_RETURNS_BY_WINDOW_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({d} AS INTEGER) AS days, * FROM ({_period_returns_sql(d)})" for d in WINDOW_CHOICES)

KPI_SUMMARY_SQL = f"""
WITH pr AS ({PERIOD_RETURNS_SQL}),
best AS (
    SELECT * FROM pr WHERE asset_class <> 'inflation' AND return_pct IS NOT NULL
    ORDER BY return_pct DESC, CASE asset_class WHEN 'fund' THEN 0 ELSE 1 END, series LIMIT 1),
infl AS (SELECT return_pct FROM pr WHERE asset_class = 'inflation')
SELECT (SELECT return_pct FROM infl) AS inflation_pct, 'Blue' AS dollar_kind,
    coalesce((SELECT return_pct FROM pr WHERE asset_class = 'fx' AND series = 'Blue'), 0.0) AS dollar_pct,
    coalesce((SELECT return_pct FROM pr WHERE asset_class = 'fx' AND series = 'Blue'), 0.0)
        - (SELECT return_pct FROM infl) AS dollar_gap,
    (SELECT asset_class FROM best) AS best_class, (SELECT series FROM best) AS best_series,
    (SELECT return_pct FROM best) AS best_pct,
    (SELECT return_pct FROM best) - (SELECT return_pct FROM infl) AS best_gap,
    coalesce((SELECT return_pct FROM best) - (SELECT return_pct FROM infl) > 0, false) AS winning
"""

BEST_FUND_SQL = f"""
WITH pr AS ({PERIOD_RETURNS_SQL}),
best AS (SELECT * FROM pr WHERE asset_class = 'fund' AND return_pct IS NOT NULL
         ORDER BY return_pct DESC, series LIMIT 1)
SELECT (SELECT series FROM best) AS series, (SELECT return_pct FROM best) AS return_pct,
    (SELECT gap_pct FROM best) AS gap_pct, (SELECT count(*) FROM pr WHERE asset_class = 'fund') AS candidates
"""

TRAILING_RATES_SQL = f"""
WITH cp AS ({CONSOLIDATED_PANEL_SQL}),
win AS (SELECT * FROM cp WHERE asset_class = 'fund'
        AND day >= CAST((SELECT max(day) FROM cp) - INTERVAL 30 DAY AS DATE)),
per AS (
    SELECT series AS wallet, count(*) AS n_rows,
        CASE WHEN count(*) <= 1 OR arg_min(value, day) = 0 THEN NULL
             ELSE (pow(arg_max(value, day) / arg_min(value, day), 1.0 / count(*)) - 1) * 365 * 100 END AS raw
    FROM win GROUP BY series)
SELECT wallet, n_rows, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS raw_rate_pct,
    CASE WHEN raw IS NULL OR isnan(raw) THEN 35.0 ELSE greatest(20.0, least(raw, 60.0)) END AS rate_pct
FROM per
"""

# Every series rebased to 100 on the first date of the trailing window.
_REBASED = f"""
cp AS ({CONSOLIDATED_PANEL_SQL}),
win AS (SELECT * FROM cp WHERE day >= CAST((SELECT max(day) FROM cp) - INTERVAL {DEFAULT_DAYS} DAY AS DATE)),
reb AS (
    SELECT asset_class, series, day,
        value / first_value(value) OVER (PARTITION BY asset_class, series ORDER BY day) * 100 AS value
    FROM win)
"""

REAL_GAP_SQL = f"""
WITH {_REBASED}
SELECT r.asset_class, r.series, r.day, r.value - i.value AS gap_pts
FROM reb r LEFT JOIN reb i ON i.asset_class = 'inflation' AND i.day = r.day
WHERE r.asset_class <> 'inflation'
"""

NOMINAL_RACE_SQL = f"""
WITH {_REBASED}
SELECT asset_class, series, day, value FROM reb
"""

WALLET_KPIS_SQL = f"""
WITH infl AS ({INFLATION_LOAD_SQL}),
d AS (SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS value FROM fund_nav GROUP BY wallet, day),
obs AS (SELECT * FROM d WHERE value IS NOT NULL),
b AS (SELECT wallet, min(day) AS lo, max(day) AS hi FROM obs GROUP BY wallet),
cal AS (SELECT wallet, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
monthly AS (
    SELECT date_trunc('month', day) AS m, arg_max(CAST(monthly_pct AS DOUBLE), day) AS pct FROM infl GROUP BY 1),
calp AS (
    SELECT cal.wallet, cal.day,
        coalesce(last_value(monthly.pct IGNORE NULLS) OVER (PARTITION BY cal.wallet ORDER BY cal.day
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 3.0) AS pct
    FROM cal LEFT JOIN monthly ON monthly.m = date_trunc('month', cal.day)),
idx AS (
    SELECT wallet, day, product(pow(1 + pct / 100, 1.0 / 30))
        OVER (PARTITION BY wallet ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
    FROM calp),
win AS (
    SELECT o.wallet, o.day, o.value, idx.idx FROM obs o
    JOIN b ON b.wallet = o.wallet
    JOIN idx ON idx.wallet = o.wallet AND idx.day = o.day
    WHERE o.day >= CAST(b.hi - INTERVAL {DEFAULT_DAYS} DAY AS DATE)),
per AS (
    SELECT wallet, min(day) AS first_day, max(day) AS last_day,
        (arg_max(value, day) / arg_min(value, day) - 1) * 100 AS return_pct,
        (arg_max(idx, day) / arg_min(idx, day) - 1) * 100 AS inflation_pct
    FROM win GROUP BY wallet)
SELECT wallet, first_day, last_day, return_pct, inflation_pct, return_pct - inflation_pct AS gap_pct,
    coalesce(return_pct - inflation_pct > 0, false) AS winning
FROM per
"""
