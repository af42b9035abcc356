"""Panels: wallet NAVs, dollar quotes and inflation aligned on shared dates.

* ``consolidated_panel``: the dashboard's panel. Wallet NAVs (or yield indices)
  and every dollar kind's ask on the union of their dates, gaps carried
  forward, incomplete leading dates dropped, plus a daily inflation index where
  each month's rate applies to its own days.
* ``research_panel``: the notebook's panel on one dollar kind's dense daily
  calendar, with an as-of inflation rate and index.

Panels are long DataFrames ``(asset_class, series, day, value)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators.align import (align_outer, calendar_spine as spine_of, carried_panel, date_range,
                                   forward_fill, panel_bounds)
from cauce.operators.history import fund_yields, wallet_daily_nav as daily_nav_of, wallet_yield_index
from cauce.operators.inflation import daily_index_asof, daily_index_own_month
from cauce.plans.history import WALLET_YIELD_INDEX_SQL
from cauce.plans.market_loads import FX_HISTORY_LOAD_SQL, INFLATION_LOAD_SQL, fx_history_table, inflation_table
from cauce.sources.store import materialize
from cauce.sources.tables import read_table

INFLATION_SERIES = "inflation"
# Column prefix of dollar series in the wide panel, and the inflation column.
WIDE_FX_PREFIX = "Dólar "
WIDE_INFLATION_NAME = "Inflación"
# Dollar kind of the research panel.
RESEARCH_KIND = "Blue"


class Inputs:
    """The tables a panel is built from: the stored fund history, and the
    dollar history and inflation derived from their feeds."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @property
    def fund_nav(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "fund_nav")

    @property
    def fx_history(self) -> DataFrame:
        return fx_history_table(read_table(self.spark, self.source_dir, "fx_feed"))

    @property
    def inflation(self) -> DataFrame:
        return inflation_table(read_table(self.spark, self.source_dir, "inflation_feed"))


def fund_observations(fund_nav: DataFrame, metric: str = "nav") -> DataFrame:
    """One value per wallet and day: the mean NAV (``metric='nav'``) or the
    mean of the rows' yield index (``metric='yield'``)."""
    if metric == "nav":
        daily = daily_nav_of(fund_nav).select("wallet", "day", F.col("nav").alias("value"))
    elif metric == "yield":
        idx = wallet_yield_index(fund_yields(fund_nav))
        daily = idx.groupBy("wallet", "day").agg(F.avg("index").alias("value"))
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return daily.select(F.lit("fund").alias("asset_class"), F.col("wallet").alias("series"), "day", "value")


def fx_observations(fx_history: DataFrame, column: str = "ask") -> DataFrame:
    return fx_history.select(F.lit("fx").alias("asset_class"), F.col("kind").alias("series"), "day",
                             F.col(column).cast("double").alias("value"))


def consolidate(obs: DataFrame, inflation: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Carried panel of ``obs`` plus the own-month inflation index over its
    first to last date, kept on panel dates. The observations and the carried
    panel (one row per series and date) are each materialized once, as both
    are read several times."""
    panel = materialize(carried_panel(materialize(obs, "panel-obs"), groups), "panel")
    bounds = panel_bounds(panel, groups)
    infl = daily_index_own_month(inflation, bounds, groups)
    dates = panel.select(*groups, "day").distinct()
    infl_rows = infl.join(dates, [*groups, "day"], "left_semi").select(
        *groups, F.lit(INFLATION_SERIES).alias("asset_class"), F.lit(INFLATION_SERIES).alias("series"), "day",
        F.col("index").alias("value"))
    return panel.unionByName(infl_rows)


def consolidated_of(inputs: Inputs, metric: str = "nav") -> DataFrame:
    obs = fund_observations(inputs.fund_nav, metric).unionByName(fx_observations(inputs.fx_history))
    return consolidate(obs, inputs.inflation)


def consolidated_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's NAV panel: wallets, dollar asks and inflation index."""
    return consolidated_of(Inputs(spark, source_dir), "nav")


def consolidated_yield_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's panel in yield mode: wallets as base-100 yield indices."""
    return consolidated_of(Inputs(spark, source_dir), "yield")


def wide_of(panel: DataFrame) -> DataFrame:
    """One row per date, one column per series; dollar columns prefixed. The
    pivot's column list is the panel's distinct series (a handful)."""
    named = panel.withColumn(
        "column",
        F.when(F.col("asset_class") == "fx", F.concat(F.lit(WIDE_FX_PREFIX), F.col("series")))
        .when(F.col("asset_class") == INFLATION_SERIES, F.lit(WIDE_INFLATION_NAME))
        .otherwise(F.col("series")))
    return named.groupBy("day").pivot("column").agg(F.avg("value"))


def wide_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated panel as the dashboard shows it: one column per series."""
    return wide_of(consolidated_panel(spark, source_dir))


def wallet_daily_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """One NAV per wallet and day, the mean when a wallet holds several funds."""
    return daily_nav_of(read_table(spark, source_dir, "fund_nav"))


def aligned_outer_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wallet's daily NAV on the union of all wallets' dates, gaps empty."""
    daily = daily_nav_of(read_table(spark, source_dir, "fund_nav")).select("wallet", "day", "nav")
    return align_outer(daily, ["wallet"], "nav")


def calendar_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar date from each wallet's first to last stored day."""
    return spine_of(read_table(spark, source_dir, "fund_nav").select("wallet", "day"), ["wallet"])


def filled_calendar_of(fund_nav: DataFrame) -> DataFrame:
    """Each wallet's NAV on every date from its first day to the latest day of
    any wallet, the last known value carried forward without limit."""
    daily = daily_nav_of(fund_nav).select("wallet", "day", "nav")
    firsts = daily.groupBy("wallet").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    firsts = firsts.withColumn("_hi", F.max("_hi").over(Window.partitionBy()))
    grid = firsts.select("wallet", F.explode(date_range(F.col("_lo"), F.col("_hi"))).alias("day"))
    joined = grid.join(daily, ["wallet", "day"], "left")
    carried = forward_fill(F.col("nav"), ["wallet"])
    return joined.select("wallet", "day", carried.alias("nav"),
                         (F.col("nav").isNull() & carried.isNotNull()).alias("filled"))


def filled_fund_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each wallet's NAV on every calendar day, carried forward."""
    return filled_calendar_of(read_table(spark, source_dir, "fund_nav"))


def research_of(inputs: Inputs, kind: str = RESEARCH_KIND) -> DataFrame:
    """The notebook's panel on the dense calendar of ``kind``'s history.

    Wallet NAVs and the kind's midpoint are carried forward over the
    calendar; the inflation rate applies as-of from each figure's date inside
    the calendar. Dates on which any series is still empty are dropped.
    """
    fx = materialize(inputs.fx_history.where(F.col("kind") == kind), "research-fx")
    frames = fx.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = frames.select("lo").scalar()
    hi = frames.select("hi").scalar()
    wallets = inputs.fund_nav.select(F.lit("fund").alias("asset_class"), F.col("wallet").alias("series")).distinct()
    kinds = fx.select(F.lit("fx").alias("asset_class"), F.col("kind").alias("series")).distinct()
    grid = wallets.unionByName(kinds).select("asset_class", "series", F.explode(date_range(lo, hi)).alias("day"))
    obs = fund_observations(inputs.fund_nav, "nav").unionByName(fx_observations(fx, "mid"))
    carried = grid.join(obs, ["asset_class", "series", "day"], "left").select(
        "asset_class", "series", "day", forward_fill(F.col("value"), ["asset_class", "series"]).alias("value"))
    infl = daily_index_asof(inputs.inflation, frames)
    infl_rows = infl.select(F.lit(INFLATION_SERIES).alias("asset_class"), F.lit("inflation_daily").alias("series"),
                            "day", F.col("daily_rate").alias("value")).unionByName(
        infl.select(F.lit(INFLATION_SERIES).alias("asset_class"), F.lit("inflation_index").alias("series"),
                    "day", F.col("index").alias("value")))
    panel = materialize(carried.unionByName(infl_rows), "research-panel")
    complete = (panel.groupBy("day").agg(F.count(F.lit(1)).alias("_n"), F.count("value").alias("_v"))
                .where(F.col("_n") == F.col("_v")).select("day"))
    return panel.join(complete, "day", "left_semi").select("asset_class", "series", "day", "value")


def research_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wallet NAVs, the Blue dollar midpoint and as-of inflation on the Blue
    dollar's daily calendar."""
    return research_of(Inputs(spark, source_dir))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

WALLET_DAILY_NAV_SQL = """
SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS nav, count(*) AS funds FROM fund_nav GROUP BY wallet, day
"""

ALIGNED_OUTER_PANEL_SQL = """
WITH d AS (SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS nav FROM fund_nav GROUP BY wallet, day),
w AS (SELECT DISTINCT wallet FROM d),
days AS (SELECT DISTINCT day FROM d)
SELECT w.wallet, days.day, d.nav FROM w CROSS JOIN days LEFT JOIN d ON d.wallet = w.wallet AND d.day = days.day
"""

CALENDAR_SPINE_SQL = """
WITH b AS (SELECT wallet, min(day) AS lo, max(day) AS hi FROM fund_nav GROUP BY wallet),
s AS (SELECT wallet, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
seen AS (SELECT DISTINCT wallet, day FROM fund_nav)
SELECT s.wallet, s.day, seen.day IS NOT NULL AS observed
FROM s LEFT JOIN seen ON seen.wallet = s.wallet AND seen.day = s.day
"""

FILLED_FUND_CALENDAR_SQL = """
WITH d AS (SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS nav FROM fund_nav GROUP BY wallet, day),
b AS (SELECT wallet, min(day) AS lo FROM d GROUP BY wallet),
s AS (SELECT b.wallet, CAST(unnest(generate_series(b.lo, (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day
      FROM b),
j AS (
    SELECT s.wallet, s.day, d.nav AS own,
        last_value(d.nav IGNORE NULLS) OVER (PARTITION BY s.wallet ORDER BY s.day
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
    FROM s LEFT JOIN d ON d.wallet = s.wallet AND d.day = s.day)
SELECT wallet, day, nav, own IS NULL AND nav IS NOT NULL AS filled FROM j
"""

# The consolidated panel from daily fund observations ``fund_obs(series, day,
# value)``: dollar asks joined on the union of dates, carried forward,
# incomplete dates dropped, plus the own-month inflation index.
_CONSOLIDATED_TAIL = f"""
fx AS ({FX_HISTORY_LOAD_SQL}),
infl AS ({INFLATION_LOAD_SQL}),
obs AS (
    SELECT 'fund' AS asset_class, series, day, value FROM fund_obs WHERE value IS NOT NULL
    UNION ALL
    SELECT 'fx', kind, day, CAST(ask AS DOUBLE) FROM fx WHERE ask IS NOT NULL),
dates AS (SELECT DISTINCT day FROM obs),
series AS (SELECT DISTINCT asset_class, series FROM obs),
filled AS (
    SELECT s.asset_class, s.series, d.day,
        last_value(o.value IGNORE NULLS) OVER (PARTITION BY s.asset_class, s.series ORDER BY d.day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
    FROM series s CROSS JOIN dates d
    LEFT JOIN obs o ON o.asset_class = s.asset_class AND o.series = s.series AND o.day = d.day),
complete AS (SELECT day FROM filled GROUP BY day HAVING count(value) = count(*)),
panel AS (SELECT f.* FROM filled f JOIN complete USING (day)),
cal AS (
    SELECT CAST(unnest(generate_series((SELECT min(day) FROM panel), (SELECT max(day) FROM panel),
                                       INTERVAL 1 DAY)) AS DATE) AS day),
monthly AS (
    SELECT date_trunc('month', day) AS m, arg_max(CAST(monthly_pct AS DOUBLE), day) AS pct FROM infl GROUP BY 1),
calp AS (
    SELECT cal.day,
        coalesce(last_value(monthly.pct IGNORE NULLS) OVER (ORDER BY cal.day
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 3.0) AS pct
    FROM cal LEFT JOIN monthly ON monthly.m = date_trunc('month', cal.day)),
idx AS (
    SELECT day, product(pow(1 + pct / 100, 1.0 / 30)) OVER (ORDER BY day
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
    FROM calp)
SELECT asset_class, series, day, value FROM panel
UNION ALL
SELECT 'inflation', 'inflation', idx.day, idx.value FROM idx JOIN complete USING (day)
"""

CONSOLIDATED_PANEL_SQL = f"""
WITH fund_obs AS (SELECT wallet AS series, day, avg(CAST(nav AS DOUBLE)) AS value FROM fund_nav GROUP BY wallet, day),
{_CONSOLIDATED_TAIL}
"""

CONSOLIDATED_YIELD_PANEL_SQL = f"""
WITH wyi AS ({WALLET_YIELD_INDEX_SQL}),
fund_obs AS (SELECT wallet AS series, day, avg(index) AS value FROM wyi GROUP BY wallet, day),
{_CONSOLIDATED_TAIL}
"""

RESEARCH_PANEL_SQL = f"""
WITH fx AS ({FX_HISTORY_LOAD_SQL}),
infl AS ({INFLATION_LOAD_SQL}),
kind_rows AS (SELECT day, CAST(mid AS DOUBLE) AS value FROM fx WHERE kind = 'Blue'),
cal AS (
    SELECT CAST(unnest(generate_series((SELECT min(day) FROM kind_rows), (SELECT max(day) FROM kind_rows),
                                       INTERVAL 1 DAY)) AS DATE) AS day),
wd AS (SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS value FROM fund_nav GROUP BY wallet, day),
wallets AS (SELECT DISTINCT wallet FROM fund_nav),
fund_grid AS (
    SELECT 'fund' AS asset_class, w.wallet AS series, cal.day,
        last_value(wd.value IGNORE NULLS) OVER (PARTITION BY w.wallet ORDER BY cal.day
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
    FROM wallets w CROSS JOIN cal LEFT JOIN wd ON wd.wallet = w.wallet AND wd.day = cal.day),
fx_grid AS (
    SELECT 'fx' AS asset_class, 'Blue' AS series, cal.day,
        last_value(k.value IGNORE NULLS) OVER (ORDER BY cal.day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
    FROM cal LEFT JOIN kind_rows k ON k.day = cal.day),
infl_grid AS (
    SELECT cal.day,
        pow(1 + last_value(CAST(i.monthly_pct AS DOUBLE) IGNORE NULLS)
                    OVER (ORDER BY cal.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100, 1.0 / 30) - 1
            AS daily
    FROM cal LEFT JOIN infl i ON i.day = cal.day),
infl_idx AS (
    SELECT day, daily,
        CASE WHEN daily IS NULL THEN NULL
             ELSE 100 * product(1 + daily) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
            AS idx
    FROM infl_grid),
panel AS (
    SELECT * FROM fund_grid
    UNION ALL SELECT * FROM fx_grid
    UNION ALL SELECT 'inflation', 'inflation_daily', day, daily FROM infl_idx
    UNION ALL SELECT 'inflation', 'inflation_index', day, idx FROM infl_idx),
complete AS (SELECT day FROM panel GROUP BY day HAVING count(value) = count(*))
SELECT asset_class, series, day, value FROM panel JOIN complete USING (day)
"""
