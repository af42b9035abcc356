"""Comparisons across sources: the stored fund history against the landed
payloads, every fund of the feed against the wallets' own, and each month's
returns of funds, dollars and bank deposits side by side."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions.finance import annualized_yield_pct
from cauce.operators import fund_store
from cauce.operators.feeds import UNKNOWN_BANK
from cauce.operators.fund_feed import FUND_NAME_MAX, candidates, clean_fund_feed
from cauce.operators.history import wallet_daily_nav
from cauce.operators.matching import pattern_hits
from cauce.plans.fund_loads import FUND_FEED_CLEAN_SQL, FUND_HISTORY_REBUILD_SQL, matched
from cauce.plans.market_loads import (DEPOSIT_RATES_LOAD_SQL, FX_HISTORY_LOAD_SQL, INFLATION_LOAD_SQL,
                                      deposit_rates_table, fx_history_table, inflation_table)
from cauce.sources.store import materialize
from cauce.sources.tables import read_table

RANKING_DAYS = 90
# A fund's first and last values must lie this many days apart to be ranked.
RANKING_MIN_SPAN = 30


# --- stored history against the feed ------------------------------------------

def history_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Fund-days that only one side has, or whose wallet or NAV differs."""
    sides = [df.select("fund", "day", F.col("wallet").alias(f"{name}_wallet"), F.col("nav").alias(f"{name}_nav"),
                       F.lit(True).alias(f"in_{name}")) for name, df in (("stored", stored), ("feed", rebuilt))]
    same = F.col("stored_wallet").eqNullSafe(F.col("feed_wallet")) & F.col("stored_nav").eqNullSafe(F.col("feed_nav"))
    status = (F.when(F.col("in_stored").isNull(), "missing").when(F.col("in_feed").isNull(), "stored_only")
              .when(~same, "changed"))
    return (sides[0].join(sides[1], ["fund", "day"], "full_outer").withColumn("status", status).where("status is not null")
            .select("fund", "day", "status", "stored_wallet", "feed_wallet", "stored_nav", "feed_nav"))


def fund_history_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of the stored fund history: days the loads missed, days stored
    without a landed source, and days stored with another wallet or value."""
    judged = matched(read_table(spark, source_dir, "fund_feed"), read_table(spark, source_dir, "wallet_rules"))
    return history_differences(read_table(spark, source_dir, "fund_nav"), fund_store.first_candidates(candidates(judged)))


# --- every fund of the feed -------------------------------------------------------

@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name))


def market_ranking(feed: DataFrame, rules: DataFrame, days: int = RANKING_DAYS) -> DataFrame:
    """Funds of the landed feed by the annualized yield over their last ``days``
    days, with ``fronted`` where a wallet's pattern fits. Names that differ in
    case, spaces or the encoding of accents are one fund."""
    rows = clean_fund_feed(feed).where((F.col("nav") > 0) & (F.length("fondo") <= FUND_NAME_MAX))
    recent = rows.where(F.col("req_day") >= F.date_sub(rows.agg(F.max("req_day")).scalar(), days))
    # Each spelling is composed once, not each row.
    names = recent.select("fondo").distinct().withColumn(
        "fund", F.trim(F.regexp_replace(F.lower(_composed("fondo")), " +", " ")))
    daily = recent.join(names, "fondo").groupBy("fund", "req_day").agg(
        F.max_by("nav", F.struct("fetched_at", "payload_id", "pos")).alias("nav"))
    ends = daily.groupBy("fund").agg(F.min("req_day").alias("first_day"), F.max("req_day").alias("last_day"),
                                     F.min_by("nav", "req_day").alias("_v0"), F.max_by("nav", "req_day").alias("_v1"))
    span = F.datediff("last_day", "first_day")
    ranked = materialize(ends.where(span >= RANKING_MIN_SPAN).select(
        "fund", "first_day", "last_day", annualized_yield_pct(F.col("_v1"), F.col("_v0"), span).alias("yield_pct")), "funds")
    patterns = rules.select("pattern").where("pattern is not null").distinct()
    fronted = (pattern_hits(ranked.select(F.col("fund").alias("lname")), patterns)
               .select(F.col("lname").alias("fund"), F.lit(True).alias("fronted")).distinct())
    # One row per fund, so that one task can rank them.
    place = F.rank().over(Window.orderBy(F.desc("yield_pct"))).cast("bigint")
    return ranked.withColumn("place", place).join(fronted, "fund", "left").withColumn(
        "fronted", F.coalesce("fronted", F.lit(False)))


def market_fund_ranking(spark: SparkSession, source_dir: str, days: int = RANKING_DAYS) -> DataFrame:
    """Every fund of the landed feed by its recent yield, to see whether better
    funds exist than those the wallets front."""
    return market_ranking(read_table(spark, source_dir, "fund_feed"), read_table(spark, source_dir, "wallet_rules"), days)


# --- month by month ------------------------------------------------------------------

def monthly_returns(values: DataFrame) -> DataFrame:
    """Return of each series (``asset_class, series, day, value``) from the last
    value of one calendar month to that of the next."""
    ends = values.groupBy("asset_class", "series", F.trunc("day", "month").alias("month")).agg(
        F.max_by("value", "day").alias("value"))
    by_month = Window.partitionBy("asset_class", "series").orderBy("month")
    pairs = ends.withColumn("_before", F.lag("value").over(by_month)).withColumn("_month", F.lag("month").over(by_month))
    return pairs.where(F.col("_month") == F.add_months("month", -1)).select(
        "month", "asset_class", "series", ((F.col("value") / F.col("_before") - 1) * 100).alias("return_pct"))


def deposit_returns(rates: DataFrame) -> DataFrame:
    """What a month's deposit earns at the bank's last rate of the month before."""
    offered = rates.where((F.col("rate_client") > 0) & (F.col("bank") != UNKNOWN_BANK))
    last = offered.groupBy("bank", F.add_months(F.trunc("day", "month"), 1).alias("month")).agg(
        F.max_by(F.col("rate_client").cast("double"), "day").alias("rate"))
    return last.select("month", F.lit("deposit").alias("asset_class"), F.col("bank").alias("series"),
                       (F.col("rate") * F.dayofmonth(F.last_day("month")) / 365 * 100).alias("return_pct"))


def monthly_scoreboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each wallet's fund, dollar kind and bank deposit returned in each
    full month, its gap to inflation and its place."""
    fund_nav = read_table(spark, source_dir, "fund_nav")
    funds = wallet_daily_nav(fund_nav.where("nav > 0")).select(
        F.lit("fund").alias("asset_class"), F.col("wallet").alias("series"), "day", F.col("nav").alias("value"))
    dollars = fx_history_table(read_table(spark, source_dir, "fx_feed")).where("ask > 0").select(
        F.lit("fx").alias("asset_class"), F.col("kind").alias("series"), "day", F.col("ask").cast("double").alias("value"))
    deposits = deposit_returns(deposit_rates_table(read_table(spark, source_dir, "deposit_feed")))
    inflation = inflation_table(read_table(spark, source_dir, "inflation_feed")).groupBy(F.trunc("day", "month").alias("month")).agg(
        F.max_by(F.col("monthly_pct").cast("double"), "day").alias("inflation_pct"))
    rows = monthly_returns(funds.unionByName(dollars)).unionByName(deposits)
    rows = rows.where(F.col("month") < F.trunc(F.lit(fund_nav.agg(F.max("day")).scalar()), "month"))
    place = F.rank().over(Window.partitionBy("month").orderBy(F.desc("return_pct"))).cast("bigint")
    return rows.join(inflation, "month", "left").select(
        "month", "asset_class", "series", "return_pct", "inflation_pct",
        (F.col("return_pct") - F.col("inflation_pct")).alias("gap_pct"), place.alias("place"))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

FUND_HISTORY_RECONCILE_SQL = f"""
WITH r AS (SELECT *, true AS here FROM ({FUND_HISTORY_REBUILD_SQL})), s AS (SELECT *, true AS here FROM fund_nav)
SELECT coalesce(s.fund, r.fund) AS fund, coalesce(s.day, r.day) AS day,
    CASE WHEN s.here IS NULL THEN 'missing' WHEN r.here IS NULL THEN 'stored_only' ELSE 'changed' END AS status,
    s.wallet AS stored_wallet, r.wallet AS feed_wallet, s.nav AS stored_nav, r.nav AS feed_nav
FROM s FULL JOIN r ON s.fund = r.fund AND s.day = r.day
WHERE s.here IS NULL OR r.here IS NULL OR s.wallet IS DISTINCT FROM r.wallet OR s.nav IS DISTINCT FROM r.nav
"""

MARKET_FUND_RANKING_SQL = f"""
WITH c AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(fondo)), ' +', ' ', 'g')) AS fund
    FROM ({FUND_FEED_CLEAN_SQL}) WHERE nav > 0 AND length(fondo) <= {FUND_NAME_MAX}),
d AS (
    SELECT fund, req_day, CAST(nav AS DOUBLE) AS nav FROM c WHERE req_day >= (SELECT max(req_day) FROM c) - {RANKING_DAYS}
    QUALIFY row_number() OVER (PARTITION BY fund, req_day ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1),
e AS (
    SELECT fund, min(req_day) AS first_day, max(req_day) AS last_day, arg_min(nav, req_day) AS v0, arg_max(nav, req_day) AS v1
    FROM d GROUP BY fund HAVING max(req_day) - min(req_day) >= {RANKING_MIN_SPAN}),
y AS (SELECT fund, first_day, last_day, (pow(v1 / v0, 365.0 / (last_day - first_day)) - 1) * 100 AS yield_pct FROM e)
SELECT *, rank() OVER (ORDER BY yield_pct DESC) AS place,
    EXISTS (SELECT 1 FROM wallet_rules w WHERE contains(y.fund, w.pattern)) AS fronted
FROM y
"""

MONTHLY_SCOREBOARD_SQL = f"""
WITH obs AS (
    SELECT 'fund' AS asset_class, wallet AS series, day, avg(CAST(nav AS DOUBLE)) AS value
    FROM fund_nav WHERE nav > 0 GROUP BY wallet, day
    UNION ALL SELECT 'fx', kind, day, CAST(ask AS DOUBLE) FROM ({FX_HISTORY_LOAD_SQL}) WHERE ask > 0),
ends AS (
    SELECT asset_class, series, date_trunc('month', day) AS month, arg_max(value, day) AS value FROM obs GROUP BY ALL),
deposits AS (
    SELECT bank, date_trunc('month', day) + INTERVAL 1 MONTH AS month, arg_max(CAST(rate_client AS DOUBLE), day) AS rate
    FROM ({DEPOSIT_RATES_LOAD_SQL}) WHERE rate_client > 0 AND bank <> '{UNKNOWN_BANK}' GROUP BY ALL),
returns AS (
    SELECT a.month, a.asset_class, a.series, (a.value / b.value - 1) * 100 AS return_pct
    FROM ends a JOIN ends b ON b.asset_class = a.asset_class AND b.series IS NOT DISTINCT FROM a.series
        AND b.month = a.month - INTERVAL 1 MONTH
    UNION ALL SELECT month, 'deposit', bank, rate * day(last_day(month)) / 365 * 100 FROM deposits),
infl AS (
    SELECT date_trunc('month', day) AS month, arg_max(CAST(monthly_pct AS DOUBLE), day) AS pct
    FROM ({INFLATION_LOAD_SQL}) GROUP BY 1)
SELECT CAST(r.month AS DATE) AS month, asset_class, series, return_pct, infl.pct AS inflation_pct,
    return_pct - infl.pct AS gap_pct, rank() OVER (PARTITION BY r.month ORDER BY return_pct DESC) AS place
FROM returns r LEFT JOIN infl ON infl.month = r.month
WHERE r.month < (SELECT date_trunc('month', max(day)) FROM fund_nav)
"""
