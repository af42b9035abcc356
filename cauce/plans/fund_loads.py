"""Fund price jobs: matching payloads to wallets, cleaning, the daily load, a
full rebuild of the history, reject lists, load counts and revision reports.

Every job reads landed payloads (``fund_feed``), the wallet rules and, where it
loads, the stored history (``fund_nav``). Jobs that write take their tables
from a fresh folder under the cluster's checkpoint folder and return what they
stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import fund_store
from cauce.operators.fund_feed import (candidates, clean_fund_feed, judged_matches,
                                       rejects)
from cauce.operators.history import fund_yields
from cauce.operators.matching import match_first_by_pattern
from cauce.sources.store import TableStore, materialize, new_run_root
from cauce.sources.tables import read_table

# Days of requested payloads a daily load re-reads, the requested day included.
LOAD_DAYS = 10


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fund_feed")


def _rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "wallet_rules")


def daily_batch(feed: DataFrame, as_of: Column) -> DataFrame:
    """Payloads fetched by ``as_of`` for the ten requested days ending on its
    date. Both bounds reach the Parquet scan as pushed filters."""
    day = F.to_date(as_of)
    return feed.where((F.col("fetched_at") <= as_of)
                      & (F.col("req_day") >= F.date_sub(day, LOAD_DAYS - 1)) & (F.col("req_day") <= day))


def default_as_of(feed: DataFrame) -> Column:
    """The latest fetch of a payload for one of the ten days up to the fetch,
    as a scalar subquery; later re-reads of older days don't count."""
    fetched = F.to_date("fetched_at")
    recent = feed.where(F.col("req_day").between(F.date_sub(fetched, LOAD_DAYS - 1), fetched))
    return F.lit(recent.agg(F.max("fetched_at")).scalar())


def _as_of(feed: DataFrame, as_of: datetime | None) -> Column:
    return default_as_of(feed) if as_of is None else F.lit(as_of).cast("timestamp_ntz")


def matched(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Each wallet's chosen element per payload, judged for loading."""
    return judged_matches(match_first_by_pattern(feed, rules))


# --- read-only reports -------------------------------------------------------

def wallet_fund_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each payload and wallet, the first element whose lower-cased name
    contains one of the wallet's patterns, and how many elements matched."""
    m = match_first_by_pattern(_feed(spark, source_dir).select("payload_id", "req_day", "fetched_at", "pos", "fondo"),
                               _rules(spark, source_dir))
    return m.select("payload_id", "req_day", "wallet", "wallet_order", "pos", "fondo", "matches")


def fund_feed_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view of every landed element with the NAV status kept."""
    return clean_fund_feed(_feed(spark, source_dir))


def fund_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wallet-matched element across the whole feed that cannot be
    stored, with the first reason that applies."""
    return rejects(matched(_feed(spark, source_dir), _rules(spark, source_dir)))


def latest_fund_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revision of each (fund name, requested day): the element of the
    last fetch, and how many distinct payloads listed it."""
    feed = _feed(spark, source_dir).where(F.col("fondo").isNotNull())
    order = F.struct("fetched_at", "payload_id", "pos")
    agg = feed.groupBy("fondo", "req_day").agg(
        F.max_by(F.struct("fetched_at", "payload_id", "vcp", "patrimonio", "horizonte"), order).alias("_l"),
        F.count_distinct("payload_id").alias("fetches"),
    )
    return agg.select("fondo", "req_day", "_l.fetched_at", "_l.payload_id", "_l.vcp", "_l.patrimonio",
                      "_l.horizonte", "fetches")


def fund_feed_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund-days whose NAV changed between fetches: first and latest values."""
    clean = clean_fund_feed(_feed(spark, source_dir)).where(
        (F.col("nav_status") == "ok") & F.col("fondo").isNotNull())
    order = F.struct("fetched_at", "payload_id", "pos")
    agg = clean.groupBy("fondo", "req_day").agg(
        F.min_by(F.struct("nav", "fetched_at"), order).alias("_f"),
        F.max_by(F.struct("nav", "fetched_at"), order).alias("_l"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("nav").alias("distinct_navs"),
    )
    return agg.where(F.col("distinct_navs") >= 2).select(
        "fondo", "req_day",
        F.col("_f.nav").alias("first_nav"), F.col("_f.fetched_at").alias("first_fetched_at"),
        F.col("_l.nav").alias("last_nav"), F.col("_l.fetched_at").alias("last_fetched_at"),
        "fetches", "distinct_navs")


# --- loads -------------------------------------------------------------------

def load_fund_batch(store: TableStore, batch: DataFrame, rules: DataFrame, load_id: str) -> dict:
    """Apply one batch of landed payloads, or of parts of them, to the stored
    history.

    Matches elements to wallets and logs each wallet's choice, rejected ones
    with their reason; adds a row to ``fund_load_counts`` with what the batch
    offered, added and found stored, unless ``load_id`` has one (a repeated
    load); adds new fund-days and refreshes the yields that depend on them. Returns the counts, ``new_rows`` and the
    ``months`` rewritten.
    """
    judged = materialize(matched(batch, rules), "fund-batch")
    months = fund_store.months_in(judged, "req_day")
    counts = materialize(load_counts(fund_store.stored_rows(store, months), judged).withColumns(
        {"load_id": F.lit(load_id), "loaded_at": F.current_timestamp()}), "fund-counts")
    store.append_new("fund_load_counts", counts, ["load_id"])
    changes, rewritten = fund_store.apply_choices(store, judged, months)
    report = counts.drop("load_id", "loaded_at").first().asDict()
    return report | {"new_rows": changes.where("held is null").count(), "months": rewritten}


def _fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_root(spark, label))


def fund_feed_load(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Daily fund load over the stored history: the whole resulting table with
    yields. Payloads of the last ten requested days up to ``as_of`` (default:
    the latest fetch) are matched, cleaned and appended where new."""
    feed = _feed(spark, source_dir)
    store = _fresh_store(spark, "fund-load")
    fund_store.initialize(store, read_table(spark, source_dir, "fund_nav"))
    load_fund_batch(store, daily_batch(feed, _as_of(feed, as_of)), _rules(spark, source_dir), "daily")
    return fund_store.stored_history(store)


def fund_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the history from every landed payload into an empty table, as
    if each payload had been loaded once in fetch order."""
    store = _fresh_store(spark, "fund-rebuild")
    fund_store.log_choices(store, matched(_feed(spark, source_dir), _rules(spark, source_dir)))
    first = fund_store.first_candidates(candidates(fund_store.stored_choices(store)))
    fund_store.write_months(store, first.withColumn("month", fund_store.month_of("day")))
    return fund_store.stored_history(store)


def load_counts(stored: DataFrame, judged: DataFrame) -> DataFrame:
    """What a load offers, adds and finds stored, in one aggregation:
    accepted candidates, their distinct keys split into new and existing, and
    rejected matches."""
    cands = candidates(judged)
    per_key = cands.groupBy("fund", "day").agg(F.count(F.lit(1)).alias("n"))
    present = stored.select("fund", "day").distinct().withColumn("_present", F.lit(1))
    keys = per_key.join(present, ["fund", "day"], "left").select(
        F.col("n"), F.lit(1).alias("is_key"), F.coalesce("_present", F.lit(0)).alias("present"),
        F.lit(0).alias("is_reject"))
    rej = judged.where(F.col("reason").isNotNull()).select(
        F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("is_key"), F.lit(0).alias("present"),
        F.lit(1).alias("is_reject"))
    both = keys.unionByName(rej)
    return both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("candidate_rows"),
        F.coalesce(F.sum("is_key"), F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.col("is_key") * (1 - F.col("present"))), F.lit(0)).cast("bigint").alias("new_keys"),
        F.coalesce(F.sum(F.col("is_key") * F.col("present")), F.lit(0)).cast("bigint").alias("existing_keys"),
        F.coalesce(F.sum("is_reject"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def fund_load_counts(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """True counts of the daily load: candidates offered, distinct keys, new
    and existing keys, rejected matches."""
    feed = _feed(spark, source_dir)
    judged = matched(daily_batch(feed, _as_of(feed, as_of)), _rules(spark, source_dir))
    return load_counts(read_table(spark, source_dir, "fund_nav"), judged)


def yield_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` whose yield is new or differs from ``before`` (NULLs
    compared as values)."""
    b = before.select("fund", "day", F.col("yield_pct").alias("old_yield_pct"), F.lit(True).alias("_was"))
    j = after.select("fund", "day", "yield_pct").join(b, ["fund", "day"], "left")
    changed = F.col("_was").isNull() | ~F.col("old_yield_pct").eqNullSafe(F.col("yield_pct"))
    return j.where(changed).select("fund", "day", "old_yield_pct", "yield_pct")


def refresh_yields(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The yields that the daily load changes in the stored table: of new rows
    and of rows whose predecessor changed. Only the rewritten months are
    compared."""
    feed = _feed(spark, source_dir)
    store = _fresh_store(spark, "fund-yields")
    fund_store.initialize(store, read_table(spark, source_dir, "fund_nav"))
    before = fund_store.stored_rows(store)
    report = load_fund_batch(store, daily_batch(feed, _as_of(feed, as_of)), _rules(spark, source_dir), "daily")
    return yield_changes(before.where(F.col("month").isin(report["months"])),
                         fund_store.stored_rows(store, report["months"]))


def fund_yields_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualized compounded yield of every stored fund row."""
    return fund_yields(read_table(spark, source_dir, "fund_nav")).select("wallet", "fund", "day", "nav", "yield_pct")


__all__ = [
    "wallet_fund_matches", "fund_feed_clean", "fund_feed_rejects", "latest_fund_values", "fund_feed_revisions",
    "fund_feed_load", "fund_history_rebuild", "fund_load_counts", "refresh_yields", "fund_yields_report",
    "load_fund_batch", "daily_batch",
]


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

# Each payload's element chosen per wallet: the lowest position whose
# lower-cased name contains one of the wallet's patterns.
_MATCHED_CTES = """
rules AS (SELECT DISTINCT wallet, wallet_order, pattern FROM wallet_rules),
hits AS (
    SELECT DISTINCT f.payload_id, f.pos, r.wallet, r.wallet_order
    FROM fund_feed f JOIN rules r ON contains(lower(f.fondo), r.pattern)
    WHERE f.fondo IS NOT NULL),
chosen AS (
    SELECT payload_id, wallet, min(wallet_order) AS wallet_order, min(pos) AS pos, count(*) AS matches
    FROM hits GROUP BY payload_id, wallet),
matched AS (
    SELECT c.payload_id, c.wallet, c.wallet_order, c.pos, c.matches,
           f.req_day, f.fetched_at, f.fondo, f.vcp, f.patrimonio, f.horizonte
    FROM chosen c JOIN fund_feed f ON f.payload_id = c.payload_id AND f.pos = c.pos),
judged AS (
    SELECT *,
        CASE WHEN length(fondo) > 200 THEN 'name_too_long'
             WHEN vcp IS NULL OR lower(trim(vcp)) IN ('', 'null') THEN 'nav_missing'
             WHEN TRY_CAST(trim(vcp) AS DECIMAL(18,6)) IS NULL THEN 'nav_invalid' END AS reason
    FROM matched),
cands AS (
    SELECT wallet, fondo AS fund, req_day AS day, TRY_CAST(trim(vcp) AS DECIMAL(18,6)) AS nav,
        CASE WHEN patrimonio IS NULL OR lower(trim(patrimonio)) IN ('', 'null') THEN NULL
             WHEN TRY_CAST(trim(patrimonio) AS DECIMAL(20,2)) = 0 THEN NULL
             ELSE TRY_CAST(trim(patrimonio) AS DECIMAL(20,2)) END AS aum,
        horizonte AS horizon, fetched_at, payload_id, pos, wallet_order
    FROM judged WHERE reason IS NULL)
"""

# Compounded annual yield of a history table ``hist`` from each fund's
# previous row and the calendar gap.
_YIELD_SELECT = """
SELECT wallet, fund, day, nav, aum, horizon,
    CASE WHEN lag(nav) OVER w IS NULL OR lag(nav) OVER w = 0 OR nav IS NULL THEN NULL
         ELSE (pow(CAST(nav AS DOUBLE) / CAST(lag(nav) OVER w AS DOUBLE),
                   365.0 / date_diff('day', lag(day) OVER w, day)) - 1) * 100 END AS yield_pct
FROM hist WINDOW w AS (PARTITION BY fund ORDER BY day)
"""

WALLET_FUND_MATCHES_SQL = f"""
WITH {_MATCHED_CTES}
SELECT payload_id, req_day, wallet, wallet_order, pos, fondo, matches FROM matched
"""

FUND_FEED_CLEAN_SQL = """
SELECT payload_id, pos, req_day, fetched_at, fondo,
    TRY_CAST(trim(vcp) AS DECIMAL(18,6)) AS nav,
    CASE WHEN patrimonio IS NULL OR lower(trim(patrimonio)) IN ('', 'null') THEN NULL
         WHEN TRY_CAST(trim(patrimonio) AS DECIMAL(20,2)) = 0 THEN NULL
         ELSE TRY_CAST(trim(patrimonio) AS DECIMAL(20,2)) END AS aum,
    horizonte,
    CASE WHEN vcp IS NULL OR lower(trim(vcp)) IN ('', 'null') THEN 'missing'
         WHEN TRY_CAST(trim(vcp) AS DECIMAL(18,6)) IS NULL THEN 'invalid' ELSE 'ok' END AS nav_status
FROM fund_feed
"""

FUND_FEED_REJECTS_SQL = f"""
WITH {_MATCHED_CTES}
SELECT payload_id, req_day, pos, wallet, fondo, vcp, reason FROM judged WHERE reason IS NOT NULL
"""

LATEST_FUND_VALUES_SQL = """
SELECT fondo, req_day, fetched_at, payload_id, vcp, patrimonio, horizonte,
    count(DISTINCT payload_id) OVER (PARTITION BY fondo, req_day) AS fetches
FROM fund_feed WHERE fondo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fondo, req_day ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
"""

FUND_FEED_REVISIONS_SQL = f"""
WITH clean AS ({FUND_FEED_CLEAN_SQL})
SELECT fondo, req_day,
    arg_min(nav, (fetched_at, payload_id, pos)) AS first_nav,
    min(fetched_at) AS first_fetched_at,
    arg_max(nav, (fetched_at, payload_id, pos)) AS last_nav,
    max(fetched_at) AS last_fetched_at,
    count(*) AS fetches, count(DISTINCT nav) AS distinct_navs
FROM clean WHERE nav_status = 'ok' AND fondo IS NOT NULL
GROUP BY fondo, req_day HAVING count(DISTINCT nav) >= 2
"""

FUND_HISTORY_REBUILD_SQL = f"""
WITH {_MATCHED_CTES},
hist AS (
    SELECT wallet, fund, day, nav, aum, horizon FROM cands
    QUALIFY row_number() OVER (PARTITION BY fund, day ORDER BY fetched_at, payload_id, pos, wallet_order, wallet) = 1)
{_YIELD_SELECT}
"""

# The daily batch: payloads fetched by the latest fetch time for the ten
# requested days ending on its date.
_DAILY_FEED = """
as_of AS (
    SELECT max(fetched_at) AS t FROM fund_feed_all
    WHERE req_day BETWEEN CAST(fetched_at AS DATE) - 9 AND CAST(fetched_at AS DATE)),
fund_feed AS (
    SELECT * FROM fund_feed_all
    WHERE fetched_at <= (SELECT t FROM as_of)
      AND req_day BETWEEN CAST((SELECT t FROM as_of) AS DATE) - INTERVAL 9 DAY
                      AND CAST((SELECT t FROM as_of) AS DATE))
"""

FUND_FEED_LOAD_SQL = f"""
WITH fund_feed_all AS (SELECT * FROM fund_feed), {_DAILY_FEED}, {_MATCHED_CTES},
firsts AS (
    SELECT wallet, fund, day, nav, aum, horizon FROM cands
    QUALIFY row_number() OVER (PARTITION BY fund, day ORDER BY fetched_at, payload_id, pos, wallet_order, wallet) = 1),
hist AS (
    SELECT wallet, fund, day, nav, aum, horizon FROM fund_nav
    UNION ALL
    SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM fund_nav n WHERE n.fund = f.fund AND n.day = f.day))
{_YIELD_SELECT}
"""

FUND_LOAD_COUNTS_SQL = f"""
WITH fund_feed_all AS (SELECT * FROM fund_feed), {_DAILY_FEED}, {_MATCHED_CTES},
keys AS (SELECT DISTINCT fund, day FROM cands),
flagged AS (SELECT k.*, EXISTS (SELECT 1 FROM fund_nav n WHERE n.fund = k.fund AND n.day = k.day) AS present FROM keys k)
SELECT (SELECT count(*) FROM cands) AS candidate_rows,
    (SELECT count(*) FROM flagged) AS distinct_keys,
    (SELECT count(*) FROM flagged WHERE NOT present) AS new_keys,
    (SELECT count(*) FROM flagged WHERE present) AS existing_keys,
    (SELECT count(*) FROM judged WHERE reason IS NOT NULL) AS rejected
"""

REFRESH_YIELDS_SQL = f"""
WITH after AS ({FUND_FEED_LOAD_SQL}),
hist AS (SELECT wallet, fund, day, nav, aum, horizon FROM fund_nav),
before AS ({_YIELD_SELECT})
SELECT a.fund, a.day, b.yield_pct AS old_yield_pct, a.yield_pct
FROM after a LEFT JOIN before b ON b.fund = a.fund AND b.day = a.day
WHERE b.fund IS NULL OR a.yield_pct IS DISTINCT FROM b.yield_pct
"""

# Every payload applied once over the stored history: stored rows stay, each
# absent key takes its first candidate over the whole feed.
FUND_FEED_STREAM_SQL = f"""
WITH {_MATCHED_CTES},
firsts AS (
    SELECT wallet, fund, day, nav, aum, horizon FROM cands
    QUALIFY row_number() OVER (PARTITION BY fund, day ORDER BY fetched_at, payload_id, pos, wallet_order, wallet) = 1),
hist AS (
    SELECT wallet, fund, day, nav, aum, horizon FROM fund_nav
    UNION ALL
    SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM fund_nav n WHERE n.fund = f.fund AND n.day = f.day))
{_YIELD_SELECT}
"""
