"""Dollar, inflation and deposit-rate loads, and the quote reports built on them.

* Dollar history: first write wins per (day, kind) by fetch time and position;
  a row is appended when it is new or comes before the stored one.
* Current quotes: the latest poll with a loadable entry replaces the snapshot.
* Inflation: last write wins per day, with created/updated audit times.
* Deposit rates: last write wins per (bank, day); the table is partitioned by
  month and a payload only touches its own month's partition.

Each ``load_*`` function applies one batch of landed rows to a
:class:`~cauce.sources.store.TableStore`; each ``*_table`` function derives the
same stored rows from a whole feed without writing, for analytics that only
need the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators.feeds import (BANK_NAME_MAX, judge_deposits, judge_fx_history, judge_fx_polls,
                                   judge_inflation)
from cauce.operators.keyed import first_per_key, last_per_key, upsert_audited
from cauce.sources.store import TableStore, new_run_root
from cauce.sources.tables import DEPOSIT_RATES, FX_HISTORY, FX_POLLS, FX_SNAPSHOT, INFLATION, read_table
from cauce.functions.text import parse_decimal

FX_COLUMNS = [f.name for f in FX_HISTORY.fields]
SNAPSHOT_COLUMNS = [f.name for f in FX_SNAPSHOT.fields]
# Stored dollar rows keep where they came from, and lie in folders by month.
FX_STORED = T.StructType([*FX_HISTORY.fields, T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("pos", T.IntegerType()),
                          T.StructField("month", T.StringType())])
INFLATION_COLUMNS = [f.name for f in INFLATION.fields]
INFLATION_STORED = T.StructType([*INFLATION.fields, T.StructField("pos", T.IntegerType()), T.StructField("version", T.IntegerType())])
DEPOSIT_COLUMNS = [f.name for f in DEPOSIT_RATES.fields]


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_root(spark, label))


# --- dollar history ------------------------------------------------------------

def fx_history_table(fx_feed: DataFrame) -> DataFrame:
    """Stored dollar history from a whole feed: per (day, kind) the row of the
    earliest load, lowest position within it."""
    ok = judge_fx_history(fx_feed).where(F.col("reason").isNull())
    return first_per_key(ok.select("day", "kind", "bid", "ask", "mid", "fetched_at", "pos"),
                         ["day", "kind"], ["fetched_at", "pos"]).select(*FX_COLUMNS)


def load_fx_history(store: TableStore, batch: DataFrame, load_id: str) -> None:
    """Append the batch's rows that come first for their (day, kind), also if a
    later-fetched one is stored already; write rejected rows. Only the months
    of the batch are read."""
    judged = judge_fx_history(batch).withColumn("month", F.date_format("day", "'m'yyyy-MM"))
    rej = judged.where(F.col("reason").isNotNull()).select(
        "fetched_at", "pos", "day", "kind", "compra", "venta", "reason", F.lit(load_id).alias("load_id"))
    store.append_new("fx_history_rejects", rej, ["kind", "fetched_at", "pos"])
    fresh = judged.where(F.col("reason").isNull()).select(*FX_STORED.names)
    months = [r.month for r in fresh.select("month").distinct().collect()]
    held = store.read_or_empty("fx_history", FX_STORED).where(F.col("month").isin(months)).groupBy("day", "kind").agg(
        F.min(F.struct("fetched_at", "pos")).alias("held"))
    first = first_per_key(fresh, ["day", "kind"], ["fetched_at", "pos"]).join(held, ["day", "kind"], "left")
    first = first.where(F.col("held").isNull() | (F.struct("fetched_at", "pos") < F.col("held")))
    store.append("fx_history", first.select(*FX_STORED.names), ["month"])


def stored_fx_history(store: TableStore) -> DataFrame:
    """The stored dollar history: of the rows of a (day, kind) the first."""
    rows = store.read_or_empty("fx_history", FX_STORED).drop("month")
    return first_per_key(rows, ["day", "kind"], ["fetched_at", "pos"]).select(*FX_COLUMNS)


def fx_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every dollar history payload into a fresh history table."""
    store = _store(spark, "fx-history")
    load_fx_history(store, read_table(spark, source_dir, "fx_feed"), "all")
    return stored_fx_history(store)


# --- current quotes --------------------------------------------------------------

def loadable_polls(fx_polls: DataFrame) -> DataFrame:
    """Cleaned quotes of every poll: per name the highest position, entries
    with an unusable quote dropped."""
    return judge_fx_polls(fx_polls).where(F.col("reason").isNull())


def snapshot_table(fx_polls: DataFrame) -> DataFrame:
    """The current quotes: the latest poll that has a loadable entry, stamped
    with that poll's time."""
    ok = loadable_polls(fx_polls)
    latest = ok.agg(F.max("loaded_at")).scalar()
    return ok.where(F.col("loaded_at") == latest).select(*SNAPSHOT_COLUMNS)


def load_fx_snapshot(store: TableStore, batch: DataFrame) -> None:
    """Keep the batch's poll elements that can still be part of the current
    quotes: those of the latest loadable poll stored so far, which may arrive
    in several batches, and of later ones. They are appended as one file, so a
    reader sees all of a batch or nothing of it."""
    columns = [f.name for f in FX_POLLS.fields]
    current = snapshot_table(store.read_or_empty("fx_polls", FX_POLLS)).agg(F.max("loaded_at").alias("m")).first()["m"]
    rows = batch.select(*columns)
    if current is not None:
        rows = rows.where(F.col("loaded_at") >= F.lit(current))
    latest = loadable_polls(rows).agg(F.max("loaded_at").alias("m")).first()["m"]
    if latest is not None:
        rows = rows.where(F.col("loaded_at") >= F.lit(latest))
    if not rows.isEmpty():
        store.append("fx_polls", rows.coalesce(1))


def current_snapshot(store: TableStore) -> DataFrame:
    """The current quotes, from the stored elements of the latest polls."""
    return snapshot_table(store.read_or_empty("fx_polls", FX_POLLS))


def fx_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current-quotes table with the latest loadable poll."""
    store = _store(spark, "fx-snapshot")
    load_fx_snapshot(store, read_table(spark, source_dir, "fx_polls"))
    return current_snapshot(store)


def fx_poll_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every poll's cleaned quotes kept as history, with the source's own
    update time in UTC."""
    ok = loadable_polls(read_table(spark, source_dir, "fx_polls"))
    return ok.select("loaded_at", "kind", "bid", "ask", "mid", "source_updated_at")


# --- inflation ----------------------------------------------------------------------

def inflation_rows(inflation_feed: DataFrame) -> DataFrame:
    """Loadable inflation rows of each payload: parsed, inside the trailing
    year of the fetch, one per date (highest position)."""
    ok = judge_inflation(inflation_feed).where(F.col("reason").isNull() & F.col("in_window"))
    return last_per_key(ok.select("fetched_at", "day", "pos", "monthly_pct"), ["fetched_at", "day"], ["pos"])


def inflation_table(inflation_feed: DataFrame) -> DataFrame:
    """Stored inflation from a whole feed, as one aggregate per day: the value
    of the latest payload, created at the first payload that offered the day
    and updated at the last one (the same rows as loading every payload in
    fetch order into an empty table)."""
    rows = inflation_rows(inflation_feed)
    return rows.groupBy("day").agg(
        F.max_by("monthly_pct", "fetched_at").alias("monthly_pct"),
        F.min("fetched_at").alias("created_at"),
        F.max("fetched_at").alias("updated_at"),
    ).select(*INFLATION_COLUMNS)


def load_inflation(store: TableStore, batch: DataFrame) -> None:
    """Upsert a batch of payloads. The table is one row per month (and the odd
    mid-month row), so each load appends it whole as the next version; a load that stops midway
    leaves the last version as it was. An empty batch writes nothing."""
    if inflation_rows(batch).isEmpty():
        return
    versions = store.read("inflation")
    last = 0 if versions is None else versions.agg(F.max("version").alias("v")).first()["v"]
    merged = upsert_audited(_inflation_version(store), inflation_rows(batch), ["day"], ["monthly_pct"], "pos", "fetched_at")
    store.append("inflation", merged.withColumn("version", F.lit(last + 1)).coalesce(1))


def _inflation_version(store: TableStore) -> DataFrame:
    versions = store.read_or_empty("inflation", INFLATION_STORED)
    return versions.where(F.col("version") == versions.agg(F.max("version")).scalar())


def stored_inflation(store: TableStore) -> DataFrame:
    """The latest version of the stored inflation table."""
    return _inflation_version(store).select(*INFLATION_COLUMNS)


def inflation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every inflation payload with last-write-wins and audit times."""
    store = _store(spark, "inflation")
    load_inflation(store, read_table(spark, source_dir, "inflation_feed"))
    return stored_inflation(store)


# --- deposit rates ------------------------------------------------------------------

def deposit_rows(deposit_feed: DataFrame) -> DataFrame:
    """Storable deposit rates with the columns that order their loads."""
    return judge_deposits(deposit_feed).where(F.col("reason").isNull()).select(
        *DEPOSIT_COLUMNS, F.col("fetched_at").alias("src_fetched_at"), F.col("pos").alias("src_pos"))


def deposit_rates_table(deposit_feed: DataFrame) -> DataFrame:
    """Stored deposit rates from a whole feed: per (bank, day) the latest
    payload's row, highest position within it."""
    return last_per_key(deposit_rows(deposit_feed), ["bank", "day"], ["src_fetched_at", "src_pos"]).select(
        *DEPOSIT_COLUMNS)


def load_deposit_rates(store: TableStore, batch: DataFrame, load_id: str) -> None:
    """Upsert a batch: only the months it touches are rewritten (a daily
    payload touches one). The stored rows keep their payload time and
    position, so a payload that arrives late still loses to a later-fetched
    one."""
    judged = judge_deposits(batch)
    rej = judged.where(F.col("reason").isNotNull()).select(
        "fetched_at", "pos", "bank", "reason", F.lit(load_id).alias("load_id"))
    store.append_new("deposit_rejects", rej, ["fetched_at", "pos"])
    fresh = deposit_rows(batch).withColumn("month", F.date_format("day", "'m'yyyy-MM"))
    months = [r.month for r in fresh.select("month").distinct().collect()]
    stored = store.current("deposit_rates", "month", fresh.schema, months)
    if stored is not None:
        fresh = fresh.unionByName(stored.select(*fresh.columns))
    merged = last_per_key(fresh, ["bank", "day"], ["src_fetched_at", "src_pos"])
    store.replace_partitions("deposit_rates", merged, "month")


def stored_deposit_rates(store: TableStore) -> DataFrame:
    df = store.current("deposit_rates", "month")
    if df is None:
        return store.spark.createDataFrame([], DEPOSIT_RATES)
    return df.select(*DEPOSIT_COLUMNS)


def deposit_rates_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every deposit payload, last write wins per bank and day."""
    store = _store(spark, "deposits")
    load_deposit_rates(store, read_table(spark, source_dir, "deposit_feed"), "all")
    return stored_deposit_rates(store)


def _invalid_rate(name: str):
    """A present rate text that is not a number or does not fit decimal(10,4)."""
    return F.col(name).isNotNull() & parse_decimal(F.col(name), 10, 4).isNull()


def deposit_feed_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the landed deposit feed that break the stored table's rules:
    missing or overlong bank, missing or invalid rate, a bank listed twice in
    one payload."""
    feed = read_table(spark, source_dir, "deposit_feed")
    rules = F.array(
        F.when(F.col("entidad").isNull(), F.lit("bank_missing")),
        F.when(F.length("entidad") > BANK_NAME_MAX, F.lit("bank_too_long")),
        F.when(F.col("tnaClientes").isNull() | F.col("tnaNoClientes").isNull(), F.lit("rate_missing")),
        F.when(_invalid_rate("tnaClientes") | _invalid_rate("tnaNoClientes"), F.lit("rate_invalid")),
    )
    row_rules = feed.select("fetched_at", "pos", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())
    dup_keys = (feed.where(F.col("entidad").isNotNull()).groupBy("fetched_at", "entidad")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    dups = feed.join(dup_keys, ["fetched_at", "entidad"], "left_semi").select(
        "fetched_at", "pos", F.lit("duplicate_key").alias("rule"))
    return row_rules.unionByName(dups)


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

# Typed history rows of the seven kinds dated inside the fetch's year.
_FX_ROWS = """
fx_rows AS (
    SELECT fetched_at, pos, CAST(TRY_STRPTIME(fecha, '%Y-%m-%d') AS DATE) AS day,
        CASE WHEN kind = 'contadoconliqui' THEN 'Contado con liquidación'
             ELSE upper(substr(kind, 1, 1)) || lower(substr(kind, 2)) END AS kind,
        TRY_CAST(trim(compra) AS DECIMAL(10,2)) AS bid, TRY_CAST(trim(venta) AS DECIMAL(10,2)) AS ask
    FROM fx_feed
    WHERE kind IN ('oficial', 'blue', 'bolsa', 'contadoconliqui', 'mayorista', 'cripto', 'tarjeta'))
"""

# Midpoint of a quote: the double mean, rounded half up from its shortest
# decimal text (which shows the binary value).
_MID = "CAST(CAST((CAST(bid AS DOUBLE) + CAST(ask AS DOUBLE)) / 2 AS VARCHAR) AS DECIMAL(10,2))"

FX_HISTORY_LOAD_SQL = f"""
WITH {_FX_ROWS}
SELECT day, kind, bid, ask, {_MID} AS mid FROM fx_rows
WHERE day IS NOT NULL AND year(day) = year(fetched_at) AND bid IS NOT NULL AND ask IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, kind ORDER BY fetched_at, pos) = 1
"""

# Every poll's loadable quotes: per name the highest position, kept only when
# both prices parse.
_POLL_ROWS = """
poll_last AS (
    SELECT * FROM fx_polls QUALIFY row_number() OVER (PARTITION BY loaded_at, nombre ORDER BY pos DESC) = 1),
poll_rows AS (
    SELECT loaded_at, nombre AS kind, TRY_CAST(trim(compra) AS DECIMAL(10,2)) AS bid,
        TRY_CAST(trim(venta) AS DECIMAL(10,2)) AS ask,
        CAST(TRY_CAST(fechaActualizacion AS TIMESTAMPTZ) AS TIMESTAMP) AS source_updated_at
    FROM poll_last),
poll_ok AS (SELECT * FROM poll_rows WHERE bid IS NOT NULL AND ask IS NOT NULL)
"""

FX_SNAPSHOT_LOAD_SQL = f"""
WITH {_POLL_ROWS}
SELECT loaded_at, kind, bid, ask, {_MID} AS mid FROM poll_ok
WHERE loaded_at = (SELECT max(loaded_at) FROM poll_ok)
"""

FX_POLL_HISTORY_SQL = f"""
WITH {_POLL_ROWS}
SELECT loaded_at, kind, bid, ask, {_MID} AS mid, source_updated_at FROM poll_ok
"""

INFLATION_LOAD_SQL = """
WITH parsed AS (
    SELECT fetched_at, pos, CAST(TRY_STRPTIME(fecha, '%Y-%m-%d') AS DATE) AS day,
        TRY_CAST(trim(valor) AS DECIMAL(10,2)) AS pct
    FROM inflation_feed),
kept AS (
    SELECT * FROM parsed
    WHERE day IS NOT NULL AND pct IS NOT NULL AND CAST(day AS TIMESTAMP) >= fetched_at - INTERVAL 365 DAY
    QUALIFY row_number() OVER (PARTITION BY fetched_at, day ORDER BY pos DESC) = 1)
SELECT day, arg_max(pct, fetched_at) AS monthly_pct, min(fetched_at) AS created_at, max(fetched_at) AS updated_at
FROM kept GROUP BY day
"""

DEPOSIT_RATES_LOAD_SQL = """
WITH rows AS (
    SELECT fetched_at, pos, coalesce(entidad, 'Desconocido') AS bank, CAST(fetched_at AS DATE) AS day,
        coalesce(TRY_CAST(trim(tnaClientes) AS DECIMAL(10,4)), CAST(0 AS DECIMAL(10,4))) AS rate_client,
        coalesce(TRY_CAST(trim(tnaNoClientes) AS DECIMAL(10,4)), CAST(0 AS DECIMAL(10,4))) AS rate_other
    FROM deposit_feed)
SELECT bank, day, rate_client, rate_other FROM rows WHERE length(bank) <= 150
QUALIFY row_number() OVER (PARTITION BY bank, day ORDER BY fetched_at DESC, pos DESC) = 1
"""

DEPOSIT_FEED_VIOLATIONS_SQL = """
SELECT fetched_at, pos, 'bank_missing' AS rule FROM deposit_feed WHERE entidad IS NULL
UNION ALL
SELECT fetched_at, pos, 'bank_too_long' FROM deposit_feed WHERE length(entidad) > 150
UNION ALL
SELECT fetched_at, pos, 'rate_missing' FROM deposit_feed WHERE tnaClientes IS NULL OR tnaNoClientes IS NULL
UNION ALL
SELECT fetched_at, pos, 'rate_invalid' FROM deposit_feed
WHERE (tnaClientes IS NOT NULL AND TRY_CAST(trim(tnaClientes) AS DECIMAL(10,4)) IS NULL)
   OR (tnaNoClientes IS NOT NULL AND TRY_CAST(trim(tnaNoClientes) AS DECIMAL(10,4)) IS NULL)
UNION ALL
SELECT fetched_at, pos, 'duplicate_key' FROM deposit_feed
WHERE entidad IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY fetched_at, entidad) > 1
"""


# --- deposit rate board ---------------------------------------------------------

def rate_board_of(rates: DataFrame) -> DataFrame:
    """Per day across banks: how many banks quote, how many offer a client and
    a non-client rate (a zero rate means not offered), the best of each with
    the bank offering it (ties to the smaller name), and the median of the
    offered rates. One combining aggregate per day."""
    client, other = F.col("rate_client"), F.col("rate_other")

    def best(rate):
        return F.min_by(F.struct(rate.alias("rate"), F.col("bank").alias("bank")),
                        F.when(rate > 0, F.struct((-rate).alias("r"), F.col("bank").alias("b"))))

    agg = rates.groupBy("day").agg(
        F.count(F.lit(1)).alias("banks"),
        F.count(F.when(client > 0, F.lit(1))).alias("client_banks"),
        best(client).alias("_bc"),
        F.percentile(F.when(client > 0, client.cast("double")), 0.5).alias("median_client_rate"),
        F.count(F.when(other > 0, F.lit(1))).alias("other_banks"),
        best(other).alias("_bo"),
        F.percentile(F.when(other > 0, other.cast("double")), 0.5).alias("median_other_rate"),
    )
    return agg.select(
        "day", "banks", "client_banks", F.col("_bc.rate").alias("best_client_rate"),
        F.col("_bc.bank").alias("best_client_bank"), "median_client_rate", "other_banks",
        F.col("_bo.rate").alias("best_other_rate"), F.col("_bo.bank").alias("best_other_bank"), "median_other_rate")


def deposit_rate_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded deposit rates as a daily board: best and median client and
    non-client rates and which banks offer the best."""
    return rate_board_of(deposit_rates_table(read_table(spark, source_dir, "deposit_feed")))


DEPOSIT_RATE_BOARD_SQL = f"""
WITH r AS ({DEPOSIT_RATES_LOAD_SQL}),
bc AS (SELECT day, rate_client, bank FROM r WHERE rate_client > 0
       QUALIFY row_number() OVER (PARTITION BY day ORDER BY rate_client DESC, bank) = 1),
bo AS (SELECT day, rate_other, bank FROM r WHERE rate_other > 0
       QUALIFY row_number() OVER (PARTITION BY day ORDER BY rate_other DESC, bank) = 1),
agg AS (
    SELECT day, count(*) AS banks,
        count(CASE WHEN rate_client > 0 THEN 1 END) AS client_banks,
        quantile_cont(CASE WHEN rate_client > 0 THEN CAST(rate_client AS DOUBLE) END, 0.5) AS median_client_rate,
        count(CASE WHEN rate_other > 0 THEN 1 END) AS other_banks,
        quantile_cont(CASE WHEN rate_other > 0 THEN CAST(rate_other AS DOUBLE) END, 0.5) AS median_other_rate
    FROM r GROUP BY day)
SELECT agg.day, banks, client_banks, bc.rate_client AS best_client_rate, bc.bank AS best_client_bank,
    median_client_rate, other_banks, bo.rate_other AS best_other_rate, bo.bank AS best_other_bank, median_other_rate
FROM agg LEFT JOIN bc ON bc.day = agg.day LEFT JOIN bo ON bo.day = agg.day
"""
