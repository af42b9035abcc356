"""Loads that start from landed payload files: one JSON array per file, in
folders that name the request.

Files that hold no array are set aside with the reason, the others are loaded,
and a report tells what each file brought. Loading files again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators import fund_store
from cauce.operators.feeds import fx_kind_name, judge_fx_history
from cauce.plans import market_loads as ml
from cauce.plans.fund_loads import matched
from cauce.sources.payloads import (DEPOSIT_ELEMENT, FUND_ELEMENT, FX_HISTORY_ELEMENT, FX_POLL_ELEMENT, INFLATION_ELEMENT,
                                    explode_payloads, payload_status, read_payload_files)
from cauce.sources.store import TableStore, materialize

# Folders of a fund payload file, such as ``payload_id=7/req_day=2025-01-02/fetched_at=2025-01-02 20%3A00%3A00/``.
FUND_FOLDERS = "payload_id long, req_day date, fetched_at timestamp_ntz"
FUND_FILE_KEYS = ["payload_id", "req_day", "fetched_at"]
# Folders and elements of the other feeds' files, which lie under the feed's name.
MARKET_FILES = {
    "fx_feed": ("kind string, fetched_at timestamp_ntz", FX_HISTORY_ELEMENT),
    "fx_polls": ("loaded_at timestamp_ntz", FX_POLL_ELEMENT),
    "inflation_feed": ("fetched_at timestamp_ntz", INFLATION_ELEMENT),
    "deposit_feed": ("fetched_at timestamp_ntz", DEPOSIT_ELEMENT),
}


def set_unreadable_aside(store: TableStore, status: DataFrame) -> None:
    """List files without a JSON array in the table ``unreadable_files``."""
    bad = status.where("status = 'malformed'").select("source_file", "landed_at", F.lit("no JSON array of objects").alias("reason"))
    store.append_new("unreadable_files", bad, ["source_file", "landed_at"])


def load_fund_files(store: TableStore, landing: str, rules: DataFrame) -> DataFrame:
    """Load the fund payload files under ``landing`` into the stored history.

    A history written without yields gets them first. Each wallet's element of
    each file is logged, rejected ones with the reason; new fund-days are added
    in the order of fetch times and the yields that depend on them refreshed.

    Returns a row per file: its number of ``elements`` (0 if unreadable),
    the wallets whose element was ``accepted`` or ``rejected``, and the
    fund-days it ``added``.
    """
    files = materialize(read_payload_files(store.spark, landing, FUND_FOLDERS), "fund-bodies")  # many small files, opened once
    status = materialize(payload_status(files, FUND_ELEMENT), "fund-files")
    set_unreadable_aside(store, status)
    fund_store.add_missing_yields(store)
    judged = materialize(matched(explode_payloads(files, FUND_ELEMENT).drop("source_file", "landed_at"), rules), "fund-batch")
    changes, _ = fund_store.apply_choices(store, judged)
    chosen = judged.groupBy(FUND_FILE_KEYS).agg(F.count_if(F.col("reason").isNull()).alias("accepted"), F.count("reason").alias("rejected"))
    added = changes.where("held is null and src is not null").groupBy(
        F.col("src.payload_id").alias("payload_id"), F.col("day").alias("req_day"), F.col("src.fetched_at").alias("fetched_at")).agg(
        F.count(F.lit(1)).alias("added"))
    report = status.join(chosen, FUND_FILE_KEYS, "left").join(added, FUND_FILE_KEYS, "left")
    return report.select(*FUND_FILE_KEYS, F.col("elements").cast("long").alias("elements"),
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "rejected", "added")])


def _writes(rows: DataFrame, file: Sequence[str], keys: Sequence[str], stored: DataFrame, overwrite: bool) -> DataFrame:
    """Per file the keys it adds to a table and those it overwrites, when files
    load in order of ``fetched_at``. ``stored`` has the keys with the time
    ``written`` of the load their row came from."""
    rows = rows.select(*file, *[k for k in keys if k not in file]).distinct()
    first = F.min("fetched_at").over(Window.partitionBy(*keys))  # a key has a row per file at most
    rows = rows.withColumn("_first", F.col("fetched_at") == first).join(stored, list(keys), "left")
    new = F.col("written").isNull() & F.col("_first")
    over = ~new & (F.col("written").isNull() | (F.col("fetched_at") >= F.col("written"))) & F.lit(overwrite)
    return rows.groupBy(*file).agg(F.count_if(new).alias("added"), F.count_if(over).alias("updated"))


def _load_dollars(store: TableStore, rows: DataFrame) -> DataFrame:
    held = ml.stored_fx_history(store).select("kind", "day", F.lit("1970-01-01").cast("timestamp_ntz").alias("written"))
    counts = materialize(_writes(judge_fx_history(rows).where("reason is null"), ["kind", "fetched_at"], ["kind", "day"], held, overwrite=False), "writes")
    ml.load_fx_history(store, rows, "files")
    return counts.withColumnRenamed("kind", "stored_kind")


def _load_polls(store: TableStore, rows: DataFrame) -> DataFrame:
    ml.load_fx_snapshot(store, rows)
    return ml.loadable_polls(rows).groupBy(F.col("loaded_at").alias("fetched_at")).agg(F.count(F.lit(1)).alias("added"), F.lit(0).alias("updated"))


def _load_inflation(store: TableStore, rows: DataFrame) -> DataFrame:
    held = ml.stored_inflation(store).select("day", F.col("updated_at").alias("written"))
    counts = materialize(_writes(ml.inflation_rows(rows), ["fetched_at"], ["day"], held, overwrite=True), "writes")
    ml.load_inflation(store, rows)
    return counts


def _load_deposits(store: TableStore, rows: DataFrame) -> DataFrame:
    offered = ml.deposit_rows(rows).withColumnRenamed("src_fetched_at", "fetched_at")
    stored = store.current("deposit_rates", "month")
    held = offered.limit(0) if stored is None else stored.withColumnRenamed("src_fetched_at", "fetched_at")
    held = held.select("bank", "day", F.col("fetched_at").alias("written"))
    counts = materialize(_writes(offered, ["fetched_at"], ["bank", "day"], held, overwrite=True), "writes")
    ml.load_deposit_rates(store, rows, "files")
    return counts


# What loads each feed's elements and counts what its files write.
_LOADS = {"fx_feed": _load_dollars, "fx_polls": _load_polls, "inflation_feed": _load_inflation, "deposit_feed": _load_deposits}


def load_market_files(store: TableStore, landing: str) -> DataFrame:
    """Load the dollar, inflation and deposit payload files under ``landing``
    into their stored tables. Elements that can't be stored are written to the
    tables of rejects where the loads keep them.

    Returns a row per file: ``feed``, ``kind`` (empty but for dollar history),
    ``fetched_at``, its number of ``elements`` (0 if unreadable), and the keys it
    ``added`` to the stored table or ``updated`` there, also with equal values. A
    poll adds its loadable quotes.
    """
    reports = []
    for feed, (folders, element) in MARKET_FILES.items():
        files = materialize(read_payload_files(store.spark, f"{landing}/{feed}", folders), "market-bodies")
        status = materialize(payload_status(files, element), "market-files")
        set_unreadable_aside(store, status)
        counts = _LOADS[feed](store, materialize(explode_payloads(files, element).drop("source_file", "landed_at"), "market-batch"))
        if "loaded_at" in status.columns:
            status = status.withColumnRenamed("loaded_at", "fetched_at")
        kind = F.col("kind") if "kind" in status.columns else F.lit("")
        status = status.select(F.lit(feed).alias("feed"), kind.alias("kind"), fx_kind_name(kind).alias("stored_kind"), "fetched_at", "elements")
        keys = [c for c in ("stored_kind", "fetched_at") if c in counts.columns]
        reports.append(status.join(counts, keys, "left").select(
            "feed", "kind", "fetched_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("elements", "added", "updated")]))
    return reduce(DataFrame.unionByName, reports)
