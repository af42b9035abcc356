"""The five continuous feed loads and what each applies per micro-batch.

Every ``*_stream`` job runs its stream over a landing location until what has
landed is processed and returns the stored table. ``root`` names the folder
holding the stream's tables and checkpoint; running again with the same root
resumes from the checkpoint (a restart), so tests and schedules can stop and
start a load at will.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cauce.operators import fund_store
from cauce.plans.fund_loads import FUND_FEED_STREAM_SQL, load_fund_batch
from cauce.plans.market_loads import (DEPOSIT_RATES_LOAD_SQL, FX_HISTORY_LOAD_SQL, FX_SNAPSHOT_LOAD_SQL,
                                      INFLATION_LOAD_SQL, current_snapshot, load_deposit_rates, load_fx_history,
                                      load_fx_snapshot, load_inflation, stored_deposit_rates,
                                      stored_fx_history, stored_inflation)
from cauce.sources.store import TableStore, materialize, new_run_root
from cauce.sources.tables import read_table
from cauce.streaming.loads import landing_of, run_load


def _run(spark: SparkSession, feed: str, landing: str, root: str, apply) -> TableStore:
    store = TableStore(spark, f"{root}/tables")
    run_load(spark, feed, landing, store, apply, f"{root}/checkpoint").awaitTermination()
    return store


def _apply_fx_history(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    load_fx_history(store, batch, f"batch{batch_id}")


def _apply_fx_snapshot(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    load_fx_snapshot(store, batch)


def _apply_inflation(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    load_inflation(store, batch)


def _apply_deposits(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    load_deposit_rates(store, batch, f"batch{batch_id}")


def fx_history_stream(spark: SparkSession, source_dir: str, landing: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Continuous dollar history load, first write wins, restartable."""
    root = root or new_run_root(spark, "fx-history-stream")
    store = _run(spark, "fx_feed", landing or landing_of(source_dir, "fx_feed"), root, _apply_fx_history)
    return stored_fx_history(store)


def fx_snapshot_stream(spark: SparkSession, source_dir: str, landing: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Keep the current-quotes table equal to the latest loadable poll."""
    root = root or new_run_root(spark, "fx-snapshot-stream")
    store = _run(spark, "fx_polls", landing or landing_of(source_dir, "fx_polls"), root, _apply_fx_snapshot)
    return current_snapshot(store)


def inflation_stream(spark: SparkSession, source_dir: str, landing: str | None = None,
                     root: str | None = None) -> DataFrame:
    """Continuous inflation load with upserts and audit times."""
    root = root or new_run_root(spark, "inflation-stream")
    store = _run(spark, "inflation_feed", landing or landing_of(source_dir, "inflation_feed"), root,
                 _apply_inflation)
    return stored_inflation(store)


def deposit_rates_stream(spark: SparkSession, source_dir: str, landing: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Continuous deposit-rate load, last write wins per bank and day."""
    root = root or new_run_root(spark, "deposit-stream")
    store = _run(spark, "deposit_feed", landing or landing_of(source_dir, "deposit_feed"), root, _apply_deposits)
    return stored_deposit_rates(store)


def fund_feed_stream(spark: SparkSession, source_dir: str, landing: str | None = None,
                     root: str | None = None) -> DataFrame:
    """Continuous fund load over the stored history: every landed payload is
    matched, cleaned and applied once, late payloads and those cut across
    micro-batches included; the history starts as the stored ``fund_nav`` and yields of touched funds are refreshed
    after each micro-batch."""
    root = root or new_run_root(spark, "fund-stream")
    store = TableStore(spark, f"{root}/tables")
    if store.current("fund_nav", "month") is None:
        fund_store.initialize(store, read_table(spark, source_dir, "fund_nav"))
    rules = materialize(read_table(spark, source_dir, "wallet_rules"), "fund-stream-rules")

    def apply(st: TableStore, batch: DataFrame, batch_id: int) -> None:
        load_fund_batch(st, batch, rules, f"batch{batch_id}")

    run_load(spark, "fund_feed", landing or landing_of(source_dir, "fund_feed"), store, apply,
             f"{root}/checkpoint").awaitTermination()
    return fund_store.stored_history(store).select(*fund_store.STORED_COLUMNS)


# --- reference SQL (DuckDB, tables registered as views by name) ---------------
# A continuous load ends with exactly the rows of the batch load over the whole
# feed.

FX_HISTORY_STREAM_SQL = FX_HISTORY_LOAD_SQL
FX_SNAPSHOT_STREAM_SQL = FX_SNAPSHOT_LOAD_SQL
INFLATION_STREAM_SQL = INFLATION_LOAD_SQL
DEPOSIT_RATES_STREAM_SQL = DEPOSIT_RATES_LOAD_SQL

__all__ = ["fx_history_stream", "fx_snapshot_stream", "inflation_stream", "deposit_rates_stream",
           "fund_feed_stream", "FUND_FEED_STREAM_SQL"]
