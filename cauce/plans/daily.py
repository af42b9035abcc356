"""The scheduled daily run: the five feed loads in sequence, then the yield
refresh, as one job with one entry point.

All loads write into one store. Each feed is cut at ``as_of`` (default: the
latest fetch of a recent fund day), the fund load re-reads the last ten requested days, and
the fund load refreshes the yields of the funds it touched. The result lists
each stored table with its row count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import fund_store
from cauce.plans.fund_loads import daily_batch, default_as_of, load_fund_batch
from cauce.plans.market_loads import (current_snapshot, load_deposit_rates, load_fx_history, load_fx_snapshot,
                                      load_inflation, stored_deposit_rates, stored_fx_history, stored_inflation)
from cauce.sources.store import TableStore, new_run_root
from cauce.sources.tables import read_table


def run_daily(spark: SparkSession, source_dir: str, store: TableStore, as_of: datetime | None = None) -> None:
    """Apply one day's loads to ``store`` (which must hold a fund history)."""
    feed = read_table(spark, source_dir, "fund_feed")
    cut = F.lit(as_of).cast("timestamp_ntz") if as_of else default_as_of(feed)
    fetched = F.col("fetched_at") <= cut
    load_fund_batch(store, daily_batch(feed, cut), read_table(spark, source_dir, "wallet_rules"), f"daily {as_of or datetime.now():%Y-%m-%d}")
    load_fx_history(store, read_table(spark, source_dir, "fx_feed").where(fetched), "daily")
    load_fx_snapshot(store, read_table(spark, source_dir, "fx_polls").where(F.col("loaded_at") <= cut))
    load_inflation(store, read_table(spark, source_dir, "inflation_feed").where(fetched))
    load_deposit_rates(store, read_table(spark, source_dir, "deposit_feed").where(fetched), "daily")


def daily_refresh(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Run the daily loads into a fresh store started from the stored fund
    history and report each table's row count."""
    store = TableStore(spark, new_run_root(spark, "daily"))
    fund_store.initialize(store, read_table(spark, source_dir, "fund_nav"))
    run_daily(spark, source_dir, store, as_of)
    tables = {
        "fund_nav": fund_store.stored_history(store),
        "fx_history": stored_fx_history(store),
        "fx_snapshot": current_snapshot(store),
        "inflation": stored_inflation(store),
        "deposit_rates": stored_deposit_rates(store),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
