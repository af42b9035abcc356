"""Physical plans keep the properties the jobs are designed for: filters reach
the Parquet scan, small sides are broadcast, comparisons do not shuffle by
plan, aggregates combine map-side and no Python runs per row."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from cauce.operators.matching import match_first_by_pattern
from cauce.plans import fund_loads, history, panels
from cauce.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_daily_batch_filters_reach_the_scan(spark, small_dir):
    feed = read_table(spark, small_dir, "fund_feed")
    text = plan_text(fund_loads.daily_batch(feed, F.lit(dt.datetime(2025, 12, 1, 12))))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "req_day" in pushed[0] and "fetched_at" in pushed[0]


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(panels.wallet_daily_nav(spark, small_dir))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "aum" not in schema and "horizon" not in schema


def test_rules_are_broadcast_to_the_feed(spark, small_dir):
    feed = read_table(spark, small_dir, "fund_feed").select("payload_id", "req_day", "fetched_at", "pos", "fondo")
    text = plan_text(match_first_by_pattern(feed, read_table(spark, small_dir, "wallet_rules")))
    assert "BroadcastNestedLoopJoin" in text


@pytest.mark.parametrize("job", [panels.consolidated_panel, history.wallet_yield_index])
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "Python" not in text


def test_yield_index_windows_never_hold_a_whole_wallet(spark, small_dir):
    df = history.wallet_yield_index(spark, small_dir)
    df.collect()
    text = plan_text(df)
    args = [line for line in text.splitlines() if line.startswith("Arguments:") and "product(" in line]
    assert args
    for line in args:
        partition = line.rsplit("], [", 2)[-2]
        assert "day#" in partition or "day_factor" in line
    assert "ReusedExchange" in text  # the stored rows are shuffled once for both levels


def test_fund_load_reads_only_its_months(spark, small_dir, scratch_dir):
    from cauce.operators import fund_store
    from cauce.sources.store import TableStore

    store = TableStore(spark, scratch_dir)
    fund_store.initialize(store, read_table(spark, small_dir, "fund_nav"))
    files = fund_store.stored_rows(store, ["m2025-12"]).inputFiles()
    assert files and all("month=m2025-12" in f for f in files)
    assert fund_store.stored_rows(store).select("month").distinct().count() > 1
