"""Loads from payload files; all payloads are made up for the test."""

import json
import os

from cauce.operators import fund_store
from cauce.plans import market_loads
from cauce.plans.file_loads import load_fund_files, load_market_files
from cauce.sources.store import TableStore

NAV = ("wallet string, fund string, day date, nav decimal(18,6), aum decimal(20,2), horizon string")


def _land(root, payload, day, hour, body):
    folder = f"{root}/payload_id={payload}/req_day={day}/fetched_at={day} {hour}%3A00%3A00"
    os.makedirs(folder)
    with open(f"{folder}/body.json", "w", encoding="utf-8") as file:
        file.write(body if isinstance(body, str) else json.dumps(body))


def _old_store(spark, root):
    """A history as written before yields were stored."""
    store = TableStore(spark, f"{root}/tables")
    old = spark.sql("SELECT 'A' wallet, 'Red' fund, day, cast(nav as decimal(18,6)) nav, cast(null as decimal(20,2)) aum, "
                    "cast(null as string) horizon FROM VALUES (date'2024-12-30', 100), (date'2025-01-02', 110) t(day, nav)")
    store.replace_partitions("fund_nav", old.withColumn("month", fund_store.month_of("day")), "month")
    return store


def test_fund_files_load_once_and_report(spark, scratch_dir):
    store, landing = _old_store(spark, scratch_dir), f"{scratch_dir}/landing"
    rules = spark.createDataFrame([("A", 0, "red"), ("B", 1, "blue")], "wallet string, wallet_order long, pattern string")
    _land(landing, 1, "2025-01-03", 20, [{"fondo": "Blue", "vcp": "2.5", "patrimonio": "7"}, {"fondo": "Red", "vcp": "120"}])
    _land(landing, 2, "2025-01-03", 21, [{"fondo": "Red", "vcp": "121"}, {"fondo": "Blue"}])
    _land(landing, 3, "2025-01-04", 20, "<html>busy</html>")
    _land(landing, 4, "2025-01-05", 20, {"detail": "no data"})
    _land(landing, 5, "2025-01-06", 20, [])
    report = {r.payload_id: tuple(r)[3:] for r in load_fund_files(store, landing, rules).collect()}
    assert report == {1: (2, 2, 0, 2), 2: (2, 1, 1, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}
    rows = lambda: sorted((r.fund, str(r.day), float(r.nav), r.yield_pct is None) for r in fund_store.stored_history(store).collect())
    loaded = [("Blue", "2025-01-03", 2.5, True), ("Red", "2024-12-30", 100.0, True), ("Red", "2025-01-02", 110.0, False), ("Red", "2025-01-03", 120.0, False)]
    assert rows() == loaded
    assert sorted(r.source_file.split("payload_id=")[1][0] for r in store.read("unreadable_files").collect()) == ["3", "4"]
    assert {r.reason for r in store.read("fund_choices").where("payload_id = 2").collect()} == {None, "nav_missing"}
    again = load_fund_files(store, landing, rules)
    assert {r.added for r in again.collect()} == {0} and rows() == loaded
    assert store.read("unreadable_files").count() == 2


def test_daily_load_reads_ends_instead_of_old_months(spark, scratch_dir):
    """Months that don't change can't be read: their files are broken here."""
    store, landing = _old_store(spark, scratch_dir), f"{scratch_dir}/landing"
    fund_store.add_missing_yields(store)
    fund_store.month_ends(store)
    for folder, _, names in os.walk(f"{scratch_dir}/tables/fund_nav"):
        if "month=m2024-12" in folder:
            for name in names:
                if name.endswith(".parquet"):
                    with open(f"{folder}/{name}", "wb") as file:
                        file.write(b"broken for the test")
                    os.remove(f"{folder}/.{name}.crc")
    _land(landing, 1, "2025-01-03", 20, [{"fondo": "Red", "vcp": "120"}])
    rules = spark.createDataFrame([("A", 0, "red")], "wallet string, wallet_order long, pattern string")
    files = store.parts_without
    store.parts_without = lambda *_: []  # the only step that opens a file per version
    load_fund_files(store, landing, rules)
    store.parts_without = files
    found = {str(r.day): r.yield_pct for r in fund_store.stored_rows(store, ["m2025-01"]).collect()}
    assert abs(found["2025-01-02"] - ((110 / 100) ** (365 / 3) - 1) * 100) < 1e-6 * found["2025-01-02"] and found["2025-01-03"] is not None


def test_market_files_load_once_and_report(spark, scratch_dir):
    store, landing = TableStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/landing"

    def land(folder, body):
        os.makedirs(f"{landing}/{folder}")
        with open(f"{landing}/{folder}/body.json", "w", encoding="utf-8") as file:
            file.write(json.dumps(body))

    quote = {"fecha": "2025-01-02", "compra": "90", "venta": "100"}
    land("fx_feed/kind=blue/fetched_at=2025-01-10 09%3A00%3A00", [quote, quote | {"fecha": "2025-01-03"}, quote | {"fecha": "2025-02-31"}])
    land("fx_feed/kind=blue/fetched_at=2025-01-11 09%3A00%3A00", [quote, quote | {"fecha": "2025-01-04"}])
    land("fx_polls/loaded_at=2025-01-11 09%3A00%3A00", [{"nombre": "Blue", "compra": "90", "venta": "100"}, {"nombre": "Oficial"}])
    land("inflation_feed/fetched_at=2025-02-01 09%3A00%3A00", [{"fecha": "2025-01-31", "valor": "2.2"}])
    land("inflation_feed/fetched_at=2025-03-01 09%3A00%3A00", [{"fecha": "2025-01-31", "valor": "2.3"}, {"fecha": "2025-02-28", "valor": "2.4"}])
    land("deposit_feed/fetched_at=2025-01-10 09%3A00%3A00", [{"entidad": "BANK", "tnaClientes": "0.3", "tnaNoClientes": "0.2"}])
    land("deposit_feed/fetched_at=2025-01-10 18%3A00%3A00", {"detail": "busy"})
    load = lambda: sorted((r.feed, r.fetched_at.month, r.fetched_at.day, r.elements, r.added, r.updated) for r in load_market_files(store, landing).collect())
    assert load() == [("deposit_feed", 1, 10, 0, 0, 0), ("deposit_feed", 1, 10, 1, 1, 0), ("fx_feed", 1, 10, 3, 2, 0), ("fx_feed", 1, 11, 2, 1, 0),
                      ("fx_polls", 1, 11, 2, 1, 0), ("inflation_feed", 2, 1, 1, 1, 0), ("inflation_feed", 3, 1, 2, 1, 1)]
    tables = lambda: [sorted(map(str, t.collect())) for t in (market_loads.stored_fx_history(store), market_loads.current_snapshot(store),
                                                             market_loads.stored_inflation(store), market_loads.stored_deposit_rates(store))]
    before = tables()
    assert [len(t) for t in before] == [3, 1, 2, 1]
    assert sum(r[4] for r in load() if r[0] != "fx_polls") == 0 and tables() == before
    assert store.read("unreadable_files").count() == 1
