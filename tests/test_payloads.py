"""Raw JSON-array payload files read back as element rows with positions."""

import json
import os

from pyspark.sql import functions as F

from cauce.sources.payloads import FX_HISTORY_ELEMENT, payload_status, read_json_payloads, read_payload_files
from cauce.sources.tables import read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_payload_files_keep_positions_and_text(spark, scratch_dir):
    # Made-up payloads: numbers with and without decimals, a null, an empty
    # array and a file that is not JSON.
    _write(f"{scratch_dir}/kind=blue/a.json", json.dumps(
        [{"fecha": "2024-01-02", "compra": 1000, "venta": "1020.5"},
         {"fecha": "2024-01-03", "compra": 1001.25, "venta": None}]))
    _write(f"{scratch_dir}/kind=oficial/b.json", "[]")
    _write(f"{scratch_dir}/kind=oficial/c.json", "<html>busy</html>")
    rows = read_json_payloads(spark, scratch_dir, FX_HISTORY_ELEMENT).orderBy("pos").collect()
    assert [(r.kind, r.pos, r.fecha, r.compra, r.venta) for r in rows] == [
        ("blue", 0, "2024-01-02", "1000", "1020.5"), ("blue", 1, "2024-01-03", "1001.25", None)]
    status = {os.path.basename(r.source_file): r.status
              for r in payload_status(read_payload_files(spark, scratch_dir), FX_HISTORY_ELEMENT).collect()}
    assert status == {"a.json": "ok", "b.json": "empty", "c.json": "malformed"}


def test_landed_table_round_trips_through_payload_files(spark, small_dir, scratch_dir):
    feed = read_table(spark, small_dir, "fx_feed").where(F.col("kind") == "blue")
    payloads = feed.select("fetched_at").distinct().orderBy("fetched_at").limit(3).collect()
    for i, p in enumerate(payloads):
        rows = feed.where(F.col("fetched_at") == p.fetched_at).orderBy("pos").collect()
        body = json.dumps([{"fecha": r.fecha, "compra": r.compra, "venta": r.venta} for r in rows])
        _write(f"{scratch_dir}/kind=blue/payload={i}/body.json", body)
    back = read_json_payloads(spark, scratch_dir, FX_HISTORY_ELEMENT)
    for i, p in enumerate(payloads):
        want = [(r.pos, r.fecha, r.compra, r.venta)
                for r in feed.where(F.col("fetched_at") == p.fetched_at).orderBy("pos").collect()]
        got = [(r.pos, r.fecha, r.compra, r.venta) for r in back.where(F.col("payload") == i).orderBy("pos").collect()]
        assert got == want
