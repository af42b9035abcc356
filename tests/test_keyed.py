"""Keyed write policies on made-up batches with repeated keys and NULL keys."""

import datetime as dt

from cauce.operators.keyed import first_per_key, insert_if_absent, last_per_key, upsert, upsert_audited

T0 = dt.datetime(2025, 1, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, t timestamp_ntz, p int")


def test_first_and_last_per_key(spark):
    batch = _rows(spark, [("a", 1, T0, 1), ("a", 2, T0, 0), ("a", 3, T0 + dt.timedelta(1), 0), (None, 4, T0, 0)])
    first = {r.k: r.v for r in first_per_key(batch, ["k"], ["t", "p"]).collect()}
    last = {r.k: r.v for r in last_per_key(batch, ["k"], ["t", "p"]).collect()}
    assert first == {"a": 2, None: 4} and last == {"a": 3, None: 4}


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([("a", 9, T0, 0)], "k string, v int, t timestamp_ntz, p int")
    batch = _rows(spark, [("a", 1, T0, 0), ("b", 2, T0, 1), ("b", 3, T0, 0)])
    new = {r.k: r.v for r in insert_if_absent(target, batch, ["k"], ["t", "p"]).collect()}
    assert new == {"b": 3}
    again = insert_if_absent(target.unionByName(insert_if_absent(target, batch, ["k"], ["t", "p"])), batch, ["k"],
                             ["t", "p"])
    assert again.count() == 0  # replaying the batch adds nothing


def test_upsert_last_write_wins(spark):
    target = spark.createDataFrame([("a", 9, T0, 0), ("c", 7, T0, 0)], "k string, v int, t timestamp_ntz, p int")
    batch = _rows(spark, [("a", 1, T0, 0), ("a", 2, T0, 1), ("b", 5, T0, 0)])
    out = {r.k: r.v for r in upsert(target, batch, ["k"], ["t", "p"]).collect()}
    assert out == {"a": 2, "b": 5, "c": 7}


def test_upsert_audited_times(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=30)
    target = spark.createDataFrame([("m", 2.0, 3, t1, t1)], "day string, pct double, pos int, created_at timestamp_ntz, "
                                                             "updated_at timestamp_ntz")
    batch = spark.createDataFrame([("m", 2.0, t2, 0), ("n", 3.0, t2, 1)],
                                  "day string, pct double, load_time timestamp_ntz, pos int")
    out = {r.day: r for r in upsert_audited(target, batch, ["day"], ["pct"], "pos", "load_time")
           .collect()}
    assert out["m"].created_at == t1 and out["m"].updated_at == t2  # unchanged value still refreshes the time
    assert out["n"].created_at == t2 and out["n"].pct == 3.0
    earlier = t1 - dt.timedelta(days=30)
    old = spark.createDataFrame([("m", 9.0, earlier, 0)], "day string, pct double, load_time timestamp_ntz, pos int")
    stale = {r.day: r for r in upsert_audited(target, old, ["day"], ["pct"], "pos", "load_time")
             .collect()}
    # A late re-delivery of an older payload changes neither the value nor the update time.
    assert stale["m"].pct == 2.0 and stale["m"].updated_at == t1 and stale["m"].created_at == earlier
    # Part of the stored load again: the last position still counts.
    part = spark.createDataFrame([("m", 1.0, t1, 2)], "day string, pct double, load_time timestamp_ntz, pos int")
    assert upsert_audited(target, part, ["day"], ["pct"], "pos", "load_time").first().pct == 2.0
