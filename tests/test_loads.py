"""Load policies: replays change nothing, streams survive restarts, late and
re-delivered payloads, and yields follow inserted rows."""

import datetime as dt

from pyspark.sql import functions as F

from cauce.operators import fund_store
from cauce.operators.fund_feed import candidates, judged_matches
from cauce.operators.matching import match_first_by_pattern
from cauce.plans import fund_loads, market_loads
from cauce.sources.store import TableStore
from cauce.sources.tables import read_table
from cauce.streaming import feeds
from sqlcheck import compare


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _micros(column="fetched_at"):
    return F.unix_micros(F.col(column).cast("timestamp"))


def _median_fetch(df, column="fetched_at"):
    return df.select(F.percentile_approx(_micros(column), 0.5)).first()[0]


def test_fund_load_replay_changes_nothing(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    fund_store.initialize(store, read_table(spark, small_dir, "fund_nav"))
    feed = read_table(spark, small_dir, "fund_feed")
    rules = read_table(spark, small_dir, "wallet_rules")
    as_of = F.lit(dt.datetime(2025, 12, 30, 23, 0))
    first = fund_loads.load_fund_batch(store, fund_loads.daily_batch(feed, as_of), rules, "d1")
    before = fund_store.stored_history(store).checkpoint(eager=True)
    again = fund_loads.load_fund_batch(store, fund_loads.daily_batch(feed, as_of), rules, "d1")
    assert first["new_rows"] > 0 and again["new_rows"] == 0
    assert _same_rows(before, fund_store.stored_history(store))


def test_late_row_changes_only_its_own_and_successor_yield(spark, small_dir, scratch_dir):
    nav = read_table(spark, small_dir, "fund_nav")
    fund = nav.groupBy("fund").count().orderBy(F.desc("count")).first().fund
    days = [r.day for r in nav.where(F.col("fund") == fund).orderBy("day").select("day").collect()]
    late = days[len(days) // 2]
    store = TableStore(spark, scratch_dir)
    fund_store.initialize(store, nav.where(~((F.col("fund") == fund) & (F.col("day") == late))))
    before = {(r.fund, r.day): r.yield_pct for r in fund_store.stored_history(store).collect()}
    row = nav.where((F.col("fund") == fund) & (F.col("day") == late)).select(
        "wallet", F.col("fund").alias("fondo"), F.col("day").alias("req_day"), F.col("nav").cast("string").alias("vcp"),
        F.col("aum").cast("string").alias("patrimonio"), F.col("horizon").alias("horizonte"),
        F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz").alias("fetched_at"), F.lit(1).cast("long").alias("payload_id"),
        F.lit(0).alias("pos"), F.lit(0).cast("long").alias("wallet_order"), F.lit(None).cast("string").alias("reason"))
    _, months = fund_store.apply_choices(store, row)
    assert len(months) <= 2  # older and newer months keep their files
    after = {(r.fund, r.day): r.yield_pct for r in fund_store.stored_history(store).collect()}
    changed = {k for k in after if k not in before or before[k] != after[k]}
    successor = days[days.index(late) + 1]
    assert changed == {(fund, late), (fund, successor)}


def test_matching_ignores_upper_case(spark, small_dir):
    feed = read_table(spark, small_dir, "fund_feed").select("payload_id", "req_day", "fetched_at", "pos", "fondo")
    rules = read_table(spark, small_dir, "wallet_rules")
    plain = match_first_by_pattern(feed, rules).select("payload_id", "wallet", "pos")
    upper = match_first_by_pattern(feed.withColumn("fondo", F.upper("fondo")), rules).select(
        "payload_id", "wallet", "pos")
    assert _same_rows(plain, upper)


def test_one_fund_can_match_two_wallets(spark):
    # Made-up payload: one element whose name holds two wallets' patterns.
    feed = spark.createDataFrame(
        [(1, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 20), 0, "Red Widget Fund", "1.5", "10", "corto"),
         (1, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 20), 1, None, "2.0", None, None),
         (1, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 20), 2, "Blue Widget", "null ", "0.0", None)],
        "payload_id long, req_day date, fetched_at timestamp_ntz, pos int, fondo string, vcp string, "
        "patrimonio string, horizonte string")
    rules = spark.createDataFrame([("A", 0, "red"), ("B", 1, "widget"), ("B", 1, "widget")],
                                  "wallet string, wallet_order long, pattern string")
    judged = {r.wallet: r for r in judged_matches(match_first_by_pattern(feed, rules)).collect()}
    assert judged["A"].pos == 0 and judged["B"].pos == 0 and judged["B"].matches == 2
    cands = candidates(judged_matches(match_first_by_pattern(feed, rules)))
    first = fund_store.first_candidates(cands).collect()
    assert len(first) == 1 and first[0].wallet == "A"  # lower wallet priority wins the key


def _land(df, landing):
    df.write.mode("append").parquet(landing)


def test_fx_history_stream_restarts_and_ignores_redelivery(spark, small_dir, scratch_dir):
    feed = read_table(spark, small_dir, "fx_feed")
    cut = _median_fetch(feed)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    early = feed.where(_micros() <= cut)
    _land(early, landing)
    feeds.fx_history_stream(spark, small_dir, landing=landing, root=root)
    _land(feed.where(_micros() > cut), landing)
    _land(early, landing)  # re-delivered payloads
    out = feeds.fx_history_stream(spark, small_dir, landing=landing, root=root)
    assert _same_rows(out, market_loads.fx_history_table(feed))


def test_deposit_stream_late_payload_loses(spark, small_dir, scratch_dir):
    feed = read_table(spark, small_dir, "deposit_feed")
    cut = _median_fetch(feed)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    _land(feed.where(_micros() > cut), landing)
    feeds.deposit_rates_stream(spark, small_dir, landing=landing, root=root)
    _land(feed.where(_micros() <= cut), landing)  # earlier payloads arrive late
    out = feeds.deposit_rates_stream(spark, small_dir, landing=landing, root=root)
    assert _same_rows(out, market_loads.deposit_rates_table(feed))


def test_inflation_stream_redelivery_keeps_audit_times(spark, small_dir, scratch_dir):
    feed = read_table(spark, small_dir, "inflation_feed")
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    _land(feed, landing)
    feeds.inflation_stream(spark, small_dir, landing=landing, root=root)
    _land(feed.where(F.col("fetched_at") < F.lit(dt.datetime(2024, 1, 1))), landing)
    out = feeds.inflation_stream(spark, small_dir, landing=landing, root=root)
    assert _same_rows(out, market_loads.inflation_table(feed))


def test_snapshot_stream_keeps_latest_poll(spark, small_dir, scratch_dir):
    polls = read_table(spark, small_dir, "fx_polls")
    cut = _median_fetch(polls, "loaded_at")
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    _land(polls.where(_micros("loaded_at") > cut), landing)
    feeds.fx_snapshot_stream(spark, small_dir, landing=landing, root=root)
    _land(polls.where(_micros("loaded_at") <= cut), landing)  # older polls arrive late
    out = feeds.fx_snapshot_stream(spark, small_dir, landing=landing, root=root)
    assert _same_rows(out, market_loads.snapshot_table(polls))


def test_fund_stream_out_of_order_equals_whole_feed(spark, small_dir, scratch_dir):
    feed = read_table(spark, small_dir, "fund_feed")
    cut = _median_fetch(feed)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/stream"
    late = feed.where(_micros() > cut)
    _land(late, landing)
    feeds.fund_feed_stream(spark, small_dir, landing=landing, root=root)
    _land(feed.where(_micros() <= cut), landing)
    _land(late, landing)  # re-delivered payloads
    out = feeds.fund_feed_stream(spark, small_dir, landing=landing, root=root)
    problems = compare(out, small_dir, fund_loads.FUND_FEED_STREAM_SQL)
    assert not problems, "\n".join(problems)


def test_indexed_matching_equals_testing_every_pattern(spark, small_dir):
    feed = read_table(spark, small_dir, "fund_feed").select("payload_id", "req_day", "fetched_at", "pos", "fondo")
    rules = read_table(spark, small_dir, "wallet_rules")
    # Extra made-up rules: short and empty patterns, a long one, and many with a common beginning that match nothing.
    extra = spark.createDataFrame([("Short", 9, "z"), ("Any", 10, ""), ("Two", 11, "ro"), ("Long", 12, "ahorro plus - clase a"), ("None", 13, "zzqq"),
                                   *[("Many", 14, f"ahorro {i}") for i in range(50)]],
                                  "wallet string, wallet_order long, pattern string")
    rules = rules.unionByName(extra)
    broadcast = match_first_by_pattern(feed, rules)
    shuffled = match_first_by_pattern(feed, rules, max_tested=0)
    assert _same_rows(broadcast, shuffled)


def test_rebuild_ignores_input_order(spark, small_dir):
    feed = read_table(spark, small_dir, "fund_feed")
    rules = read_table(spark, small_dir, "wallet_rules")

    def rebuilt(rows):
        cands = candidates(judged_matches(match_first_by_pattern(rows, rules)))
        return fund_store.with_yields(fund_store.first_candidates(cands))

    shuffled = feed.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert _same_rows(rebuilt(feed), rebuilt(shuffled))


def test_poll_in_two_batches_gives_all_its_quotes(spark, scratch_dir):
    # Made-up polls: the second one lands in two parts, around a redelivered first one.
    store = TableStore(spark, f"{scratch_dir}/tables")
    first, last = dt.datetime(2025, 1, 2, 9), dt.datetime(2025, 1, 2, 10)
    rows = lambda *r: spark.createDataFrame(list(r), "loaded_at timestamp_ntz, pos int, nombre string, compra string, venta string, fechaActualizacion string")
    early = (first, 0, "Blue", "90", "95", None)
    for batch in ([early], [(last, 0, "Blue", "100", "110", None)], [early], [(last, 1, "Oficial", "80", "85", None), (last, 2, "Blue", "101", "111", None)]):
        market_loads.load_fx_snapshot(store, rows(*batch))
    found = {r.kind: (r.loaded_at, int(r.bid)) for r in market_loads.current_snapshot(store).collect()}
    assert found == {"Blue": (last, 101), "Oficial": (last, 80)}


def test_stored_nav_keeps_all_digits(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    nav = spark.sql("SELECT 'A' wallet, 'F' fund, date'2025-01-02' day, cast('123456789012.123456' as decimal(18,6)) nav, "
                    "cast(null as decimal(20,2)) aum, cast(null as string) horizon")
    fund_store.initialize(store, nav)
    assert str(fund_store.stored_history(store).first().nav) == "123456789012.123456"


FEED = ("payload_id long, req_day date, fetched_at timestamp_ntz, pos int, fondo string, vcp string, "
        "patrimonio string, horizonte string")
RULES = "wallet string, wallet_order long, pattern string"


def test_payload_in_two_batches_gives_a_wallet_one_fund(spark, scratch_dir):
    # Made-up payload whose wallet's first element arrives in the second part.
    store = TableStore(spark, f"{scratch_dir}/tables")
    day, fetched = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 20)
    rules = spark.createDataFrame([("A", 0, "red")], RULES)
    fund_store.initialize(store, spark.createDataFrame([], "wallet string, fund string, day date, nav decimal(18,6), aum decimal(20,2), horizon string"))
    for pos, name in ((1, "Red B"), (0, "Red A"), (1, "Red B")):
        fund_loads.load_fund_batch(store, spark.createDataFrame([(1, day, fetched, pos, name, "1.5", None, None)], FEED), rules, "part")
    assert [r.fund for r in fund_store.stored_history(store).collect()] == ["Red A"]


def test_yields_across_months_follow_a_late_row(spark, scratch_dir):
    # Made-up history with gaps of months; the late row falls in an empty month.
    store = TableStore(spark, f"{scratch_dir}/tables")
    nav = spark.sql("""SELECT 'A' wallet, 'Red' fund, day, cast(nav as decimal(18,6)) nav, cast(null as decimal(20,2)) aum, cast(null as string) horizon
        FROM VALUES (date'2024-01-10', 100), (date'2024-05-10', 110), (date'2024-09-10', 130) t(day, nav)""")
    fund_store.initialize(store, nav)
    late = spark.createDataFrame([(1, dt.date(2024, 3, 10), dt.datetime(2024, 10, 1), 0, "Red", "105", None, None)], FEED)
    report = fund_loads.load_fund_batch(store, late, spark.createDataFrame([("A", 0, "red")], RULES), "late")
    assert report["months"] == ["m2024-03", "m2024-05"]
    got = {str(r.day): r.yield_pct for r in fund_store.stored_history(store).collect()}
    gain = lambda a, b, days: ((b / a) ** (365 / days) - 1) * 100
    assert got["2024-01-10"] is None
    for day, expected in (("2024-03-10", gain(100, 105, 60)), ("2024-05-10", gain(105, 110, 61)), ("2024-09-10", gain(110, 130, 123))):
        assert abs(got[day] - expected) < 1e-9


def test_a_stopped_write_leaves_the_stored_rows(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    store.replace_partitions("t", spark.createDataFrame([("a", 1), ("b", 2)], "part string, n int"), "part")
    failing = spark.createDataFrame([("a", 3), ("b", 0)], "part string, n int").selectExpr("part", "if(n = 0, raise_error('stop'), n) n")
    try:
        store.replace_partitions("t", failing, "part")
        raise AssertionError("the write should fail")
    except Exception as err:
        assert "stop" in str(err)
    assert {(r.part, r.n) for r in store.current("t", "part").collect()} == {("a", 1), ("b", 2)}
    store.replace_partitions("t", spark.createDataFrame([("a", 3)], "part string, n int"), "part", ["b"])
    assert {(r.part, r.n) for r in store.current("t", "part").collect()} == {("a", 3)}


def test_payloads_cut_across_batches_give_the_whole_feeds_tables(spark, scratch_dir):
    # Made-up payloads that list a day twice; parts arrive last first and repeatedly.
    store = TableStore(spark, f"{scratch_dir}/tables")
    fetched = dt.datetime(2025, 2, 1, 9)
    quotes = [("blue", fetched, 0, "2025-01-02", "90", "100"), ("blue", fetched, 5, "2025-01-02", "190", "200"),
              ("blue", fetched - dt.timedelta(days=1), 7, "2025-01-03", "80", "85"), ("blue", fetched, 6, "2025-01-03", "81", "86")]
    rows = lambda *r: spark.createDataFrame(list(r), "kind string, fetched_at timestamp_ntz, pos int, fecha string, compra string, venta string")
    for i in (1, 0, 1, 3, 2):
        market_loads.load_fx_history(store, rows(quotes[i]), f"part{i}")
    assert {str(r.day): int(r.ask) for r in market_loads.stored_fx_history(store).collect()} == {"2025-01-02": 100, "2025-01-03": 85}
    months = [(fetched, 0, "2025-01-31", "1.00"), (fetched, 1, "2025-01-31", "2.00")]
    figures = lambda *r: spark.createDataFrame(list(r), "fetched_at timestamp_ntz, pos int, fecha string, valor string")
    for part in (months, months[:1]):
        market_loads.load_inflation(store, figures(*part))
    assert [float(r.monthly_pct) for r in market_loads.stored_inflation(store).collect()] == [2.0]


def test_daily_loads_read_only_their_months(spark, small_dir, scratch_dir):
    from test_plans import plan_text
    store = TableStore(spark, f"{scratch_dir}/tables")
    deposits = read_table(spark, small_dir, "deposit_feed")
    market_loads.load_deposit_rates(store, deposits, "all")
    text = plan_text(store.current("deposit_rates", "month", parts=["m2025-03"]))
    assert "m2025-03" in text and "m2025-04" not in text


def test_files_without_a_column_read_as_null(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    store.append("t", spark.createDataFrame([(1,)], "a int"))
    store.append("t", spark.createDataFrame([(2, "x")], "a int, b string"))
    found = store.read_or_empty("t", spark.createDataFrame([], "a int, b string").schema)
    assert sorted((r.a, r.b) for r in found.collect()) == [(1, None), (2, "x")]
