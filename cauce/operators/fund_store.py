"""The stored fund history and the loading of payloads into it.

Three tables make up the store:

* ``fund_choices`` logs, for each payload and wallet, the element that fronts
  the wallet, with the reason if it can't be stored. A payload may arrive in
  parts; the element with the lowest position counts. Rows are only appended.
* ``fund_nav`` keeps one row per (fund, day) with its ``yield_pct``. Rows of the
  starting history never change. Every other fund-day holds the first of its
  choices by fetch time, whatever order they arrived in.
* ``fund_month_ends`` keeps each fund's last row of every month. A yield depends
  on the fund's previous row, which a load finds here instead of in the history.

All are partitioned by month. A load derives the months of its payloads anew
from the logged choices and rewrites those that changed, and months that hold a
successor of a changed row, whose yield depends on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.fund_feed import CANDIDATE_ORDER, candidates
from cauce.operators.history import fund_yields
from cauce.operators.keyed import first_per_key, new_keys
from cauce.sources.store import TableStore, materialize

FUND_KEYS = ("fund", "day")
FUND_COLUMNS = ("wallet", "fund", "day", "nav", "aum", "horizon")
STORED_COLUMNS = (*FUND_COLUMNS, "yield_pct")
# ``src`` is the ordering key of the element a row came from, null in the starting history.
SRC_TYPE = "struct<fetched_at:timestamp_ntz,payload_id:bigint,pos:int,wallet_order:bigint,wallet:string>"
STORED_SCHEMA = ("wallet string, fund string, day date, nav decimal(18,6), aum decimal(20,2), horizon string, "
                 f"yield_pct double, src {SRC_TYPE}, month string")
ENDS_SCHEMA = "fund string, day date, nav decimal(18,6), month string"
# Month of rows without a date; it sorts before all others.
NO_MONTH = "m0000-00"


def month_of(day: str) -> Column:
    return F.coalesce(F.date_format(day, "'m'yyyy-MM"), F.lit(NO_MONTH))


def months_in(df: DataFrame, day: str) -> list[str]:
    """The months of ``df``, in order; as many as the calendar has."""
    return sorted(r[0] for r in df.select(month_of(day)).distinct().collect())


def with_yields(rows: DataFrame) -> DataFrame:
    """Rows with ``yield_pct`` recomputed from their fund's previous row."""
    # The yield is computed in doubles; the stored value stays as it came.
    others = [c for c in rows.columns if c not in STORED_COLUMNS]
    y = fund_yields(rows.select(*FUND_COLUMNS, *others, F.col("nav").alias("exact_nav")))
    return y.select("wallet", "fund", "day", F.col("exact_nav").cast("decimal(18,6)").alias("nav"),
                    "aum", "horizon", "yield_pct", *others)


def _ends_of(rows: DataFrame) -> DataFrame:
    last = rows.where("day is not null").groupBy("month", "fund").agg(F.max_by(F.struct("day", "nav"), "day").alias("_l"))
    return last.select("fund", "_l.day", "_l.nav", "month")


def month_ends(store: TableStore) -> DataFrame:
    """Each fund's last row of every month. A store that has none yet gets
    them from its history."""
    ends = store.current("fund_month_ends", "month", ENDS_SCHEMA)
    if ends is None:
        store.replace_partitions("fund_month_ends", _ends_of(stored_rows(store)), "month")
        ends = store.current("fund_month_ends", "month", ENDS_SCHEMA)
    return store.spark.createDataFrame([], ENDS_SCHEMA) if ends is None else ends


def write_months(store: TableStore, rows: DataFrame, months: Sequence[str] = (), preceding: DataFrame | None = None) -> None:
    """Replace the months of ``rows``, and ``months`` even if they have no rows
    left, with yields computed anew. ``preceding`` holds the funds' rows that
    come before those months. The months' ends are written first: if the write
    stops in between, repeating the load completes it."""
    store.replace_partitions("fund_month_ends", _ends_of(rows), "month", months)
    if preceding is not None:
        rows = rows.unionByName(preceding.withColumn("outside", F.lit(True)), allowMissingColumns=True)
        store.replace_partitions("fund_nav", with_yields(rows).where("outside is null").drop("outside"), "month", months)
    else:
        store.replace_partitions("fund_nav", with_yields(rows), "month", months)


def initialize(store: TableStore, fund_nav: DataFrame) -> None:
    """Write a starting fund history, which may lack yields, with its yields."""
    write_months(store, fund_nav.select(*FUND_COLUMNS, F.lit(None).cast(SRC_TYPE).alias("src"), month_of("day").alias("month")))


def add_missing_yields(store: TableStore) -> list[str]:
    """Give months that were written without a yield column their yields; their
    rows stay otherwise. Returns those months."""
    months = store.parts_without("fund_nav", "month", "yield_pct")
    if months:
        rows = stored_rows(store, months).drop("yield_pct")
        write_months(store, rows, preceding=_preceding_rows(month_ends(store), months))
    return months


def first_candidates(cands: DataFrame) -> DataFrame:
    """One candidate per (fund, day): the first by fetch time, payload,
    position, wallet priority; ``src`` holds that ordering key."""
    first = first_per_key(cands, FUND_KEYS, CANDIDATE_ORDER)
    return first.select(*FUND_COLUMNS, F.struct(*CANDIDATE_ORDER).cast(SRC_TYPE).alias("src"))


def new_fund_days(stored: DataFrame, cands: DataFrame) -> DataFrame:
    """Candidates whose (fund, day) is not stored yet (first write wins)."""
    return new_keys(stored, first_candidates(cands), FUND_KEYS)


def stored_rows(store: TableStore, months: Sequence[str] | None = None) -> DataFrame:
    """The stored history with its ``src`` and ``month``; with ``months``, only
    their files are read."""
    rows = store.current("fund_nav", "month", STORED_SCHEMA, months)
    return store.spark.createDataFrame([], STORED_SCHEMA) if rows is None else rows


def stored_history(store: TableStore) -> DataFrame:
    return stored_rows(store).select(*STORED_COLUMNS)


def stored_choices(store: TableStore, months: Sequence[str] | None = None) -> DataFrame:
    """Each wallet's element of every logged payload, also of payloads that
    arrived in parts or repeatedly; ``reason`` tells why one can't be stored."""
    rows = store.read("fund_choices")
    if months is not None:
        rows = rows.where(F.col("month").isin(list(months)))
    return first_per_key(rows, ["payload_id", "req_day", "fetched_at", "wallet"], ["pos"])


def log_choices(store: TableStore, judged: DataFrame) -> None:
    store.append("fund_choices", judged.withColumn("month", month_of("req_day")), ["month"])


def _successor_months(ends: DataFrame, changes: DataFrame, changed: list[str]) -> set[str]:
    """Months outside ``changed`` that hold the next row of a changed fund."""
    month = F.col("month")
    before = F.array_max(F.filter(F.array(*map(F.lit, changed)), lambda m: m < month))
    later = ends.where((month > changed[0]) & ~F.col("month").isin(changed))
    following = (later.join(changes.select("fund").distinct(), "fund", "left_semi")
                 .groupBy("fund", before.alias("before")).agg(F.min("month").alias("month")))
    return {r.month for r in following.select("month").distinct().collect()}


def _preceding_rows(ends: DataFrame, rewritten: list[str]) -> DataFrame:
    """For each fund, its last row before each of the ``rewritten`` months that
    lies in another month."""
    month = F.col("month")
    after = F.array_min(F.filter(F.array(*map(F.lit, rewritten)), lambda m: m > month))
    earlier = ends.where((month < rewritten[-1]) & ~F.col("month").isin(rewritten))
    last = earlier.groupBy("fund", after.alias("after")).agg(F.max_by(F.struct("day", "nav"), "day").alias("_l"))
    return last.select("fund", "_l.day", "_l.nav")


def apply_choices(store: TableStore, judged: DataFrame, months: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Log a batch of judged choices and bring the history up to date.

    Only the files of the months that change and the months' ends are read. A
    caller that knows the ``months`` of the batch passes them on.

    Returns the fund-days that changed (``src`` is null where the last choice
    for a day fell away, ``held`` where the day is new) and the months that
    were rewritten. A replayed batch changes nothing.
    """
    months = months_in(judged, "req_day") if months is None else months
    if not months:
        return store.spark.createDataFrame([], f"{STORED_SCHEMA}, held {SRC_TYPE}"), []
    log_choices(store, judged)
    touched = stored_rows(store, months)
    base = touched.where("src is null")
    loaded = materialize(new_fund_days(base, candidates(stored_choices(store, months)))
                         .withColumn("month", month_of("day")), "fund-days")
    held = touched.where("src is not null").select(*FUND_KEYS, F.col("src").alias("held"), F.col("month").alias("_month"))
    changes = materialize(loaded.join(held, list(FUND_KEYS), "full_outer").where(~F.col("src").eqNullSafe(F.col("held")))
                          .withColumn("month", F.coalesce("month", "_month")).drop("_month"), "fund-changes")
    changed = sorted(r.month for r in changes.select("month").distinct().collect())
    if not changed:
        return changes, []
    ends = month_ends(store)
    later = _successor_months(ends, changes, changed)
    rewritten = sorted({*changed, *later})
    columns = [*FUND_COLUMNS, "src", "month"]
    rows = (base.where(F.col("month").isin(changed)).select(*columns)
            .unionByName(loaded.where(F.col("month").isin(changed)).select(*columns))
            .unionByName(stored_rows(store, list(later)).select(*columns)))
    write_months(store, rows, rewritten, _preceding_rows(ends, rewritten))
    return changes, rewritten
