"""Alignment of irregular series (business-day funds, daily dollars, monthly
inflation) on shared dates.

Panels stay long: one row per ``(series, day)`` with an ``asset_class`` column,
so work spreads over series and a pivot happens only for display. Every window
is partitioned by series (plus optional panel keys), and a series holds at most
one row per calendar day, so partitions are bounded by the calendar span rather
than by data volume. Per-panel scalars (first and last date) are computed on the
per-series summary rows, never by collecting data to the driver.

Dense calendars are generated per series with ``explode(sequence(lo, hi))``
rather than by joining a series list with a date list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_range(lo: Column, hi: Column) -> Column:
    """Every date from ``lo`` to ``hi`` inclusive; empty when ``lo > hi`` or
    either bound is NULL (``sequence`` would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def forward_fill(value: Column, partition: Sequence[str], order: str = "day") -> Column:
    """The latest non-null value at or before the row, without a limit."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(w)


def calendar_spine(df: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Every calendar date from each key's first to last day, with ``observed``
    true where the key has a row on that date."""
    bounds = df.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    spine = bounds.select(*keys, F.explode(date_range(F.col("_lo"), F.col("_hi"))).alias(day))
    seen = df.select(*keys, day).distinct().withColumn("observed", F.lit(True))
    return spine.join(seen, [*keys, day], "left").select(
        *keys, day, F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))


def align_outer(obs: DataFrame, series: Sequence[str], value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Outer-align series on the union of their observed dates: one row per
    series and date, the series' value or NULL. Rows = series x dates.

    Each series spans the group's first to last observed date densely, then a
    semi join on the observed date set keeps only the union's dates.
    """
    keys = [*groups, *series]
    per = obs.groupBy(*keys).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    gw = Window.partitionBy(*groups)
    per = per.select(*keys, F.min("_lo").over(gw).alias("_lo"), F.max("_hi").over(gw).alias("_hi"))
    grid = per.select(*keys, F.explode(date_range(F.col("_lo"), F.col("_hi"))).alias("day"))
    dates = obs.select(*groups, "day").distinct()
    grid = grid.join(dates, [*groups, "day"], "left_semi")
    return grid.join(obs.select(*keys, "day", value), [*keys, "day"], "left")


def carried_panel(obs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Align series on the union of their dates, carry gaps forward and drop
    dates on which any series still has no value.

    ``obs`` has ``asset_class, series, day, value`` (NULL values are ignored)
    plus the ``groups`` columns; several independent panels can run at once,
    one per group. After carrying forward, a series has a value from its first
    observation on, so the panel starts on the latest first date of its series
    (the youngest series cuts the others short) and ends on its last date.
    """
    keys = [*groups, "asset_class", "series"]
    obs = obs.where(F.col("value").isNotNull()).select(*keys, "day", "value")
    per = obs.groupBy(*keys).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    gw = Window.partitionBy(*groups)
    per = per.select(*keys, "_first", F.max("_first").over(gw).alias("_start"), F.max("_last").over(gw).alias("_end"))
    grid = per.select(*keys, "_start", F.explode(date_range(F.col("_first"), F.col("_end"))).alias("day"))
    dates = obs.select(*groups, "day").distinct()
    grid = grid.join(dates, [*groups, "day"], "left_semi")
    filled = grid.join(obs, [*keys, "day"], "left").select(
        *keys, "day", "_start", forward_fill(F.col("value"), keys).alias("value"))
    return filled.where(F.col("day") >= F.col("_start")).drop("_start")


def panel_bounds(panel: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """First and last date of each panel group: ``groups..., lo, hi``."""
    return panel.groupBy(*groups).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))


def trailing_window(panel: DataFrame, days: int | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Rows on dates ``>= last date - days`` of their group (inclusive, so the
    window spans ``days + 1`` calendar dates). ``days`` may be a column when
    groups hold different window lengths.

    The last date of a single panel is a scalar subquery (one aggregate, no
    single-partition window over the panel's rows); with groups it is a
    window partitioned by group.
    """
    if not groups:
        return panel.where(F.col("day") >= F.date_sub(panel.agg(F.max("day")).scalar(), days))
    last = F.max("day").over(Window.partitionBy(*groups))
    return panel.withColumn("_hi", last).where(F.col("day") >= F.date_sub(F.col("_hi"), days)).drop("_hi")


def join_asof(left: DataFrame, right: DataFrame, by: Sequence[str] = (), on: str = "day", forward: bool = False) -> DataFrame:
    """``left`` with the other columns of the latest ``right`` row of the same
    ``by`` dated on or before the left row (``forward``: of the earliest one on or
    after it); null where there is none.

    Both sides are sorted together and the last row seen is carried along, so
    there is neither a calendar nor a pairing of dates. One task reads one
    ``by`` key, so ``by`` should be a series of bounded length. Of right rows
    with equal dates any may be taken.
    """
    held = F.struct(*[c for c in right.columns if c not in (*by, on)])
    right = right.select(*by, on, held.alias("_held"), F.lit(False).alias("_asks"))
    both = left.withColumn("_asks", F.lit(True)).unionByName(right, allowMissingColumns=True)
    order = Window.partitionBy(*by).orderBy(F.col(on).desc() if forward else F.col(on), "_asks").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_held", F.last("_held", ignorenulls=True).over(order)).where("_asks")
    return carried.select(*left.columns, "_held.*")
