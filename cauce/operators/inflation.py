"""Daily inflation indices built from monthly figures.

Two conventions exist and both are kept:

* ``daily_index_own_month``: a month's rate applies to every day of its own
  month; gaps are filled forward and 3 percent is assumed before any figure.
* ``daily_index_asof``: a figure applies from its own date onward (as-of),
  NULL before the first figure.

Both spread a monthly rate over 30 days, ``(1 + pct/100) ^ (1/30)``, and take a
running product over the calendar. The calendar of one panel has one row per
date, so its window is bounded by the date span; several panels (one per group
key) run side by side, each in its own window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions.finance import daily_inflation_factor
from cauce.operators.align import date_range, forward_fill

# Monthly inflation in percent assumed before the first figure of a range.
DEFAULT_MONTHLY_PCT = 3.0


def _calendar(frames: DataFrame, groups: Sequence[str]) -> DataFrame:
    return frames.select(*groups, F.explode(date_range(F.col("lo"), F.col("hi"))).alias("day"))


def daily_index_own_month(inflation: DataFrame, frames: DataFrame, groups: Sequence[str] = (),
                          default_pct: float = DEFAULT_MONTHLY_PCT) -> DataFrame:
    """Index per group and calendar date ``lo..hi`` of ``frames``.

    ``pct`` is the figure of the date's own month (the later-dated row when a
    month has two), else the latest earlier date's pct inside the range, else
    ``default_pct``; ``imputed`` is true unless it came from the own month. The
    index is the running product of daily factors from ``lo`` inclusive, so the
    first day already holds one factor. Months before ``lo`` are ignored.
    """
    monthly = (inflation.where(F.col("monthly_pct").isNotNull())
               .groupBy(F.trunc("day", "month").alias("_month"))
               .agg(F.max_by(F.col("monthly_pct").cast("double"), "day").alias("_own")))
    cal = _calendar(frames, groups).withColumn("_month", F.trunc("day", "month"))
    cal = cal.join(monthly, "_month", "left")
    pct = F.coalesce(F.col("_own"), forward_fill(F.col("_own"), groups), F.lit(default_pct))
    cum = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (cal.select(*groups, "day", pct.alias("pct"), F.col("_own").isNull().alias("imputed"))
            .withColumn("index", F.product(daily_inflation_factor(F.col("pct"))).over(cum)))


def daily_index_asof(inflation: DataFrame, frames: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """As-of index per group and calendar date ``lo..hi``.

    ``pct`` is the figure of the latest row dated on or before the date and not
    before ``lo``; ``daily_rate = (1 + pct/100)^(1/30) - 1``; ``index`` is 100
    times the running product of ``1 + daily_rate`` from the first dated figure,
    NULL before it.
    """
    rows = inflation.where(F.col("monthly_pct").isNotNull()).select(
        "day", F.col("monthly_pct").cast("double").alias("_pct"))
    cal = _calendar(frames, groups).join(rows, "day", "left")
    pct = forward_fill(F.col("_pct"), groups)
    daily = daily_inflation_factor(F.col("pct")) - F.lit(1.0)
    cum = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (cal.select(*groups, "day", pct.alias("pct"))
            .withColumn("daily_rate", daily)
            .withColumn("index", F.when(F.col("daily_rate").isNotNull(),
                                        F.lit(100.0) * F.product(F.lit(1.0) + F.col("daily_rate")).over(cum))))
