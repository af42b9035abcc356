"""Statistics of daily-return series: summary, correlation, histogram, kernel
density, box-plot figures and outliers.

Each statistic is an aggregate per series. Where a statistic needs a per-series
figure and then another pass over the values (histogram bins, density grid,
whiskers), the per-series figures are joined back to the values on the series
key; they hold one row per series. The density grid is generated per value row
and summed with a map-side combining aggregate, so no value set is gathered in
one place. Exact quartiles interpolate linearly between order statistics
(position ``p * (n - 1)``); ``approx_quartiles`` uses Spark's bounded-error
sketch for series too large to sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]
# Box-plot whisker reach in IQRs, and the density grid size.
WHISKER = 1.5
DENSITY_POINTS = 200


def _quartiles(value: str) -> Column:
    return F.percentile(F.col(value), QUARTILES)


def describe(values: DataFrame, keys: Sequence[str], value: str = "return_pct") -> DataFrame:
    """Count, mean, sample standard deviation (NULL below two values), min,
    exact quartiles and max per key."""
    v = values.where(F.col(value).isNotNull())
    agg = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"), _quartiles(value).alias("_q"), F.max(value).alias("max"))
    return agg.select(*keys, "n", "mean", "sd", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def correlations(values: DataFrame, series: str = "series", value: str = "return_pct") -> DataFrame:
    """Pearson correlation of every ordered pair of series over the dates on
    which all series have a value (``values`` has one row per series and date).

    A date's values meet in one row, as many as there are series, and its pairs
    go to an aggregate per pair that combines before the shuffle. A constant
    series, or fewer than two dates, gives NULL.
    """
    names = values.agg(F.sort_array(F.collect_set(series)).alias("names"))
    dates = values.where(F.col(value).isNotNull()).groupBy("day").agg(
        F.array_sort(F.collect_list(F.struct(F.col(series).alias("name"), F.col(value).alias("x")))).alias("all"))
    complete = dates.where(F.size("all") == names.select(F.size("names")).scalar())
    pairs = (complete.select("all", F.posexplode("all").alias("at", "a"))
             .select("a", F.explode(F.slice("all", F.col("at") + 1, F.size("all"))).alias("b")))
    x, y = F.col("a.x"), F.col("b.x")
    same = F.col("series_a") == F.col("series_b")
    found = (pairs.groupBy(F.col("a.name").alias("series_a"), F.col("b.name").alias("series_b"))
             .agg(F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_xy"), F.stddev_samp(x).alias("_x"), F.stddev_samp(y).alias("_y"))
             .select("series_a", "series_b", "n", F.when(same, F.when(F.col("_x") > 0, F.lit(1.0)))
                     .otherwise(F.try_divide("_xy", F.col("_x") * F.col("_y"))).alias("corr")))
    # Pairs are listed even when no date has all series.
    listed = names.select("names", F.explode("names").alias("series_a")).select("series_a", F.explode("names").alias("series_b"))
    ordered = listed.withColumns({"_a": F.least("series_a", "series_b"), "_b": F.greatest("series_a", "series_b")})
    found = found.withColumnsRenamed({"series_a": "_a", "series_b": "_b"})
    return ordered.join(found, ["_a", "_b"], "left").select("series_a", "series_b", "corr", F.coalesce("n", F.lit(0)).alias("n"))


def _series_stats(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.stddev_samp(value).alias("_sd"), _quartiles(value).alias("_q"))


def histogram(values: DataFrame, keys: Sequence[str], value: str = "return_pct") -> DataFrame:
    """Equal-width histogram per key with an automatic bin count.

    ``width = min(max(2*IQR*n^(-1/3), range/sqrt(n)/2), range/(log2(n)+1))``,
    ``bins = ceil(range / width)`` (at least 1); edges are evenly spaced from
    min to max, every bin is ``[lo, hi)`` but the last also holds max. A
    constant series gets one bin from value-0.5 to value+0.5. Empty bins are
    listed. The bin count is at most about ``2*sqrt(n)``.
    """
    v = values.where(F.col(value).isNotNull())
    st = _series_stats(v, keys, value)
    n = F.col("_n").cast("double")
    r = F.col("_max") - F.col("_min")
    iqr = F.col("_q")[2] - F.col("_q")[0]
    fd = F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    sq = r / F.sqrt(n) / F.lit(2.0)
    sturges = r / (F.log2(n) + F.lit(1.0))
    width = F.least(F.greatest(fd, sq), sturges)
    bins = F.when((r > 0) & (width > 0), F.ceil(r / width).cast("int")).otherwise(F.lit(1))
    st = st.select(*keys, "_min", "_max",
                   F.when(r > 0, F.col("_min")).otherwise(F.col("_min") - F.lit(0.5)).alias("_lo"),
                   F.when(r > 0, F.col("_max")).otherwise(F.col("_max") + F.lit(0.5)).alias("_hi"),
                   F.greatest(bins, F.lit(1)).alias("_bins"))
    step = (F.col("_hi") - F.col("_lo")) / F.col("_bins")

    def edge(k: Column) -> Column:
        return F.when(k >= F.col("_bins"), F.col("_hi")).otherwise(k * step + F.col("_lo"))

    x = F.col(value)
    f = (x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.col("_bins")
    i0 = f.cast("int")
    i1 = F.when(i0 >= F.col("_bins"), i0 - 1).otherwise(i0)
    i2 = F.when(x < edge(i1), i1 - 1).otherwise(i1)
    i3 = F.when((x >= edge(i2 + 1)) & (i2 != F.col("_bins") - 1), i2 + 1).otherwise(i2)
    counts = v.join(st, list(keys)).select(*keys, i3.alias("bin")).groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = st.select(*keys, "_lo", "_hi", "_bins", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def kernel_density(values: DataFrame, keys: Sequence[str], value: str = "return_pct",
                   points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per key on ``points`` evenly spaced grid points
    from min to max, bandwidth ``sd * n^(-1/5)``. Keys with fewer than two
    values or zero spread give no rows."""
    v = values.where(F.col(value).isNotNull())
    st = _series_stats(v, keys, value).where((F.col("_n") >= 2) & (F.col("_sd") > 0)).select(
        *keys, "_n", "_min", "_max", (F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"))
    k = F.col("k")
    x = F.col("_min") + k * (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    z = (x - F.col(value)) / F.col("_h")
    kern = F.exp(-(z * z) / F.lit(2.0)) / (F.col("_h") * F.lit(math.sqrt(2.0 * math.pi)))
    spread = v.join(st, list(keys)).select(*keys, value, "_n", "_min", "_max", "_h",
                                           F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    sums = spread.groupBy(*keys, "k").agg(F.sum(kern).alias("_s"), F.first(x).alias("x"), F.first("_n").alias("_n"))
    return sums.select(*keys, F.col("k").cast("int").alias("k"), "x", (F.col("_s") / F.col("_n")).alias("density"))


def box_stats(values: DataFrame, keys: Sequence[str], value: str = "return_pct", whisker: float = WHISKER) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within the fences and
    the number of values outside them."""
    v = values.where(F.col(value).isNotNull())
    q = v.groupBy(*keys).agg(_quartiles(value).alias("_q")).select(
        *keys, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    q = q.withColumn("iqr", F.col("q75") - F.col("q25")).withColumn(
        "_lf", F.col("q25") - F.lit(whisker) * F.col("iqr")).withColumn(
        "_hf", F.col("q75") + F.lit(whisker) * F.col("iqr"))
    x = F.col(value)
    agg = v.join(q, list(keys)).groupBy(*keys, "q25", "q50", "q75", "iqr").agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("low_whisker"),
        F.max(F.when(x <= F.col("_hf"), x)).alias("high_whisker"),
        F.count(F.when((x < F.col("_lf")) | (x > F.col("_hf")), F.lit(1))).alias("outliers"))
    return agg


def outliers(values: DataFrame, keys: Sequence[str], value: str = "return_pct", whisker: float = WHISKER) -> DataFrame:
    """Values beyond the box-plot fences, with the side they fall on."""
    v = values.where(F.col(value).isNotNull())
    q = v.groupBy(*keys).agg(_quartiles(value).alias("_q")).select(
        *keys, (F.col("_q")[0] - F.lit(whisker) * (F.col("_q")[2] - F.col("_q")[0])).alias("_lf"),
        (F.col("_q")[2] + F.lit(whisker) * (F.col("_q")[2] - F.col("_q")[0])).alias("_hf"))
    x = F.col(value)
    side = F.when(x < F.col("_lf"), F.lit("low")).when(x > F.col("_hf"), F.lit("high"))
    return v.join(q, list(keys)).select(*[c for c in v.columns], side.alias("side")).where(F.col("side").isNotNull())


def approx_quartiles(values: DataFrame, keys: Sequence[str], value: str = "return_pct",
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and sketch-based quartiles per key (rank error at most
    ``n / accuracy``); no per-key sort."""
    v = values.where(F.col(value).isNotNull())
    agg = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx(value, QUARTILES, accuracy).alias("_q"))
    return agg.select(*keys, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
