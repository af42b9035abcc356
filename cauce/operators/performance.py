"""Returns, rebased views and headline figures over long panels.

Panels are ``(asset_class, series, day, value)`` with an ``inflation`` series;
optional ``groups`` columns hold several independent panels. Windows are
partitioned by series (bounded by the calendar span); figures that compare a
series with inflation on the same panel use a window over the per-series
summary rows, which number the series of a panel, not its data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.align import join_asof, trailing_window
from cauce.operators.inflation import daily_index_own_month

INFLATION = "inflation"
# Class order used to break ties between equal returns: funds before dollars.
CLASS_ORDER = {"fund": 0, "fx": 1}


def _is_inflation() -> Column:
    return (F.col("asset_class") == INFLATION) & (F.col("series") == INFLATION)


def _no_nan(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def period_returns(panel: DataFrame, days: int | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Per series over the trailing window: first and last day, return in
    percent and its gap to inflation's return, in points."""
    win = trailing_window(panel, days, groups)
    per = win.groupBy(*groups, "asset_class", "series").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min_by("value", "day").alias("_v0"), F.max_by("value", "day").alias("_v1"))
    return returns_of_ends(per, groups)


def returns_of_ends(ends: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Returns and gaps to inflation from each series' first and last value
    (``_v0``, ``_v1``) in its window."""
    ret = (F.try_divide(F.col("_v1"), F.col("_v0")) - F.lit(1.0)) * F.lit(100.0)
    per = ends.withColumn("return_pct", ret)
    infl = F.max(F.when(_is_inflation(), F.col("return_pct"))).over(Window.partitionBy(*groups))
    gap = F.when(_is_inflation(), F.lit(0.0)).otherwise(F.col("return_pct") - infl)
    return per.select(*groups, "asset_class", "series", "first_day", "last_day", "return_pct", gap.alias("gap_pct"))


def window_ends(obs: DataFrame, inflation: DataFrame, windows: Sequence[int]) -> DataFrame:
    """The first and last value of every series in the trailing ``windows`` (in
    days) of the panel that ``obs`` and ``inflation`` would form, without
    building the panel: a value is the series' latest on or before the date.

    ``obs`` has ``asset_class, series, day, value``. Returns ``days,
    asset_class, series, first_day, last_day, n_rows`` (dates in the window),
    ``_v0`` and ``_v1``; no row if nothing was observed.
    """
    obs = obs.where("value is not null")
    series = obs.groupBy("asset_class", "series").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    start, last = series.agg(F.max("lo"), F.max("hi")).first()
    froms = [start and max(start, last - timedelta(days=days)) for days in windows]
    # The first observed date of each window, and how many there are.
    seen = obs.where(F.col("day") >= F.lit(min(froms) if start else None)).select("day").distinct().agg(
        *[f(F.when(F.col("day") >= F.lit(d), F.col("day"))) for d in froms for f in (F.min, F.count)]).first()
    firsts, counts = seen[0::2], seen[1::2]
    values = obs.groupBy("asset_class", "series").agg(
        *[F.max_by("value", F.when(F.col("day") <= F.lit(d), F.col("day"))).alias(f"v{i}") for i, d in enumerate(firsts)],
        F.max_by("value", "day").alias("_v1"))
    calendar = obs.sparkSession.range(1 if start else 0).select(F.lit(start).cast("date").alias("lo"), F.lit(last).cast("date").alias("hi"))
    index = daily_index_own_month(inflation, calendar).groupBy(
        F.lit(INFLATION).alias("asset_class"), F.lit(INFLATION).alias("series")).agg(
        *[F.max(F.when(F.col("day") == F.lit(d), F.col("index"))).alias(f"v{i}") for i, d in enumerate(firsts)],
        F.max_by("index", "day").alias("_v1"))
    ends = F.explode(F.array(*[
        F.struct(F.lit(days).alias("days"), F.lit(d).cast("date").alias("first_day"), F.lit(n).cast("long").alias("n_rows"), F.col(f"v{i}").alias("_v0"))
        for i, (days, d, n) in enumerate(zip(windows, firsts, counts, strict=True))]))
    return values.unionByName(index).withColumn("_w", ends).select(
        "_w.days", "asset_class", "series", "_w.first_day", F.lit(last).cast("date").alias("last_day"), "_w.n_rows", "_w._v0", "_v1")


def month_end_windows(obs: DataFrame, days: int) -> DataFrame:
    """For every month end ``until`` of the observed calendar, the panel that
    only rows up to it would form: its first date ``start``, and the trailing
    window's ``first_day`` and ``last_day``. All inputs here number the dates of
    the calendar or the series."""
    dates = obs.select("day").distinct()
    span = dates.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    until = span.where("lo is not null").select(_months(F.col("lo"), F.col("hi")).alias("day")).select(F.last_day("day").alias("until"), F.last_day("day").alias("day"))
    begun = obs.groupBy("asset_class", "series").agg(F.min("day").alias("day")).select("day").distinct().withColumn("start", F.col("day"))
    found = join_asof(join_asof(until, dates.withColumn("last_day", F.col("day"))), begun)
    found = found.withColumn("day", F.greatest("start", F.date_sub("last_day", days)))
    return join_asof(found, dates.withColumn("first_day", F.col("day")), forward=True).drop("day")


def _months(lo: Column, hi: Column) -> Column:
    """A row for each month from that of ``lo`` to that of ``hi``: its first day."""
    return F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")))


def month_end_returns(obs: DataFrame, inflation: DataFrame, days: int) -> DataFrame:
    """The returns of :func:`period_returns` as of every month end ``until``:
    each from rows dated up to it alone, though one pass carries every series'
    last value to all the dates that are needed. Rows: series x months."""
    windows = month_end_windows(obs, days)
    last = F.lit(obs.agg(F.max("day")).scalar())
    series = obs.groupBy("asset_class", "series").agg(F.min("day").alias("_lo"))
    asked = series.select("asset_class", "series", _months(F.col("_lo"), last).alias("until")).withColumn("until", F.last_day("until"))
    asked = asked.join(windows.drop("start"), "until")
    ends = F.explode(F.array("first_day", "last_day")).alias("day")
    values = join_asof(asked.select("*", ends), obs.select("asset_class", "series", "day", "value"), ["asset_class", "series"])
    index = daily_index_own_month(inflation, windows.select("until", F.col("start").alias("lo"), F.col("last_day").alias("hi")), ["until"])
    index = index.select("until", "day", F.col("index").alias("value")).join(windows.drop("start"), "until").select(
        F.lit(INFLATION).alias("asset_class"), F.lit(INFLATION).alias("series"), "until", "first_day", "last_day", "day", "value")
    at = lambda day: F.max(F.when(F.col("day") == F.col(day), F.col("value")))
    keys = ["until", "asset_class", "series", "first_day", "last_day"]
    return returns_of_ends(values.unionByName(index).groupBy(*keys).agg(at("first_day").alias("_v0"), at("last_day").alias("_v1")), ["until"])


def _class_rank() -> Column:
    expr = F.lit(len(CLASS_ORDER))
    for name, rank in CLASS_ORDER.items():
        expr = F.when(F.col("asset_class") == name, F.lit(rank)).otherwise(expr)
    return expr


def kpi_summary(returns: DataFrame, kind: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row (per group): inflation's return, the chosen dollar's (0 if absent), the
    best non-inflation series (ties: funds before dollars, then name) and
    whether it beat inflation strictly."""
    best_key = F.when(~_is_inflation() & F.col("return_pct").isNotNull(),
                      F.struct((-F.col("return_pct")).alias("r"), _class_rank().alias("c"), F.col("series").alias("s")))
    agg = returns.groupBy(*groups).agg(
        F.max(F.when(_is_inflation(), F.col("return_pct"))).alias("inflation_pct"),
        F.max(F.when((F.col("asset_class") == "fx") & (F.col("series") == kind), F.col("return_pct"))).alias("_d"),
        F.min_by(F.struct("asset_class", "series", "return_pct"), best_key).alias("_b"),
    )
    dollar = F.coalesce(F.col("_d"), F.lit(0.0))
    best_gap = F.col("_b.return_pct") - F.col("inflation_pct")
    return agg.select(
        *groups, "inflation_pct", F.lit(kind).alias("dollar_kind"), dollar.alias("dollar_pct"),
        (dollar - F.col("inflation_pct")).alias("dollar_gap"),
        F.col("_b.asset_class").alias("best_class"), F.col("_b.series").alias("best_series"),
        F.col("_b.return_pct").alias("best_pct"), best_gap.alias("best_gap"),
        F.coalesce(best_gap > 0, F.lit(False)).alias("winning"))


def best_fund(returns: DataFrame) -> DataFrame:
    """The fund series with the highest return (ties to the smaller name), its
    gap to inflation and how many fund series competed."""
    funds = returns.where(F.col("asset_class") == "fund")
    key = F.when(F.col("return_pct").isNotNull(), F.struct((-F.col("return_pct")).alias("r"), F.col("series").alias("s")))
    agg = funds.agg(F.min_by(F.struct("series", "return_pct", "gap_pct"), key).alias("_b"),
                    F.count(F.lit(1)).alias("candidates"))
    return agg.select("_b.series", "_b.return_pct", "_b.gap_pct", "candidates")


def rebased_window(panel: DataFrame, days: int, groups: Sequence[str] = ()) -> DataFrame:
    """Trailing window with every series divided by its value on the window's
    first date, times 100."""
    win = trailing_window(panel, days, groups)
    w = Window.partitionBy(*groups, "asset_class", "series").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return win.withColumn("value", F.try_divide(F.col("value"), F.first("value").over(w)) * F.lit(100.0))


def real_gap(panel: DataFrame, days: int, groups: Sequence[str] = ()) -> DataFrame:
    """Per non-inflation series and window date: rebased value minus rebased
    inflation, in points."""
    reb = rebased_window(panel, days, groups)
    infl = reb.where(_is_inflation()).select(*groups, "day", F.col("value").alias("_infl"))
    others = reb.where(~_is_inflation())
    return others.join(infl, [*groups, "day"], "left").select(
        *groups, "asset_class", "series", "day", (F.col("value") - F.col("_infl")).alias("gap_pts"))


def nominal_race(panel: DataFrame, days: int, names: Sequence[str] | None = None,
                 groups: Sequence[str] = ()) -> DataFrame:
    """Base-100 history of the chosen series (all by default) and inflation
    over the trailing window."""
    reb = rebased_window(panel, days, groups)
    if names is not None:
        reb = reb.where(F.col("series").isin(*names) | _is_inflation())
    return reb.select(*groups, "asset_class", "series", "day", "value")


# Savings calculators' rate rule: trailing days, clamp bounds and default, in
# nominal annual percent.
RATE_DAYS = 30
RATE_FLOOR = 20.0
RATE_CAP = 60.0
RATE_DEFAULT = 35.0


def trailing_rates(panel: DataFrame, days: int = RATE_DAYS, lo: float = RATE_FLOOR, hi: float = RATE_CAP,
                   default: float = RATE_DEFAULT) -> DataFrame:
    """Per wallet, ``((last/first)^(1/n) - 1) * 365 * 100`` over the trailing
    window's fund rows, ``n`` being the row count. The default applies when
    ``n <= 1`` or the ratio is undefined; otherwise the rate is clamped."""
    funds = trailing_window(panel, days).where(F.col("asset_class") == "fund")
    per = funds.groupBy(F.col("series").alias("wallet")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("value", "day").alias("_v0"), F.max_by("value", "day").alias("_v1"))
    return rates_of_ends(per, lo, hi, default)


def rates_of_ends(per: DataFrame, lo: float = RATE_FLOOR, hi: float = RATE_CAP, default: float = RATE_DEFAULT) -> DataFrame:
    """The rates of :func:`trailing_rates` from each wallet's first and last
    value (``_v0``, ``_v1``) and its number of rows in the window."""
    ratio = F.try_divide(F.col("_v1"), F.col("_v0"))
    raw = (F.pow(ratio, F.try_divide(F.lit(1.0), F.col("n_rows").cast("double"))) - F.lit(1.0)) * F.lit(36500.0)
    raw = F.when(F.col("n_rows") > 1, _no_nan(raw))
    raw = F.when(F.abs(raw) < F.lit(float("inf")), raw)
    rate = F.when(raw.isNull(), F.lit(default)).otherwise(F.greatest(F.lit(lo), F.least(raw, F.lit(hi))))
    return per.select("wallet", "n_rows", raw.alias("raw_rate_pct"), rate.alias("rate_pct"))


def daily_returns(panel: DataFrame) -> DataFrame:
    """Daily percent change of each wallet and dollar series; the inflation
    series enters as its daily rate times 100. The first date has no row."""
    w = Window.partitionBy("asset_class", "series").orderBy("day")
    prev_day = F.lag("day").over(w)
    change = (F.try_divide(F.col("value"), F.lag("value").over(w)) - F.lit(1.0)) * F.lit(100.0)
    moves = panel.where(F.col("asset_class") != INFLATION).select(
        "asset_class", "series", "day", change.alias("return_pct"), prev_day.alias("_prev"))
    infl = panel.where(F.col("series") == "inflation_daily").select(
        F.lit(INFLATION).alias("asset_class"), F.lit(INFLATION).alias("series"), "day",
        (F.col("value") * F.lit(100.0)).alias("return_pct"), prev_day.alias("_prev"))
    return moves.unionByName(infl).where(F.col("_prev").isNotNull()).drop("_prev")


def real_return_index(returns: DataFrame) -> DataFrame:
    """Per non-inflation series, 100 times the running product of
    ``1 + (return - inflation's return) / 100`` from the first returns date."""
    infl = returns.where(_is_inflation()).select("day", F.col("return_pct").alias("_infl"))
    real = returns.where(~_is_inflation()).join(infl, "day", "left").withColumn(
        "_real", F.lit(1.0) + (F.col("return_pct") - F.col("_infl")) / F.lit(100.0))
    cum = Window.partitionBy("asset_class", "series").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return real.select("asset_class", "series", "day",
                       F.when(F.col("_real").isNotNull(), F.lit(100.0) * F.product("_real").over(cum)).alias("index"))
