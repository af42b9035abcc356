"""Operators over the stored fund history (one row per fund and day).

Windows here are partitioned by fund: a fund has at most one row per day, so a
window partition is bounded by the calendar, never by data volume. Per-wallet
work first collapses to one row per wallet and day with a map-side combining
aggregate, so a wallet that fronts many funds is pre-aggregated before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions.finance import annualized_yield_pct


def fund_yields(fund_nav: DataFrame) -> DataFrame:
    """Annualized compounded yield of each row from the fund's previous row and
    the calendar gap between them; NULL for a fund's first row."""
    w = Window.partitionBy("fund").orderBy("day")
    prev_nav = F.lag("nav").over(w)
    prev_day = F.lag("day").over(w)
    return fund_nav.select(
        "wallet", "fund", "day",
        F.col("nav").cast("double").alias("nav"),
        annualized_yield_pct(F.col("nav"), prev_nav, F.datediff(F.col("day"), prev_day)).alias("yield_pct"),
        *[c for c in fund_nav.columns if c not in ("wallet", "fund", "day", "nav")],
    )


def wallet_daily_nav(fund_nav: DataFrame) -> DataFrame:
    """One NAV per wallet and day: the mean of its funds' non-null NAVs."""
    return fund_nav.groupBy("wallet", "day").agg(
        F.avg(F.col("nav").cast("double")).alias("nav"),
        F.count(F.lit(1)).alias("funds"),
    )


def wallet_yield_index(with_yields: DataFrame) -> DataFrame:
    """Per wallet, a base-100 index accruing each row's yield as a one-day
    nominal rate: ``factor = 1 + coalesce(yield_pct, 0) / 100 / 365`` per row,
    rows ordered by day then fund, index = 100 * running product / first factor.

    Computed in two levels so that no window holds a whole wallet: the running
    product inside a day runs on that day's rows, the running product across
    days runs on one row per wallet and day, and the two are joined on
    (wallet, day). Both levels read the same day-partitioned rows, so the
    rows are shuffled once.
    """
    rows = with_yields.withColumn(
        "factor", F.lit(1.0) + F.coalesce(F.col("yield_pct"), F.lit(0.0)) / F.lit(100.0) / F.lit(365.0))
    in_day = Window.partitionBy("wallet", "day").orderBy("fund").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select("wallet", "fund", "day", F.product("factor").over(in_day).alias("within"))
    per_day = within.groupBy("wallet", "day").agg(
        F.max_by("within", "fund").alias("day_factor"),
        F.min_by("within", "fund").alias("day_first_factor"),
    )
    by_day = Window.partitionBy("wallet").orderBy("day")
    days = per_day.select(
        "wallet", "day",
        F.coalesce(F.product("day_factor").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(1.0)).alias("before"),
        F.first("day_first_factor").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("first_factor"),
    )
    return within.join(days, ["wallet", "day"]).select(
        "wallet", "fund", "day",
        (F.lit(100.0) * F.col("before") * F.col("within") / F.col("first_factor")).alias("index"),
    )


def series_edges(df: DataFrame, key: str, order: str, n: int = 5) -> DataFrame:
    """The ``n`` latest rows of each ``key`` by ``order``; ``rn`` is 1 for the
    latest. Planned as a per-partition group limit before the shuffle."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def fund_nav_violations(fund_nav: DataFrame) -> DataFrame:
    """One row per stored row and broken rule: duplicate key, missing required
    value, overlong text, non-positive NAV. A multiset: identical rows give
    identical output rows."""
    dup_keys = (fund_nav.groupBy("fund", "day").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("fund", "day"))
    dups = fund_nav.join(dup_keys, [fund_nav.fund.eqNullSafe(dup_keys.fund), fund_nav.day.eqNullSafe(dup_keys.day)],
                         "left_semi").select("wallet", "fund", "day", F.lit("duplicate_key").alias("rule"))
    rules = F.array(
        F.when(F.col("wallet").isNull() | F.col("fund").isNull() | F.col("day").isNull() | F.col("nav").isNull(),
               F.lit("null_required")),
        F.when((F.length("wallet") > 50) | (F.length("fund") > 200) | (F.length("horizon") > 20), F.lit("too_long")),
        F.when(F.col("nav") <= 0, F.lit("non_positive_nav")),
    )
    row_rules = (fund_nav.select("wallet", "fund", "day", F.explode(rules).alias("rule"))
                 .where(F.col("rule").isNotNull()))
    return dups.unionByName(row_rules)


def drawdowns(fund_nav: DataFrame) -> DataFrame:
    """Per wallet its largest fall in percent from an earlier peak, with the
    latest day of that peak and the first day of that fall. A wallet's value is
    the mean of its funds' positive NAVs of a day. Days are null for a wallet
    that never fell, and the fall too for one without any value."""
    price = F.when(F.col("nav") > 0, F.col("nav").cast("double"))
    daily = fund_nav.groupBy("wallet", "day").agg(F.avg(price).alias("value"))
    so_far = Window.partitionBy("wallet").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    peaks = daily.withColumn("peak", F.max("value").over(so_far))
    peaks = peaks.withColumn("peak_day", F.last(F.when(F.col("value") == F.col("peak"), F.col("day")), ignorenulls=True).over(so_far))
    fall = (1 - F.col("value") / F.col("peak")) * 100
    worst = F.min(F.when(F.col("value").isNotNull(), F.struct((-fall).alias("rise"), "day", "peak_day")))
    found = peaks.groupBy("wallet").agg(worst.alias("worst"))
    fell = F.col("worst.rise") < 0
    return found.select("wallet", F.abs("worst.rise").alias("fall_pct"), F.when(fell, F.col("worst.peak_day")).alias("peak_day"),
                        F.when(fell, F.col("worst.day")).alias("trough_day"))
