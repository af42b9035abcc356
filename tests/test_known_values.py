"""Published and hand-derived figures each operator must reproduce."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cauce.functions.finance import mid_price
from cauce.operators.history import fund_yields
from cauce.operators.inflation import daily_index_own_month
from cauce.operators.performance import trailing_rates

D = dt.date


def test_fund_yield_known_values(spark):
    rows = [("W", "F", D(2025, 3, 27), 34694.208), ("W", "F", D(2025, 3, 28), 34717.181),
            ("W", "F", D(2025, 3, 31), 34787.234), ("W", "G", D(2025, 7, 25), 1000.0)]
    df = spark.createDataFrame(rows, "wallet string, fund string, day date, nav double").withColumn(
        "nav", F.col("nav").cast("decimal(18,6)"))
    got = {(r.fund, r.day): r.yield_pct for r in fund_yields(df).collect()}
    assert got[("F", D(2025, 3, 27))] is None
    assert round(got[("F", D(2025, 3, 28))], 6) == 27.329393  # one-day gap
    assert round(got[("F", D(2025, 3, 31))], 6) == 27.794587  # over a weekend
    assert got[("G", D(2025, 7, 25))] is None  # a fund's first row


def test_yield_after_zero_nav_is_null(spark):
    rows = [("W", "F", D(2025, 1, 1), 0.0), ("W", "F", D(2025, 1, 2), 10.0)]
    df = spark.createDataFrame(rows, "wallet string, fund string, day date, nav double")
    assert [r.yield_pct for r in fund_yields(df).orderBy("day").collect()] == [None, None]


@pytest.mark.parametrize("bid,ask,mid", [("1483.61", "1498.80", "1491.21"), ("1481.31", "1499.26", "1490.28")])
def test_mid_price_rounds_the_binary_value(spark, bid, ask, mid):
    df = spark.createDataFrame([(bid, ask)], "bid string, ask string").select(
        mid_price(F.col("bid").cast("decimal(10,2)"), F.col("ask").cast("decimal(10,2)")).alias("mid"))
    assert str(df.first().mid) == mid


def test_inflation_index_defaults_to_three_percent(spark):
    infl = spark.createDataFrame([], "day date, monthly_pct decimal(10,2)")
    frames = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 31))], "lo date, hi date")
    rows = daily_index_own_month(infl, frames).orderBy("day").collect()
    assert len(rows) == 31
    assert round(rows[0]["index"], 9) == 1.000985779
    assert round(rows[30]["index"], 9) == 1.031015352
    assert all(r.imputed for r in rows)


def test_inflation_index_uses_the_later_row_of_a_month(spark):
    infl = spark.createDataFrame([(D(2024, 1, 15), 1.0), (D(2024, 1, 31), 2.0)], "day date, monthly_pct double")
    frames = spark.createDataFrame([(D(2024, 1, 1), D(2024, 2, 2))], "lo date, hi date")
    rows = daily_index_own_month(infl, frames).orderBy("day").collect()
    assert rows[0].pct == 2.0 and not rows[0].imputed
    assert rows[-1].pct == 2.0 and rows[-1].imputed  # February carries January forward


def _ramp(spark, first, last, n=31):
    start = D(2025, 1, 1)
    rows = [("fund", "W", start + dt.timedelta(days=k), first + (last - first) * k / max(n - 1, 1)) for k in range(n)]
    return spark.createDataFrame(rows, "asset_class string, series string, day date, value double")


def test_trailing_rate_inside_the_clamp(spark):
    r = trailing_rates(_ramp(spark, 7149.791, 7286.387)).first()
    assert r.n_rows == 31
    assert round(r.raw_rate_pct, 4) == 22.2891
    assert r.rate_pct == r.raw_rate_pct


def test_trailing_rate_clamped_up(spark):
    r = trailing_rates(_ramp(spark, 41768.059, 42461.121)).first()
    assert round(r.raw_rate_pct, 4) == 19.3819
    assert r.rate_pct == 20.0


def test_trailing_rate_default_for_one_row(spark):
    r = trailing_rates(_ramp(spark, 100.0, 100.0, n=1)).first()
    assert r.raw_rate_pct is None and r.rate_pct == 35.0


def _plan(spark, capital, contribution, goal, months, rate=36.0):
    return spark.createDataFrame([(1, capital, contribution, goal, months, rate)],
                                 "plan_id long, capital double, contribution double, goal double, months int, "
                                 "rate_pct double")
