"""Headlines of past month ends, and as-of joins."""

import datetime as dt

from pyspark.sql import functions as F

from cauce.operators.align import join_asof
from cauce.operators.performance import kpi_summary as summary_of, returns_of_ends, window_ends
from cauce.plans.headline import headlines_of
from cauce.plans.panels import Inputs, fund_observations, fx_observations


def test_asof_join_takes_the_nearest_row(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "k string, day int, v int")
    right = rows(("a", 1, 10), ("a", 5, 50), ("b", 3, None))
    left = spark.createDataFrame([("a", 0, "x"), ("a", 1, "x"), ("a", 4, "x"), ("a", 9, "y"), ("b", 4, "x"), ("c", 4, "x")], "k string, day int, note string")
    found = lambda **how: [r.v for r in join_asof(left, right, ["k"], **how).orderBy("k", "day").collect()]
    assert found() == [None, 10, 10, 50, None, None]
    assert found(forward=True) == [10, 10, 50, None, None, None]


class _UntilInputs(Inputs):
    """The tables as they were on a day."""

    def __init__(self, spark, source_dir, until):
        super().__init__(spark, source_dir)
        self.until = F.lit(until)

    fund_nav = property(lambda self: Inputs.fund_nav.fget(self).where(F.col("day") <= self.until))
    fx_history = property(lambda self: Inputs.fx_history.fget(self).where(F.col("day") <= self.until))
    inflation = property(lambda self: Inputs.inflation.fget(self).where(F.col("day") <= self.until))


def test_later_rows_never_change_a_month_end(spark, small_dir):
    history = {r.until: tuple(r)[1:] for r in headlines_of(Inputs(spark, small_dir)).collect()}
    for until in (dt.date(2023, 4, 30), max(history)):
        past = _UntilInputs(spark, small_dir, until)
        obs = fund_observations(past.fund_nav).unionByName(fx_observations(past.fx_history))
        row = tuple(summary_of(returns_of_ends(window_ends(obs, past.inflation, [90])), "Blue").first())
        assert all(abs(a - b) < 1e-9 if isinstance(a, float) else a == b for a, b in zip(row, history[until], strict=True))
