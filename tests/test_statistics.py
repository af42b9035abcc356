"""Return statistics against brute-force computations of their definitions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.operators import stats
from cauce.plans.notebook import daily_returns


@pytest.fixture(scope="module")
def returns(spark, small_dir):
    return daily_returns(spark, small_dir).checkpoint(eager=True)


def _values(returns):
    out = {}
    for r in returns.where(F.col("return_pct").isNotNull()).collect():
        out.setdefault(r.series, []).append(r.return_pct)
    return {k: np.array(v) for k, v in out.items()}


def _auto_bins(x):
    n = len(x)
    r = x.max() - x.min()
    if r == 0:
        return np.array([x[0] - 0.5, x[0] + 0.5])
    q75, q25 = np.percentile(x, [75, 25])
    width = min(max(2 * (q75 - q25) * n ** (-1 / 3), r / math.sqrt(n) / 2), r / (math.log2(n) + 1))
    bins = max(int(math.ceil(r / width)), 1) if width > 0 else 1
    return np.linspace(x.min(), x.max(), bins + 1)


def test_histogram_matches_numpy(returns):
    got = {}
    for r in stats.histogram(returns, ["series"]).collect():
        got.setdefault(r.series, {})[r.bin] = (r.lo, r.hi, r["count"])
    for series, x in _values(returns).items():
        edges = _auto_bins(x)
        counts, _ = np.histogram(x, bins=edges)
        assert len(got[series]) == len(counts)
        assert [got[series][b][2] for b in range(len(counts))] == list(counts)
        assert sum(counts) == len(x)


def test_density_matches_brute_force(returns):
    got = {}
    for r in stats.kernel_density(returns, ["series"]).collect():
        got.setdefault(r.series, {})[r.k] = (r.x, r.density)
    for series, x in _values(returns).items():
        n = len(x)
        sd = x.std(ddof=1) if n > 1 else 0.0
        if n < 2 or sd == 0:
            assert series not in got
            continue
        h = sd * n ** (-0.2)
        grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
        dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        assert len(got[series]) == 200
        for k in range(200):
            assert math.isclose(got[series][k][0], grid[k], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(got[series][k][1], dens[k], rel_tol=1e-7, abs_tol=1e-12)


def test_approx_quartiles_within_rank_bound(returns):
    vals = _values(returns)
    for r in stats.approx_quartiles(returns, ["series"]).collect():
        x = np.sort(vals[r.series])
        n = len(x)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = np.nonzero(x == q)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - math.ceil(p * n))) <= 0.01 * n


def test_constant_series_statistics(spark):
    df = spark.createDataFrame([("c", float(v)) for v in [2.0] * 5] + [("o", 1.0)], "series string, return_pct double")
    desc = {r.series: r for r in stats.describe(df, ["series"]).collect()}
    assert desc["c"].sd == 0.0 and desc["c"].q25 == 2.0
    assert desc["o"].n == 1 and desc["o"].sd is None
    hist = stats.histogram(df, ["series"]).where("series = 'c'").collect()
    assert len(hist) == 1 and hist[0].lo == 1.5 and hist[0].hi == 2.5 and hist[0]["count"] == 5
    assert stats.kernel_density(df, ["series"]).count() == 0
    box = stats.box_stats(df, ["series"]).where("series = 'c'").first()
    assert box.iqr == 0.0 and box.outliers == 0


def test_correlations_symmetric_with_unit_diagonal(returns):
    rows = {(r.series_a, r.series_b): r.corr for r in stats.correlations(returns).collect()}
    for (a, b), c in rows.items():
        assert rows[(b, a)] == c
        if a == b and c is not None:
            assert c == 1.0


def test_correlation_of_constant_series_is_null(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 4.0), ("k", 1, 5.0), ("k", 2, 5.0),
                                ("k", 3, 5.0)], "series string, day int, return_pct double")
    rows = {(r.series_a, r.series_b): r.corr for r in stats.correlations(df).collect()}
    assert rows[("a", "k")] is None and rows[("k", "k")] is None and rows[("a", "a")] == 1.0


def test_correlations_of_series_with_signs_in_their_names(spark):
    rows = [(n, dt.date(2025, 1, d), float(d * k % 7)) for n, k in (("Bank S.A.", 3), ("a`b", 5)) for d in range(1, 9)]
    found = stats.correlations(spark.createDataFrame(rows, "series string, day date, return_pct double")).collect()
    assert {(r.series_a, r.series_b) for r in found} == {(a, b) for a in ("Bank S.A.", "a`b") for b in ("Bank S.A.", "a`b")}
    assert all(r.n == 8 and r["corr"] is not None for r in found)


def test_window_ends_of_nothing(spark):
    from cauce.operators.performance import returns_of_ends, window_ends

    obs = spark.createDataFrame([], "asset_class string, series string, day date, value double")
    inflation = spark.createDataFrame([], "day date, monthly_pct decimal(10,2)")
    assert returns_of_ends(window_ends(obs, inflation, [7, 90]), ["days"]).count() == 0
