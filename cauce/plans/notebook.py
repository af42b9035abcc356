"""The research notebook's analysis: daily returns of the research panel and
their statistics, plus the cumulative real-return index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators import stats
from cauce.operators.performance import INFLATION, daily_returns as returns_of, real_return_index as real_index_of
from cauce.plans.panels import RESEARCH_PANEL_SQL, Inputs, research_of
from cauce.sources.store import materialize


def daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily percent change of every research-panel series; inflation enters
    as its daily rate."""
    return returns_of(research_of(Inputs(spark, source_dir)))


def _instrument_returns(returns: DataFrame) -> DataFrame:
    return returns.where(F.col("asset_class") != INFLATION)


def describe_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sd, extremes and quartiles of each series' returns."""
    return stats.describe(daily_returns(spark, source_dir), ["asset_class", "series"])


def return_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of return series on shared dates."""
    return stats.correlations(daily_returns(spark, source_dir))


def return_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-width histogram of each series' returns, automatic bin count."""
    return stats.histogram(daily_returns(spark, source_dir), ["series"])


def return_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of each series' returns on a 200-point grid."""
    return stats.kernel_density(daily_returns(spark, source_dir), ["series"])


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of each instrument's returns (inflation left out)."""
    return stats.box_stats(_instrument_returns(daily_returns(spark, source_dir)), ["series"])


def return_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instrument returns beyond the box-plot fences."""
    out = stats.outliers(_instrument_returns(daily_returns(spark, source_dir)), ["series"])
    return out.select("series", "day", "return_pct", "side")


def return_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles of each series' returns with exact counts."""
    return stats.approx_quartiles(daily_returns(spark, source_dir), ["series"])


def real_return_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative real-return index per instrument."""
    return real_index_of(daily_returns(spark, source_dir))


def notebook_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The notebook's whole run as one long table of figures.

    Sections: ``base100`` (panel rebased to its first date), ``summary``,
    ``correlation``, ``histogram``, ``density``, ``box`` and ``real_index``.
    The panel and its returns are materialized once and every section reads
    them, so the panel is built a single time and a lost executor re-reads
    the written files.
    """
    panel = materialize(research_of(Inputs(spark, source_dir)), "report-panel")
    returns = materialize(returns_of(panel), "report-returns")
    first = Window.partitionBy("asset_class", "series").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    cols = ["section", "series", "label", "day", "value"]

    def rows(df: DataFrame, section: str, label, day, value) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col("series"), label.cast("string").alias("label"),
                         day.cast("date").alias("day"), value.cast("double").alias("value"))

    base = panel.withColumn("value", F.try_divide(F.col("value"), F.first("value").over(first)) * F.lit(100.0))
    parts = [rows(base, "base100", F.lit(None), F.col("day"), F.col("value"))]
    summary = stats.describe(returns, ["asset_class", "series"])
    for metric in ("n", "mean", "sd", "min", "q25", "q50", "q75", "max"):
        parts.append(rows(summary, "summary", F.lit(metric), F.lit(None), F.col(metric)))
    corr = stats.correlations(returns).withColumnRenamed("series_a", "series")
    parts.append(rows(corr, "correlation", F.col("series_b"), F.lit(None), F.col("corr")))
    hist = stats.histogram(returns, ["series"])
    parts.append(rows(hist, "histogram", F.concat_ws(",", F.col("lo"), F.col("hi")), F.lit(None), F.col("count")))
    dens = stats.kernel_density(returns, ["series"])
    parts.append(rows(dens, "density", F.col("x"), F.lit(None), F.col("density")))
    box = stats.box_stats(_instrument_returns(returns), ["series"])
    for metric in ("q25", "q50", "q75", "iqr", "low_whisker", "high_whisker", "outliers"):
        parts.append(rows(box, "box", F.lit(metric), F.lit(None), F.col(metric)))
    parts.append(rows(real_index_of(returns), "real_index", F.lit(None), F.col("day"), F.col("index")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

DAILY_RETURNS_SQL = f"""
WITH rp AS ({RESEARCH_PANEL_SQL}),
moves AS (
    SELECT asset_class, series, day, lag(day) OVER w AS prev_day,
        CASE WHEN lag(value) OVER w = 0 THEN NULL ELSE (value / lag(value) OVER w - 1) * 100 END AS return_pct
    FROM rp WHERE asset_class <> 'inflation'
    WINDOW w AS (PARTITION BY asset_class, series ORDER BY day))
SELECT asset_class, series, day, return_pct FROM moves WHERE prev_day IS NOT NULL
UNION ALL
SELECT 'inflation', 'inflation', day, value * 100 FROM rp
WHERE series = 'inflation_daily' AND day > (SELECT min(day) FROM rp)
"""

DESCRIBE_RETURNS_SQL = f"""
WITH dr AS ({DAILY_RETURNS_SQL})
SELECT asset_class, series, count(*) AS n, avg(return_pct) AS mean, stddev_samp(return_pct) AS sd,
    min(return_pct) AS min, quantile_cont(return_pct, 0.25) AS q25, quantile_cont(return_pct, 0.5) AS q50,
    quantile_cont(return_pct, 0.75) AS q75, max(return_pct) AS max
FROM dr WHERE return_pct IS NOT NULL GROUP BY asset_class, series
"""

RETURN_CORRELATIONS_SQL = f"""
WITH dr AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE return_pct IS NOT NULL),
full_days AS (
    SELECT day FROM dr GROUP BY day HAVING count(*) = (SELECT count(DISTINCT series) FROM dr)),
x AS (SELECT dr.series, dr.day, dr.return_pct AS r FROM dr JOIN full_days USING (day))
SELECT a.series AS series_a, b.series AS series_b,
    CASE WHEN stddev_samp(a.r) = 0 OR stddev_samp(b.r) = 0 THEN NULL ELSE corr(a.r, b.r) END AS corr,
    count(*) AS n
FROM x a JOIN x b ON a.day = b.day GROUP BY a.series, b.series
"""

# Box-plot fences of each instrument's returns.
_FENCES = f"""
dr AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE return_pct IS NOT NULL AND asset_class <> 'inflation'),
q AS (
    SELECT series, quantile_cont(return_pct, 0.25) AS q25, quantile_cont(return_pct, 0.5) AS q50,
        quantile_cont(return_pct, 0.75) AS q75
    FROM dr GROUP BY series),
f AS (SELECT *, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS lf, q75 + 1.5 * (q75 - q25) AS hf FROM q)
"""

BOX_STATS_SQL = f"""
WITH {_FENCES}
SELECT f.series, f.q25, f.q50, f.q75, f.iqr,
    min(CASE WHEN dr.return_pct >= f.lf THEN dr.return_pct END) AS low_whisker,
    max(CASE WHEN dr.return_pct <= f.hf THEN dr.return_pct END) AS high_whisker,
    count(CASE WHEN dr.return_pct < f.lf OR dr.return_pct > f.hf THEN 1 END) AS outliers
FROM dr JOIN f USING (series) GROUP BY f.series, f.q25, f.q50, f.q75, f.iqr
"""

RETURN_OUTLIERS_SQL = f"""
WITH {_FENCES}
SELECT dr.series, dr.day, dr.return_pct, CASE WHEN dr.return_pct < f.lf THEN 'low' ELSE 'high' END AS side
FROM dr JOIN f USING (series) WHERE dr.return_pct < f.lf OR dr.return_pct > f.hf
"""

REAL_RETURN_INDEX_SQL = f"""
WITH dr AS ({DAILY_RETURNS_SQL}),
infl AS (SELECT day, return_pct AS i FROM dr WHERE asset_class = 'inflation'),
real AS (
    SELECT dr.asset_class, dr.series, dr.day, 1 + (dr.return_pct - infl.i) / 100 AS f
    FROM dr LEFT JOIN infl USING (day) WHERE dr.asset_class <> 'inflation')
SELECT asset_class, series, day,
    CASE WHEN f IS NULL THEN NULL
         ELSE 100 * product(f) OVER (PARTITION BY asset_class, series ORDER BY day
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS index
FROM real
"""
