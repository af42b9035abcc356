"""What savers' plans would have become: the same payments put into the plan's
wallet fund, into dollars, or merely keeping pace with inflation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators import savings
from cauce.operators.align import date_range
from cauce.operators.history import wallet_daily_nav
from cauce.operators.inflation import daily_index_own_month
from cauce.operators.joins import small_side
from cauce.plans.calculators import CURRENT_PLANS_SQL
from cauce.plans.market_loads import FX_HISTORY_LOAD_SQL, INFLATION_LOAD_SQL
from cauce.plans.panels import Inputs
from cauce.sources.store import materialize
from cauce.sources.tables import read_table

DOLLAR_KIND = "Blue"


def carried_levels(values: DataFrame, series: str, until: Column) -> DataFrame:
    """``values`` (``series, day, value``) on every date from a series' first
    value to ``until``, each value holding up to the next one."""
    following = F.lead("day").over(Window.partitionBy(series).orderBy("day"))
    held = values.withColumn("_last", F.coalesce(F.date_sub(following, 1), until))
    return held.select(series, "value", F.explode(date_range(F.col("day"), F.col("_last"))).alias("day"))


def market_levels(inputs: Inputs, kind: str = DOLLAR_KIND) -> DataFrame:
    """``fund``, ``dollar`` and ``inflation`` levels per wallet and date, from
    the first date that has all three to the last stored one. Values of zero or
    less count as missing. Rows: wallets x dates."""
    nav = inputs.fund_nav
    until = F.lit(nav.agg(F.max("day")).scalar())
    funds = carried_levels(wallet_daily_nav(nav.where("nav > 0")).select("wallet", "day", F.col("nav").alias("value")), "wallet", until)
    asks = inputs.fx_history.where((F.col("kind") == kind) & (F.col("ask") > 0))
    dollars = carried_levels(asks.select("kind", "day", F.col("ask").cast("double").alias("value")), "kind", until)
    span = nav.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    inflation = daily_index_own_month(inputs.inflation, span)
    return (funds.withColumnRenamed("value", "fund").join(dollars.select("day", F.col("value").alias("dollar")), "day")
            .join(inflation.select("day", F.col("index").alias("inflation")), "day"))


def backtest(plans: DataFrame, levels: DataFrame, until: Column) -> DataFrame:
    """Each plan's payments valued at its end, ``months`` after the submission
    or at ``until``. ``capital`` is paid on the submission date and
    ``contribution`` on the same day of every later month. Plans without levels
    on their submission date are left out.

    A payment buys units of each level on its date, so a plan needs one sum of
    units and the levels on its last date; both come from one join, and the sums
    combine before the shuffle.
    """
    start = F.to_date("submitted_at")
    dated = plans.where(start <= until).withColumn("_start", start).withColumn(
        "end_day", F.least(F.add_months(start, F.col("months")), until))
    steps = F.transform(F.sequence(F.lit(0), F.col("months")), lambda k: F.struct(k.alias("k"), F.add_months("_start", k).alias("day")))
    # Step -1 stands for the end, where nothing is paid.
    end = F.struct(F.lit(-1).alias("k"), F.col("end_day").alias("day"))
    paid = (dated.select("plan_id", "wallet", "capital", "contribution", "end_day", F.explode(F.concat(steps, F.array(end))).alias("_s"))
            .select("plan_id", "wallet", "end_day", "_s.k", "_s.day",
                    F.when(F.col("_s.k") == 0, F.col("capital")).when(F.col("_s.k") > 0, F.col("contribution")).alias("amount"))
            .where(F.col("day") <= F.col("end_day")))
    kinds = ("fund", "dollar", "inflation")
    at_end = F.col("k") == -1
    sums = paid.join(levels, ["wallet", "day"]).groupBy("plan_id", "end_day").agg(
        F.count_if(F.col("k") == 0).alias("_started"), F.count_if(F.col("k") > 0).cast("int").alias("payments"), F.sum("amount").alias("paid_in"),
        *[(F.sum(F.col("amount") / F.col(c)) * F.max(F.when(at_end, F.col(c)))).alias(f"{c}_value") for c in kinds])
    return sums.where("_started > 0").drop("_started")


def plan_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every saver's plan became in its wallet's fund, against the same
    payments in Blue dollars or keeping pace with inflation."""
    inputs = Inputs(spark, source_dir)
    plans = savings.current_plans(read_table(spark, source_dir, "plans")).where(
        (F.col("capital") >= 0) & (F.col("contribution") >= 0) & F.col("months").between(1, savings.MAX_MONTHS))
    levels = small_side(materialize(market_levels(inputs), "levels"))
    return backtest(plans, levels, F.lit(inputs.fund_nav.agg(F.max("day")).scalar()))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

PLAN_BACKTEST_SQL = f"""
WITH span AS (SELECT min(day) AS lo, max(day) AS hi FROM fund_nav),
p AS (
    SELECT plan_id, wallet, capital, contribution, months, CAST(submitted_at AS DATE) AS start,
        least(CAST(CAST(submitted_at AS DATE) + to_months(CAST(months AS INTEGER)) AS DATE), hi) AS end_day
    FROM ({CURRENT_PLANS_SQL}), span
    WHERE capital >= 0 AND contribution >= 0 AND months BETWEEN 1 AND {savings.MAX_MONTHS} AND CAST(submitted_at AS DATE) <= hi),
steps AS (SELECT *, unnest(generate_series(0, months)) AS k FROM p),
pay AS (
    SELECT *, CAST(start + to_months(CAST(k AS INTEGER)) AS DATE) AS day, CASE WHEN k = 0 THEN capital ELSE contribution END AS amount
    FROM steps WHERE CAST(start + to_months(CAST(k AS INTEGER)) AS DATE) <= end_day),
fund AS (SELECT wallet, day, avg(CAST(nav AS DOUBLE)) AS v FROM fund_nav WHERE nav > 0 GROUP BY wallet, day),
blue AS (SELECT day, CAST(ask AS DOUBLE) AS v FROM ({FX_HISTORY_LOAD_SQL}) WHERE kind = '{DOLLAR_KIND}' AND ask > 0),
monthly AS (
    SELECT date_trunc('month', day) AS m, arg_max(CAST(monthly_pct AS DOUBLE), day) AS pct FROM ({INFLATION_LOAD_SQL}) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
rates AS (
    SELECT cal.day, coalesce(last_value(pct IGNORE NULLS) OVER (ORDER BY cal.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3.0) AS pct
    FROM cal LEFT JOIN monthly ON m = date_trunc('month', cal.day)),
infl AS (
    SELECT day, product(pow(1 + pct / 100, 1.0 / 30)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM rates),
valued AS (
    SELECT pay.*, f0.v AS f0, f1.v AS f1, b0.v AS b0, b1.v AS b1, i0.v AS i0, i1.v AS i1
    FROM pay ASOF JOIN fund f0 ON pay.wallet = f0.wallet AND pay.day >= f0.day
        ASOF JOIN fund f1 ON pay.wallet = f1.wallet AND pay.end_day >= f1.day
        ASOF JOIN blue b0 ON pay.day >= b0.day ASOF JOIN blue b1 ON pay.end_day >= b1.day
        JOIN infl i0 ON i0.day = pay.day JOIN infl i1 ON i1.day = pay.end_day)
SELECT plan_id, end_day, CAST(count(*) - 1 AS INTEGER) AS payments, sum(amount) AS paid_in, sum(amount * f1 / f0) AS fund_value,
    sum(amount * b1 / b0) AS dollar_value, sum(amount * i1 / i0) AS inflation_value
FROM valued GROUP BY plan_id, end_day HAVING min(k) = 0
"""
