"""cauce: financial time-series analytics on Spark.

Loads fund prices, dollar quotes, monthly inflation and bank deposit rates from
landed JSON-array payloads into keyed tables without duplicates, aligns series of
different frequencies into daily panels, computes yields, rebased indices,
inflation-adjusted returns and return statistics, and evaluates savings
projections, fund rankings and goals over whole tables of savers' plans.

Layout:

* ``sources``   - table schemas and readers for landed feeds and stored tables.
* ``functions`` - column expressions (text cleaning, rounding, compounding).
* ``operators`` - DataFrame -> DataFrame building blocks (loads, alignment,
  inflation indices, performance, statistics, savings calculators, quotes).
* ``plans``     - the jobs: each takes ``(spark, source_dir)`` and returns the
  DataFrame a user asks for.
* ``streaming`` - Structured Streaming versions of the five feed loads.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
