"""Declared schemas of the landed feeds and stored tables, and their readers.

Every feed is a JSON-array payload landed as rows, one row per array element,
with the element's position kept in ``pos`` and numbers still as text. Reading
with a declared schema (instead of inferring it) keeps the plan stable and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FUND_FEED = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("req_day", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fondo", T.StringType()),
    T.StructField("vcp", T.StringType()),
    T.StructField("patrimonio", T.StringType()),
    T.StructField("horizonte", T.StringType()),
])

FUND_NAV = T.StructType([
    T.StructField("wallet", T.StringType()),
    T.StructField("fund", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("nav", T.DecimalType(18, 6)),
    T.StructField("aum", T.DecimalType(20, 2)),
    T.StructField("horizon", T.StringType()),
])

WALLET_RULES = T.StructType([
    T.StructField("wallet", T.StringType()),
    T.StructField("wallet_order", T.LongType()),
    T.StructField("pattern", T.StringType()),
])

FX_FEED = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("compra", T.StringType()),
    T.StructField("venta", T.StringType()),
])

FX_POLLS = T.StructType([
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("compra", T.StringType()),
    T.StructField("venta", T.StringType()),
    T.StructField("fechaActualizacion", T.StringType()),
])

INFLATION_FEED = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("valor", T.StringType()),
])

DEPOSIT_FEED = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("entidad", T.StringType()),
    T.StructField("tnaClientes", T.StringType()),
    T.StructField("tnaNoClientes", T.StringType()),
])

PLANS = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("saver_id", T.LongType()),
    T.StructField("wallet", T.StringType()),
    T.StructField("capital", T.DoubleType()),
    T.StructField("contribution", T.DoubleType()),
    T.StructField("goal", T.DoubleType()),
    T.StructField("months", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

# Stored tables written by the loads.
FX_HISTORY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("bid", T.DecimalType(10, 2)),
    T.StructField("ask", T.DecimalType(10, 2)),
    T.StructField("mid", T.DecimalType(10, 2)),
])

FX_SNAPSHOT = T.StructType([
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("bid", T.DecimalType(10, 2)),
    T.StructField("ask", T.DecimalType(10, 2)),
    T.StructField("mid", T.DecimalType(10, 2)),
])

INFLATION = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("monthly_pct", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DEPOSIT_RATES = T.StructType([
    T.StructField("bank", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("rate_client", T.DecimalType(10, 4)),
    T.StructField("rate_other", T.DecimalType(10, 4)),
])

SCHEMAS: dict[str, T.StructType] = {
    "fund_feed": FUND_FEED,
    "fund_nav": FUND_NAV,
    "wallet_rules": WALLET_RULES,
    "fx_feed": FX_FEED,
    "fx_polls": FX_POLLS,
    "inflation_feed": INFLATION_FEED,
    "deposit_feed": DEPOSIT_FEED,
    "plans": PLANS,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed or stored table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
