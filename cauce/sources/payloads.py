"""Reading raw feed payloads as landed: one JSON array of flat objects per file.

A fetcher lands each response body as its own file, in folders that carry the
request (for example ``kind=blue/`` or ``req_day=2025-01-02/``). Reading keeps
the element's position in its array, because payload order decides which
element a wallet takes and which duplicate wins. Numbers are read as text and
parsed later with ``try_cast``, so a malformed number never fails a load.

Each file is read whole (``wholetext``) as one row and the array is exploded
with its positions; files are spread over tasks like any other input, so
landing folders of any size are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _elements(element_fields: T.StructType) -> Column:
    """The array in ``body``; null if there is none, as in an error message."""
    parsed = F.from_json(F.col("body"), T.ArrayType(_as_text(element_fields)))
    return F.when(F.ltrim(F.col("body")).startswith("["), parsed)


def read_payload_files(spark: SparkSession, path: str, folders: str | None = None) -> DataFrame:
    """One row per landed file: its folder columns, ``source_file``,
    ``landed_at`` (the file's modification time) and the raw ``body``. The
    folder columns' types are inferred unless ``folders`` declares them."""
    reader = spark.read.option("wholetext", True)
    raw = (reader if folders is None else reader.schema(f"value string, {folders}")).text(path)
    folders = [c for c in raw.columns if c != "value"]
    return raw.select(*folders, F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("landed_at"),
                      F.col("value").alias("body"))


def payload_status(files: DataFrame, element_fields: T.StructType) -> DataFrame:
    """Per landed file its folder columns, ``source_file``, the element count
    and ``status``: ``ok``, ``empty`` (an empty array) or ``malformed`` (not a
    JSON array of objects)."""
    arr = _elements(element_fields)
    return files.select(
        *[c for c in files.columns if c != "body"],
        F.when(arr.isNull(), F.lit("malformed")).when(F.size(arr) == 0, F.lit("empty")).otherwise(F.lit("ok"))
        .alias("status"),
        F.coalesce(F.size(arr), F.lit(0)).alias("elements"))


def explode_payloads(files: DataFrame, element_fields: T.StructType) -> DataFrame:
    """One row per array element: the file's columns (without the body),
    ``pos`` (0-based position in the array) and the element's fields as text.
    Empty and malformed files give no rows."""
    arr = _elements(element_fields)
    keep = [c for c in files.columns if c != "body"]
    return (files.select(*keep, F.posexplode(arr).alias("pos", "_e"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "_e.*"))


def read_json_payloads(spark: SparkSession, path: str, element_fields: T.StructType) -> DataFrame:
    """Landed JSON-array payload files as element rows with positions."""
    return explode_payloads(read_payload_files(spark, path), element_fields)


# Fields the feeds' array elements carry.
FUND_ELEMENT = T.StructType([T.StructField(n, T.StringType()) for n in ("fondo", "vcp", "patrimonio", "horizonte")])
FX_HISTORY_ELEMENT = T.StructType([T.StructField(n, T.StringType()) for n in ("fecha", "compra", "venta")])
FX_POLL_ELEMENT = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("nombre", "compra", "venta", "fechaActualizacion")])
INFLATION_ELEMENT = T.StructType([T.StructField(n, T.StringType()) for n in ("fecha", "valor")])
DEPOSIT_ELEMENT = T.StructType([T.StructField(n, T.StringType()) for n in ("entidad", "tnaClientes", "tnaNoClientes")])
