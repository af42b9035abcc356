"""Continuous loads: landed feed files read with Structured Streaming and
applied to the stored tables micro-batch by micro-batch.

Each stream reads a landing location (a folder of Parquet files, or a glob)
with the feed's declared schema, and applies every micro-batch with the same
set-based policy as the batch load (``foreachBatch``). Progress lives in the
stream's checkpoint, so a stopped stream resumes where it left off. Every
policy is idempotent: a micro-batch that is re-run after a failure, or a payload
delivered twice, leaves the same rows. Payloads may arrive late, in parts or in
any order.

No watermark is used: backfilled payloads must still be applied, and the
state lives in the stored tables, not in the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cauce.sources.store import TableStore
from cauce.sources.tables import SCHEMAS

# Files taken per micro-batch, so one trigger never reads a whole backlog.
MAX_FILES_PER_TRIGGER = 64


def landing_of(source_dir: str, name: str) -> str:
    """A stream landing location that matches exactly one table file of a
    source folder (a streaming file source lists folders or patterns)."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_landing(spark: SparkSession, landing: str, schema: T.StructType,
                 max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Landed payload rows as a stream, with the feed's declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


BatchApplier = Callable[[TableStore, DataFrame, int], None]


def run_load(spark: SparkSession, feed: str, landing: str, store: TableStore, apply: BatchApplier,
             checkpoint: str, available_now: bool = True, max_files: int = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Start a stream that applies each micro-batch of ``feed`` payloads to
    ``store`` with ``apply(store, batch, batch_id)``.

    With ``available_now`` the stream processes what has landed and stops
    (the scheduled daily run); otherwise it keeps running.
    """
    stream = read_landing(spark, landing, SCHEMAS[feed], max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply(store, batch, batch_id)

    writer = stream.writeStream.queryName(f"{feed}_load").foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
