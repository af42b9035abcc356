"""Stored tables: Parquet folders under one root on shared storage.

Without a table format that supports MERGE, each write policy maps to a plain
Spark write that never rewrites more than it must:

* first write wins: only new keys are appended (``mode("append")``);
* last write wins: the table is partitioned so that a load touches few
  partitions; these are written to a new version folder, and a list of versions
  then points to it;
* snapshots: each snapshot's elements are appended as one file.

No write replaces a file in place, so one that stops midway leaves the stored
rows readable, and a rerun completes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints
    (``spark.checkpoint.dir``). Raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/cauce-{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The table, or None when it has never been written."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(self.path(name))
            df.schema  # resolves the file listing
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """The table's ``schema`` columns. Files written before a column was
        added give null for it."""
        df = self.read(name, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.names)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` aren't stored yet, so that a replayed
        load adds nothing."""
        stored = self.read(name)
        self.append(name, df if stored is None else df.join(stored.select(*keys), list(keys), "left_anti"))

    def replace_partitions(self, name: str, df: DataFrame, part: str, replaced: Sequence[str] = ()) -> None:
        """Replace the partitions of column ``part`` that ``df`` holds, and those
        named in ``replaced`` even if ``df`` has no row for them.

        The rows go to a new version folder; the table's list of versions then
        gets one file that points the replaced partitions to it. A write that
        stops midway leaves the table as it was, and readers of the old
        versions aren't disturbed. Readers use :meth:`current`.
        """
        versions, version = f"{name}_versions", run_id()
        # Rebalancing splits large partitions over several tasks.
        df.hint("rebalance", part).write.partitionBy(part).parquet(f"{self.path(name)}/version={version}")
        written = self.read(f"{name}/version={version}")
        found = set() if written is None else {str(r[0]) for r in written.select(part).distinct().collect()}
        listed = self.read(versions)
        turn = 1 + (0 if listed is None else listed.agg(F.max("turn")).first()[0])
        rows = [(p, version if p in found else None, turn) for p in sorted(found | set(replaced))]
        if rows:
            self.append(versions, self.spark.createDataFrame(rows, "part string, version string, turn int").coalesce(1))

    def _latest(self, name: str) -> dict[str, str]:
        """The current version of each partition that holds rows."""
        listed = self.read(f"{name}_versions")
        if listed is None:
            return {}
        latest = listed.groupBy("part").agg(F.max_by("version", "turn").alias("version")).where("version is not null")
        return {r.part: r.version for r in latest.collect()}

    def current(self, name: str, part: str, schema: str | T.StructType | None = None,
                parts: Sequence[str] | None = None) -> DataFrame | None:
        """The latest version of each partition of a table written with
        :meth:`replace_partitions`, or of the partitions named in ``parts``;
        None when there is none. With a ``schema`` no file is opened to infer
        it, and files written before a column was added give null for it."""
        latest = self._latest(name)
        paths = [f"{self.path(name)}/version={v}/{part}={p}" for p, v in latest.items() if parts is None or p in parts]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", self.path(name))
        return (reader if schema is None else reader.schema(schema)).parquet(*paths).drop("version")

    def parts_without(self, name: str, part: str, column: str) -> list[str]:
        """Partitions whose current files lack ``column``. One file of each
        current version is opened."""
        latest = self._latest(name)
        lacking = {v for v in set(latest.values()) if column not in self.read(f"{name}/version={v}").columns}
        return sorted(p for p, v in latest.items() if v in lacking)

    def superseded_versions(self, name: str) -> list[str]:
        """Version folders that hold no current partition. Readers that began
        before the latest write may still use them; once those have ended, the
        folders can be deleted."""
        listed = self.read(f"{name}_versions")
        if listed is None:
            return []
        written = {r.version for r in listed.where("version is not null").select("version").distinct().collect()}
        return sorted(f"{self.path(name)}/version={v}" for v in written - set(self._latest(name).values()))

    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute ``df`` once into a fresh folder under the checkpoint folder and
    return it read back.

    Used for small intermediates that a job reads several times (a panel's
    observations, the loaded dollar history, the wallets' rates): later reads
    scan the written files instead of recomputing the plan, and the lineage is
    cut, so a lost executor re-reads files rather than recomputing upstream.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_run_root(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
