"""Keyed-table write policies expressed as set operations.

The feeds are applied in a fixed order (fetch time, then position). Every
policy here is written so that the result equals applying the batches one by
one in that order, but computed in one pass with aggregates that combine
map-side (``min_by``/``max_by`` over a struct ordering key), so a hot key is
pre-aggregated before the shuffle instead of being sorted in one task.

* first write wins (``first_per_key`` + ``insert_if_absent``)
* last write wins (``last_per_key`` + ``upsert``)
* last write wins with audit times (``upsert_audited``)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ordering key."""
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*others), _order_key(order)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ordering key."""
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), _order_key(order)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def new_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (NULL keys never
    match, as in a unique index)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[str | Column]) -> DataFrame:
    """First write wins: the new keys of ``batch``, first row per key by
    ``order``. Stored rows never change, so only these rows need appending."""
    first = first_per_key(batch, keys, order)
    return new_keys(target, first, keys).select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str | Column]) -> DataFrame:
    """Last write wins: the whole table after applying ``batch``."""
    last = last_per_key(batch, keys, order).select(*target.columns)
    kept = target.join(last.select(*keys), list(keys), "left_anti")
    return kept.unionByName(last)


def upsert_audited(target: DataFrame, batch: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                   position: str, load_time: str) -> DataFrame:
    """Last write wins with audit times.

    ``batch`` carries a ``load_time`` column (the time of the load that offered
    the row) and the row's ``position`` in its load. ``created_at`` is the first
    load that offered the key and ``updated_at`` the last one, even with an
    unchanged value; the value is that of the last load's last position. The
    table keeps that position, so the result is the same however loads are cut
    into batches, repeated or reordered.
    """
    offered = batch.select(*keys, *value_cols, position, F.col(load_time).alias("created_at"), F.col(load_time).alias("updated_at"))
    merged = target.select(*offered.columns).unionByName(offered).groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols, position), F.struct("updated_at", position)).alias("_v"),
        F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"))
    return merged.select(*keys, "_v.*", "created_at", "updated_at")
