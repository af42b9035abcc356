"""Mix documents of several sources to target weights.

Every source gets a budget of words. Where the budget exceeds the source, all
its documents are taken as often as they fit whole, and the rest of the budget
is filled by weighted sampling without replacement: each document draws an
exponential key whose rate is its quality weight, and documents are taken in
order of their keys until the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cauce.sources.store import materialize

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# How often a document may be repeated.
MAX_EPOCHS = 3.0
# Sampling weights of documents labelled good and bad; others weigh 1.
GOOD, BAD = 2.0, 0.5
# Rows that share one running sum; a source of any size is spread over many.
SPAN_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.0,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size; a row each) with each one's ``target``.

    Sources in order of their names, null last, take the weights in turn and
    split ``share`` of all sizes by them. No target exceeds ``max_epochs``
    times its source; what is cut off goes to the others by weight. Those cut
    are the first ones by size for their weight, so one sorted pass finds them.
    """
    size, weight, cap = F.col("source_size"), F.col("weight"), F.col("cap")
    by_name, all_rows = W.orderBy(F.col("source").asc_nulls_last()), W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    by_room = W.orderBy(cap / weight, F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = (sources.withColumn("weight", F.array(*map(F.lit, weights))[turn]).withColumn("cap", size * max_epochs)
              .withColumn("total", F.sum(size).over(all_rows) * share))
    left = F.col("total") - F.coalesce(F.sum(cap).over(by_room.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum(weight).over(by_room.rowsBetween(0, W.unboundedFollowing))
    cut = ranked.withColumn("cut", cap * weight_left <= left * weight)
    free = F.col("total") - F.coalesce(F.sum(F.when(F.col("cut"), cap)).over(all_rows), F.lit(0.0))
    free_weight = F.sum(F.when(~F.col("cut"), weight)).over(all_rows)
    return cut.withColumn("target", F.when(F.col("cut"), cap).otherwise(free * weight / free_weight)).select(
        "source", "source_size", "target")


def mix_sources(rows: DataFrame, key: str = "doc_id", quality: str | None = None, seed: int = 17,
                weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``rows`` (with ``source`` and ``size``) with ``source_size``, ``target``
    (both of the source), ``repeats`` and ``taken`` = size x repeats.

    A source's taken sizes differ from its target by half a document at most.
    ``quality`` names a column with sampling weights above 0. Results depend on
    the rows alone, so reruns agree. A null source is a source of its own; rows
    with null keys take part; repeated rows count each. Columns named like the
    new ones are replaced.
    """
    rows = rows.drop("source_size", "target", "repeats", "taken")
    n_spans = 64 + rows.count() // SPAN_ROWS
    # Uniform in (0, 1), from the row's content.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"`{key}`", "size"), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    rate = F.coalesce(F.col(quality), F.lit(1.0)) if quality else F.lit(1.0)
    keyed = rows.withColumn("__key", -F.log(draw) / rate)
    # Equal steps of exp(-key) cut each source into spans that follow its order.
    keyed = (keyed.withColumn("__span", F.floor((1 - F.exp(-F.col("__key"))) * n_spans))
             .withColumn("__name", F.coalesce("source", F.lit(""))).withColumn("__none", F.col("source").isNull()))
    span = ["__name", "__none", "__span"]
    spans = materialize(keyed.groupBy(*span).agg(F.first("source").alias("source"), F.sum("size").alias("span_size")), "spans")
    totals = spans.groupBy("__name", "__none").agg(F.first("source").alias("source"), F.sum("span_size").alias("source_size"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, max_epochs).select(
        F.coalesce("source", F.lit("")).alias("__name"), F.col("source").isNull().alias("__none"), "source_size", "target")
    earlier = W.partitionBy("__name", "__none").orderBy("__span").rowsBetween(W.unboundedPreceding, -1)
    before = spans.withColumn("before", F.coalesce(F.sum("span_size").over(earlier), F.lit(0))).join(targets, ["__name", "__none"])
    within = W.partitionBy(*span).orderBy("__key", f"`{key}`", "size").rowsBetween(W.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("__epochs") * F.col("source_size")
    middle = F.col("before") + F.col("__sum") - F.col("size") / 2
    mixed = (keyed.join(before.drop("source", "span_size"), span).withColumn("__sum", F.sum("size").over(within))
             .withColumn("__epochs", epochs).withColumn("repeats", F.col("__epochs") + F.when(middle < rest, 1).otherwise(0)))
    return mixed.withColumn("taken", F.col("size") * F.col("repeats")).select(
        *rows.columns, "source_size", "target", "repeats", "taken")


def with_quality(rows: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``quality_weight`` from the labels' 0 or 1, null if none."""
    weights = labels.groupBy(key).agg(F.when(F.max("quality") == 1, GOOD).when(F.max("quality") == 0, BAD).alias("quality_weight"))
    return rows.drop("quality_weight").join(weights, key, "left")


def take_mix(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that a mix to the sources' weights takes, each as many
    times as it is repeated, with the columns they had."""
    rows = materialize(documents.withColumns({"__row": F.monotonically_increasing_id(), "__size": word_count(F.col("text"))}), "documents-to-mix")
    sizes = materialize(with_quality(rows.select("__row", key, "source", F.col("__size").alias("size")), labels, key), "sizes")
    taken = mix_sources(sizes, key, "quality_weight").where("repeats > 0").select("__row", "repeats")
    return (rows.join(taken.withColumnRenamed("repeats", "__repeats"), "__row")
            .withColumn("__repeat", F.explode(F.sequence(F.lit(1), F.col("__repeats").cast("int")))).select(documents.columns))


def mixed_documents(spark, source_dir: str) -> DataFrame:
    """How many words of every document a mix to the sources' weights takes."""
    sizes = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    rows = materialize(with_quality(sizes, labels), "sizes")
    return mix_sources(rows, quality="quality_weight").select("doc_id", "size", "source_size", "target", "taken")
