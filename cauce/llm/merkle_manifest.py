"""A Merkle tree over the documents of a dataset, with a proof for each one.

Documents are leaves in order of their ids, a tree for each group (such as a
language); the groups' top digests make one more tree, whose top signs the
whole dataset. A leaf's place in its tree is the number of smaller ids in the
group. It comes from compressed bitmaps of the ids, held as words of 64 ids,
and directories of how many ids lie before each word: a count of bits, without
sorting documents. Blocks of neighbouring places are then reduced to one digest
each, level by level, in arrays that the places index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cauce.operators.joins import small_side
from cauce.sources.store import materialize

# Tree levels that one task reduces at once, so 1,024 leaves.
BLOCK_LEVELS = 10
# Bits of an id below a bitmap word, then below each level of the directory, so
# that no window holds more than 2^22 rows of one group, however sparse the ids.
WORD_BITS, DIRECTORY_BITS = 6, (20, 42)
_PROOF = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined strings, in hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """A document's digest. Each value is preceded by its length in bytes, so
    that moving text between columns changes the digest; null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The top digest that ``leaf`` leads to along ``proof``."""
    return F.aggregate(proof, leaf, lambda below, sibling: digest(F.coalesce(sibling["left"], F.lit("")), below, F.coalesce(sibling["right"], F.lit(""))))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one string, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(F.coalesce(s["left"], F.lit("")), F.coalesce(s["right"], F.lit("")))), "")


def _counts_before(counts: DataFrame, bits: Sequence[int]) -> DataFrame:
    """Per ``tree`` and ``key``, the sum of ``n`` over smaller keys, level by
    level: within the keys that share their higher bits, then over those."""
    above = F.shiftright("key", bits[0]) if bits else F.lit(0).cast("long")
    order = W.partitionBy("tree", "above").orderBy("key").rowsBetween(W.unboundedPreceding, -1)
    counts = counts.withColumn("above", above).withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    if not bits:
        return counts.select("tree", "key", "before")
    upper = counts.groupBy("tree", F.col("above").alias("key")).agg(F.sum("n").alias("n"))
    upper = _counts_before(upper, [b - bits[0] for b in bits[1:]]).select("tree", F.col("key").alias("above"), F.col("before").alias("earlier"))
    return counts.join(upper, ["tree", "above"]).select("tree", "key", (F.col("before") + F.col("earlier")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of smaller ids in the ``tree``, and
    ``leaves``, the number of distinct ids in it."""
    leaves = leaves.withColumn("key", F.shiftright("id", WORD_BITS)).withColumn("bit", F.col("id").bitwiseAND((1 << WORD_BITS) - 1).cast("int"))
    words = leaves.groupBy("tree", "key").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("word")).withColumn("n", F.bit_count("word").cast("long"))
    words = materialize(words, "id-bitmaps")
    sizes = words.groupBy("tree").agg(F.sum("n").alias("leaves"))
    directory = _counts_before(words.select("tree", "key", "n"), [b - WORD_BITS for b in DIRECTORY_BITS])
    lower_bits = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    smaller = F.bit_count(F.col("word").bitwiseAND(lower_bits))
    return (leaves.join(words.drop("n").join(directory, ["tree", "key"]), ["tree", "key"]).join(small_side(sizes), "tree")
            .withColumn("place", F.col("before") + smaller).drop("key", "bit", "word", "before"))


def _levels(places: list[int], digests: list[str], count: int, height: int) -> list[list[str]]:
    """The levels of a block's subtree, from its leaves to its top, ``height``
    more at most. Of leaves with the same place the smallest digest counts."""
    slots: list[str | None] = [None] * (1 + max(p % (1 << height) for p in places))
    for place, leaf in zip(places, digests):
        at = place % (1 << height)
        slots[at] = leaf if slots[at] is None else min(slots[at], leaf)
    levels = [slots]
    for _ in range(min(height, (count - 1).bit_length())):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def prove(nodes: DataFrame, most: int, height: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with the ``top`` digest of their ``tree`` and the ``proof`` that
    leads there: the siblings at each level, null where there are none. Also
    the trees' tops alone, as ``tree`` and ``leaf``.

    ``nodes`` have ``tree``, ``place`` (from 0, without gaps), ``leaves`` (the
    tree's number of places, ``most`` at the largest) and ``leaf``. Other
    columns stay. A task reduces ``height`` levels at once.
    """
    if most <= 1:
        return nodes.withColumn("top", F.col("leaf")).withColumn("proof", F.array().cast(_PROOF)), nodes.select("tree", "leaf")
    block = F.shiftright("place", height)
    nodes = nodes.withColumn("block", block)

    def reduce_block(rows: pa.Table) -> pa.Table:
        count = rows["leaves"][0].as_py()
        top = _levels(rows["place"].to_pylist(), rows["leaf"].to_pylist(), count, height)[-1][0]
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "leaves": pa.array([-(-count // (1 << height))]), "leaf": [top]})

    blocks = nodes.select("tree", "block", "place", "leaves", "leaf").groupBy("tree", "block").applyInArrow(
        reduce_block, "tree string, place long, leaves long, leaf string")
    above, tops = prove(materialize(blocks, "tree-blocks"), -(-most // (1 << height)), height)
    above = above.select("tree", F.col("place").alias("block"), "top", F.col("proof").alias("upper"))

    def add_proofs(rows: pa.Table, upper: pa.Table) -> pa.Table:
        places = rows["place"].to_pylist()
        levels = _levels(places, rows["leaf"].to_pylist(), rows["leaves"][0].as_py(), height)
        rest, top, proofs = upper["upper"][0].as_py(), upper["top"][0].as_py(), []
        for place in places:
            at, proof = place % (1 << height), []
            for level in levels[:-1]:
                other = level[at ^ 1] if at ^ 1 < len(level) else None
                proof.append({"left": other if at & 1 else None, "right": None if at & 1 else other})
                at >>= 1
            proofs.append(proof + rest)
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return rows.append_column("top", pa.array([top] * len(places), pa.string())).append_column("proof", pa.array(proofs, kind))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", top string, proof {_PROOF}"
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(add_proofs, schema).drop("block"), tops


def signed_documents(leaves: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """The Merkle tree of a dataset: ``leaves`` with ``subroot``, the top digest
    of their group, ``root``, that of the dataset, and ``proof``, which leads
    from ``leaf`` to ``root`` (see :func:`fold`).

    ``leaves`` have an integer ``id``, a ``group`` and a ``leaf`` digest; other
    columns stay. Groups are ordered by their text, null first. An id stands
    for one document: rows that repeat it share a place, where the smallest
    digest counts, so copies lead to the root and other rows don't. Rows
    without an id aren't in the tree; their new columns are null.
    """
    # A tree's name keeps the order of the groups and is never null.
    leaves = materialize(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))), "leaves")
    placed = materialize(with_places(leaves.where("id is not null")), "placed-leaves")
    most = placed.agg(F.max("leaves")).first()[0] or 0
    proven, tops = prove(placed, most, height)
    # A row per group, few enough to be ordered in one task.
    tops = tops.groupBy("tree").agg(F.min("leaf").alias("leaf"))
    count = tops.count()
    ranked = tops.select(F.lit("").alias("tree"), (F.row_number().over(W.orderBy("tree")) - 1).cast("long").alias("place"),
                         F.lit(count).cast("long").alias("leaves"), "leaf", F.col("tree").alias("of"))
    roots = materialize(prove(ranked, count, height)[0], "roots").select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last"))
    found = (proven.join(small_side(roots), "tree").withColumn("proof", F.concat("proof", "last")).withColumnRenamed("top", "subroot")
             .drop("tree", "place", "leaves", "last"))
    return found.unionByName(leaves.where("id is null").drop("tree"), allowMissingColumns=True)
