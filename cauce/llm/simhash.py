"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most ``max_bits`` bits apart are linked. Two such fingerprints
agree wholly on some of ``max_bits + n`` blocks of bits, on ``n`` of them at
least, so rows are dealt out by every choice of n blocks and their values.
Within such a bucket, fingerprints sorted by their rank in Gray's order lie in
groups that share most bits. A group is a node of a tree and keeps the bits
that all its members share and its parent doesn't. A search walks from the
root, adds up the differences to the nodes' bits and leaves out a whole group
once they exceed the limit; it takes a whole group at once when no member can
exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.llm.components import connected_components
from cauce.llm.rows import add_columns
from cauce.sources.store import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Children of a tree's node.
FAN_OUT = 8
# Mean fingerprints of a bucket; with more, buckets share more blocks.
BUCKET_ROWS = 2048
# Fingerprints gathered before a task searches them, and (fingerprint, node)
# pairs it looks at together; a bucket is never cut.
SEARCH_ROWS, SEARCH_PAIRS = 100_000, 4_000_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles, as a signed 64-bit number."""
    parts = text.encode().lower().split() if text else []  # bytes: only A-Z change, only ASCII white space splits
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(df: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, fingerprint: str = "fingerprint",
                     keep: list[str] | None = None) -> DataFrame:
    """``df`` with the 64-bit fingerprint of each whole text: a bit is set
    where over half of its shingles' hashes have it. Texts with fewer words
    than a shingle are one shingle; null and empty texts get zero."""
    return add_columns(df, [text], [T.StructField(fingerprint, T.LongType())],
                       lambda: lambda texts: [[text_fingerprint(t, words) for t in texts]], keep)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's position in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of the buckets' trees from the roots down to the codes: first and
    past-the-last child, last code below, shared bits and which bits those are."""
    every = np.full(len(codes), ~np.uint64(0))
    levels = [(np.arange(len(codes)), np.arange(len(codes)), np.arange(len(codes)), codes, every)]
    ones, zeros = codes, codes
    while len(starts) < len(ones):
        sizes = np.diff(np.append(starts, len(ones)))
        groups = -(-sizes // FAN_OUT)
        first = np.repeat(starts, groups) + FAN_OUT * (np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups))
        ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first)
        past = np.append(first[1:], len(levels[-1][0]))
        levels.append((first, past, levels[-1][2][past - 1], ones, ~(ones ^ zeros)))
        starts = np.cumsum(groups) - groups
    return levels[::-1]


def near_links(codes: np.ndarray, buckets: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked codes: enough links to connect all codes of equal
    bucket that a chain of steps of at most ``max_bits`` bits connects. The
    codes must be distinct within a bucket and sorted by bucket and Gray rank."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(np.append(starts, len(codes)))
    levels = _tree(codes, starts)
    root = np.repeat(np.arange(len(starts)), sizes)
    work = np.cumsum(np.repeat(sizes, sizes))
    found = []
    at = 0
    while at < len(codes):
        end = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + SEARCH_PAIRS)))
        query, node = np.arange(at, min(end, len(codes))), root[at:end]
        apart, above = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for depth, (first, past, last, bits, shared) in enumerate(levels):
            apart = apart + np.bitwise_count((codes[query] ^ bits[node]) & shared[node] & ~above)
            near = (apart <= max_bits) & (last[node] > query)
            query, node, apart = query[near], node[near], apart[near]
            whole = apart + np.bitwise_count(~shared[node]) <= max_bits
            found.append((query[whole], last[node[whole]]))
            query, node, apart = query[~whole], node[~whole], apart[~whole]
            if depth + 1 == len(levels) or not len(query):
                break
            above = shared[node]
            children = past[node] - first[node]
            offset = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
            query, apart, above = (np.repeat(x, children) for x in (query, apart, above))
            node = np.repeat(first[node], children) + offset
        at = end
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n positions the least position that links reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, label[side], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def _bucket_links(max_bits: int):
    def search(frames: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(frames)
        buckets, codes = rows["bucket"].to_numpy(), rows["code"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(codes), buckets))
        buckets, codes = buckets[order], codes[order]
        label = least_reachable(len(codes), *near_links(codes, buckets, max_bits))
        linked = np.flatnonzero(label != np.arange(len(codes)))
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[label[linked]].view(np.int64)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            size += len(frame)
            held.append(frame)
            if size >= SEARCH_ROWS:  # search all but the last bucket, which may go on
                rows = pd.concat(held)
                open_ = rows["bucket"] == rows["bucket"].iloc[-1]
                if not open_.all():
                    yield search([rows[~open_]])
                held, size = [rows[open_]], 0
        if held:
            yield search(held)

    return run


def block_keys(code: Column, n_codes: int, max_bits: int) -> Column:
    """The buckets of a code: one for every choice of blocks that two codes at
    most ``max_bits`` bits apart must share. More codes share more blocks."""
    shared = 1
    while n_codes >> min(62, 64 * shared // (max_bits + shared)) > BUCKET_ROWS:
        shared += 1
    cuts = np.linspace(0, 64, max_bits + shared + 1).astype(int)
    masks = [sum(((1 << int(e - s)) - 1) << int(s) for s, e in chosen)
             for chosen in combinations(list(zip(cuts[:-1], cuts[1:])), shared)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root) for each of the distinct fingerprints ``code`` that has
    another within ``max_bits`` bits; equal roots are connected by such steps."""
    n = codes.count()
    dealt = codes.select("code", F.explode(block_keys(F.col("code"), n, max_bits)).alias("bucket"))
    links = (dealt.repartition("bucket").sortWithinPartitions("bucket")
             .mapInPandas(_bucket_links(max_bits), "a long, b long"))
    return connected_components(links, "fingerprint-links")


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``fingerprint``, ``component_id`` (the smallest ``key`` that
    links reach, the row's own included) and ``is_first`` (true for one row of
    each component, the one with the smallest key).

    Rows without a key take part; a component of such rows alone has the
    component_id null. Repeated rows are copies, of which one is the first.
    An empty table stays empty. Columns named like the new ones are replaced.
    """
    rows = add_fingerprints(df, text, words, keep=keep).drop("component_id", "is_first")
    rows = materialize(rows.withColumn("__row", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col(f"`{key}`").isNull(), F.col(f"`{key}`"), F.col("__row"))
    codes = materialize(rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min(order).alias("least")), "codes")
    roots = link_fingerprints(codes.select("code"), max_bits).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    first = rooted.groupBy("root").agg(F.min("least").alias("first"))
    of_code = rooted.join(first, "root").select(F.col("code").alias("fingerprint"), "first")
    found = rows.select("__row", "fingerprint").join(of_code, "fingerprint").select(
        "__row", F.col("first")[key].alias("component_id"), (F.col("first")["__row"] == F.col("__row")).alias("is_first"))
    return rows.join(found, "__row").drop("__row")


def document_components(spark, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it is in."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
