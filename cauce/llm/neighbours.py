"""Approximate nearest neighbours by inner product with hierarchical navigable
small-world graphs.

Vectors are dealt out over shards by their id. Each shard gets a graph of its
own, kept as one row of flat arrays, and every query searches every shard; the
best of all shards' finds are the result. Equal vectors of a shard are one
point of its graph, so copies can't crowd out a point's other links.

Graphs are built and searched for many points at once. The largest inner
product becomes the nearest point when every vector gets one more component
that makes all lengths equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cauce.sources.store import materialize

NEIGHBOURS = 20
# Links of a point on the upper levels; twice as many on the lowest.
LINKS = 16
# Candidates kept in sight while building and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 48, 128
# At least so many shards, and more beyond so many vectors each: the larger a
# graph, the more of the nearest points a search of this width misses.
SHARDS, SHARD_ROWS = 12, 20_000
# Queries searched together, and points added together.
BATCH, WAVE = 512, 2000
# Queries that meet a shard's graph in one group.
QUERY_BLOCK = 20_000

INDEX = "shard int, n int, width int, points binary, levels array<int>, links array<binary>, ids array<array<long>>"


def _similar(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own candidates; -1 ids give none."""
    found = np.matmul(points[ids], queries[:, :, None])[:, :, 0]
    found[ids < 0] = -np.inf
    return found


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar points found from each query's ``entry``
    points (rows of ids), best first, and their inner products."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column takes the -1 of missing links
    seen[:, -1] = True
    seen[rows[:, None], entry] = True
    ids = np.full((len(queries), max(width, entry.shape[1])), -1, np.int64)
    ids[:, :entry.shape[1]] = entry
    near = _similar(points, ids, queries)
    done = ids < 0
    active = rows
    while len(active):
        ahead = np.where(done[active], -np.inf, near[active])
        best = ahead.argmax(1)
        go = ahead[np.arange(len(active)), best] > -np.inf
        active, best = active[go], best[go]
        if not len(active):
            break
        done[active, best] = True
        new = links[ids[active, best]].astype(np.int64)
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        all_ids = np.concatenate([ids[active], new], 1)
        all_near = np.concatenate([near[active], _similar(points, new, queries[active])], 1)
        all_done = np.concatenate([done[active], new < 0], 1)
        top = np.argpartition(-all_near, ids.shape[1] - 1, 1)[:, :ids.shape[1]]
        ids[active], near[active], done[active] = (np.take_along_axis(x, top, 1) for x in (all_ids, all_near, all_done))
    order = np.argsort(-near, 1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def choose_links(points: np.ndarray, near: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates: first those more similar to the
    point than to any one chosen before, so that links lead in all directions,
    then the nearest of the others."""
    order = np.argsort(-near, 1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    spread = points[ids]
    between = np.matmul(spread, spread.transpose(0, 2, 1))
    shade = np.full(ids.shape, -np.inf, np.float32)
    chosen = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        chosen[:, j] = (ids[:, j] >= 0) & (near[:, j] > shade[:, j]) & (chosen.sum(1) < most)
        shade = np.where(chosen[:, j, None], np.maximum(shade, between[:, j]), shade)
    rank = np.where(ids < 0, 2, ~chosen).astype(np.int8)
    return np.take_along_axis(ids, np.argsort(rank, 1, kind="stable")[:, :most], 1)


def _link_back(points: np.ndarray, links: np.ndarray, source: np.ndarray) -> None:
    """Add the reverse of the links of the ``source`` points; a point with too
    many keeps the best choice of its old links and the nearest new ones."""
    most = links.shape[1]
    to, back = links[source].ravel().astype(np.int64), np.repeat(source, most)
    back, to = back[to >= 0], to[to >= 0]
    near = np.einsum("ij,ij->i", points[to], points[back])
    order = np.lexsort((-near, to))
    to, back = to[order], back[order]
    target, first, count = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(first, count)
    new = np.full((len(target), most), -1, np.int64)
    kept = place < most
    new[np.repeat(np.arange(len(target)), count)[kept], place[kept]] = back[kept]
    for i in range(0, len(target), WAVE):
        t = target[i:i + WAVE]
        n = new[i:i + WAVE]
        n[(n[:, :, None] == links[t][:, None, :]).any(2)] = -1
        both = np.concatenate([links[t].astype(np.int64), n], 1)
        links[t] = choose_links(points, _similar(points, both, points[t]), both, most)


def build_graph(points: np.ndarray, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the points, by falling level, and for each level the links of
    the points that reach it: a flat array of positions in that order, -1 where
    none. Level 0 holds all points."""
    n = len(points)
    level = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    order = np.argsort(-level, kind="stable")
    points, level = points[order], level[order]
    sizes = [int((level >= k).sum()) for k in range(level[0] + 1)]
    links = [np.full((size, LINKS * (1 if k else 2)), -1, np.int32) for k, size in enumerate(sizes)]
    at = 0
    while at < n:
        wave = np.arange(at, min(n, at + max(64, min(at, WAVE))))
        entry = np.zeros((len(wave), 1), np.int64)
        for k in reversed(range(len(links))):
            here = wave[wave < sizes[k]]
            found = np.full((len(wave), BUILD_WIDTH), -1, np.int64)
            if at:
                for i in range(0, len(wave), BATCH):
                    ids, _ = beam_search(points, links[k], points[wave[i:i + BATCH]], entry[i:i + BATCH], BUILD_WIDTH if len(here) else 1)
                    found[i:i + BATCH, :ids.shape[1]] = ids
                entry = found[:, :1]
            if len(here):
                # Points added together don't find each other by the graph.
                beside = points[here] @ points[here].T
                np.fill_diagonal(beside, -np.inf)
                most = min(LINKS, len(here) - 1)
                peers = here[np.argpartition(-beside, most - 1, 1)[:, :most]] if most > 0 else np.zeros((len(here), 0), np.int64)
                ids = np.concatenate([found[:len(here)], peers], 1)
                for i in range(0, len(here), BATCH):
                    part = here[i:i + BATCH]
                    chosen = choose_links(points, _similar(points, ids[i:i + BATCH], points[part]), ids[i:i + BATCH], links[k].shape[1])
                    links[k][part, :chosen.shape[1]] = chosen
                _link_back(points, links[k], here)
        at = int(wave[-1]) + 1
    return order, links


def search_graph(points: np.ndarray, links: list[np.ndarray], queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """Positions of the points found nearest to each query, -1 beyond them."""
    found = []
    for i in range(0, len(queries), BATCH):
        part = queries[i:i + BATCH]
        entry = np.zeros((len(part), 1), np.int64)
        for level in reversed(links[1:]):
            entry, _ = beam_search(points, level, part, entry, 1)
        found.append(beam_search(points, links[0], part, entry, width)[0])
    return np.concatenate(found)


def _index_shard(rows: pd.DataFrame, most_ids: int) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    ids = rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    distinct, member = np.unique(vectors, axis=0, return_inverse=True)
    member = member.ravel()
    lengths = np.square(distinct, dtype=np.float64).sum(1)
    points = np.column_stack([distinct, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
    order, links = build_graph(points, int(rows["shard"].iloc[0]))
    # Of equal vectors only the smallest ids can be among the nearest.
    by_member = np.argsort(member, kind="stable")
    groups = np.split(ids[by_member], np.flatnonzero(np.diff(member[by_member])) + 1)
    return pd.DataFrame([{
        "shard": rows["shard"].iloc[0], "n": len(points), "width": distinct.shape[1], "points": points[order].tobytes(),
        "levels": [len(x) for x in links], "links": [x.tobytes() for x in links], "ids": [groups[i][:most_ids] for i in order]}])


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(index) or not len(queries):
        return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
    shard = index.iloc[0]
    points = np.frombuffer(shard["points"], np.float32).reshape(shard["n"], -1)
    links = [np.frombuffer(x, np.int32).reshape(size, -1) for x, size in zip(shard["links"], shard["levels"])]
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float32)
    found = search_graph(points, links, np.column_stack([asked, np.zeros(len(asked), np.float32)]), max(SEARCH_WIDTH, 2 * k))
    row, place = np.nonzero(found >= 0)
    near = found[row, place]
    score = np.concatenate([np.einsum("ij,ij->i", asked[row[i:i + 50_000]].astype(np.float64), points[near[i:i + 50_000], :-1].astype(np.float64))
                            for i in range(0, len(row), 50_000)])
    counts = np.fromiter((len(x) for x in shard["ids"]), np.int64, len(points))
    every = np.concatenate(list(shard["ids"]))
    first = np.cumsum(counts) - counts
    n = counts[near]
    ids = every[np.repeat(first[near], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    out = pd.DataFrame({"query_id": queries["id"].to_numpy()[np.repeat(row, n)], "id": ids, "score": np.repeat(score, n)})
    out = out[out["query_id"] != out["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows with an id and a vector that is finite, not
    zero, and of the most frequent length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def build_index(vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The shards' graphs of ``vectors`` (id, vector), a row each, stored."""
    shards = max(SHARDS, -(-vectors.count() // SHARD_ROWS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("shard").applyInPandas(lambda rows: _index_shard(rows, k + 1), INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each of the ``queries`` (id, vector) its ``k`` nearest indexed rows
    but itself: query_id, rank, id and score, the inner product. Equal scores
    rank by id; with fewer rows than ``k``, all are returned."""
    shards = index.select("shard")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.dropDuplicates(["id"]).withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))
    every = [r.shard for r in shards.collect()]
    if not every:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    asked = asked.withColumn("shard", F.explode(F.array(*map(F.lit, every))))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (spread.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(lambda i, q: _search_shard(i, q, k), "query_id long, id long, score double"))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark, source_dir: str, every: int = 20) -> DataFrame:
    """The nearest other embeddings of each one whose id ``every`` divides."""
    vectors = usable_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")
    found = nearest(build_index(vectors), vectors.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
