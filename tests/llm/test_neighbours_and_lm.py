"""Neighbour graphs against brute force; the language model against direct counts."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cauce.llm.gru_lm import ROUNDS, Network, _sorted_runs, _sum_runs, _words, choose_units, score_documents, score_units, windows
from cauce.llm.neighbours import build_graph, build_index, nearest, search_graph, usable_vectors


def test_neighbours_against_brute_force(table):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[0]  # a third are copies
    vectors[5], vectors[6, 3], vectors[7, 0] = 0, np.nan, np.inf
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1.0]), (9002, [None] * 16), (None, [1.0] * 16)]
    usable = usable_vectors(table(rows, "id long, embedding array<float>"), "id", "embedding")
    found = nearest(build_index(usable), usable.where("id % 50 = 0")).collect()
    ids = np.array([i for i in range(3000) if i not in (5, 6, 7)])
    hits = 0
    for query in range(0, 3000, 50):
        score = vectors[ids].astype(float) @ vectors[query].astype(float)
        order = [ids[i] for i in np.lexsort((ids, -score)) if ids[i] != query][:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert own == sorted(own, key=lambda r: (-r.score, r.id))
        hits += len({r.id for r in own} & set(order))
    assert hits >= 0.9 * 20 * 60
    assert nearest(build_index(usable.where("false")), usable.where("false")).count() == 0


def test_recall_in_a_large_graph():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(8500, 12)) @ rng.normal(size=(12, 32)) + 0.5 * rng.normal(size=(8500, 32))).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points, queries = points[:8000], points[8000:]
    order, links = build_graph(points, 0)
    found = order[search_graph(points[order], links, queries)[:, :20]]
    best = np.argsort(-queries @ points.T, 1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(best, found)]) >= 0.95


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    flat = rng.normal(0, 0.3, Network().flat.size).astype(np.float32)
    before, units = rng.integers(0, 256, (2, 5, 4))
    before[2] = 0

    def value(weights):
        network, state, total = Network(weights), np.zeros((32, 4), np.float32), 0.0
        for x, y in zip(before, units):
            state = network.step(state * (x != 0), network.parts["read"][x].T)[0]
            total += network.log_probabilities(state.T, y).sum()
        return total / units.size

    _, read, rows, rest = Network(flat).gradient(np.zeros((32, 4), np.float32), before, units)
    slope = np.zeros_like(flat)
    slope[:256 * 96].reshape(256, 96)[read] = rows
    slope[256 * 96:] = rest
    for i in np.argsort(-np.abs(slope))[::40][:12]:
        step = np.zeros_like(flat)
        step[i] = 0.01
        assert abs((value(flat + step) - value(flat - step)) / 0.02 - slope[i]) < 2e-3


def test_slopes_of_a_unit_are_summed_over_all_its_places():
    rng = np.random.default_rng(4)
    units = np.concatenate([np.repeat([7, 4095], [300, 9]), rng.integers(0, 4096, 2000), np.repeat(np.arange(8), np.arange(1, 9))])
    rng.shuffle(units)
    slopes = rng.normal(size=(len(units), 5))
    expected = np.zeros((4096, 5))
    np.add.at(expected, units, slopes)
    order, found, starts = _sorted_runs(units)
    assert found.tolist() == sorted(set(units.tolist()))
    assert np.allclose(_sum_runs(slopes[order], starts), expected[found])


def test_score_equals_a_plain_evaluation():
    """Documents scored together against one at a time, word by word."""
    rng = np.random.default_rng(3)
    network = Network.from_counts(rng.integers(0, 50, 256).astype(float))
    network.flat[:] += rng.normal(0, 0.3, len(network.flat)).astype(np.float32)
    read, recur, classes, members = (network.parts[x].astype(float) for x in ("read", "recur", "classes", "members"))
    sizes = np.array([3, 1, 40, 7, 1, 12])
    units = rng.integers(1, 256, sizes.sum()).astype(np.uint16)
    units[np.cumsum(sizes) - 1] = 0
    expected, at = [], 0
    for size in sizes:
        state, before, total = np.zeros(32), 0, 0.0
        for unit in units[at:at + size].tolist():
            own, old = np.split(read[before], 3), np.split(state @ recur, 3)
            keep, reset = (1 / (1 + np.exp(-own[i] - old[i])) for i in (0, 1))
            state = keep * state + (1 - keep) * np.tanh(own[2] + reset * old[2])
            for table, chosen in ((classes, unit // 16), (members[unit // 16], unit % 16)):
                out = np.exp(np.append(state, 1) @ table)
                total += math.log10(out[chosen] / out.sum())
            before = unit
        expected.append(total)
        at += size
    assert np.allclose(score_units(network, units, sizes), expected, rtol=1e-4)


def test_training_reads_every_token():
    for tokens in (1, 63, 5000, 6143, 6145, 400_001, 3_000_000):
        seen = np.zeros(tokens, int)
        for turn in range(ROUNDS):
            for window in windows(tokens, turn):
                np.add.at(seen, window, 1)
        assert seen.min() >= 1
        assert tokens < 400_000 or seen.mean() < 1.05  # a large text is read once


def test_frequent_words_are_units_of_their_own(table):
    rows = [(i, i % 64, 100 + i if i < 1000 else 1 + i % 3, True) for i in range(3000)]
    units = choose_units(table(rows, "hash long, pool int, total long, first boolean"))
    assert units.own.tolist() == list(range(1000))
    assert units.counts.sum() == units.tokens == sum(r[2] for r in rows)
    hashes, pools, totals = (np.array([r[i] for r in [(-1, 0, 0), *rows]]) for i in range(3))
    unit, share = units.of_words(hashes, pools, totals)
    assert len(set(unit[1:1001])) == 1000 and not share[1:1001].any()
    sums = np.bincount(unit[1001:], 10 ** share[1001:])[units.first_pool:]
    assert len(sums) == 64 and (sums < 1).all() and (sums > 0.6).all()  # the rest is for new words


def test_blocks_are_written_without_whole_values_in_buffers(spark, table):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.rglob("*.parquet"))
    score_documents(table([(1, "a b", False), (2, "b", True)], "doc_id long, text string, test boolean"), F.col("test"))
    written = [pq.ParquetFile(p).metadata for p in set(folder.rglob("*.parquet")) - before]
    groups = [m.row_group(i) for m in written for i in range(m.num_row_groups)]
    assert groups and {g.column(i).compression for g in groups for i in range(g.num_columns)} == {"ZSTD"}


def test_words_are_split_at_ascii_white_space():
    texts = ["", None, " \n", "\tA b\x0b\x0cC ", "\u00d1 x\x1cy\x85 z\u2003", "a\x00 B", "x\r\nX"]
    found = _words(pa.array(texts)).to_pylist()
    assert [[w.encode() for w in x] for x in found] == [[*(t or "").encode().lower().split(), b""] for t in texts]


def test_scores_of_documents(table):
    rng = random.Random(7)
    kinds = [[f"{a}{i}" for i in range(60)] for a in "pq"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=rng.randrange(5, 60))) for i in range(400)] + [None, "", "New WORDS only", "P1 p1 É é"]
    rows = [(i, t, i % 5 == 1 or i == 402) for i, t in enumerate(texts)]
    docs = table([*rows, rows[0], (None, "p1", False)], "doc_id long, text string, test boolean").coalesce(1)
    found = score_documents(docs, F.col("test")).collect()
    words = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for _, t, held in [*rows, rows[0], (None, "p1", False)] if not held for w in words(t))
    n, v = sum(counts.values()), len(counts)
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + 2
    for i, text, held in rows:
        r, own = by_id[i], words(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # it learns that texts keep to one kind
    assert score_documents(docs.where("false"), F.col("test")).count() == 0
