"""Fingerprints estimate the generalised Jaccard similarity of word pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cauce.llm.weighted_fingerprints import fingerprints, likeness


def similarity(a, b):
    bags = [Counter(zip(t.split(), t.split()[1:] + [""])) for t in (a, b)]
    keys = bags[0] | bags[1]
    return sum(min(x[k] for x in bags) for k in keys) / sum(max(x[k] for x in bags) for k in keys)


def test_likeness_estimates_similarity(table):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    pairs, exact = [], []
    for i in range(40):
        a = " ".join(rng.choices(words, k=80))
        b = a[:rng.randrange(20, 200)] + " " + " ".join(rng.choices(words, k=40))
        pairs += [(i, 0, a), (i, 1, b)]
        exact.append(similarity(a, b))
    found = fingerprints(table(pairs, "id long, side int, text string"), ["id", "side"], samples=64)
    sides = [found.where(F.col("side") == s).select("id", F.col("fingerprint").alias(f"f{s}")) for s in (0, 1)]
    near = [r.near for r in sides[0].join(sides[1], "id").select("id", likeness(F.col("f0"), F.col("f1")).alias("near")).orderBy("id").collect()]
    assert max(abs(n - e) for n, e in zip(near, exact)) < 0.25  # four standard deviations
    assert abs(sum(near) - sum(exact)) / 40 < 0.04


def test_odd_texts(table):
    texts = [None, "", " \n", "one", "one", "a b a b", "x " * 20_000]
    rows = fingerprints(table(list(enumerate(texts)), "id long, text string"), ["id"]).orderBy("id").collect()
    prints = [r.fingerprint for r in rows]
    assert prints[0] == prints[1] == prints[2] == [0] * 32 and prints[3] == prints[4] != prints[5]
    assert fingerprints(table([], "id long, text string"), ["id"]).count() == 0
