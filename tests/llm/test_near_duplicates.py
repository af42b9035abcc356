"""Fingerprints and their components against direct computations."""

import random

import numpy as np
import xxhash

from cauce.llm.components import connected_components
from cauce.llm.simhash import gray_rank, link_fingerprints, near_duplicates, near_links, text_fingerprint


def brute_components(codes, max_bits):
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def clustered_codes(rng, n):
    centres = [rng.getrandbits(64) for _ in range(n // 12)]
    codes = {0, (1 << 64) - 1}
    while len(codes) < n:
        c = rng.choice(centres)
        for _ in range(rng.randrange(7)):
            c ^= 1 << rng.randrange(64)
        codes.add(c)
    return sorted(codes)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One TWO three\tfour five\n six two  three É four five"
    words = ["one", "two", "three", "four", "five", "six", "two", "three", "É", "four", "five"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), seed=42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert text_fingerprint(text) % (1 << 64) == bits
    assert text_fingerprint("A b") % (1 << 64) == xxhash.xxh64_intdigest(b"a b", seed=42)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_search_connects_what_brute_force_connects():
    rng = random.Random(3)
    codes = np.array(clustered_codes(rng, 400), np.uint64)
    buckets = codes % np.uint64(3)
    order = np.lexsort((gray_rank(codes), buckets))
    codes, buckets = codes[order], buckets[order]
    a, b = near_links(codes, buckets, 4)
    assert (buckets[a] == buckets[b]).all()
    for bucket in range(3):
        own = [int(c) for c in codes[buckets == bucket]]
        label = brute_components(own, 4)
        links = [(int(codes[i]), int(codes[j])) for i, j in zip(a, b) if buckets[i] == bucket]
        assert all(label[x] == label[y] for x, y in links)
        joined = {c: c for c in own}
        for _ in own:
            for x, y in links:
                joined[x] = joined[y] = min(joined[x], joined[y])
        assert joined == label


def test_links_across_buckets(table):
    rng = random.Random(4)
    codes = clustered_codes(rng, 300)
    label = brute_components(codes, 4)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    found = {r.node % (1 << 64): r.root % (1 << 64) for r in link_fingerprints(table([(c,) for c in signed], "code long")).collect()}
    groups = {}
    for c in codes:
        groups.setdefault(label[c], set()).add(found.get(c, c))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_components_of_chains_stars_and_loops(table):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = table([*chain, *chain[:3], *((5, i) for i in range(6, 30)), (2, 2), (None, 3), (200, 201)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 30)}, 200: 200, 201: 200}


def test_documents(table):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(600)]
    long = " ".join(words)
    other = " ".join(reversed(words))
    rows = [(9, long), (4, long.upper()), (7, long + " end"), (3, other), (3, other), (None, long), (5, None), (6, "  "), (None, "alone")]
    docs = table([(i, t, "x") for i, t in rows], "doc_id long, text string, Fingerprint string")
    found = near_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in found if r.text != "alone") == [
        (False, 3, 3), (False, 3, 3), (False, 4, 4), (False, 5, 5), (False, 6, 5), (False, 7, 4), (False, 9, 4), (True, 0, 4)]
    assert sorted(r.component_id or 0 for r in found if r.is_first) == [0, 3, 4, 5]
    assert near_duplicates(docs.where("false")).count() == 0
