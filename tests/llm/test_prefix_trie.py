"""The sharded trie must equal one built in a plain loop; all turns are made up for the test."""

import hashlib
import random

import pytest

from cauce.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def expected(turns, extra=()):
    said = {c: [] for c in [*extra, *(t[0] for t in turns)] if c is not None}
    for c, turn, role, text, _ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if c is not None:
            said[c].append((role or "", text or ""))
    members = {}
    for c, path in said.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    result = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(said[c]) == len(path)))
        result.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves), saved,
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def turns():
    """Few different turns, so that openings recur; one conversation has 130 copies."""
    rng = random.Random(2)
    texts = ["a b", "c", None, "d e f", ""]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(texts), "x") for c in range(200) for t in range(rng.randrange(1, 6))]
    rows += [(1000 + c, t, "user", f"w{t} w", "x") for c in range(130) for t in range(3)]
    return rows + [(900, None, "user", "first", "x"), (900, 0, "user", "then", "x"), (None, 0, "user", "nobody's", "x")]


@pytest.mark.parametrize("shard_size", [10, 10_000])
def test_nodes_equal_a_plain_trie(table, turns, shard_size, monkeypatch):
    monkeypatch.setattr("cauce.llm.prefix_trie.SHARD_CONVERSATIONS", shard_size)
    ids = table([(5000,), (5001,), (3,)], "conv_id long")
    found = prefix_trie(table(turns, SCHEMA), ids).collect()
    assert sorted(map(tuple, found), key=str) == expected(turns, [5000, 5001])


def test_no_conversations(table):
    assert prefix_trie(table([], SCHEMA)).count() == 0
