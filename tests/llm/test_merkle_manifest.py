"""The distributed tree must equal one built in a plain loop."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cauce.llm.merkle_manifest import fold, leaf_digest, siblings, signed_documents

SCHEMA = "id long, group string, text string, note string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of ``nodes`` and each one's siblings, from the bottom up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            proofs[i] += nodes[a ^ 1] if a ^ 1 < len(nodes) else ""
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [a // 2 for a in at]
    return nodes[0], proofs


def expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, group, text, _ in rows:
        groups.setdefault(group, {})[i] = h(field(i), field(group), field(text))
    tops = {g: climb([docs[i] for i in sorted(docs)]) for g, docs in groups.items()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = climb([tops[g][0] for g in order])
    return {(g, i): (groups[g][i], tops[g][0], root, h(tops[g][1][n] + upper[order.index(g)]))
            for g in groups for n, i in enumerate(sorted(groups[g]))}


def sign(table, rows, height=10):
    docs = table(rows, SCHEMA).withColumn("leaf", leaf_digest(F.col("id"), F.col("group"), F.col("text")))
    signed = signed_documents(docs, height).withColumn("folded", fold(F.col("leaf"), F.col("proof")))
    return signed.withColumn("proof", F.sha2(siblings(F.col("proof")), 256)).collect()


@pytest.fixture(scope="module")
def rows():
    """Groups of several sizes, one larger than two levels of blocks of four,
    with dense, sparse and negative ids."""
    made = [(i * 3, "en", f"text {i}", "kept") for i in range(70)]
    made += [(i, None, None if i % 2 else "é", "kept") for i in range(9)]
    made += [(i * 10**17, "é", "", "kept") for i in range(-3, 5)]
    return made + [(5, "", "lone", "kept"), (6, "ab", "one", "kept"), (7, "ab", "two", "kept")]


@pytest.mark.parametrize("height", [2, 10])
def test_tree_equals_a_plain_one(table, rows, height):
    found = sign(table, rows, height)
    assert {(r.group, r.id): (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root and r.note == "kept" for r in found)


def test_repeated_and_missing_ids(table):
    rows = [(1, "a", "x", None), (1, "a", "x", None), (2, "a", "y", None), (2, "a", "z", None), (None, "a", "x", None)]
    found = sign(table, rows)
    assert len(found) == 5
    by_text = {(r.id, r.text): r for r in found}
    assert by_text[None, "x"].root is None and by_text[1, "x"].folded == by_text[1, "x"].root
    assert sorted(by_text[2, t].folded == by_text[2, t].root for t in "yz") == [False, True]


def test_single_document_and_empty_table(table):
    only = sign(table, [(4, None, "x", None)])[0]
    assert only.leaf == only.subroot == only.root == only.folded
    assert sign(table, []) == []
