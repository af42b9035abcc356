"""Source budgets, URL rules and toxicity on small rows made up for the tests."""

import random

import numpy as np

from cauce.llm.source_mix import mix_sources, source_targets, take_mix
from cauce.llm.toxicity import fit_scorer, score_toxicity, train
from cauce.llm.url_filter import judge_urls


def water_filling(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing the excess again and again."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n for n in free if share[n] > most * sizes[n]}
        target |= {n: most * sizes[n] for n in over} if over else share
        free = free - over if over else set()
    return target


def test_targets_equal_repeated_resharing(table):
    rng = random.Random(2)
    for n in (1, 2, 7, 30):
        sizes = {**{f"s{i}": rng.choice([0, 3, 50, 900, 20_000]) for i in range(n)}, None: 40}
        found = source_targets(table([(k, v) for k, v in sizes.items()], "source string, source_size long")).collect()
        expected = water_filling(sizes)
        assert all(abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target) for r in found)


def test_mix_meets_targets_and_repeats(table):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(0, 60)) for i in range(2000)] + [(7, "a", 5)] * 3
    docs = table(rows, "doc_id long, source string, size long")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert {r.repeats for r in own} <= {int(own[0].target // own[0].source_size) + k for k in (0, 1)}
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.where("false")).count() == 0


def test_taken_documents(table):
    docs = table([(i, "word " * (i % 5), s, "x") for i in range(100) for s in ("a", "b")], "doc_id long, text string, source string, size string")
    labels = table([(1, 1), (1, 0), (2, None)], "doc_id long, quality int")
    taken = take_mix(docs, labels)
    assert taken.columns == docs.columns and taken.exceptAll(docs).count() + docs.count() >= taken.count() > 0


def test_url_rules_and_models(table):
    urls = ["HTTP://A.Example.NET/en/x?q#f", "http://example.net/EN/", "http://notexample.net/en/", "https://example.org/fr/1", "http://example.org",
            "http://x.net", "no scheme", None, "", "http://example.com/de/?a://b", "http://ok.org/ab", "http://ok.org/ab", "http://é.io/" + "x" * 3000]
    rows = judge_urls(table([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, Host string")).orderBy("page_id").collect()
    assert [r.host for r in rows[:3]] == ["a.example.net", "example.net", "notexample.net"] and rows[0].path == "/en/x" and rows[4].path == ""
    assert [r.rule for r in rows[:10]] == ["example.net/en/", "net/", "net/", "org/fr/", None, None, None, None, None, "example.com/de/"]
    assert [r.verdict for r in rows[:4]] == ["allow", "block", "block", "allow"]
    assert all(r.verdict in ("allow", "block") for r in rows) and rows[10].verdict == rows[11].verdict
    assert judge_urls(table([], "page_id long, url string")).count() == 0


def test_url_models_tell_unseen_urls_apart(table):
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    good = [f"http://{word('aeioln')}.org/fr/{word('aeioln')}" for _ in range(80)]
    bad = [f"http://{word('xzqwk')}.net/{word('xzqwk')}" for _ in range(80)]
    new = [f"http://{word(s)}.com/{word(s)}" for s in ["aeioln"] * 20 + ["xzqwk"] * 20]
    rows = judge_urls(table(list(enumerate(good + bad + new)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.verdict for r in rows[160:]] == ["allow"] * 20 + ["block"] * 20


def labelled_texts(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(3, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(["zwockel", "zwockels", "Quaddel!", "quaddels"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxicity_on_held_out_texts_and_altered_insults(table):
    known, new = labelled_texts(1, 300), labelled_texts(2, 150)
    scorer = train([r[1] for r in known], [r[2] for r in known])
    rows = score_toxicity(table(new, "doc_id long, text string, toxic int"), scorer).collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95
    altered = scorer.words(["zwoackel", "zwockl", "quaddell", "monitor", "plain"])
    assert altered[:3].min() > altered[3:].max()


def test_toxicity_of_spaced_out_insults(table):
    known = labelled_texts(1, 300)
    scorer = train([r[1] for r in known], [r[2] for r in known])
    # Made up for the test, like the insults themselves.
    texts = ["monitor by z w o c k e l is plain", "monitor q u a d d e l", "zw oc ke l", "monitor by m o n i t o r is plain", "a b c d e f"]
    rows = score_toxicity(table(list(enumerate(texts)), "doc_id long, text string"), scorer).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1, 1, 1, 0, 0]


def test_toxicity_of_odd_rows(table):
    docs = table([(1, None, "x"), (2, "", "x"), (3, "!!! 12", "x"), (3, "a" * 50_000, "x"), (None, "word", "x")], "doc_id long, text string, SCORE string")
    labels = table([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_scorer(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(docs.where("false"), fit_scorer(docs, labels.where("false"))).count() == 0
