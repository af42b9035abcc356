"""Score documents for toxicity by their most insulting word.

A support vector machine compares words by a string kernel: the subsequences
of three letters they share, also with gaps between the letters, each further
letter spanned lessening the weight. So it recognises an insult with letters
letters left out or put in. Digits and signs inside a word are ignored. Short
words in a row also count joined together, so that spaces don't hide an insult.

Labels mark documents, not words. Training starts from the letter triples that
toxic documents have and others lack, takes the most suspicious word of each
toxic document as its insult, fits the machine to these against the words of
clean documents, and repeats with the machine's own choice of words. The kernel
is approximated from landmark words (Nyström's method). The fitted machine then
is one weight for each letter triple, so scoring takes no landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.llm.rows import add_columns

# Labelled documents of each kind that training looks at, at most.
TRAINING_DOCUMENTS = 2000
LANDMARKS = 192
SPAN, DECAY = 6, 0.6
ROUNDS = 3
NEGATIVES = 4000
THRESHOLD = 0.3
# Share of toxic documents that probabilities assume.
TOXIC_SHARE = 0.15
# Words remembered per task; the cache starts anew beyond it.
CACHED_WORDS = 1_000_000
# Words whose letter triples are in memory at once.
SCORED_WORDS = 20_000

# Short words in a row, and how many of them are joined at most.
SHORT_WORDS = re.compile(r"(?<!\S)\S{1,2}(?:\s+\S{1,2})+(?!\S)")
JOINED = 12

LETTERS = 64
NOT_LETTERS = re.compile(r"[\W\d_]+")
GAPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


def letters(word: str) -> str:
    return NOT_LETTERS.sub("", word.lower())


def words_of(text: str) -> set[str]:
    """The words of a text, and every few short words in a row as one."""
    found = set(text.split())
    for run in SHORT_WORDS.findall(text):
        short = [w for w in run.split() if letters(w)]
        found.update("".join(short[i:j]) for i in range(len(short)) for j in range(i + 2, min(i + JOINED, len(short)) + 1))
    return found


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which word, which letter triple and what weight, for every subsequence
    of three letters within ``SPAN``. A word's weights are scaled to the norm
    that they have when its triples differ."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where((points >= 97) & (points < 123), points - 96, 27 + points % 37)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    found = []
    norms = np.zeros(len(words))
    for i, j in GAPS:
        at = np.flatnonzero(left > j)
        weight = DECAY ** (j - 2)
        norms += np.maximum(sizes - j, 0) * weight ** 2
        found.append((word[at], (codes[at] * LETTERS + codes[at + i]) * LETTERS + codes[at + j], np.full(len(at), weight)))
    which, triple, weight = (np.concatenate(x) for x in zip(*found))
    return which, triple, weight / np.sqrt(norms[which])


class WordScorer:
    """Weights of letter triples, a bias, and the curve from a document's
    highest word score to a probability."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.bias, self.slope, self.shift = weights.astype(np.float32), bias, slope, shift

    def words(self, words: list[str]) -> np.ndarray:
        found = [np.zeros(0)]
        for i in range(0, len(words), SCORED_WORDS):
            part = words[i:i + SCORED_WORDS]
            which, triple, weight = triples(part)
            found.append(np.bincount(which, weight * self.weights[triple], len(part)) + self.bias)
        return np.concatenate(found)

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -40, 40)))


def _fit_machine(landmarks: list[str], positive: list[str], negative: list[str]) -> WordScorer:
    """A linear support vector machine (squared hinge loss, classes weighing
    the same) on the words' kernel values with the landmarks."""
    which, triple, weight = triples(landmarks)
    known, column = np.unique(triple, return_inverse=True)
    base = np.zeros((len(known) + 1, len(landmarks)))
    np.add.at(base, (column, which), weight)
    place = np.full(LETTERS ** 3, len(known))
    place[known] = np.arange(len(known))

    def kernel(words: list[str]) -> np.ndarray:
        rows = []
        for i in range(0, len(words), 500):
            part = words[i:i + 500]
            w, t, x = triples(part)
            bag = np.zeros((len(part), len(known) + 1))
            np.add.at(bag, (w, place[t]), x)
            rows.append(bag @ base)
        return np.concatenate(rows)

    values, vectors = np.linalg.eigh(kernel(landmarks))
    usable = values > 1e-6 * values.max()
    project = vectors[:, usable] / np.sqrt(values[usable])
    x = kernel(positive + negative) @ project
    y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
    cost = np.concatenate([np.full(len(positive), 0.5 / len(positive)), np.full(len(negative), 0.5 / len(negative))])
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), 1e-4 * np.eye(x.shape[1])
    for _ in range(25):  # Newton steps on the rows inside the margin
        inside = y * (x @ w) < 1
        xi = x[inside] * cost[inside, None]
        new = np.linalg.solve(xi.T @ x[inside] + ridge, xi.T @ y[inside])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    weights = np.zeros(LETTERS ** 3)
    weights[known] = base[:-1] @ (project @ w[:-1])
    return WordScorer(weights, w[-1])


def train(texts: Iterable[str | None], toxic: Iterable[int]) -> WordScorer:
    """Fit the scorer to labelled texts. With only one kind of label, every
    document gets a probability near that kind's."""
    labelled = dict(zip((t or "" for t in texts), toxic))  # copies count once
    bags = [[w for w in {letters(r) for r in words_of(t)} if len(w) > 2] for t in labelled]
    y = np.array(list(labelled.values()), bool)
    usable = np.array([bool(b) for b in bags], bool)
    if not (y & usable).any() or not (~y & usable).any():
        return WordScorer(np.zeros(LETTERS ** 3), 0.0, 0.0, 3.0 if y.any() and y.all() else -3.0)
    bags, y = [b for b, u in zip(bags, usable) if u], y[usable]
    seen = {True: np.zeros(LETTERS ** 3), False: np.zeros(LETTERS ** 3)}
    for bag, label in zip(bags, y):
        seen[bool(label)][np.unique(triples(bag)[1])] += 1
    odds = np.log((seen[True] + 0.5) / (y.sum() + 1)) - np.log((seen[False] + 0.5) / ((~y).sum() + 1))
    scorer = WordScorer(np.where(seen[True] > 1, odds, np.minimum(odds, 0)), 0.0)

    words = sorted({w for b in bags for w in b})
    place = {w: i for i, w in enumerate(words)}
    sizes = np.array([len(b) for b in bags])
    starts = np.cumsum(sizes) - sizes
    every = np.fromiter((place[w] for b in bags for w in b), np.int64, sizes.sum())
    in_toxic = np.bincount(every, np.repeat(y, sizes), len(words))
    in_clean = np.bincount(every, np.repeat(~y, sizes), len(words))
    word_odds = np.log((in_toxic + 0.5) / (y.sum() + 1)) - np.log((in_clean + 0.5) / ((~y).sum() + 1))
    word_odds[in_clean > 0] -= 1e6  # an insult isn't a clean document's word
    # A third of the clean documents show how new words score.
    held = ~y & (np.cumsum(~y) % 3 == 0) if (~y).sum() > 2 else ~y
    clean = np.unique(every[np.repeat(~y & ~held, sizes)]) if (~y & ~held).any() else np.flatnonzero(in_clean)
    rng = np.random.default_rng(7)
    hard = np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        scores = scorer.words(words)
        suspicion = word_odds + scores
        insults = [words[every[s + int(np.argmax(suspicion[every[s:s + n]]))]] for s, n, label in zip(starts, sizes, y) if label]
        worst = clean[np.argsort(-scores[clean], kind="stable")]
        chosen = rng.choice(clean, min(NEGATIVES, len(clean)), replace=False)
        hard = np.union1d(hard, worst[:NEGATIVES // 4])
        kinds, counts = np.unique(insults, return_counts=True)
        common = kinds[np.argsort(-counts, kind="stable")].tolist()
        half = LANDMARKS // 2
        scorer = _fit_machine(sorted({*common[:half], *(words[i] for i in worst[:half])}), insults,
                              [words[i] for i in np.union1d(hard, chosen)])
    highest = np.maximum.reduceat(scorer.words(words)[every], starts)[y | held]
    y = y[y | held]
    slope, shift = 4.0, 0.0
    for _ in range(3000):  # logistic curve, kept from growing without end
        p = 1 / (1 + np.exp(-(slope * highest + shift)))
        error = np.where(y, TOXIC_SHARE / y.sum(), (1 - TOXIC_SHARE) / (~y).sum()) * (y - p)
        slope, shift = slope + 2 * ((error * highest).sum() - 0.002 * slope), shift + 2 * error.sum()
    return WordScorer(scorer.weights, scorer.bias, slope, shift)


class _TextScorer:
    """Probabilities of texts, with the scores of words remembered."""

    def __init__(self, scorer: WordScorer):
        self.scorer, self.known = scorer, {}

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        bags = [words_of(t) if t else () for t in texts]
        new = list(set().union(*bags) - self.known.keys())
        self.known.update(zip(new, self.scorer.words([letters(w) for w in new]).tolist()))
        highest = [max(map(self.known.__getitem__, b), default=self.scorer.bias) for b in bags]
        return [self.scorer.probability(np.array(highest))]


def fit_scorer(documents: DataFrame, labels: DataFrame, learn: Column | None = None, key: str = "doc_id") -> WordScorer:
    """Train on labelled documents where ``learn`` holds (default: all), on at
    most ``TRAINING_DOCUMENTS`` toxic and as many clean ones, drawn by hash."""
    known = labels.where("toxic is not null").groupBy(key).agg(F.max("toxic").alias("toxic"))
    if learn is not None:
        known = known.where(learn)
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS) for kind in (1, 0)]
    # At most 2 x TRAINING_DOCUMENTS ids.
    rows = documents.select(key, "text").join(F.broadcast(chosen[0].union(chosen[1])), key).orderBy(key).toPandas()
    return train(rows["text"], rows["toxic"])


def score_toxicity(documents: DataFrame, scorer: WordScorer, threshold: float = THRESHOLD, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, the higher the likelier toxic)
    and ``predicted`` (1 from ``threshold`` on) of each whole text.

    Null and empty texts score like a word unlike any other. Repeated rows stay
    repeated; columns named like the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)
    scored = add_columns(documents, ["text"], [T.StructField("score", T.DoubleType())], lambda: _TextScorer(shared.value), keep)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def in_fold(fold: int, folds: int, key: str = "doc_id") -> Column:
    """Whether a row's key, as text, falls into the given fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    scorer = fit_scorer(documents, spark.read.parquet(f"{source_dir}/labels.parquet"), ~in_fold(2, 4))
    return score_toxicity(documents, scorer, keep=["doc_id"]).select("doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted")
