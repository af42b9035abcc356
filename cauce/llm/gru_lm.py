"""Log-likelihood of whole documents under a gated recurrent language model.

The network reads and predicts units: words are units of their own, thousands
of them in a large corpus; only rare ones are pooled by their last letters, and
a pool's probability is split over its words by how often the corpus has them.
Units are grouped into classes, so that a prediction is a softmax over the classes
times one over the units of a class.

Documents are packed into blocks, one per batch of rows that a task reads. A
block keeps its distinct words apart from the sequence of their positions, so
corpus-wide word counts travel once per block and word, not once per document.
Training is spread over the blocks: in each round every task starts from the
shared weights and runs truncated backpropagation on its own blocks, and the
results are averaged. Each round goes on where the last one stopped, and
together they read every training token. Scoring carries the state from window to window through
a whole document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cauce.sources.store import materialize

# There are as many classes as units in a class, and more of them the more
# words the corpus has often enough.
LEAST_CLASSES, MOST_CLASSES = 16, 64
POOLS = 64
# Occurrences from which a word has a unit of its own, if there is room.
OWN_FROM = 100
HIDDEN = 32
# Truncated backpropagation: parallel streams, tokens in a window, rounds that
# average the weights, and the least steps per block and round.
LANES, WINDOW, ROUNDS, MIN_STEPS = 128, 32, 3, 30
MAX_EPOCHS = 8
LEARNING_RATE = 0.02
# Documents scored together, and tokens in an output pass.
BATCH_DOCUMENTS, OUTPUT_TOKENS = 1024, 8192
END = b"\n"  # no word holds white space
# A block's values have many megabytes. Snappy, the default, would hold whole
# ones in buffers outside the heap and keep those; zstd compresses a stream.
COMPRESSION = "zstd"

BLOCKS = "block string, keys array<{key}>, held array<boolean>, sizes binary, tokens binary, hashes binary, pools binary, counts binary"
UNIT_BLOCKS = ("block string, keys array<{key}>, held array<boolean>, sizes binary, units binary, known array<long>, base array<double>, "
               "inner array<double>")


def _one_binary(values: np.ndarray) -> pa.Array:
    """A column of one row that holds the bytes of ``values``, not copied."""
    return pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(np.array([0, values.nbytes], np.int32)), pa.py_buffer(values)])


def _words(texts: pa.Array) -> pa.Array:
    """Each text's words with A-Z in lower case, then an empty one for its end."""
    texts = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    # What follows the last space is empty, as is the only part of an empty text.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " ")))


def pack(rows: DataFrame, key: str) -> DataFrame:
    """Blocks of documents as positions in the block's own list of words, with
    each word's hash, pool and count in the block's training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, held = (batch.column(i) for i in range(3))
            # A block has millions of tokens, so each copy counts: texts and words
            # are taken some at a time, and Arrow gives back what it freed.
            sizes, parts = [], [pa.array([""], texts.type).dictionary_encode()]  # the end comes first
            for i in range(0, len(texts), 500):
                words = _words(texts[i:i + 500])
                sizes.append(pc.list_value_length(words))
                parts.append(words.flatten().dictionary_encode())
            del words
            first, *parts = pa.chunked_array(parts).unify_dictionaries().chunks
            sizes, tokens, place = np.concatenate(sizes).astype(np.int32), np.concatenate([x.indices for x in parts]), first.dictionary
            del first, parts
            pa.default_memory_pool().release_unused()
            counts, hashes, pools = (np.zeros(len(place), kind) for kind in (np.int32, np.uint64, np.uint8))
            learned = np.repeat(~np.array(held.to_pylist(), bool), sizes)
            for i in range(0, len(tokens), 2 ** 19):
                some = slice(i, i + 2 ** 19)
                counts += np.bincount(tokens[some][learned[some]], minlength=len(place)).astype(np.int32)
            for i in range(0, len(place), 2 ** 16):
                words = [w.encode() or END for w in place[i:i + 2 ** 16].to_pylist()]
                hashes[i:i + len(words)] = [xxhash.xxh3_64_intdigest(w) for w in words]
                pools[i:i + len(words)] = [zlib.crc32(w[-2:]) % POOLS for w in words]
            del place, learned
            columns = [sizes, tokens, hashes, pools, counts]
            name = xxhash.xxh3_128(repr(keys.to_pylist()).encode())
            for column in columns:
                name.update(column)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), x) for x in (keys, held)]
            yield pa.RecordBatch.from_arrays([pa.array([name.hexdigest()]), *lists, *map(_one_binary, columns)],
                                             names=["block", "keys", "held", "sizes", "tokens", "hashes", "pools", "counts"])

    kind = rows.schema[key].dataType.simpleString()
    packed = rows.select(key, "text", "held_out").mapInArrow(run, BLOCKS.format(key=kind))
    # Copies of a whole block are told apart by where they were packed.
    return packed.withColumn("block", F.concat_ws("-", "block", F.monotonically_increasing_id()))


def count_words(blocks: DataFrame) -> DataFrame:
    """For every word of every block its count in all training documents
    (``total``); ``first`` marks one row of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes, pools, counts in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(pools)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(hashes, np.int64)), pa.array([block] * n), pa.array(np.arange(n, dtype=np.int32)),
                     pa.array(np.frombuffer(pools, np.uint8).astype(np.int32)), pa.array(np.frombuffer(counts, np.int32))],
                    names=["hash", "block", "place", "pool", "n"])

    words = (blocks.select("block", "hashes", "pools", "counts").mapInArrow(run, "hash long, block string, place int, pool int, n int")
             .select("hash", F.xxhash64("block").alias("block"), "place", "pool", "n"))
    same = W.partitionBy("hash")
    return words.select("hash", "block", "place", "pool", F.sum("n").over(same).alias("total"),
                        (F.row_number().over(same.orderBy("block")) == 1).alias("first"))


class Units:
    """Which unit each word is, and its share of that unit."""

    def __init__(self, own: dict[int, int], pools: dict[int, list[int]], end: int, tokens: int, words: int):
        self.own = np.array(sorted(own), np.int64)
        # Unit 0 is the end of a document, which is also what precedes the first word.
        self.classes = max(LEAST_CLASSES, math.ceil(math.sqrt(1 + len(own) + POOLS)))
        self.first_pool = self.classes ** 2 - POOLS
        self.tokens, self.words = tokens, words
        # A pool's words that the corpus has once tell how much new words get.
        known = np.array([pools.get(p, (0, 0)) for p in range(POOLS)], np.float64)
        self.new = known[:, 1] + 1
        self.mass = known[:, 0] + self.new
        # How often training documents have each unit.
        self.counts = np.zeros(self.classes ** 2)
        self.counts[0] = end
        self.counts[1:1 + len(own)] = [own[h] for h in sorted(own)]
        self.counts[self.first_pool:] = known[:, 0]

    def of_words(self, hashes: np.ndarray, pools: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.own, hashes), max(len(self.own) - 1, 0))
        own = self.own[at] == hashes if len(self.own) else np.zeros(len(hashes), bool)
        units = np.where(own, 1 + at, self.first_pool + pools)
        inner = np.where(own, 0.0, np.log10(np.where(totals > 0, totals, self.new[pools]) / self.mass[pools]))
        units[0], inner[0] = 0, 0.0
        return units.astype(np.uint16), inner


def choose_units(words: DataFrame) -> Units:
    """From the counts of all words: the units and the corpus totals."""
    end = int(np.uint64(xxhash.xxh3_64_intdigest(END)).astype(np.int64))
    every = words.where("first and total > 0")
    room = MOST_CLASSES ** 2 - POOLS - 1
    frequent = every.where(F.col("hash") != end).orderBy(F.desc("total"), "hash").limit(room).select("hash", "pool", "total").collect()
    own = [r for i, r in enumerate(frequent) if r.total >= OWN_FROM or i < LEAST_CLASSES ** 2 - POOLS - 1]
    pools = every.groupBy("pool").agg(F.sum("total").alias("tokens"), F.count("*").alias("words"), F.sum(F.when(F.col("hash") != end, F.col("total"))).alias("mass"),
                                      F.count(F.when((F.col("hash") != end) & (F.col("total") == 1), 1)).alias("once")).collect()  # POOLS rows
    left = {r.pool: [r.mass or 0, r.once] for r in pools}
    for r in own:
        left[r.pool][0] -= r.total
        left[r.pool][1] -= r.total == 1
    ends = every.where(F.col("hash") == end).first()
    return Units({r.hash: r.total for r in own}, left, ends.total if ends else 0, sum(r.tokens for r in pools), sum(r.words for r in pools))


def to_units(blocks: DataFrame, words: DataFrame, units: Units) -> DataFrame:
    """Blocks as sequences of units, with what each document's score gets from
    word counts alone: known tokens, unigram score and shares within units."""
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        totals = np.zeros(right.num_rows, np.int64)
        totals[right["place"].to_numpy()] = right["total"].to_numpy()
        found = {name: [] for name in ("units", "known", "base", "inner")}
        for sizes, tokens, hashes, pools in zip(*(left[c] for c in ("sizes", "tokens", "hashes", "pools"))):
            sizes, tokens, hashes, pools = (np.frombuffer(x.as_buffer(), kind) for x, kind in (
                (sizes, np.int32), (tokens, np.int32), (hashes, np.int64), (pools, np.uint8)))
            documents = np.split(tokens, np.cumsum(sizes)[:-1])
            unit, inner = units.of_words(hashes, pools.astype(np.int64), totals)
            base = np.log10((totals + 0.5) / (units.tokens + 0.5 * (units.words + 1)))
            found["units"].append(b"".join(unit[d].tobytes() for d in documents))
            for name, values in (("known", (totals > 0).astype(np.int64)), ("base", base), ("inner", inner)):
                found[name].append(np.fromiter((values[d].sum() for d in documents), values.dtype, len(documents)))
        return left.select(["block", "keys", "held", "sizes"]).append_column("units", pa.array(found["units"], pa.binary())).append_column(
            "known", pa.array(found["known"], pa.list_(pa.int64()))).append_column(
            "base", pa.array(found["base"], pa.list_(pa.float64()))).append_column("inner", pa.array(found["inner"], pa.list_(pa.float64())))

    left = blocks.drop("counts").withColumn("number", F.xxhash64("block"))
    return left.groupBy("number").cogroup(words.select(F.col("block").alias("number"), "place", "total").groupBy("number")).applyInArrow(
        run, UNIT_BLOCKS.format(key=kind))


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In place, those of values within +-40 (what lies beyond counts as that),
    and the sum of each row."""
    np.exp(np.clip(x, -40, 40, out=x), out=x)
    return x, x @ np.ones(x.shape[1], x.dtype)


def _sorted_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``values``, the distinct ones and where each starts."""
    order = np.argsort(values.astype(np.uint16), kind="stable")  # units fit, and short numbers sort faster
    values = values[order]
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return order, values[starts], starts


def _runs_of_classes(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts by class, and the rows of each class in it."""
    order, found, starts = _sorted_runs(classes)
    return order, [(c, slice(a, b)) for c, a, b in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)])]


def _sum_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``rows`` that begin at ``starts``: long runs one by
    one, short ones together, a row of each at a time."""
    sizes = np.diff(starts, append=len(rows))
    sums = rows[starts]
    for i in np.flatnonzero(sizes > 8):
        np.add.reduce(rows[starts[i]:starts[i] + sizes[i]], axis=0, out=sums[i])
    short = np.flatnonzero((sizes > 1) & (sizes <= 8))
    for i in range(1, 8):
        short = short[sizes[short] > i]
        sums[short] += rows[starts[short] + i]
    return sums


class Network:
    """A gated recurrent layer between units, as named arrays of weights:
    ``read`` (what each unit adds to the gates), ``recur`` (what the state
    adds), ``classes`` and ``members`` (outputs, the last row being the bias).
    Without weights it starts from random ones."""

    def __init__(self, flat: np.ndarray | None = None, classes: int = LEAST_CLASSES):
        if flat is not None:  # the number of weights tells that of the classes
            classes = math.isqrt((len(flat) - 3 * HIDDEN ** 2) // (4 * HIDDEN + 1))
        self.size = classes
        shapes = {"read": (classes ** 2, 3 * HIDDEN), "recur": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN + 1, classes),
                  "members": (classes, HIDDEN + 1, classes)}
        if flat is None:
            rng = np.random.default_rng(11)
            flat = np.concatenate([rng.normal(0, 0.15, int(np.prod(s))) for s in shapes.values()])
        self.flat, at = flat.astype(np.float32, copy=False), 0
        self.parts = {}
        for name, shape in shapes.items():
            size = int(np.prod(shape))
            self.parts[name] = self.flat[at:at + size].reshape(shape)
            at += size

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Network:
        """An untrained network that gives each unit nearly its frequency."""
        network = cls(classes=math.isqrt(len(counts)))
        by_class = counts.reshape(network.size, network.size) + 0.5
        network.parts["classes"][:] *= 0.2
        network.parts["members"][:] *= 0.2
        network.parts["classes"][-1] = np.log(by_class.sum(1) / by_class.sum())
        network.parts["members"][:, -1] = np.log(by_class / by_class.sum(1, keepdims=True))
        return network

    def step(self, state: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state from the last one and the units' rows of ``read``,
        and what it came from. A column is a lane; it is fastest if a lane's
        values lie together in memory."""
        state, own = state.T, own.T.reshape(-1, 3, HIDDEN).transpose(1, 0, 2)
        old = np.matmul(state, self.parts["recur"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2))
        gates, drive = old[:2], old[2]
        gates += own[:2]
        gates *= 0.5  # a sigmoid is a scaled tanh
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        keep, reset = gates
        new = reset * drive
        new += own[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after.T, keep.T, reset.T, new.T, drive.T

    def members(self, ones: np.ndarray, runs: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """Exponentials for the units of each state's own class, and their sums.
        ``runs`` tells the rows of each class."""
        out = np.empty((len(ones), self.size), np.float32)
        for c, own in runs:
            np.matmul(ones[own], self.parts["members"][c], out=out[own])
        return _exponentials(out)

    def log_probabilities(self, states: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural log of each unit's probability after its state."""
        classes, members = np.divmod(units, self.size)
        order, runs = _runs_of_classes(classes)
        every = np.arange(len(units))
        ones = np.ones((len(units), HIDDEN + 1), np.float32)
        ones[:, :-1] = states[order]
        out, sums = _exponentials(ones @ self.parts["classes"])
        total = out[every, classes[order]] / sums
        out, sums = self.members(ones, runs)
        total *= out[every, members[order]] / sums
        logs = np.empty_like(total)
        logs[order] = np.log(np.maximum(total, np.finfo(np.float32).tiny))
        return logs

    def gradient(self, state: np.ndarray, before: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagation through one window (steps x lanes): the last state,
        then the gradient of the mean log probability as the units read, the
        slopes of their rows of ``read`` and those of all other weights."""
        n, every = units.size, np.arange(units.size)
        same = (before != 0).astype(np.float32)[..., None]  # else a new document
        # Steps x lanes x weights: states before and after each step, and how
        # the inputs of the two gates and of the new state move the latter.
        old, states = np.empty((2, *units.shape, HIDDEN), np.float32)
        moved = np.empty((len(units), 3, units.shape[1], HIDDEN), np.float32)
        gates = []
        for t, read in enumerate(before):
            last = np.multiply(state.T, same[t], out=old[t])
            state, *parts = self.step(last.T, self.parts["read"].take(read, axis=0).T)
            keep, reset, new, drive = (x.T for x in parts)
            states[t] = state.T
            gates.append((keep, reset))
            by_keep, by_reset, by_new = moved[t]
            left = 1 - keep
            np.subtract(states[t], new, out=by_keep)
            by_keep *= left
            np.multiply(new, new, out=by_new)
            np.subtract(1, by_new, out=by_new)
            by_new *= left
            np.subtract(1, reset, out=by_reset)
            by_reset *= reset
            by_reset *= drive
            by_reset *= by_new
        rest = np.zeros(len(self.flat) - self.parts["read"].size, np.float32)
        recur, classes, members = np.split(rest, np.cumsum([self.parts[x].size for x in ("recur", "classes")]))

        # Outputs, sorted by class.
        of_class, member = np.divmod(units.ravel(), self.size)
        order, runs = _runs_of_classes(of_class)
        ones = np.ones((n, HIDDEN + 1), np.float32)
        ones[:, :-1] = states.reshape(n, HIDDEN)[order]
        error, sums = _exponentials(ones @ self.parts["classes"])
        error *= (-1 / sums)[:, None]
        error[every, of_class[order]] += 1
        np.matmul(ones.T, error, out=classes.reshape(HIDDEN + 1, -1))
        back = error @ self.parts["classes"][:-1].T
        error, sums = self.members(ones, runs)
        error *= (-1 / sums)[:, None]
        error[every, member[order]] += 1
        members, above = members.reshape(self.parts["members"].shape), np.empty_like(back)
        for c, own in runs:
            np.matmul(ones[own].T, error[own], out=members[c])
            np.matmul(error[own], self.parts["members"][c, :-1].T, out=above[own])
        back += above
        above[order] = back
        above = above.reshape(*units.shape, HIDDEN)

        inward, slopes = np.empty((2, *units.shape, 3, HIDDEN), np.float32)
        later = np.zeros_like(above[0])
        for t in reversed(range(len(units))):
            keep, reset = gates[t]
            later += above[t]
            moved[t] *= later
            slopes[t] = moved[t].transpose(1, 0, 2)
            inward[t, :, :2] = slopes[t, :, :2]
            np.multiply(moved[t, 2], reset, out=inward[t, :, 2])
            later *= keep
            later += inward[t].reshape(-1, 3 * HIDDEN) @ self.parts["recur"].T
            later *= same[t]
        np.matmul(old.reshape(n, HIDDEN).T, inward.reshape(n, -1), out=recur.reshape(HIDDEN, -1))
        order, found, starts = _sorted_runs(before.ravel())
        rest /= np.float32(n)
        return state, found, _sum_runs(slopes.reshape(n, -1)[order], starts) / np.float32(n), rest


def windows(tokens: int, turn: int) -> Iterator[np.ndarray]:
    """Positions (steps x lanes) that round ``turn`` reads of a stream. The
    rounds follow on each other and together reach every position; a short
    stream is read again for MIN_STEPS, but MAX_EPOCHS times a round at most,
    or it would be learned by heart."""
    whole = -(-tokens // (LANES * WINDOW * ROUNDS))
    whole += whole * WINDOW * ROUNDS * LANES < tokens + LANES  # lanes differ by a token
    steps = max(whole, min(MIN_STEPS, 1 + MAX_EPOCHS * tokens // (LANES * WINDOW)))
    lanes = np.linspace(0, tokens, LANES, endpoint=False).astype(np.int64)
    for i in range(turn * steps, (turn + 1) * steps):
        yield (lanes + i * WINDOW + np.arange(WINDOW)[:, None]) % tokens


def train_on(network: Network, stream: np.ndarray, turn: int, rate: float) -> Network:
    """Adam steps over one round's windows of ``stream``, documents end to end,
    read in parallel lanes that keep their states from window to window. Of
    ``read``, a step changes only the rows of units that its window has."""
    network = Network(network.flat.copy())
    read = network.parts["read"]
    weights = read, network.flat[read.size:]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in weights]
    state = np.zeros((HIDDEN, LANES), np.float32)
    before = np.concatenate([np.zeros(1, stream.dtype), stream[:-1]])
    for i, window in enumerate(windows(len(stream), turn), 1):
        state, units, *slopes = network.gradient(state, before[window].astype(np.int64), stream[window].astype(np.int64))
        for values, (first, second), rows, slope in zip(weights, moments, (units, slice(None)), slopes):
            mean, square = first[rows], second[rows]  # copies for some rows, else the moments themselves
            mean *= 0.9
            mean += 0.1 * slope
            slope *= slope
            slope *= 0.01
            square *= 0.99
            square += slope
            if rows is units:
                first[rows], second[rows] = mean, square
            change = np.sqrt(square, out=slope)
            change *= 1 / math.sqrt(1 - 0.99 ** i)
            change += 1e-6
            np.divide(mean, change, out=change)
            change *= rate / (1 - 0.9 ** i)
            values[rows] += change
    return network


def fit_network(blocks: DataFrame, network: Network) -> Network:
    """Train ``network`` on the training documents of all blocks, averaging each round."""

    def run(weights: Broadcast, turn: int, rate: float):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, seen = Network(weights.value), 0
            for batch in batches:
                for held, sizes, units in zip(*(c.to_pylist() for c in batch.columns)):
                    sizes = np.frombuffer(sizes, np.int32)
                    stream = np.frombuffer(units, np.uint16)[np.repeat(~np.array(held, bool), sizes)]
                    if len(stream):
                        network = train_on(network, stream, turn, rate)
                        seen += len(stream)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([network.flat.tobytes()]), pa.array([float(seen)])], names=["weights", "n"])
        return train

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0.0
        for batch in batches:
            for weights, seen in zip(*(c.to_pylist() for c in batch.columns)):
                total, n = total + seen * np.frombuffer(weights, np.float32).astype(np.float64), n + seen
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([(total / n).astype(np.float32).tobytes()]), pa.array([n])], names=["weights", "n"])

    context = blocks.sparkSession.sparkContext
    for i in range(ROUNDS):
        trained = blocks.select("held", "sizes", "units").mapInArrow(run(context.broadcast(network.flat), i, LEARNING_RATE / (1 + i)), "weights binary, n double")
        sums = trained.repartition(16).mapInArrow(add, "weights binary, n double").collect()  # 16 rows at most
        if sums:
            network = Network(sum(r.n * np.frombuffer(r.weights, np.float32).astype(np.float64) for r in sums) / sum(r.n for r in sums))
    return network


def score_units(network: Network, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each document's units, from its first to its last."""
    starts = np.cumsum(sizes) - sizes
    total = np.zeros(len(sizes))
    by_size = np.argsort(-sizes, kind="stable")
    for i in range(0, len(sizes), BATCH_DOCUMENTS):
        docs = by_size[i:i + BATCH_DOCUMENTS]
        state, before = np.zeros((HIDDEN, len(docs)), np.float32), np.zeros(len(docs), np.int64)
        held: list[tuple[np.ndarray, ...]] = []
        waiting, lengths = 0, -sizes[docs]
        for t in range(sizes[docs[0]]):
            n = int(np.searchsorted(lengths, -t))  # documents longer than t
            state = network.step(state[:, :n], network.parts["read"].take(before[:n], axis=0).T)[0]
            before = units[starts[docs[:n]] + t].astype(np.int64)
            held.append((state.T, before, docs[:n]))
            waiting += n
            if waiting >= OUTPUT_TOKENS or t + 1 == sizes[docs[0]]:
                states, y, which = (np.concatenate(x) for x in zip(*held))
                total += np.bincount(which, network.log_probabilities(states, y), len(sizes))
                held, waiting = [], 0
    return total / np.log(10)


def score_documents(documents: DataFrame, held_out: Column, key: str = "doc_id") -> DataFrame:
    """A row per document: ``key``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (those in the training documents), ``train_tokens``,
    ``base_score`` (by word counts alone) and ``score``, both log10.

    The model learns from the documents for which ``held_out`` is not true.
    Null and empty texts are an end alone. Repeated rows stay repeated; other
    columns are left out.
    """
    rows = documents.select(key, "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = rows.schema[key].dataType.simpleString()
    blocks = materialize(pack(rows, key), "lm-blocks", compression=COMPRESSION)
    words = materialize(count_words(blocks), "lm-words", compression=COMPRESSION)
    units = choose_units(words)
    encoded = materialize(to_units(blocks, words, units).repartition("block"), "lm-units", compression=COMPRESSION)
    network = documents.sparkSession.sparkContext.broadcast(fit_network(encoded, Network.from_counts(units.counts)).flat)
    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network(network.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = np.frombuffer(row["sizes"].as_py(), np.int32).astype(np.int64)
                scores = score_units(model, np.frombuffer(row["units"].as_py(), np.uint16), sizes)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, row["held"].values, pa.array(sizes), row["known"].values, pa.array([units.tokens] * len(sizes), pa.int64()),
                     row["base"].values, pa.array(scores + row["inner"].values.to_numpy(zero_copy_only=False))], names=names)

    return encoded.repartition("block").mapInArrow(
        run, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark, source_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from those outside one fold."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(documents, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
