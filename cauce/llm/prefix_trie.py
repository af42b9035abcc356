"""The trie of conversations that begin with the same turns, and what sharing
those turns saves.

A conversation is a path of turn digests. Paths are sorted over many shards, cut
at splitters drawn from a sample. Only nodes on a splitter's own path can reach
into several shards: this skeleton of the trie is broadcast, so each shard
finishes all other nodes in one pass over its sorted paths and gives partial
sums for the skeleton's nodes, which are then combined.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cauce.llm.source_mix import word_count
from cauce.sources.store import materialize

# Conversations of a shard, and most shards; beyond them shards grow. The
# skeleton has at most MOST_SHARDS x LONGEST_SPLITTER nodes.
SHARD_CONVERSATIONS, MOST_SHARDS = 1_000, 20_000
# Turns of a splitter's path. Longer conversations make no splitters.
LONGEST_SPLITTER = 50
# Sampled paths per splitter.
OVERSAMPLING = 20
DIGEST_CHARS = 32
# Ids in one row of a skeleton node's list of ids.
IDS_PER_ROW = 1_000

_NODE = ("node int, parent_node int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, words long, ends string, shard int, part int")
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
EMPTY_SHA256 = hashlib.sha256().hexdigest()

# The skeleton: a node's number by its parent's and its turn's digest. The root is 0.
Skeleton = dict[tuple[int, str], int]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per ``conv_id`` its ``path``, the digests of its turns in order as one
    string, and the ``words`` in each turn's text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), word_count(text).alias("words"))
    steps = turns.select(F.col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    steps = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.array_join("steps.digest", "").alias("path"), F.col("steps.words").alias("words"))


def draw_splitters(paths: DataFrame) -> list[tuple[str, int]]:
    """Paths with their ids, in order, that cut all paths into shards of about
    equal size. The ids also cut a group of equal conversations."""
    count = paths.count()
    shards = min(MOST_SHARDS, 1 + count // SHARD_CONVERSATIONS)
    if shards == 1:
        return []
    sample = paths.where(F.length("path") <= LONGEST_SPLITTER * DIGEST_CHARS).select("path", "conv_id").sample(
        min(1.0, OVERSAMPLING * shards / count), seed=1)
    place = F.row_number().over(W.orderBy("path", "conv_id"))  # over the bounded sample
    rows = sample.withColumn("place", place).where(F.col("place") % OVERSAMPLING == 0).collect()
    return sorted((r.path, r.conv_id) for r in rows)


def skeleton_of(splitters: list[tuple[str, int]]) -> Skeleton:
    nodes: Skeleton = {}
    for path, _ in splitters:
        at = 0
        for i in range(0, len(path), DIGEST_CHARS):
            at = nodes.setdefault((at, path[i:i + DIGEST_CHARS]), len(nodes) + 1)
    return nodes


class _Node:
    """A node whose subtree is being read."""

    __slots__ = ("number", "words", "smallest", "convs", "children", "leaves", "saved", "ends", "sha", "part", "waiting")

    def __init__(self, number: int | None, words: int):
        self.number, self.words, self.smallest = number, words, None
        self.convs = self.children = self.leaves = self.saved = self.part = 0
        self.ends: list[str] = []  # ids of conversations that end here, not hashed or sent yet
        self.sha = None
        self.waiting: list[tuple] = []  # finished children that need this node's smallest id


class ShardReader:
    """Finishes the nodes of one shard from its sorted paths."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self.skeleton, self.shard = skeleton, shard
        self.open, self.path, self.rows = [_Node(0, 0)], "", []

    def add(self, path: str, conv_id: int, words: list[int]) -> None:
        shared = 0
        while shared < len(self.open) - 1 and path[shared * DIGEST_CHARS:(shared + 1) * DIGEST_CHARS] == self.path[shared * DIGEST_CHARS:(shared + 1) * DIGEST_CHARS]:
            shared += 1
        while len(self.open) - 1 > shared:
            self.close()
        for i in range(shared, len(words)):
            above = self.open[-1].number
            number = None if above is None else self.skeleton.get((above, path[i * DIGEST_CHARS:(i + 1) * DIGEST_CHARS]))
            self.open.append(_Node(number, words[i]))
        self.path, node = path, self.open[-1]
        node.convs += 1
        node.smallest = conv_id if node.smallest is None else min(node.smallest, conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) == IDS_PER_ROW:
            self.send_ends(node)

    def send_ends(self, node: _Node) -> None:
        """Hash the ids that end at ``node``; a skeleton node's are sent on,
        since other shards may have more."""
        ids = ",".join(node.ends)
        if node.number is not None:
            self.rows.append((node.number, *[None] * 9, ids, self.shard, node.part))
        elif node.sha is None:
            node.sha = hashlib.sha256(ids.encode())
        else:
            node.sha.update(f",{ids}".encode())
        node.part, node.ends = node.part + 1, []

    def close(self) -> None:
        """Finish the deepest open node and add it to the one above."""
        node = self.open.pop()
        depth, above = len(self.open), self.open[-1] if self.open else None
        if node.ends:
            self.send_ends(node)
        if above:
            above.convs += node.convs
            above.smallest = node.smallest if above.smallest is None else min(above.smallest, node.smallest)
        if node.number is not None:
            self.rows.append((node.number, None, node.smallest, depth, None, node.convs, node.children, node.leaves, node.saved, node.words, None, self.shard, None))
            return
        node.leaves += node.children == 0
        node.saved += (node.convs - 1) * node.words
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
        self.rows += [(None, None, conv, depth + 1, node.smallest, *rest) for conv, rest in node.waiting]
        rest = (node.convs, node.children, node.leaves, node.saved, None, node.sha.hexdigest() if node.sha else EMPTY_SHA256, None, None)
        if above.number is None:
            above.waiting.append((node.smallest, rest))
        else:
            self.rows.append((None, above.number, node.smallest, depth, None, *rest))


def read_shards(sorted_paths: DataFrame, skeleton) -> DataFrame:
    """The nodes that each shard finishes, with partial sums and id lists of
    skeleton nodes (those with a ``node`` number)."""
    schema = sorted_paths.sparkSession.createDataFrame([], _NODE).schema
    kinds = pa.schema([(f.name, {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[f.dataType.simpleString()]) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

        reader = None
        for batch in batches:
            for shard, path, conv_id, words in zip(*(batch[c].to_pylist() for c in ("shard", "path", "conv_id", "words"))):
                if reader is None or reader.shard != shard:
                    while reader and reader.open:
                        reader.close()
                    if reader and reader.rows:
                        yield made(reader.rows)
                    reader = ShardReader(skeleton.value, shard)
                reader.add(path, conv_id, words)
                if len(reader.rows) >= 10_000:
                    yield made(reader.rows)
                    reader.rows = []
        while reader and reader.open:
            reader.close()
        if reader:
            yield made(reader.rows)

    return sorted_paths.mapInArrow(run, schema)


def hash_ends(lists: DataFrame) -> DataFrame:
    """Per skeleton ``node`` the digest of its id lists, joined in order. The
    ids are already joined by the thousand, so one task reads few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            for node, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if node != now:
                    if sha:
                        yield pa.RecordBatch.from_pydict({"node": pa.array([now], pa.int32()), "sha": [sha.hexdigest()]})
                    now, sha = node, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
        if sha:
            yield pa.RecordBatch.from_pydict({"node": pa.array([now], pa.int32()), "sha": [sha.hexdigest()]})

    return lists.repartition("node").sortWithinPartitions("node", "shard", "part").select("node", "ends").mapInArrow(run, "node int, sha string")


def combine_skeleton(nodes: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's finished nodes, from the shards' partial sums: node number
    and result columns. Their number is bounded by that of the splitters."""
    partial = nodes.where("node is not null and part is null").groupBy("node").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("words"))
    sums = {r[0]: list(r[1:]) for r in partial.collect()}
    digests = {r.node: r.sha for r in hash_ends(nodes.where("part is not null")).collect()}
    parents, found = {n: above for (above, _), n in skeleton.items()}, []
    for node in sorted(sums, reverse=True):  # children have higher numbers
        smallest, depth, convs, children, leaves, saved, words = sums[node]
        leaves, saved = leaves + (children == 0), saved + (convs - 1) * words
        above = parents.get(node)
        if above is not None:
            for i, more in ((3, 1), (4, leaves), (5, saved)):
                sums[above][i] += more
        found.append((node, smallest, depth, None if above is None else sums[above][0], convs, children, leaves, saved, digests.get(node, EMPTY_SHA256)))
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of a conversation, the empty one included.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``; a conversation
    is its rows by ``turn``, null first, ties in a fixed order. Null roles and
    texts are empty. ``conversations`` may name more ids, which have no turns.
    Rows without a ``conv_id`` belong to no conversation. Without conversations
    there are no nodes. One row holds a conversation's digests, 32 bytes a turn.

    A node's ``conv_id`` is the smallest of its conversations', ``depth`` its
    number of turns, ``parent_conv_id`` the parent's ``conv_id``. ``n_convs``
    counts the conversations that begin so, ``n_children`` the nodes one turn
    longer, ``n_leaves`` the childless nodes of its subtree, itself included.
    ``saved_tokens`` is the number of words that need no second reading if each
    node of the subtree is read once. ``ends_sha256`` is a digest of the ids of
    the conversations that end at the node, ascending, joined by commas.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    cuts = draw_splitters(paths)
    splitters, tree = spark.sparkContext.broadcast(cuts), skeleton_of(cuts)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(splitters.value, key) for key in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.int32())], names=[*batch.schema.names, "shard"])

    assigned = paths.mapInArrow(assign, "conv_id long, path string, words array<long>, shard int")
    by_path = assigned.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    nodes = materialize(read_shards(by_path, spark.sparkContext.broadcast(tree)), "trie-nodes")
    top = spark.createDataFrame(combine_skeleton(nodes, tree), "node int, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    above = F.broadcast(top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("skeleton_conv_id")))
    rest = nodes.where("node is null").join(above, "parent_node", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "skeleton_conv_id"))
    return rest.withColumnRenamed("ends", "ends_sha256").select(_RESULT).unionByName(top.select(_RESULT))
