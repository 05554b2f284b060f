"""The prefix trie of conversations: what whole conversations share from their first turn on.

A conversation is a path of turn digests, and sorted paths have every node's members side by side. The
paths are dealt to shards at splitters, so only nodes on the way to a splitter, the skeleton, can have
members in several shards. The skeleton's nodes are sent to every task. A task finishes all other nodes of
its shard alone and adds up its part of the skeleton's nodes, and the parts are then reduced.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.text import use_small_arrow_batches
from logmill.sinks.staging import stage

# Bytes of a turn's digest, enough that no two different turns ever share one.
TURN_BYTES = 16

# Splitters are cut after these turns, and chosen among so many paths per shard: at most 3 KB a shard reach the driver.
SPLITTER_TURNS = 8
SAMPLES_PER_SHARD = 20

# Ids of equal conversations are first joined for ranges of so many ids, so that no row or task gets all of them.
ID_RANGE = 4096

WORD = r"[^\x20\x09-\x0D]+"
NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``words`` (of each turn) for every row of ``conversations``.

    ``turns`` has ``conv_id``, ``place``, ``role`` and ``text``; turns follow their places, at equal ones their
    role and a hash of the text, and NULL role or text is empty. Conversations without turns have an empty path.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.encode(F.concat(F.length(role), F.lit(" "), role, text), "UTF-8"), 256), 1, 2 * TURN_BYTES)
    turn = F.struct("place", role.alias("role"), F.xxhash64(text).alias("tie"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    every = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(whole, "conv_id", "left")
    return every.select("conv_id", F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
                        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each different path once, with its smallest ``conv_id``, number of conversations and digest of their ids."""
    ranges = (paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.first("words").alias("words"), F.array_sort(F.collect_list("conv_id")).alias("ids")))
    joined = ranges.select("path", "range", "words", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("conv_id"),
                           F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, ends = None, None
        for batch in batches:
            done = []
            for path, _, words, n, conv_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if row and row[0] == path:
                    row[3] += n
                    ends.update(b"," + ids.encode())
                else:
                    if row:
                        done.append([*row, ends.hexdigest()])
                    row, ends = [path, words, conv_id, n], hashlib.sha256(ids.encode())
            yield _rows(done, DISTINCT)
        if row:
            yield _rows([[*row, ends.hexdigest()]], DISTINCT)

    return joined.repartition("path").sortWithinPartitions("path", "range").mapInArrow(digest, DISTINCT)


DISTINCT = "path binary, words array<int>, conv_id long, n long, ends string"
ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def _rows(rows: list[list], schema: str) -> pa.RecordBatch:
    columns = [c.split() for c in schema.split(", ")]
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, ARROW[kind]) for v, (_, kind) in zip(values, columns)], [name for name, _ in columns])


def choose_splitters(paths: DataFrame, shards: int) -> list[bytes]:
    """At most ``shards`` - 1 ascending splitters that cut the different ``paths`` into nearly equal shares."""
    start = F.substring("path", 1, SPLITTER_TURNS * TURN_BYTES).alias("start")
    sample = paths.select(start, F.xxhash64("path").alias("order")).orderBy("order").limit(SAMPLES_PER_SHARD * shards)
    starts = sorted(bytes(r.start) for r in sample.collect())
    return sorted({starts[len(starts) * i // shards] for i in range(1, shards)} - {b""}) if starts else []


def prefixes(path: bytes) -> list[bytes]:
    """The nodes on the way to ``path``, from the root to itself."""
    return [path[:i] for i in range(0, len(path) + 1, TURN_BYTES)]


class _Node:
    """A node whose members are being read: its parts so far and its finished children, which wait for its conv_id."""

    __slots__ = ("key", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "children")

    def __init__(self, key: bytes, words: int):
        self.key, self.words, self.conv_id, self.ends, self.children = key, words, None, None, []
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n_convs += n


def _finish(node: _Node, parent: _Node | None, skeleton: set[bytes]) -> list[list]:
    """Rows of NODES that are ready once all members of ``node`` are read; passes its sums on to ``parent``."""
    depth, shared = len(node.key) // TURN_BYTES, node.key in skeleton
    if parent:
        parent.add(node.conv_id, node.n_convs)
    if shared:
        ready = [[None, node.key, *child] for child in node.children]
        return ready + [[node.key, None, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.words, node.ends]]
    saved, leaves = node.saved + (node.n_convs - 1) * node.words, node.n_leaves or 1
    parent.n_children += 1
    parent.n_leaves += leaves
    parent.saved += saved
    parent.children.append([node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, None, node.ends])
    return [[None, None, conv_id, at, node.conv_id, *rest] for conv_id, at, _, *rest in node.children]


def shard_nodes(paths: Iterator[tuple], skeleton: set[bytes]) -> Iterator[list]:
    """Rows of NODES from the sorted rows of DISTINCT of one shard.

    A row with a ``key`` is the shard's part of a skeleton node, one with a ``parent_key`` a finished child of such
    a node, which lacks its parent's conv_id, and all others are complete.
    """
    way: list[_Node] = []
    for path, words, conv_id, n, ends in paths:
        while way and not path.startswith(way[-1].key):
            node = way.pop()
            yield from _finish(node, way[-1] if way else None, skeleton)
        for depth in range(len(way), len(path) // TURN_BYTES + 1):
            way.append(_Node(path[:depth * TURN_BYTES], words[depth - 1] if depth else 0))
        way[-1].add(conv_id, n)
        way[-1].ends = ends
    while way:
        node = way.pop()
        yield from _finish(node, way[-1] if way else None, skeleton)


def _reduced_skeleton(parts: DataFrame) -> DataFrame:
    """Complete skeleton nodes from the parts of all shards; a few rows per shard, whatever the corpus."""
    parent = F.when(F.col("depth") > 0, F.substring(F.col("key"), F.lit(1), (F.octet_length("key") - TURN_BYTES)))
    nodes = stage(parts.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).withColumn("parent_key", parent), "trie-skeleton")
    inner = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    own = nodes.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.col("depth")), lambda d: F.substring(F.col("key"), F.lit(1), (d * TURN_BYTES).cast("int")))).alias("key"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    whole = own.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes.drop("n_leaves", "saved_tokens").join(whole, "key")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``paths`` (``conv_id``, ``path``, ``words``).

    ``conv_id`` is the node's smallest member and names it, together with ``depth``; ``parent_conv_id`` names its
    parent. ``saved_tokens`` are the words that its subtree would spare if every shared turn were kept once, and
    ``ends_sha256`` is taken over the ids of conversations that end at the node. Without conversations there is no node.
    """
    use_small_arrow_batches(paths.sparkSession)
    different = stage(distinct_paths(paths), "conversation-paths")
    splitters = choose_splitters(different, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    skeleton = paths.sparkSession.sparkContext.broadcast({b""}.union(*map(prefixes, splitters)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array([bisect_right(splitters, p) for p in batch.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], [*batch.schema.names, "shard"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ready = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:5]))), []
        for node in shard_nodes(rows, skeleton.value):
            ready.append(node)
            if len(ready) == 10_000:
                yield _rows(ready, NODES)
                ready = []
        yield _rows(ready, NODES)

    sharded = different.mapInArrow(route, DISTINCT + ", shard int").repartitionById(len(splitters) + 1, "shard")
    nodes = stage(sharded.sortWithinPartitions("path").mapInArrow(finish, NODES), "trie-nodes")
    shared = stage(_reduced_skeleton(nodes.where("key is not null")), "trie-skeleton")
    names = F.broadcast(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    complete = nodes.where("key is null").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    return complete.join(names, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
