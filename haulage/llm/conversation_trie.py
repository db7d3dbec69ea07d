"""Which beginnings conversations share: a prefix trie with one row per distinct beginning.

A node is the sequence of the first d turns of at least one conversation. Its totals cover
its whole subtree, and are found by time-forward processing: nodes are sorted by reverse level order,
and each passes its total to its parent as a message in a priority queue, which spills
sorted runs when it is full. No node waits in memory for its children, however many.

The queue runs within shards. Conversations are dealt to shards by the order of their first
turns, so most nodes have all their conversations in one; the others, few per shard, follow
with the messages that the shards leave for them, again in groups of neighbouring shards,
until one group is left. A beginning that a third of all conversations share is a
single node by then.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.session import Scratch

#: Turns of one shard, about, and shards that one group of the next level joins.
SHARD_TURNS, GROUP_SHARDS = 1_000_000, 64
#: Messages that a queue holds in memory.
HELD_MESSAGES = 200_000
#: Conversations are ordered by this many first turns, then by all of them.
ORDERED_TURNS = 8
#: Ids that are joined to one text before a task reads them in order.
JOINED_IDS = 4096
ROOT = bytes(16)


class MessageQueue:
    """A priority queue of (key, totals) that keeps at most ``limit`` messages in memory."""

    def __init__(self, limit: int = HELD_MESSAGES):
        self.limit, self.held, self.runs, self.number = limit, [], [], count()

    def push(self, key: tuple, totals: tuple[int, ...]) -> None:
        heapq.heappush(self.held, (key, totals))
        if len(self.held) >= self.limit:
            self._add_run(self._spilled(sorted(self.held)))
            self.held = []

    @staticmethod
    def _spilled(messages: list) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()  # of this task alone; it goes with its handle
        for at in range(0, len(messages), 1024):
            pickle.dump(messages[at:at + 1024], file)
        file.seek(0)
        size = len(messages)
        del messages

        def read():
            with file:
                for _ in range(0, size, 1024):
                    yield from pickle.load(file)
        return read()

    def _add_run(self, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first:
            heapq.heappush(self.runs, (first, next(self.number), run))

    def first_key(self) -> tuple | None:
        return min([m[0] for m in self.held[:1]] + [run[0][0] for run in self.runs[:1]], default=None)

    def take(self) -> tuple[tuple, tuple[int, ...]]:
        """The smallest key with the sum of all its messages."""
        key, total = self.first_key(), None
        while self.first_key() == key:
            if self.held and self.held[0][0] == key:
                totals = heapq.heappop(self.held)[1]
            else:
                (_, totals), _, run = heapq.heappop(self.runs)
                self._add_run(run)
            total = totals if total is None else tuple(map(sum, zip(total, totals)))
        return key, total


def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of turns in the order of conversations (conv_id, turn digest, bytes), the node of every
    beginning. A row without a digest only says that the conversation exists."""
    names = ["conv_id", "depth", "node", "parent", "bytes", "ends", "path"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_(), pa.binary()]
    rows, now, path = [], None, b""  # the last node waits until it is known whether it ends

    def ended():
        return [(*now, True, path + now[2])] if now else []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for some in batches:
        for conv_id, digest, size in zip(*(column.to_pylist() for column in some.columns)):
            if now is None or now[0] != conv_id:
                rows += ended()
                now, path = (conv_id, 0, ROOT, None, 0), b""
            if digest is not None:
                rows.append((*now, False, None))
                node = hashlib.md5(now[2] + digest, usedforsecurity=False).digest()
                now = (conv_id, now[1] + 1, node, now[2], size)
                if now[1] <= ORDERED_TURNS:
                    path += node[:4]
        if rows:
            yield batch()
            rows = []
    rows = ended()
    if rows:
        yield batch()


def subtree_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come in the order of (unit, depth descending, node).

    What no node of its unit takes is given on with ``sent`` set, for a later level."""
    queue, unit = MessageQueue(), None

    def left_over(before: tuple | None = None) -> list[tuple]:
        found = []
        while (key := queue.first_key()) is not None and (before is None or key < before):
            key, totals = queue.take()
            found.append((key[1], True, *totals))
        return found

    def batch(rows):
        kinds = [pa.binary(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["node", "sent", "n_children", "n_leaves", "saved_tokens"])

    for some in batches:
        rows = []
        for in_unit, depth, node, parent, *given in zip(*(column.to_pylist() for column in some.columns)):
            if in_unit != unit:
                rows += left_over()
                unit = in_unit
            key = (-depth, node)
            rows += left_over(key)
            children, leaves, saved = map(sum, zip(given, queue.take()[1])) if queue.first_key() == key else given
            rows.append((node, False, children, leaves, saved))
            if parent is not None:
                queue.push((1 - depth, parent), (1, leaves, saved))
        if rows:
            yield batch(rows)
    rows = left_over()
    if rows:
        yield batch(rows)


def id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per node of its joined ids, of rows in the order of (node, part)."""
    now = digest = None
    for some in batches:
        rows = []
        for node, ids in zip(*(column.to_pylist() for column in some.columns)):
            if node != now:
                if digest:
                    rows.append((now, digest.hexdigest()))
                now, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS,
                      group_shards: int = GROUP_SHARDS) -> DataFrame:
    """The nodes of all conversations of ``turns`` (conv_id, turn, role, text).

    Per node, its smallest member as ``conv_id`` and its ``depth``; ``parent_conv_id``;
    ``n_convs`` members; ``n_children``; and over its subtree ``n_leaves`` and
    ``saved_tokens``, the bytes of last texts that members after the first repeat.
    ``ends_sha256`` is the digest of the ids that end at the node, ascending, joined by commas.

    Turns without a number come first. Turns of one number all count, repeated rows too, in the
    order of their role and a digest of both. Null roles and texts are empty.
    ``conversations`` may name conversations without any turn, which end at the root. Rows
    without a conversation id belong to none. Without conversations there is no node."""
    spark = turns.sparkSession
    store = Scratch(spark, "conversation-trie")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn"), role, text).select(
        "conv_id", "turn", "role", F.octet_length("text").cast("long").alias("bytes"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text"))).alias("digest"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    found = store.written(
        said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "digest", "bytes")
        .mapInArrow(beginnings, "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean, path binary"), "beginnings")

    shards = store.written(found.where("ends").select("conv_id", "path").repartitionByRange(
        found.count() // shard_turns + 1, "path").select("conv_id", F.spark_partition_id().cast("long").alias("shard")), "shards")
    nodes = store.written(found.join(shards, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.any_value("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.min("shard").alias("first"), F.max("shard").alias("last")), "nodes")

    # a node whose conversations all end at it has no child
    own = nodes.select("node", "depth", "parent", "first", "last", F.lit(0).cast("long").alias("n_children"),
                       (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = ("n_children", "n_leaves", "saved_tokens")
    last_shard, width, waiting, passed = shards.agg(F.max("shard")).first()[0] or 0, 1, own, []
    while True:
        unit = F.floor(F.col("first") / width)
        within = unit == F.floor(F.col("last") / width)
        level = waiting.where(within)
        if passed:
            sent = passed[0]
            for more in passed[1:]:
                sent = sent.unionByName(more)
            sent = sent.where("sent").groupBy("node").agg(*(F.sum(c).alias(f"sent_{c}") for c in totals))
            level = level.join(sent, "node", "left").withColumns({c: F.col(c) + F.coalesce(f"sent_{c}", F.lit(0)) for c in totals})
        level = level.select(unit.alias("unit"), "depth", "node", "parent", *totals)
        passed.append(store.written(
            level.repartition("unit").sortWithinPartitions("unit", F.desc("depth"), "node").mapInArrow(
                subtree_totals, "node binary, sent boolean, n_children long, n_leaves long, saved_tokens long"), f"totals-{len(passed)}"))
        if width > last_shard:
            break
        waiting, width = waiting.where(~within), width * group_shards

    whole = passed[0]
    for more in passed[1:]:
        whole = whole.unionByName(more)
    part = F.floor(F.col("conv_id") / JOINED_IDS)
    ids = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")))
    ends = found.where("ends").groupBy("node", part.alias("part")).agg(ids.alias("ids")).repartition("node").sortWithinPartitions(
        "node", "part").select("node", "ids").mapInArrow(id_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(whole.where("not sent").drop("sent"), "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *totals,
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
