"""The prefix trie against one that is built from all beginnings in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from haulage.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def plainly(turns, ids):
    """Every node from the lists of its members; the turns are made up for the test."""
    said = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        said[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, some in said.items():
        for d in range(len(some) + 1):
            members[tuple(some[:d])].append(c)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(own) if len(said[c]) == len(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path],
                     sum(not children[p] for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def invented(seed):
    pick, turns = random.Random(seed), []
    for c in range(60):
        for turn in range(pick.choice([1, 2, 3, 3, 9])):
            alike = turn < 2 or c % 3 == 0  # so that many begin alike and some are equal
            turns.append((c * 10**16, None if turn == 0 else turn, "user" if turn % 2 else None,
                          pick.choice(["é", "yes", None]) if alike else f"own {c} {turn}", "mine"))
    return turns, [c * 10**16 for c in range(60)] + [5, 7]


@pytest.mark.parametrize("shard_turns, group_shards", [(1_000_000, 64), (20, 3)])
def test_nodes_equal_those_built_in_memory(spark, shard_turns, group_shards):
    turns, ids = invented(3)
    known = spark.createDataFrame([(c,) for c in [*ids, *ids, None]], "conv_id long")
    found = trie.conversation_trie(spark.createDataFrame([*turns, (None, 1, "user", "lost", "")], SCHEMA), known, shard_turns, group_shards)
    assert sorted(map(tuple, found.collect()), key=str) == plainly(turns, ids)


def test_no_conversation_has_no_node(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_keeps_its_order_when_it_spills():
    pick, queue, held = random.Random(1), trie.MessageQueue(limit=5), defaultdict(int)
    for step in range(3000):
        if pick.random() < 0.6:
            key = (pick.randrange(40), b"x")
            queue.push(key, (1, step))
            held[key] += step
        elif held:
            key, (_, total) = queue.take()
            assert key == min(held) and total == held.pop(key)
