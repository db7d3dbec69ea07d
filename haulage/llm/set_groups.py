"""Groups of similar sets, from signatures that similar sets have in common.

A family of operators finds near copies of texts by signatures: whatever is similar enough
shares one. This module does the rest, in the same way for each: it compares what shares a
signature, exactly, and joins what is linked, directly or through others.

Copies of one set are a single class throughout. Large families of near copies are first
joined through a few leaders, and what is known to be linked is not compared again. Before
any set is read, sketches rule out most candidates. Signatures of very many classes are dealt
to blocks, and every two blocks are a piece of work of their own. So neither copies nor large
families are ever written out as pairs, and a set travels only to those that it may be
linked with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.shingles import set_number, shingle_sets
from haulage.session import Scratch, ensure_checkpoint_dir

#: Classes that share a signature with at most this many others are paired one by one.
PAIRED = 48
#: Classes that one block compares with another, and shingles that one task compares at once.
BLOCK, COMPARED_SHINGLES = 1024, 4_000_000

#: Signatures and sketch per set.
Describe = Callable[[list[np.ndarray]], tuple[list[np.ndarray], list[bytes]]]
#: Whether pairs of sets can be similar enough: sketches, sizes, and places of the one and the other.
Alike = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _starts(keys: list[np.ndarray]) -> np.ndarray:
    """Where each run of equal keys starts."""
    change = np.zeros(len(keys[0]), bool)
    change[:1] = True
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(change)


def contents(column: pa.Array) -> list[bytes]:
    return [b"" if text is None else text for text in column.cast(pa.binary()).to_pylist()]


def _in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _followers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows in the order of (signature, class): the classes after the first one of each
    signature, with that first one as their leader. Signatures of one class fall away."""
    signature = leader = last = None
    for batch in batches:
        signs, members = batch["signature"].to_numpy(), batch["class"].to_numpy()
        if not len(signs):
            continue
        starts = _starts([signs])
        leaders = np.repeat(members[starts], np.diff(np.append(starts, len(signs))))
        if signs[0] == signature:
            leaders[signs == signature] = leader
        new = np.zeros(len(signs), bool)
        new[_starts([signs, members])] = True
        new[0] = (signs[0], members[0]) != (signature, last)
        new &= members != leaders
        yield pd.DataFrame({"signature": signs[new], "leader": leaders[new], "class": members[new]})
        signature, leader, last = signs[-1], leaders[-1], members[-1]


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows in the order of (signature, class), at most PAIRED a signature: the pairs of
    classes to compare, the smaller one as ``group``. Classes of one root are known to be
    linked and not paired again."""
    def paired(rows: pd.DataFrame) -> pd.DataFrame:
        signs, members, roots = (rows[name].to_numpy() for name in ("signature", "class", "root"))
        starts, found = _starts([signs]), [np.zeros((2, 0), np.int64)]
        for a, b in zip(starts, np.append(starts[1:], len(signs))):
            one, other = np.triu_indices(b - a, 1)
            apart = roots[a + one] != roots[a + other]
            found.append(np.stack([members[a + one[apart]], members[a + other[apart]]]))
        one, other = np.concatenate(found, 1)
        return pd.DataFrame({"group": np.minimum(one, other), "class": np.maximum(one, other)}).drop_duplicates()

    held = None  # rows of a signature that may go on in the next batch
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows):
            last = (rows["signature"] == rows["signature"].iloc[-1]).to_numpy()
            held = rows[last]
            yield paired(rows[~last])
    if held is not None:
        yield paired(held)


def blocked(sharing: DataFrame) -> DataFrame:
    """The classes to compare with each other as members (group, cell, class), from rows of
    (signature, class, root) whose signatures have very many classes.

    The classes of a signature are dealt to blocks, and every two blocks are a cell, a group
    of rows of its own. A root with many classes has blocks to itself, which are not compared
    with each other, since these classes are known to be linked."""
    half = BLOCK // 2
    roots = sharing.groupBy("signature", "root").count().withColumn("own", F.col("count") >= half).withColumn(
        "owner", F.when(F.col("own"), F.col("root")).otherwise(0))
    owners = roots.groupBy("signature", "own", "owner").agg(F.ceil(F.sum("count") / half).alias("parts"))
    blocks = owners.select("signature", "own", "owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    blocks = blocks.withColumn("block", F.xxhash64("own", "owner", "part"))
    other = blocks.select("signature", *(F.col(name).alias(f"other_{name}") for name in ("own", "owner", "block")))
    cells = blocks.join(other, "signature").where(
        "block <= other_block and not (own and other_own and owner = other_owner)").select(
        "signature", F.expr("xxhash64(block, other_block) & 9223372036854775807").alias("cell"),
        F.explode(F.array_distinct(F.array("block", "other_block"))).alias("block"))
    placed = sharing.join(roots.join(owners, ["signature", "own", "owner"]).drop("count"), ["signature", "root"]).select(
        "signature", "class", "root", F.xxhash64("own", "owner", F.pmod(F.xxhash64("class"), "parts")).alias("block"))
    return placed.join(cells, ["signature", "block"]).select(F.col("signature").alias("group"), "cell", "class", "root")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows by the first two columns, of rows in their order."""
    held, key = [], None
    for batch in _in_parts(batches):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:2] != key:
                if held:
                    yield key, held
                held, key = [], row[:2]
            held.append(row[2:])
    if held:
        yield key, held


def _surviving(alike: Alike):
    def surviving(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members whose sketches allow a link within their cell, as pairs, or as one group if
        that takes fewer rows."""
        for (group, cell), rows in _grouped(batches):
            members, roots, sizes, sketches = zip(*{row[0]: row for row in rows}.values())
            roots, sizes, members = np.array(roots), np.array(sizes), np.array(members)
            one, other = np.triu_indices(len(members), 1)
            apart = roots[one] != roots[other]
            one, other = one[apart], other[apart]
            near = alike(list(sketches), sizes, one, other)
            one, other = one[near], other[near]
            if len(one) > len(members):
                used = members[np.unique(np.concatenate([one, other]))]
                found = [(group, cell, int(m)) for m in used]
            else:
                pairs = zip(np.minimum(members[one], members[other]).tolist(), np.maximum(members[one], members[other]).tolist())
                found = [(low, -1, high) for low, high in pairs]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["group", "cell", "class"])
    return surviving


def _possible(alike: Alike):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of pairs with the sizes and sketches of both, those that may be similar."""
        for batch in _in_parts(batches, 8192):
            *pairs, size, other_size, sketch, other_sketch = batch.columns
            places = np.arange(len(size))
            keep = alike(sketch.to_pylist() + other_sketch.to_pylist(), np.concatenate([size.to_numpy(), other_size.to_numpy()]),
                         places, places + len(size))
            yield pa.RecordBatch.from_arrays(pairs, batch.schema.names[:len(pairs)]).filter(pa.array(keep))
    return possible


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set that it is linked with, directly or not."""
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, int(100 * common < percent * (sizes.sum() - common))])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rank = np.cumsum(shared) - 1
    row, use = np.repeat(np.arange(len(sets)), sizes), shared[column]
    row, column = row[use], rank[column[use]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    close = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(close, True)
    label = np.arange(len(sets), dtype=np.int32)
    while True:
        lower = np.where(close, label, len(sets)).min(1).astype(np.int32)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Roots that links within a group join, of rows (group, cell, class, root, shingles)."""
        told = set()  # groups of a task often repeat a link
        for _, rows in _grouped(batches):
            unique = {row[0]: row for row in rows}
            if len(unique) < 2:
                continue
            _, roots, sets = zip(*unique.values())
            first = linked([np.frombuffer(tokens, np.uint64) for tokens in sets], percent)
            found = {(roots[n], roots[to]) for n, to in enumerate(first) if roots[n] != roots[to]} - told
            told |= found
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
    return compare


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every end of a link (a, b)."""
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.inline(ends)).distinct().checkpoint()
    label = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select(
        "node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = (both.join(label, both.b == label.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        lower = label.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        onward = label.select(F.col("node").alias("next"), F.col("root").alias("further"))
        moved = lower.join(onward, "next").select(
            "node", F.least("next", "further").alias("next"), "root").checkpoint()
        label = moved.select("node", F.col("next").alias("root"))
        if moved.where("next <> root").isEmpty():
            return label


def similar_groups(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, describe: Describe, alike: Alike) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of
    the wanted similarity lead to.

    Null, empty and wordless texts have no shingles and are linked with nothing. Equal sets
    are linked. Rows that repeat an id are rows of their own, rows without an id take part
    but name no group; an empty table stays empty."""
    spark = docs.sparkSession
    store = Scratch(spark, "similar-sets")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = set()  # a task signs each set once, however many copies it meets
        for batch in _in_parts(batches, 256):
            sets = shingle_sets(contents(batch["text"]), width)
            classes = [set_number(s) for s in sets]
            new = {c: s for c, s in zip(classes, sets) if c is not None and c not in signed}
            signed.update(new)
            described = dict(zip(new, zip(*describe(list(new.values()))))) if new else {}
            signs, sketches = zip(*(described.pop(c, (None, None)) for c in classes))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()),
                 pa.array([None if s is None else s.view(np.int64) for s in signs], pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "class", "signatures", "sketch"])

    scanned = store.written(source.mapInArrow(
        scan, "doc_id long, n_shingles long, class long, signatures array<long>, sketch binary"), "scanned")
    followers = store.written(
        scanned.select(F.explode("signatures").alias("signature"), "class").repartition("signature")
        .sortWithinPartitions("signature", "class").mapInPandas(_followers, "signature long, leader long, class long"), "followers")
    rows = store.written(scanned.select("doc_id", "n_shingles", "class"), "rows")
    classes = store.written(scanned.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("size"), F.max("sketch").alias("sketch")), "classes")
    store.drop("scanned")

    def possible(pairs: DataFrame, schema: str) -> DataFrame:
        """The pairs (group, class, ...) that sizes and sketches do not rule out."""
        one, other = (classes.select(F.col("class").alias(name), F.col("size").alias(f"{name}_size"),
                                     F.col("sketch").alias(f"{name}_sketch")) for name in ("group", "class"))
        return pairs.join(one, "group").join(other, "class").where(
            f"100 * least(group_size, class_size) >= {percent} * greatest(group_size, class_size)").select(
            *pairs.columns, "group_size", "class_size", "group_sketch", "class_sketch").mapInArrow(_possible(alike), schema)

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches, 256):
            sets = shingle_sets(contents(batch["text"]), width)
            yield pa.RecordBatch.from_arrays([pa.array([set_number(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "shingles"])

    def compared(members: DataFrame, name: str) -> DataFrame:
        """Links (a, b) between the roots of the members (group, cell, class, root)."""
        wanted = members.select("class").distinct().join(classes, "class").select(F.col("doc_id").alias("wanted"))
        sets = source.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text").mapInArrow(
            reread, "class long, shingles binary")
        return store.written(members.join(sets, "class").select("group", "cell", "class", "root", "shingles")
                             .repartition("group", "cell").sortWithinPartitions("group", "cell")
                             .mapInArrow(_compare(percent), "a long, b long"), name)

    # First each class meets the leader that it has most signatures in common with, and some
    # others of that leader. This finds most of a large family with one comparison a member.
    likely = possible(followers.groupBy(F.col("leader").alias("group"), "class").agg(F.count(F.lit(1)).alias("common")),
                      "group long, class long, common long")
    led = store.written(likely.groupBy("class").agg(F.max_by("group", F.struct("common", "group")).alias("group")), "led")
    cells = led.join(classes.select("class", "size"), "class").groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / (BLOCK // 2)), F.ceil(F.sum("size") / COMPARED_SHINGLES)).alias("cells"))
    led = led.join(cells, "group").select("group", F.pmod(F.xxhash64("class"), "cells").alias("cell"), "class")
    led = store.written(led.unionByName(led.select("group", "cell", F.col("group").alias("class")).distinct())
                        .withColumn("root", F.col("class")), "led-members")
    families = store.written(components(compared(led, "family-links")).select(F.col("node").alias("class"), "root"), "families")

    def rooted(frame: DataFrame) -> DataFrame:
        return frame.join(families, "class", "left").withColumn("root", F.coalesce("root", "class"))

    # Then all that share a signature are compared, but for those already known to be linked.
    # Signatures of the very same classes, as a common passage gives, count once.
    sharing = store.written(rooted(followers.select("signature", "class").unionByName(
        followers.select("signature", F.col("leader").alias("class")).distinct())), "sharing")
    signs = sharing.groupBy("signature").agg(
        F.count(F.lit(1)).alias("classes"), F.min("root").alias("first"), F.max("root").alias("last"),
        F.bit_xor(F.xxhash64("class")).alias("all")).where("first <> last")
    signs = store.written(signs.groupBy("classes", "first", "last", "all").agg(F.min("signature").alias("signature")), "signatures")
    few, many = (sharing.join(signs.where(f"classes {which} {PAIRED}").select("signature"), "signature")
                 for which in ("<=", ">"))
    pairs = possible(few.repartition("signature").sortWithinPartitions("signature", "class").mapInPandas(
        _pairs, "group long, class long").distinct(), "group long, class long").withColumn("cell", F.lit(-1).cast("long"))
    crowds = blocked(store.written(many, "many")).join(classes, "class").select(
        "group", "cell", "class", "root", "size", "sketch").repartition("group", "cell").sortWithinPartitions("group", "cell")
    found = store.written(crowds.mapInArrow(_surviving(alike), "group long, cell long, class long").distinct(), "crowds")
    found = store.written(pairs.unionByName(found.where("cell < 0")).distinct().unionByName(found.where("cell >= 0")), "found")
    members = found.unionByName(found.where("cell < 0").select("group", "cell", F.col("group").alias("class")).distinct())
    joined = components(compared(store.written(rooted(members), "members"), "links")).select(
        F.col("node").alias("root"), F.col("root").alias("last"))

    named = rooted(classes.select("class", "doc_id")).join(joined, "root", "left").select(
        "class", "doc_id", F.coalesce("last", "root").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = store.written(named.join(smallest, "root").select("class", "component_id"), "named")
    store.drop("followers", "classes", "led", "led-members", "family-links", "families", "sharing", "signatures", "many",
               "crowds", "found", "members", "links")
    return rows.join(named, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
