"""Texts that share most of their five-word shingles, found exactly.

Two sets whose Jaccard similarity is at least ``percent`` differ in few shingles. The hashed
universe of shingles is therefore cut into more segments than two similar sets can differ
in, so that at least one non-empty segment is the same in both (the pigeonhole principle),
and only sets that share a whole segment are compared. How many segments there are depends
on the sizes of the sets, in bands; a set also signs for the band below if it can be
similar to sets there. Which segments a set signs is a matter of cost: those that hold more
than common passages come first, since a common passage alone brings every text that has it
together. The candidates are then compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.set_groups import contents, similar_groups
from haulage.llm.shingles import mixed, set_number, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80
#: Largest size of the first bands; later ones grow by half. The first is signed by one
#: segment and its one-deletion neighbourhood.
BANDS = [7, 15, 31, 63, 127]
#: Shingles count as common if this many texts have them, and this many of every AMONG; at
#: most so many, the most frequent. They only steer the cost, never what is found.
COMMON, AMONG, MOST_COMMON = 8, 10_000, 200_000
#: Shingles that a task counts at once.
COUNTED = 1 << 22
#: Bytes that one step of comparing parity bits reads.
COMPARED_BYTES = 1 << 24


def _bands(largest: int) -> list[int]:
    tops = list(BANDS)
    while tops[-1] < largest:
        tops.append(tops[-1] * 3 // 2)
    return tops


def _frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
    """Shingles and in how many sets they are, but for those far too rare to be common."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    some = counts >= max(2, COMMON * len(sets) // (4 * AMONG))
    return pa.RecordBatch.from_arrays([pa.array(shingles[some].view(np.int64)), pa.array(counts[some], pa.int64())], ["shingle", "texts"])


def common_shingles(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Hashes of the shingles that many texts share, ascending. All texts are counted, copies
    that a task meets together once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for s in shingle_sets(contents(batch.columns[0].slice(at, 256)), SHINGLE_WORDS):
                    if len(s) and (number := set_number(s)) not in held:
                        held[number] = s
                        size += len(s)
                if size >= COUNTED:
                    yield _frequent(list(held.values()))
                    held, size = {}, 0
        if held:
            yield _frequent(list(held.values()))

    least = max(COMMON, COMMON * docs.count() // AMONG)
    counts = (docs.select(text_col).mapInArrow(count, "shingle long, texts long")
              .groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least))
    found = counts.orderBy(F.desc("texts"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _among(tokens: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which tokens are among some others, both ascending."""
    return some[np.minimum(np.searchsorted(some, tokens), len(some) - 1)] == tokens if len(some) else np.zeros(len(tokens), bool)


def signatures(tokens: np.ndarray, percent: int = PERCENT, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Signatures of one set: any two sets of the wanted similarity have one in common.

    Sets of sizes r and s that reach the similarity differ in at most
    (r + s) * (100 - percent) / (100 + percent) shingles. If a set signs one more of its
    non-empty segments than that, in a fixed order of the segments, and the other does too,
    the first segment in which they agree is among those that both have signed. In that order
    segments of nothing but common shingles come last."""
    n = len(tokens)
    if not n:
        return tokens
    tops = _bands(n)
    own = int(np.searchsorted(tops, n))
    least = -(-n * percent // 100)
    found, usual = [], _among(tokens, common)
    for band in range(int(np.searchsorted(tops, least)), own + 1):
        other = n * 100 // percent if band == own else tops[band]
        differ = (n + other) * (100 - percent) // (100 + percent)
        salt = np.uint64(band * 0x632BE59BD9B4E019 % (1 << 64))
        scattered = mixed(tokens + salt)
        if band == 0 and differ <= 1:
            # so small a set has too few segments to choose from; a single shingle would
            # match every text with the same phrase, the whole set less one does not
            whole = scattered.sum(dtype=np.uint64)
            found.append(mixed(np.append(whole - scattered, whole) if n > 1 else scattered))
            continue
        # single shingles for small sets, which need a segment for nearly each; two or three
        # of them a segment for large ones, which a common phrase alone seldom fills
        top = tops[band]
        parts = top * 64 if top <= 31 else top * 3 // 4 if top <= 127 else top // 3
        segment = (tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        if len(first) <= differ:
            raise ValueError(f"{n} shingles fall into {len(first)} of {parts} segments: use other hash constants")
        signed = np.argsort(np.logical_and.reduceat(usual, first), kind="stable")[:differ + 1]
        found.append(mixed(np.add.reduceat(scattered, first)[signed] + mixed(segment[first[signed]] + salt)))
    return np.unique(np.concatenate(found))


def parity(tokens: np.ndarray) -> bytes:
    """At least one bit per shingle, 512 or more, each telling whether an odd number of
    shingles falls to it. Two sets differ in at least as many shingles as their bits do."""
    bits = max(512, 1 << (len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def fewest_differences(sketches: list[bytes], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A lower bound of the shingles in which two sets differ, by their parity bits. The
    longer sketch of a pair is folded to the length of the shorter one."""
    length, found = np.array([len(s) for s in sketches]), np.zeros(len(one), np.int64)
    shorter = np.minimum(length[one], length[other])
    for size in np.unique(shorter):
        at = np.flatnonzero(shorter == size)
        used, place = np.unique(np.concatenate([one[at], other[at]]), return_inverse=True)
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint64).reshape(-1, size // 8), 0) for k in used])
        one_at, other_at, step = place[:len(at)], place[len(at):], max(1, COMPARED_BYTES // int(size))
        for start in range(0, len(at), step):
            some = slice(start, start + step)
            found[at[some]] = np.bitwise_count(bits[one_at[some]] ^ bits[other_at[some]]).sum(1, dtype=np.int64)
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of
    the wanted similarity lead to. What odd rows give is said in ``similar_groups``."""
    common = common_shingles(docs, text_col)

    def describe(sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[bytes]]:
        return [signatures(tokens, percent, common) for tokens in sets], [parity(tokens) for tokens in sets]

    def alike(sketches: list[bytes], sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[one], sizes[other]), np.maximum(sizes[one], sizes[other])
        found = 100 * low >= percent * high
        some = np.flatnonzero(found)
        differ = fewest_differences(sketches, one[some], other[some])
        found[some] = (100 + percent) * differ <= (100 - percent) * (low + high)[some]
        return found

    return similar_groups(docs, id_col, text_col, SHINGLE_WORDS, percent, describe, alike)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
