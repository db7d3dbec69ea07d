"""Near copies by MinHash signatures and sequential Bayesian verification.

The smallest value of a random function over a set is the same in two sets as often as
their similarity says. A set has a signature of many such values. Sets that agree in all
values of one band are candidates; signatures of candidates are compared batch by batch,
and a pair is given up as soon as, after what has been seen, the chance that it reaches the
wanted similarity is below ``MISSED``. What survives is confirmed on the full sets.

With 40 bands of 5 values, a pair of similarity 0.8 is no candidate once in 8 million
times, and more similar ones less often.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from haulage.llm.set_groups import similar_groups
from haulage.llm.shingles import mixed

SHINGLE_WORDS = 4
PERCENT = 80
BANDS, BAND_VALUES = 40, 5
#: Values that one step of the verification compares, and the chance at which it gives up.
BATCH, MISSED = 40, 1e-8
#: Shingles whose values are found at once.
HASHED = 1 << 20

#: Odd factors; multiplying by one of them modulo 2**64 reorders all hashes.
_FACTORS = mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signature_values(sets: list[np.ndarray]) -> np.ndarray:
    """One row of values per set; the sets are not empty."""
    found = np.full((len(sets), len(_FACTORS)), np.iinfo(np.uint64).max, np.uint64)
    parts = [(n, s[at:at + HASHED]) for n, s in enumerate(sets) for at in range(0, len(s), HASHED)]
    while parts:
        size, some = 0, []
        while parts and (not some or size + len(parts[-1][1]) <= HASHED):
            some.append(parts.pop())
            size += len(some[-1][1])
        tokens, rows = np.concatenate([s for _, s in some]), [n for n, _ in some]
        starts = np.cumsum([0] + [len(s) for _, s in some[:-1]])
        for k, factor in enumerate(_FACTORS):
            np.minimum.at(found[:, k], rows, np.minimum.reduceat(tokens * factor, starts))
    return found


@lru_cache
def fewest_agreeing(seen: int, percent: int) -> int:
    """The fewest agreeing values among ``seen`` that leave a chance of more than MISSED that
    the similarity reaches ``percent``, if every similarity was as likely before."""
    wanted, chance = percent / 100, 0.0
    for agreeing in range(seen + 1):  # the posterior is a beta distribution, its tail a binomial sum
        chance += comb(seen + 1, agreeing) * wanted ** agreeing * (1 - wanted) ** (seen + 1 - agreeing)
        if chance > MISSED:
            return agreeing
    return seen


def surviving(values: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of rows no batch of their values rules out."""
    left, agreeing = np.arange(len(one)), np.zeros(len(one), np.int64)
    for start in range(0, values.shape[1], BATCH):
        some = values[:, start:start + BATCH]
        for at in range(0, len(left), HASHED // BATCH):
            pairs = left[at:at + HASHED // BATCH]
            agreeing[pairs] += (some[one[pairs]] == some[other[pairs]]).sum(1)
        left = left[agreeing[left] >= fewest_agreeing(start + some.shape[1], percent)]
    found = np.zeros(len(one), bool)
    found[left] = True
    return found


def minhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id``, the smallest id that links of the
    wanted similarity lead to, and ``kept``, whether the row has that id. What odd rows give
    is said in ``similar_groups``; a row without an id is kept, since it names no group."""
    def describe(sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[bytes]]:
        values = signature_values(sets)
        bands = values.reshape(len(sets), BANDS, BAND_VALUES)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for k in range(BAND_VALUES):
            keys = mixed(keys + bands[:, :, k])
        # the top byte is enough to compare: it differs where values do, but for once in 256 times
        return list(keys), [row.tobytes() for row in mixed(values).astype(np.uint8)]

    def alike(sketches: list[bytes], sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[one], sizes[other]), np.maximum(sizes[one], sizes[other])
        found = 100 * low >= percent * high
        values, some = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1), np.flatnonzero(found)
        found[some] = surviving(values, one[some], other[some], percent)
        return found

    groups = similar_groups(docs, id_col, text_col, SHINGLE_WORDS, percent, describe, alike)
    return groups.selectExpr("*", "coalesce(doc_id = component_id, true) as kept")


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return minhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
