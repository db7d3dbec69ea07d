"""Toxic texts, found by how well they compress.

zstandard dictionaries are trained on ordinary text and on the strings that set toxic texts
apart, sure ones and suspicious ones. A text's windows are its words. Each is compressed with
the ordinary dictionary and with each of the toxic ones; words of clean texts gain nothing
from these, and the bytes that the others save per window are the text's evidence, so that
chance savings do not add up over a long text. A logistic curve, fitted on
texts that the dictionaries have not seen, turns it into a score.

A word is a few bytes long, less than a compressor needs to show a gain. It is therefore
written wide before it is compressed: every string of MARK_CHARS letters in it as an
eight-byte digest, so that one shared string saves several bytes and a shorter one none.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.language import hash_sample, held_out

#: Labelled texts of each kind that the model learns from at most, each of them whole.
TOXIC_TEXTS, ORDINARY_TEXTS = 3000, 5000
ORDINARY_BYTES, TOXIC_BYTES = 64 << 10, 32 << 10
#: A window's saving below this many bytes is noise.
LEAST_SAVING = 3
#: Length of the strings by which toxic texts are told from ordinary ones.
MARK_CHARS = 5
#: How many times as common a string is in toxic texts: sure signs, then suspicious ones.
TIMES_AS_COMMON = (30, 4)
#: Windows are words; what has no spaces is cut into pieces of this many characters.
WINDOWS = re.compile(r"\w{1,32}")
#: Savings are told per so many windows; a text with fewer counts as if it had them.
PER_WINDOWS = 100
#: Hashes of word pairs by which near copies are told.
SKETCH = 16
#: Words whose savings one Python process keeps; later ones are compressed each time.
KEPT_WORDS = 500_000


def _strings(word: str) -> list[str]:
    """The overlapping strings of MARK_CHARS characters of a word between spaces."""
    word = f" {word} "
    return [word[at:at + MARK_CHARS] for at in range(max(1, len(word) - MARK_CHARS + 1))]


@lru_cache(maxsize=1 << 18)
def _digest(string: str) -> bytes:
    return blake2b(string.encode("utf-8", "replace"), digest_size=8).digest()


def _wide(strings: list[str]) -> bytes:
    return b"".join(map(_digest, strings))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The content zstandard's trainer picks, or the samples themselves if they are too few."""
    if sum(map(len, samples)) > 4 * size:
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            pass
    return b"".join(samples)[-size:]


class Compressor:
    """Compressed lengths of windows, given text that came before them."""

    def __init__(self, before: bytes):
        # A block that hardly shrinks is stored as it is, which would hide small savings.
        # Every window therefore follows a run that the dictionary ends with.
        self._lead = before[-32:]
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
        known = zstandard.ZstdCompressionDict(before or bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        self._compress = zstandard.ZstdCompressor(compression_params=settings, dict_data=known).compress

    def lengths(self, windows: list[bytes]) -> np.ndarray:
        return np.fromiter(map(len, map(self._compress, map(self._lead.__add__, windows))), np.int64, len(windows))


def _marks(texts: list[str]) -> Counter:
    """In how many texts each string of MARK_CHARS characters within a word occurs."""
    found = Counter()
    for text in texts:
        found.update({s for word in set(WINDOWS.findall(text.lower())) for s in _strings(word)})
    return found


def distinct_texts(texts: list[str]) -> list[str]:
    """The texts without near copies of earlier ones, which would make chance words look
    typical: a copy shares most of its smallest hashes of word pairs with one other text."""
    having, kept = {}, []
    for text in texts:
        words = text.lower().split()
        hashes = sorted({zlib.crc32(" ".join(pair).encode()) for pair in zip(words, words[1:] + [""])})[:SKETCH]
        shared = Counter(chain.from_iterable(having.get(x, ()) for x in hashes))
        if 2 * max(shared.values(), default=0) <= len(hashes):
            for x in hashes:
                having.setdefault(x, []).append(len(kept))
            kept.append(text)
    return kept


def toxic_passages(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Per entry of TIMES_AS_COMMON, the runs of strings within words that are so much more
    common in toxic texts than in ordinary ones, written wide, the most frequent last, where
    a compressor reaches them at the lowest price."""
    bad, good = _marks(toxic), _marks(ordinary)
    share = len(ordinary) / max(1, len(toxic))
    # two standard errors are taken off, so that what a few texts share by chance is no sign
    times = {s: (n - 2 * n ** 0.5) * share / (good[s] + 0.3) for s, n in bad.items()}
    words = Counter(word for text in toxic for word in set(WINDOWS.findall(text.lower())))
    found, above = [], float("inf")
    for bound in TIMES_AS_COMMON:
        runs = Counter()
        for word, n in words.items():
            run: list[str] = []
            for string in [*_strings(word), ""]:
                if bound < times.get(string, 0) <= above:
                    run.append(string)
                elif run:
                    runs[tuple(run)] += n
                    run = []
        found.append(b"".join(_wide(run) for run, _ in sorted(runs.items(), key=lambda x: (x[1], x[0])))[-TOXIC_BYTES:])
        above = bound
    return found


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: list[bytes]
    curve: tuple[float, ...] = (0.0, 0.0, -3.0)  # of savings per dictionary, and of neither

    def __post_init__(self):
        self._compressors, self._kept = None, {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": None, "_kept": {}}

    def _savings(self, words: list[str]) -> np.ndarray:
        """Bytes that each toxic dictionary saves on each word."""
        if self._compressors is None:
            # both as long, so that ordinary text is found at the same distances
            first, last = self.ordinary[:-32], self.ordinary[-32:]
            self._compressors = [(Compressor(first + bytes(len(toxic)) + last), Compressor(first + toxic + last))
                                 for toxic in self.toxic]
        wide = [_wide(_strings(word)) for word in words]
        saved = np.stack([without.lengths(wide) - given.lengths(wide) for without, given in self._compressors], 1)
        return np.where(saved < LEAST_SAVING, 0, saved)

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text, logarithms of the bytes that each toxic dictionary saves per PER_WINDOWS
        windows, and a constant."""
        found = np.ones((len(texts), len(self.toxic) + 1))
        for row, text in enumerate(texts):
            words = Counter(WINDOWS.findall((text or "").lower()))
            new = [word for word in words if word not in self._kept]
            savings = dict(zip(new, self._savings(new).tolist())) if new else {}
            total = np.zeros(len(self.toxic))
            for word, n in words.items():
                saved = savings.get(word) or self._kept[word]
                if any(saved):
                    total += n * np.array(saved)
            if len(self._kept) < KEPT_WORDS:
                self._kept.update(savings)
            found[row, :-1] = np.log1p(total / max(1, words.total() / PER_WINDOWS))
        return found

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(texts) @ np.array(self.curve)))


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve over the evidence, with a slight pull to zero that keeps
    separable texts finite."""
    found = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ found))
        slope = x.T @ (toxic - p) - 0.1 * found
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(found))
        found = found + np.linalg.solve(bend, slope)
    return found


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train the dictionaries and the curve. Without texts of either kind, all scores are low."""
    if not toxic or not ordinary:
        return ToxicityModel(b"", [b""] * len(TIMES_AS_COMMON))
    toxic, ordinary = distinct_texts(toxic), distinct_texts(ordinary)
    said = [word for text in ordinary for word in dict.fromkeys(WINDOWS.findall(text.lower()))]
    wide = {word: _wide(_strings(word)) for word in set(said)}
    known = _dictionary([wide[word] for word in said], ORDINARY_BYTES)
    measured = []
    for part in (0, 1):  # each half is measured with what the other half taught
        half = ToxicityModel(known, toxic_passages(toxic[part::2], ordinary[part::2]))
        measured += [(half.evidence(toxic[1 - part::2]), True), (half.evidence(ordinary[1 - part::2]), False)]
    curve = _fit_curve(np.concatenate([x for x, _ in measured]),
                       np.concatenate([np.full(len(x), kind) for x, kind in measured]))
    return ToxicityModel(known, toxic_passages(toxic, ordinary), tuple(map(float, curve)))


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of labelled texts, which are read whole: of each kind, the first in the order of
    a hash of their ids, never one that is held out."""
    known = labels.where(~held_out(F.col(id_col)) & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    chosen = hash_sample(known, "id", "toxic", {True: TOXIC_TEXTS, False: ORDINARY_TEXTS})
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # at most TOXIC_TEXTS + ORDINARY_TEXTS rows of an id and a flag
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "text").select("text", "toxic").collect()
    return train([r.text for r in rows if r.toxic and r.text], [r.text for r in rows if not r.toxic and r.text])


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1; null and empty texts get the lowest."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([[], *(
                shared.value.score(texts.iloc[at:at + 128].tolist()) for at in range(0, len(texts), 128))]))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether it was held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
