"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of growing length. A byte is predicted from the
longest context that has been seen; a context that has not seen the byte escapes to the
next shorter one, at the price of its escape probability. The language whose statistics
code a text in the fewest bits is the prediction. The trees are frozen after training, so
the code length of every byte given its context is a constant that is worked out once:
all languages share one tree of byte strings whose nodes hold a code length per language,
and scoring a text is a walk down a few tables for all its bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of the longest coded string: a byte and up to three before it.
DEPTH = 4
#: Texts per language that the trees are trained on at most, each one whole. More sharpens
#: rare contexts only.
TEXTS_PER_LANGUAGE = 400
#: Bytes that are counted or coded at once; longer texts are worked through in parts.
PART = 1 << 19
#: A string seen less often than this in all languages is left to its shorter contexts.
FEWEST = 3
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def hash_sample(rows: DataFrame, id_col: str, kind_col: str, most: dict | int) -> DataFrame:
    """Of each kind at most so many rows, the first in the order of a hash of their ids.

    A first pass counts the rows per leading zeros of the hash, so that only about twice
    as many rows as wanted are sorted, however many there are."""
    place = F.shiftrightunsigned(F.xxhash64(id_col), 1)
    rows = rows.withColumn("_place", place).withColumn("_zeros", 63 - F.length(F.bin("_place")))
    counted: dict = {}
    for kind, zeros, n in rows.groupBy(kind_col, "_zeros").count().orderBy(F.desc("_zeros")).collect():
        counted.setdefault(kind, []).append((zeros, n))
    usable = F.lit(False)
    for kind, counts in counted.items():
        limit, total = most[kind] if isinstance(most, dict) else most, 0
        for zeros, n in counts:
            total += n
            if total >= limit:
                break
        usable |= (F.col(kind_col) == F.lit(kind)) & (F.col("_zeros") >= zeros) & (F.lit(limit) > 0)
    order = Window.partitionBy(kind_col).orderBy("_place", id_col)
    limits = F.lit(most) if not isinstance(most, dict) else F.coalesce(
        *(F.when(F.col(kind_col) == F.lit(kind), F.lit(limit)) for kind, limit in most.items()))
    return rows.where(usable).withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= limits).drop(
        "_place", "_zeros", "_row")


def _pieces(texts: Iterable[str], overlap: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Lower-cased UTF-8 of the texts with a space at either end, as lists of pieces that
    hold about ``PART`` bytes: the text's number, how many bytes the piece repeats from the
    one before it, and its bytes."""
    held, size = [], 0
    for number, text in enumerate(texts):
        raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
        for at in range(0, len(raw), PART):
            repeated = min(at, overlap)
            held.append((number, repeated, raw[at - repeated:at + PART]))
            size += len(held[-1][2])
            if size >= PART:
                yield held
                held, size = [], 0
    if held:
        yield held


@dataclass
class LanguageModel:
    """Frozen context trees. ``children[k][node, byte]`` is the node of a string one byte
    longer, 0 if there is none; ``cost[k][node]`` its last byte's code length per language in
    bits; ``escape[k][node]`` the length of leaving the context ``node``, per language."""

    languages: list[str]
    letters: np.ndarray  # 256 entries: the trees' number of each byte, 0 for any other
    children: list[np.ndarray]
    cost: list[np.ndarray]
    escape: list[np.ndarray]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text: one row per text."""
        out = np.zeros((len(texts), len(self.languages)))
        for pieces in _pieces(texts, len(self.children) - 1):
            lengths = [len(piece) for _, _, piece in pieces]
            starts = np.cumsum([0, *lengths[:-1]])
            bits = self._bits(self.letters[np.concatenate([piece for _, _, piece in pieces])], starts)
            for start, (_, repeated, _) in zip(starts, pieces):
                bits[start:start + repeated] = 0
            np.add.at(out, [number for number, _, _ in pieces], np.add.reduceat(bits, starts, axis=0, dtype=np.float64))
        return out

    def _bits(self, symbol: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The code length of each byte per language."""
        node = np.zeros(len(symbol), np.int32)  # of the string that ends at each byte
        for k, children in enumerate(self.children):
            context = np.concatenate([[0], node[:-1]]).astype(np.int32)  # ends one byte earlier
            if k:
                context[starts] = 0
            node = children[context, symbol]
            if k == 0:
                bits = self.cost[0][node]
                continue
            found = node > 0
            known = context > 0
            bits = np.where(found[:, None], self.cost[k][node],
                            bits + np.where(known[:, None], self.escape[k][context], 0))
        return bits

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and ``score`` of each text; the score is the chance of the language
        against the others, with ten bits of evidence counted as one."""
        texts = ["" if text is None else text for text in texts]
        lettered = [any(map(str.isalpha, text)) for text in texts]
        if not self.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        bits = self.code_lengths(texts)
        best = bits.argmin(1)
        odds = np.exp2(-(bits - bits.min(1, keepdims=True)) / 10)
        score = 1 / odds.sum(1)
        return pd.DataFrame({
            "lang": [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
            "score": np.where(lettered, score, 0.0)})


def string_counts(texts: Iterable[str], depth: int = DEPTH) -> pd.DataFrame:
    """How often the texts have each byte string of up to ``depth`` bytes: ``length``,
    ``string`` (its bytes as one number, the first one highest) and ``n``."""
    found = [pd.DataFrame({"length": [], "string": [], "n": []}, dtype=np.int64)]
    for pieces in _pieces(texts, depth - 1):
        for length in range(1, depth + 1):
            strings = []
            for _, repeated, piece in pieces:
                # a string counts where it ends, and repeated bytes have been counted
                first = max(repeated, length - 1)
                ends = np.zeros(max(len(piece) - first, 0), np.int64)
                for k in range(length if len(ends) else 0):
                    at = first - length + 1 + k
                    ends = ends << 8 | piece[at:at + len(ends)]
                strings.append(ends)
            string, n = np.unique(np.concatenate(strings), return_counts=True)
            found.append(pd.DataFrame({"length": length, "string": string, "n": n}))
    return pd.concat(found).groupby(["length", "string"], as_index=False)["n"].sum()


def grow(counts: pd.DataFrame, depth: int = DEPTH, fewest: int = FEWEST) -> LanguageModel:
    """Build the trees level by level from the string counts of each ``lang``."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(256, np.int32), [], [], [])
    seen = np.zeros(256, bool)
    seen[counts.loc[counts["length"] == 1, "string"]] = True
    letters = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
    width, n = int(letters.max()) + 1, len(languages)
    model = LanguageModel(languages, letters, [], [], [])
    names = np.zeros(0, np.int64)  # strings one byte shorter that have a node, in its order

    def nodes(strings: np.ndarray, length: int) -> np.ndarray:
        if length == 1:
            return letters[strings] + 1
        at = np.minimum(np.searchsorted(names, strings), len(names) - 1)
        return np.where(names[at] == strings, at + 1, 0) if len(names) else np.zeros(len(strings), np.int64)

    lower, size = np.full((width + 1, n), np.log2(width + 1)), 1
    for length in range(1, depth + 1):
        level = counts[counts["length"] == length]
        string, row = np.unique(level["string"].to_numpy(), return_inverse=True)
        seen_here = np.zeros((len(string), n))
        np.add.at(seen_here, (row, np.searchsorted(languages, level["lang"].to_numpy(str))), level["n"].to_numpy())
        byte = letters[string & 255]
        if length == 1:  # every letter has a node, and so has any other byte
            string, byte, seen_here = np.arange(width), np.arange(width), np.concatenate([np.zeros((1, n)), seen_here])
            of = shorter = np.zeros(width, np.int64)
        else:
            of = nodes(string >> 8, length - 1)
            string, byte, seen_here, of = (x[of > 0] for x in (string, byte, seen_here, of))
        total, kinds = np.zeros((size, n)), np.zeros((size, n))
        np.add.at(total, of, seen_here)
        np.add.at(kinds, of, seen_here > 0)
        # a context escapes as often as it met a new byte, and once more for those to come
        whole = total + kinds + 1
        escape = np.log2(whole / (kinds + 1))
        if length > 1:
            kept = seen_here.sum(1) >= fewest
            string, byte, seen_here, of = (x[kept] for x in (string, byte, seen_here, of))
            # the same string without its first byte: its price follows an escape
            shorter = nodes(string & (1 << 8 * (length - 1)) - 1, length - 1)
        children = np.zeros((size, width), np.int32)
        children[of, byte] = np.arange(1, len(of) + 1)
        cost = np.where(seen_here > 0, np.log2(whole[of] / np.maximum(seen_here, 1)), escape[of] + lower[shorter])
        model.children.append(children)
        model.escape.append(escape.astype(np.float32))
        lower = np.concatenate([np.zeros((1, n)), cost])
        model.cost.append(lower.astype(np.float32))
        names, size = string, len(of) + 1
    return model


def train(samples: dict[str, list[str]], depth: int = DEPTH, fewest: int = FEWEST) -> LanguageModel:
    """Build the trees from texts per language."""
    counts = [string_counts(texts, depth).assign(lang=lang) for lang, texts in samples.items() if texts]
    return grow(pd.concat(counts) if counts else pd.DataFrame({"lang": []}), depth, fewest)


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on a bounded sample of labelled texts: of each language the first in the order
    of a hash of their ids, never one that is held out.

    Spark counts their strings. Only the counts of different strings reach the driver, which
    grow with the variety of the texts and hardly with their length."""
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("id")))
    sample = hash_sample(usable, "id", "lang", texts_per_language)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                yield string_counts(rows["text"]).assign(lang=lang)

    counts = sample.select("lang", "text").mapInPandas(counted, "length long, string long, n long, lang string").groupBy(
        "lang", "length", "string").agg(F.sum("n").alias("n"))
    return grow(counts.toPandas())


def predicted_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each text. Null texts and texts without a
    letter are ``und`` with score 0; so is every text if there was nothing to learn from."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predicted_language(spark, F.col("text"), train_on(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
