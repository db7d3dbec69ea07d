"""BPE encoding with a compiled lexicon: frequent words are looked up, the rest merged.

Spark counts the words of the whole corpus. The most frequent ones are merged once, on the
driver, and compiled into a minimal acyclic transducer: words share suffix states as well
as prefixes, every arc carries the number of words that it skips, and the sum along a
word's path is its place in a table of token ids. The transducer is one flat file that
Spark hands to each executor and Python processes map into memory. A word that is not in
it is merged exactly, by the vocabulary's own merge ranks.

For vocabularies that lower-case, drop white space and mark word ends with ``</w>``.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.tokens import BYTE_NAMES, default_vocabulary
from haulage.session import Scratch

#: Words of the lexicon at most, the only part of the corpus that reaches the driver.
LEXICON_WORDS = 100_000
LONGEST_WORD = 48  # bytes; longer words are merged where they occur
#: Merged words that a Python process remembers.
REMEMBERED_WORDS = 500_000
#: The vocabulary's rule for what a word is.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Vocabulary:
    """Merge ranks, token ids and the word rule of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        self.ids: dict[str, int] = found["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in found["model"]["merges"]]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.names = np.empty(1 + max([*self.ids.values(), *self.special.values()]), object)
        for name, number in [*self.ids.items(), *self.special.items()]:
            self.names[number] = name
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.rule = regex.compile(WORDS)

    def words(self, text: str | None) -> list[str]:
        """The words of a text as the vocabulary cuts and folds it; special tokens whole."""
        words = []
        for n, part in enumerate(self.split_special.split(text or "")):
            if n % 2:
                words.append(part)
                continue
            if not part.isascii():
                part = part if is_normalized("NFC", part) else normalize("NFC", part)
                # letter by letter: the vocabulary knows no final sigma
                part = "".join([c.lower() for c in part]) if "Σ" in part else part.lower()
                words += self.rule.findall(part)
            else:
                words += self.rule.findall(part.lower())
        return words

    def merge(self, word: str) -> list[int]:
        """Ids of one word by merging its lowest-ranked pair until none is left."""
        if word in self.special:
            return [self.special[word]]
        parts = list(word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(BYTE_NAMES))
        parts[-1] += "</w>"
        size, ranks, waiting = len(parts), self.ranks, []
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))

        def offer(at: int) -> None:
            rank = ranks.get((parts[at], parts[after[at]]))
            if rank is not None:
                heappush(waiting, (rank, at))

        for at in range(size - 1):
            offer(at)
        while waiting:
            rank, at = heappop(waiting)
            right = after[at]
            # what waits for a pair that has been merged since has lost its turn
            if parts[at] is None or right == size or ranks.get((parts[at], parts[right])) != rank:
                continue
            parts[at], parts[right] = parts[at] + parts[right], None
            after[at] = right = after[right]
            if right < size:
                before[right] = at
                offer(at)
            if at:
                offer(before[at])
        return [self.ids[part] for part in parts if part in self.ids]


def compile_lexicon(words: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of ``words`` as flat arrays.

    ``arcs`` holds state * 256 + byte in ascending order, ``targets`` and ``skips`` belong
    to them, ``final`` marks states that end a word, and word n has the ids
    ``ids[starts[n]:starts[n + 1]]``."""
    ordered = sorted((word.encode(), ids) for word, ids in words.items())
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # of a finished state: (final, ((byte, target), ...))
    path: list[list] = [[False, []]]  # the unfinished states of the word before
    previous = b""

    def finish(down_to: int) -> None:
        while len(path) > down_to:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], known[key])

    for word, _ in ordered:
        same = len(os.path.commonprefix([word, previous]))
        finish(same + 1)
        for byte in word[same:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    finish(0)

    below, arcs, targets, skips = [], [], [], []  # a target's number is below its state's
    for number, (final, own) in enumerate(states):
        count = int(final)
        for byte, target in own:
            arcs.append(number << 8 | byte)
            targets.append(target)
            skips.append(count)
            count += below[target]
        below.append(count)
    lengths = [len(ids) for _, ids in ordered]
    return {"arcs": np.array(arcs, np.int64), "targets": np.array(targets, np.int64),
            "skips": np.array(skips, np.int64), "final": np.array([s[0] for s in states], np.int64),
            "starts": np.cumsum([0, *lengths]), "ids": np.array([i for _, ids in ordered for i in ids], np.int64)}


def save_lexicon(lexicon: dict[str, np.ndarray], path: str) -> None:
    """One file: the six lengths, then the arrays, all 64-bit integers."""
    with open(path, "wb") as file:
        np.array([len(x) for x in lexicon.values()], np.int64).tofile(file)
        for column in lexicon.values():
            column.tofile(file)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        flat = np.memmap(path, np.int64, "r")
        ends = 6 + np.cumsum(flat[:6])
        names = ("arcs", "targets", "skips", "final", "starts", "ids")
        for name, size, end in zip(names, flat[:6], ends):
            setattr(self, name, flat[end - size:end])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word, or -1; all words take a step at a time."""
        sizes = np.array([len(w) for w in words], np.int64)
        place = np.zeros(len(words), np.int64)
        if not len(self.arcs):
            return place - 1
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        state = np.full(len(words), len(self.final) - 1)  # the start state is finished last
        alive = np.flatnonzero((sizes > 0) & (sizes <= LONGEST_WORD))
        place[(sizes == 0) | (sizes > LONGEST_WORD)] = -1
        for step in range(int(sizes[alive].max(initial=0))):
            alive = alive[sizes[alive] > step]
            key = state[alive] << 8 | letters[first[alive] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            hit = self.arcs[arc] == key
            place[alive[~hit]] = -1
            alive, arc = alive[hit], arc[hit]
            state[alive] = self.targets[arc]
            place[alive] += self.skips[arc]
        return np.where((place >= 0) & (self.final[state] == 1), place, -1)


class Encoder:
    """Encodes batches of texts with a lexicon and exact merges for other words."""

    def __init__(self, vocabulary: str, lexicon: str):
        self.vocabulary, self.lexicon = Vocabulary(vocabulary), Lexicon(lexicon)
        self.merged: dict[str, list[int]] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        cut = [self.vocabulary.words(text) for text in texts]
        index = {word: n for n, word in enumerate(dict.fromkeys(chain.from_iterable(cut)))}
        codes = np.fromiter(map(index.__getitem__, chain.from_iterable(cut)), np.int64)
        words = list(index)
        place = self.lexicon.find([w.encode() for w in words])
        new = np.flatnonzero(place < 0)
        merged = []
        for word in map(words.__getitem__, new):
            ids = self.merged.get(word)
            if ids is None:
                ids = self.vocabulary.merge(word)
                if len(self.merged) < REMEMBERED_WORDS and len(word) <= LONGEST_WORD:
                    self.merged[word] = ids
            merged.append(ids)
        lexicon = self.lexicon
        sizes, first = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        known = np.flatnonzero(place >= 0)
        first[known] = lexicon.starts[place[known]]
        sizes[known] = lexicon.starts[place[known] + 1] - first[known]
        sizes[new] = [len(ids) for ids in merged]
        first[new] = len(lexicon.ids) + np.cumsum(sizes[new]) - sizes[new]
        table = np.concatenate([lexicon.ids, np.array([i for ids in merged for i in ids], np.int64)])
        of_word = sizes[codes]
        ends = np.cumsum(of_word)
        total = int(ends[-1]) if len(ends) else 0
        ids = table[np.repeat(first[codes] - (ends - of_word), of_word) + np.arange(total)]
        last = np.cumsum([len(words) for words in cut])
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], last])]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names with a space between them, as the vocabulary has no decoder."""
        return " ".join(self.vocabulary.names[ids])


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    return Encoder(vocabulary, SparkFiles.get(lexicon))


def frequent_words(docs: DataFrame, vocabulary: str, text_col: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``, and none that occurs once.

    Words are counted by how often they occur, in steps of a sixteenth of a doubling, and only
    those above the lowest step that fits reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _vocabulary(vocabulary).words
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(words(text))
            yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})

    scratch = Scratch(docs.sparkSession, "words")
    counts = scratch.written(
        docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
        .where(F.octet_length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n"))
        .where("n > 1").withColumn("step", F.floor(16 * F.log2("n"))), "counts")
    fits, lowest = 0, None
    for row in counts.groupBy("step").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():  # under 1,000 rows
        fits += row.words
        if fits > limit:
            break
        lowest = row.step
    found = [] if lowest is None else [row.word for row in counts.where(F.col("step") >= lowest).select("word").collect()]
    scratch.drop("counts")
    return found


def build_lexicon(docs: DataFrame, vocabulary: str, text_col: str = "text", limit: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of a corpus and hand it to all executors; returns its file name."""
    merge = _vocabulary(vocabulary).merge
    words = {word: merge(word) for word in frequent_words(docs, vocabulary, text_col, limit)}
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{os.urandom(8).hex()}.bin")
    save_lexicon(compile_lexicon(words), path)
    docs.sparkSession.sparkContext.addFile(path)  # executors that join later fetch it too
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str, lexicon: str, id_col: str = "doc_id",
                 text_col: str = "text", digests_only: bool = False) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, the ``ids`` and the ``decoded`` text.

    With ``digests_only`` the last two are the SHA-256 of the ids, as little-endian unsigned
    32-bit integers, and of the decoded text. A null text counts as empty and has no ids;
    rows that repeat are encoded each; an empty table gives an empty one."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary, lexicon)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at:at + 256]
                found = encoder.encode(some["text"].tolist())
                decoded = [encoder.decode(ids) for ids in found]
                out = {"doc_id": [None if i is None else int(i) for i in some["doc_id"]], "n_tokens": [len(ids) for ids in found]}
                if digests_only:
                    out["ids"] = [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in found]
                    out["decoded"] = [hashlib.sha256(text.encode()).hexdigest() for text in decoded]
                else:
                    out["ids"], out["decoded"] = found, decoded
                yield pd.DataFrame({name: pd.Series(list(column), dtype="Int64" if name == "doc_id" else None if
                                                    name == "n_tokens" else object) for name, column in out.items()})

    kind = "string" if digests_only else "array<int>"
    # ids go in as text, since whole numbers beside a null would be rounded
    return docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        encode, f"doc_id long, n_tokens long, ids {kind}, decoded string")


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    vocabulary = vocabulary or default_vocabulary("word_bpe_49k.json")
    found = encode_texts(docs, vocabulary, build_lexicon(docs, vocabulary), digests_only=True)
    return found.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
