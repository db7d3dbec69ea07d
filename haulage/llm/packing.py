"""Documents packed into training sequences of a fixed number of tokens.

Bounded-space online packing: each task reads its documents once and keeps a fixed number
of open sequences. A document goes where it leaves the least room; if it fits nowhere, the
fullest open sequence is topped up with the document's first tokens and closed. What is
still open when the tasks end is merged in a second, much smaller pass of the same packer,
whose last tokens are cut into sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.tokens import default_vocabulary, text_encoder
from haulage.session import scratch_path

SEQUENCE_TOKENS = 4096
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 16
#: A gap below this many tokens is padded rather than filled with a scrap of a document.
SMALLEST_PIECE = 16
END_ID = 2
#: Tokens that one task of the second pass merges.
MERGED_TOKENS = 1 << 26

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class Packer:
    """Places pieces of documents into open sequences and hands out full ones.

    A piece is (doc_id, start, ids, doc_tokens); a sequence is a list of pieces."""

    def __init__(self, size: int, n_open: int):
        self.size, self.n_open = size, n_open
        self.open: list[list] = []
        self.room: list[int] = []

    def _close(self, at: int) -> list:
        self.room.pop(at)
        return self.open.pop(at)

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> Iterator[list]:
        while len(ids):
            if len(ids) >= self.size:  # a full sequence of its own
                yield [(doc_id, start, ids[:self.size], doc_tokens)]
                start, ids = start + self.size, ids[self.size:]
                continue
            fits = [(room, at) for at, room in enumerate(self.room) if room >= len(ids)]
            if fits:
                room, at = min(fits)
                self.open[at].append((doc_id, start, ids, doc_tokens))
                self.room[at] = room - len(ids)
                if not self.room[at]:
                    yield self._close(at)
                return
            if len(self.open) < self.n_open:
                self.open.append([])
                self.room.append(self.size)
                continue
            room, at = min((room, at) for at, room in enumerate(self.room))
            if room >= SMALLEST_PIECE:
                self.open[at].append((doc_id, start, ids[:room], doc_tokens))
                start, ids = start + room, ids[room:]
            yield self._close(at)

    def finish(self) -> Iterator[list]:
        """What is still open, in one run, cut into full sequences and then powers of two."""
        rest = [piece for sequence in self.open for piece in sequence]
        left = sum(len(piece[2]) for piece in rest)
        self.open, self.room = [], []
        while left:
            want = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left, sequence = left - want, []
            while want:
                doc_id, start, ids, doc_tokens = rest.pop(0)
                sequence.append((doc_id, start, ids[:want], doc_tokens))
                if len(ids) > want:
                    rest.insert(0, (doc_id, start + want, ids[want:], doc_tokens))
                want -= min(want, len(ids))
            yield sequence


def _rows(sequences: list[tuple[int | None, list]], keep_ids: bool = False) -> pd.DataFrame:
    rows = []
    for sequence_id, sequence in sequences:
        offset = 0
        for doc_id, start, ids, doc_tokens in sequence:
            rows.append((doc_id, start, len(ids), None if keep_ids else zlib.crc32(ids.astype("<u4")), doc_tokens,
                         sequence_id, offset, ids.tobytes() if keep_ids else None))
            offset += len(ids)
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pd.DataFrame({name: pd.array(column, object if name == "ids" else "Int64") for name, column in zip(names, columns)})


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, n_open: int = OPEN_SEQUENCES, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its length and
    checksum, the sequence that holds it and its place there.

    A null or empty text has the end id alone. Rows that repeat an id are packed each on
    their own; an empty table gives no pieces.
    """
    def first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = text_encoder(vocabulary), Packer(sequence_tokens, n_open)
        next_id, end = TaskContext.get().partitionId() << 32, np.array([end_id], np.uint16).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                some, full = batch.iloc[at:at + 256], []
                for doc_id, ids in zip(some["doc_id"], encoder.encode(some["text"].tolist())):
                    ids = np.frombuffer(ids + end, np.uint16)
                    for sequence in packer.add(None if doc_id is None else int(doc_id), 0, ids, len(ids)):
                        full.append((next_id, sequence))
                        next_id += 1
                yield _rows(full)
        yield _rows([(None, sequence) for sequence in packer.open], keep_ids=True)

    def second_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, next_id = Packer(sequence_tokens, n_open), (1 << 62) + (TaskContext.get().partitionId() << 32)
        for batch in batches:
            full = []
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, np.uint16)
                doc_id = None if row.doc_id is None else int(row.doc_id)
                for sequence in packer.add(doc_id, row.start, ids, row.doc_tokens):
                    full.append((next_id, sequence))
                    next_id += 1
            yield _rows(full)
        yield _rows([(next_id + n, sequence) for n, sequence in enumerate(packer.finish())])

    spark = docs.sparkSession
    out = scratch_path(spark, "packed")
    # ids go in as text, since whole numbers beside a null would be rounded
    (docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInPandas(first_pass, PIECES).write.parquet(out))
    packed = spark.read.schema(PIECES).parquet(out)
    still_open = packed.where("sequence_id is null")
    left = still_open.agg(F.sum("length")).first()[0] or 0
    # in a fixed order, so that a task that is repeated packs the same again
    merged = (still_open.repartition(1 + left // MERGED_TOKENS, F.xxhash64("doc_id", "start"))
              .sortWithinPartitions("doc_id", "start", "length", "ids").withColumn("doc_id", F.col("doc_id").cast("string"))
              .mapInPandas(second_pass, PIECES))
    return packed.where("sequence_id is not null").unionByName(merged).drop("ids")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, vocabulary or default_vocabulary("word_bpe_49k.json"))
