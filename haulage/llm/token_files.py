"""Token ids of a corpus in compressed files that any part of can be decoded alone.

Documents are encoded, an end id is appended to each, and their ids are written in
ascending document order. A file consists of segments of a few million ids. A segment has
one frequency table, shared by all its blocks, and codes every block of 1,024 ids as a
range asymmetric numeral system of its own: a final state, the words it shed, and a
checksum. The word counts of the blocks are checkpoints, so blocks decode independently;
here numpy steps all blocks of a segment at once.

Segments are rows of Parquet files, which any storage that Spark reaches can hold and
whose writer discards what a lost executor left half-written.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.tokens import default_vocabulary, text_encoder
from haulage.session import scratch_path

END_ID = 2
#: Ids of a segment at most, but for a longer last document.
SEGMENT_IDS = 1 << 22
BLOCK_IDS = 1024
#: The frequencies of a segment sum to 2**PRECISION.
PRECISION = 20
LOWEST = np.uint64(1 << 31)  # states stay in [2**31, 2**63) and shed or take 32 bits
MAGIC = b"RANS1\0\0\0"
HEAD = struct.Struct("<8sQIIII")

SEGMENTS = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
            "payload binary")


def _frequencies(ids: np.ndarray) -> np.ndarray:
    """Counts of the ids, scaled to the precision; every id that occurs keeps at least 1."""
    counts = np.bincount(ids, minlength=1 << 16)
    scaled = np.where(counts > 0, np.maximum(1, counts * ((1 << PRECISION) - (counts > 0).sum()) // len(ids)), 0)
    scaled[counts.argmax()] += (1 << PRECISION) - scaled.sum()
    return scaled.astype(np.uint64)


def encode_ids(ids: np.ndarray) -> bytes:
    """A segment: its header, frequency table, block checkpoints, states, checksums and words."""
    n = len(ids)
    if not n:
        return HEAD.pack(MAGIC, 0, BLOCK_IDS, 0, 0, 0)
    freq = _frequencies(ids)
    below = np.cumsum(freq) - freq
    blocks = -(-n // BLOCK_IDS)
    grid = np.full(blocks * BLOCK_IDS, freq.argmax(), np.uint16)  # the last block is filled up
    grid[:n] = ids
    grid = grid.reshape(blocks, BLOCK_IDS)
    state = np.full(blocks, LOWEST, np.uint64)
    words, shed = np.zeros((BLOCK_IDS, blocks), np.uint32), np.zeros((BLOCK_IDS, blocks), bool)
    steps = np.ascontiguousarray(grid.T)
    for t in range(BLOCK_IDS - 1, -1, -1):
        f = freq[steps[t]]
        full = state >= f << np.uint64(63 - PRECISION)
        shed[t] = full
        words[t] = state.astype(np.uint32)
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // f
        state = (whole << np.uint64(PRECISION)) + (state - whole * f) + below[steps[t]]
    used = np.flatnonzero(freq)
    table = zlib.compress(used.astype("<u2").tobytes() + freq[used].astype("<u4").tobytes(), 6)
    sums = np.array([zlib.crc32(row) for row in grid], "<u4")
    return b"".join([HEAD.pack(MAGIC, n, BLOCK_IDS, blocks, len(used), len(table)), table,
                     shed.sum(0).astype("<u4").tobytes(), state.astype("<u8").tobytes(), sums.tobytes(),
                     words.T[shed.T].astype("<u4").tobytes()])


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids of a segment; an error if a checksum does not hold."""
    magic, n, block_ids, blocks, n_used, n_table = HEAD.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    if not n:
        return np.zeros(0, np.uint16)
    at = HEAD.size
    table = zlib.decompress(payload[at:at + n_table])
    at += n_table

    def column(kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, blocks, at)
        at += found.nbytes
        return found

    shed, state, sums = column("<u4"), column("<u8").copy(), column("<u4")
    words = np.append(np.frombuffer(payload, "<u4", -1, at), np.uint32(0)).astype(np.uint64)
    used = np.frombuffer(table, "<u2", n_used)
    counts = np.frombuffer(table, "<u4", n_used, 2 * n_used)
    freq, below = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.uint64)
    freq[used], below[used] = counts, np.cumsum(counts) - counts
    owner = np.repeat(used, counts)  # of each of the 2**PRECISION slots
    next_word = np.cumsum(shed, dtype=np.int64) - shed
    steps = np.empty((block_ids, blocks), np.uint16)
    for t in range(block_ids):
        slot = state & np.uint64((1 << PRECISION) - 1)
        found = steps[t] = owner[slot]
        state = freq[found] * (state >> np.uint64(PRECISION)) + slot - below[found]
        low = state < LOWEST
        state = np.where(low, state << np.uint64(32) | words[next_word], state)
        next_word += low
    grid = np.ascontiguousarray(steps.T)
    if any(zlib.crc32(row) != want for row, want in zip(grid, sums)):
        raise ValueError("damaged segment of token ids")
    return grid.reshape(-1)[:n]


def write_token_files(docs: DataFrame, out: str, vocabulary: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode the texts and write their ids, ascending by id, as token files in ``out``.

    A null or empty text has the end id alone. Rows that repeat an id stay, side by side;
    rows without an id come first. An empty table gives a folder without segments.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint16).tobytes()
        names, ids, held, segment = [], [], 0, 0

        def segment_row() -> pd.DataFrame:
            flat = np.frombuffer(b"".join(ids), np.uint16)
            return pd.DataFrame({"part": [part], "segment": [segment], "n_tokens": [len(flat)],
                                 "doc_ids": [names], "doc_tokens": [[len(x) // 2 for x in ids]],
                                 "payload": [encode_ids(flat)]})

        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.iloc[at:at + 256]
                new = [x + end for x in encoder.encode(piece["text"].tolist())]
                names += [None if pd.isna(i) else int(i) for i in piece["doc_id"]]
                ids += new
                held += sum(map(len, new)) // 2
                if held >= SEGMENT_IDS:
                    yield segment_row()
                    names, ids, held, segment = [], [], 0, segment + 1
        if ids:
            yield segment_row()

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("doc_id", F.col("doc_id").cast("string")))  # pandas rounds large numbers beside nulls
    ordered.mapInPandas(segments, SEGMENTS).write.parquet(out)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start`` (the number of ids of all
    documents before it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    files = spark.read.schema(SEGMENTS).parquet(folder)
    # one row per written part, not per document or segment
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_in_part")).select(
        "part", (F.sum("_in_part").over(Window.orderBy("part")) - F.col("_in_part")).alias("_before_part"))
    within = Window.partitionBy("part").orderBy("segment")
    starts = files.select("part", "segment", "n_tokens").select(
        "part", "segment", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("_in_part"))
    starts = starts.join(parts, "part").select(
        "part", "segment", (F.col("_in_part") + F.col("_before_part")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, counts = decode_ids(row.payload).astype("<u4"), np.asarray(row.doc_tokens, np.int64)
                ends = np.cumsum(counts)
                first = ends - counts
                for at in range(0, len(counts), 4096):
                    some = slice(at, at + 4096)
                    yield pd.DataFrame({
                        "doc_id": row.doc_ids[some],
                        "start": row.start + first[some], "n_tokens": counts[some],
                        "ids": [ids[a:b].tobytes() for a, b in zip(first[some], ends[some])]})

    named = files.drop("n_tokens").withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    return named.join(starts, ["part", "segment"]).mapInPandas(
        documents, "doc_id string, start long, n_tokens long, ids binary").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def token_file_index(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the documents as token files and list, read back from them, where each
    document lies and the checksum of its ids."""
    out = scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, out, vocabulary or default_vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
