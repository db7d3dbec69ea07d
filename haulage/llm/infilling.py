"""Documents rearranged so that a model learns to fill in a missing middle.

A document is a piece table: descriptors (buffer, start, end) over two buffers that never
change, the text and the sentinels. Cutting a document splits descriptors, an arrangement
puts them in another order with sentinels between them, and restoring applies the inverse
order. Text is copied only where an output is written; digests read it piece by piece.

Where a document is cut, and which arrangement it gets, follows from its id and a seed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTINELS = (b"<P>", b"<S>", b"<M>")
PLAIN = "plain"
#: Each arrangement as the parts (0 prefix, 1 suffix, 2 middle) in the order of the output.
#: A part follows its sentinel; the middle comes last, since it is what a model fills in.
ARRANGEMENTS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
SEED = 1
#: Of a hundred documents, so many are rearranged, and of a hundred of those so many as spm.
REARRANGED_PERCENT, SPM_PERCENT = 90, 20
#: Bytes that one step of a search or a digest looks at.
BLOCK = 1 << 20
#: Bytes of text after which a task hands on its outputs.
OUTPUT_BYTES = 16 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Piece(NamedTuple):
    """A stretch of a buffer."""
    buffer: memoryview
    start: int
    end: int


class PieceTable:
    """A sequence of pieces. Every method leaves it as it is and returns another one."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = [p for p in pieces if p.start < p.end]

    @classmethod
    def of(cls, content: bytes) -> PieceTable:
        return cls([Piece(memoryview(content), 0, len(content))])

    def cut(self, *places: int) -> list[PieceTable]:
        """The parts between ascending places, counted in bytes."""
        parts, held, at, places = [], [], 0, [*places]
        for buffer, start, end in self.pieces:
            while places and places[0] - at <= end - start:
                split = start + places.pop(0) - at
                parts.append(PieceTable([*held, Piece(buffer, start, split)]))
                held, at, start = [], at + split - start, split
            held.append(Piece(buffer, start, end))
            at += end - start
        return [*parts, *(PieceTable([]) for _ in places), PieceTable(held)]

    def blocks(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            for at in range(start, end, BLOCK):
                yield buffer[at:min(at + BLOCK, end)]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for block in self.blocks():
            digest.update(block)
        return digest.hexdigest()

    def characters(self) -> int:
        return sum(int(np.count_nonzero(np.frombuffer(b, np.int8) >= -64)) for b in self.blocks())

    def content(self) -> bytes:
        return b"".join(buffer[start:end] for buffer, start, end in self.pieces)


def joined(tables: list[PieceTable]) -> PieceTable:
    return PieceTable([piece for table in tables for piece in table.pieces])


def _unit_starts(content: bytes, at: int) -> np.ndarray:
    """Where units start in the block at ``at``. A unit is a run of letters A-Z or any other
    single character."""
    block = np.frombuffer(content, np.uint8, min(BLOCK, len(content) - at), at)
    letter = _LETTER[block]
    starts = block.view(np.int8) >= -64  # not the second or a later byte of a character
    starts[1:] &= ~(letter[1:] & letter[:-1])
    if at and letter[0] and _LETTER[content[at - 1]]:
        starts[0] = False
    return starts


def unit_counts(content: bytes) -> list[int]:
    """How many units start in each block of the content."""
    return [int(np.count_nonzero(_unit_starts(content, at))) for at in range(0, len(content), BLOCK)]


def unit_end(content: bytes, counts: list[int], n: int) -> int:
    """The place in bytes at which the first ``n`` units end."""
    for number, count in enumerate(counts):
        if n < count:
            return number * BLOCK + int(np.flatnonzero(_unit_starts(content, number * BLOCK))[n])
        n -= count
    return len(content)


def arranged(parts: list[PieceTable], form: str) -> PieceTable:
    """Prefix, suffix and middle in the order of a form, each after its sentinel."""
    return joined([table for k in ARRANGEMENTS[form] for table in (PieceTable.of(SENTINELS[k]), parts[k])])


def restored(output: bytes, form: str) -> PieceTable:
    """The document that became ``output``. Its text holds no sentinel, or it would be plain."""
    document = PieceTable.of(output)
    if form == PLAIN:
        return document
    order = ARRANGEMENTS[form]
    marks = [output.index(SENTINELS[k]) for k in order]
    cut = document.cut(*sorted(place for at in marks for place in (at, at + 3)))
    parts = dict(zip(order, cut[2::2]))
    return joined([parts[0], parts[2], parts[1]])


def rearrange(doc_id: int | None, content: bytes, seed: int = SEED, rearranged_percent: int = REARRANGED_PERCENT,
              spm_percent: int = SPM_PERCENT) -> tuple[PieceTable, str, int, int | None, int | None]:
    """Output, form, number of units, and characters of prefix and middle (None if plain)."""
    counts = unit_counts(content)
    n = sum(counts)
    name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whether, which = (int(name[k:k + 8], 16) for k in range(0, 32, 8))
    document = PieceTable.of(content)
    if not content or whether % 100 >= rearranged_percent or any(mark in content for mark in SENTINELS):
        return document, PLAIN, n, None, None
    ends = (unit_end(content, counts, k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = document.cut(*ends)
    form = "spm" if which % 100 < spm_percent else "psm"
    return arranged([prefix, suffix, middle], form), form, n, prefix.characters(), middle.characters()


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   rearranged_percent: int = REARRANGED_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, the
    ``output`` text and its ``output_sha256``.

    A null text counts as empty and stays plain, as does a text that holds a sentinel. Rows
    that repeat an id are cut by the same draw, those without an id all by one draw of their
    own; each row gives one. An empty table stays empty."""
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(*(column.to_pylist() if k == 0 else column for k, column in enumerate(batch.columns))):
                content = text.as_buffer().to_pybytes() if text.is_valid else b""
                table, form, n, prefix, middle = rearrange(doc_id, content, seed, rearranged_percent, spm_percent)
                rows.append((doc_id, n, form, prefix, middle, table.content(), table.sha256()))
                size += len(content)
                if size > OUTPUT_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(transform, _SCHEMA)


_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, n, form, prefix, middle, output, digest = zip(*rows)
    counts = [pa.array(column, pa.int64()) for column in (doc_id, n, prefix, middle)]
    return pa.RecordBatch.from_pydict({
        "doc_id": counts[0], "n": counts[1], "form": pa.array(form), "prefix_chars": counts[2], "middle_chars": counts[3],
        "output": pa.array(output, pa.binary()).cast(pa.string()), "output_sha256": pa.array(digest)})


def restore(rearranged: DataFrame) -> DataFrame:
    """The same rows with the document's own ``text``, rebuilt from output and form alone, in
    place of the output."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restored(output.as_buffer().to_pybytes(), form.as_py()).content()
                     for output, form in zip(batch["output"], batch["form"])]
            rest = batch.drop_columns(["output"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*rest.schema.names, "text"])
    return rearranged.mapInArrow(rebuild, _SCHEMA.replace("output string, ", "") + ", text string")


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the text restored from it."""
    back = restore(fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")))
    return back.withColumn("restored_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")
