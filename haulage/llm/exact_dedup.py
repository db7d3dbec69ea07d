"""Exact duplicate texts, found by progressive refinement.

Texts count as equal when they are identical after lower-casing A-Z. The search
narrows in steps: rows are grouped by byte length and, within a length, by a hash of their
first characters (one pass finds both); a text alone in its group is unique, and only what
is left is hashed in full and compared by SHA-256. No step moves texts between machines:
the first pass leaves a bitmap of fixed size that marks the groups of more than one row,
and the second tests each row against it where the row is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters of a text that the second step hashes.
PREFIX_CHARS = 128
#: Bits of the bitmap of repeated keys: 2**23 bits are 256 pieces of 4 KB, 1 MB in all. A
#: set bit that belongs to another key only costs one needless full hash, so a corpus that
#: outgrows the bitmap gets slower, never wrong.
BITMAP_BITS = 1 << 23


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and a null as empty; other letters stay as they are."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # ASCII only: lower() does the same, faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_digest(text: Column) -> Column:
    """SHA-256 of the folded text in UTF-8, in lower-case hex."""
    return F.sha2(folded(text).cast("binary"), 256)


def _repeated_keys(keys: DataFrame) -> DataFrame:
    """One row per 32,768 keys: a bitmap of the (length, prefix) keys seen more than once."""
    repeated = keys.groupBy("_length", "_slot").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return repeated.groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the largest id among the rows of equal text, ``group_size`` their
    number and ``kept`` whether the row is the one that stays. Null texts count as empty;
    of rows that repeat an id, all carry the same answer; a row without an id stays only if
    no row of its text has one. Columns of the input that bear one of the three names are
    replaced. An empty table gives an empty table.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    names = {name: f"column_{n}" for n, name in enumerate(docs.columns)}  # none clashes with those below
    docs, id_col, text = docs.toDF(*names.values()), names[id_col], F.col(names[text_col])
    length = F.coalesce(F.octet_length(text), F.lit(0))
    start = folded(F.substring(text, 1, prefix_chars))
    slot = F.pmod(F.xxhash64(length, start), F.lit(bitmap_bits)) + 1
    repeated = _repeated_keys(docs.select(length.alias("_length"), slot.alias("_slot")))

    # at most bitmap_bits / 32768 rows of 4 KB, whatever the corpus
    rows = docs.withColumn("_slot", slot).join(
        F.broadcast(repeated), F.bitmap_bucket_number("_slot") == F.col("_bucket"), "left")
    at = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shared = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False))
    # what is known to be unique joins on its own slot, so that no key is hot
    rows = rows.withColumn("_shared", shared).withColumn(
        "_content", F.when(F.col("_shared"), text_digest(text)).otherwise(F.col("_slot").cast("string")))
    groups = (rows.where("_shared").groupBy("_content")
              .agg(F.max(id_col).alias("_keep"), F.count(F.lit(1)).alias("_size")).where("_size > 1"))
    joined = rows.join(groups, "_content", "left")
    return joined.select(
        *[F.col(own).alias(name) for name, own in names.items()],
        F.coalesce("_keep", id_col).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_keep").isNull() | F.col("_keep").eqNullSafe(F.col(id_col))).alias("kept"))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one, which copy stays, and each text's digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = exact_duplicates(docs.withColumn("text_sha256", text_digest(F.col("text"))))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
