"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it left, and each result is written
before the next stage reads it. Filters drop only what they are for; all columns of the
documents pass through them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.exact_dedup import exact_duplicates, text_digest
from haulage.llm.language import UNKNOWN, predicted_language, train_on as train_languages
from haulage.llm.near_dedup import near_duplicates
from haulage.llm.packing import pack
from haulage.llm.tokens import default_vocabulary
from haulage.llm.toxicity import toxicity_score, train_on as train_toxicity
from haulage.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_score(spark, F.col("text"), model) < 0.5)


def drop_unreadable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has, whichever it is; the rest has no words."""
    model = train_languages(docs)
    if not model.languages:  # none is named, so only what has no letter is known to have no words
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predicted_language(spark, F.col("text"), model)["lang"] != UNKNOWN)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, also where the same row is there twice."""
    kept = exact_duplicates(docs).where("kept").withColumn("_digest", text_digest(F.col("text")))
    return kept.dropDuplicates(["_digest"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Documents
    without an id can't be told apart by it and all stay."""
    staying = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(staying, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece."""
    return pack(docs, default_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
