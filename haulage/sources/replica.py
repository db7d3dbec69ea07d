"""A copy of a table kept up to date by sending only the rows that differ.

A replica is stored in parts of consecutive keys. To compare it with its source, both sides
work out a digest for every small block of keys, and only the blocks whose digests differ
are compared row by row. The rows that differ are written first and applied afterwards,
which rewrites the parts they fall in and leaves all others as they are. A run that was
stopped can be started again: whatever it has not applied still differs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from haulage.session import Scratch

PART = "first_key"
#: Keys in one stored part, the smallest unit that is rewritten, and in one compared block.
PART_KEYS = 1 << 20
BLOCK_KEYS = 1 << 10


def _first_key(key: str, keys: int) -> F.Column:
    return F.col(key) - F.pmod(F.col(key), F.lit(keys).cast("bigint"))


def store_replica(frame: DataFrame, key: str, path: str, part_keys: int = PART_KEYS) -> None:
    """Store a table as a replica. Rows without a key cannot be matched and are left out."""
    (frame.where(F.col(key).isNotNull()).withColumn(PART, _first_key(key, part_keys)).repartition(PART)
     .write.mode("overwrite").partitionBy(PART).parquet(path))


def _stored(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    return (spark.read.schema(StructType([*schema.fields, StructField(PART, LongType())])).parquet(path)
            .where(F.col(key).isNotNull()))  # parts that lost rows also hold one without a key


def read_replica(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """The rows of a replica."""
    return _stored(spark, path, schema, key).drop(PART)


def _digests(frame: DataFrame, key: str, block_keys: int) -> DataFrame:
    """Count and two digest sums per block of keys. Sums do not depend on the order of rows and,
    unlike an exclusive or, tell a repeated row from a missing one."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in frame.columns))
    digest = lambda salt: F.xxhash64(F.lit(salt), nulls, *frame.columns).cast("decimal(20,0)")
    return (frame.where(F.col(key).isNotNull()).groupBy(_first_key(key, block_keys).alias("block"))
            .agg(F.struct(F.count(F.lit(1)), F.sum(digest(1)), F.sum(digest(2))).alias("digest")))


def differing_rows(source: DataFrame, replica: DataFrame, key: str, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """``id, action, changed_columns, row`` for every key whose rows differ: ``insert`` and
    ``update`` carry the source's row, ``delete`` none. Null equals null. Of several rows with
    one key, the largest counts."""
    columns = source.columns
    blocks = (_digests(source, key, block_keys).withColumnRenamed("digest", "ours")
              .join(_digests(replica, key, block_keys), "block", "full")
              .where(~F.col("ours").eqNullSafe(F.col("digest"))).select("block"))
    blocks = Scratch(source.sparkSession, "replica-blocks").written(blocks, "blocks")  # few, so no row moves to meet them

    def rows(frame: DataFrame, name: str) -> DataFrame:
        return (frame.select(F.col(key).alias("id"), _first_key(key, block_keys).alias("block"), F.struct(*columns).alias("row"))
                .join(blocks, "block", "left_semi").groupBy("id").agg(F.max("row").alias(name)))

    unequal = F.array_compact(F.array(*(F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(columns))))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("row").isNull(), "delete").otherwise("update")
    return (rows(source, "row").join(rows(replica, "old"), "id", "full")
            .select("id", action.alias("action"), F.when(action == "update", unequal).alias("changed_columns"), "row")
            .where((F.col("action") != "update") | (F.size("changed_columns") > 0)))


def apply_rows(changes: DataFrame, path: str, schema: StructType, key: str, part_keys: int = PART_KEYS) -> None:
    """Bring a replica up to date with stored ``differing_rows``, replacing only the parts that
    hold one of them."""
    spark = changes.sparkSession
    changes = changes.withColumn(PART, _first_key("id", part_keys))
    parts = Scratch(spark, "replica-parts").written(changes.groupBy(PART).agg(F.max(F.col("action") == "delete").alias("loses")), "parts")
    old = _stored(spark, path, schema, key).join(parts, PART, "left_semi")
    rows = (old.select(F.col(key).alias("id"), F.struct(*schema.names).alias("row"), PART, F.lit(False).alias("sent"))
            .unionByName(changes.select("id", "row", PART, F.lit(True).alias("sent"))))
    # Rows move once, to the part that they are written to; there a sent row replaces the old one.
    rows = (rows.repartition(PART).withColumn("changed", F.max("sent").over(Window.partitionBy(PART, "id")))
            .where("sent = changed and row is not null").select("row.*", PART))
    # Only parts with rows are replaced, so one that may lose its last row gets a row without a key.
    (rows.unionByName(parts.where("loses").select(PART), allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path))


def sync_tables(sources: dict[str, DataFrame], keys: dict[str, str], folder: str, sent_dir: str,
                part_keys: int = PART_KEYS, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Bring the replicas ``<folder>/<table>.parquet`` up to date with their sources. The rows
    sent are written to ``sent_dir``; returns ``table_name, id, action, changed_columns`` of each."""
    reports = []
    for table, source in sources.items():
        spark, key = source.sparkSession, keys[table]
        path, sent = os.path.join(folder, f"{table}.parquet"), os.path.join(sent_dir, f"{table}.parquet")
        differing_rows(source, read_replica(spark, path, source.schema, key), key, block_keys).write.mode("overwrite").parquet(sent)
        changes = spark.read.parquet(sent)
        if not changes.isEmpty():
            apply_rows(changes, path, source.schema, key, part_keys)
        reports.append(changes.select(F.lit(table).alias("table_name"), "id", "action", "changed_columns"))
    return reduce(DataFrame.unionByName, reports)
