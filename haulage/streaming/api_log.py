"""Continuous classification of the API call log.

Each micro-batch is classified with the same column expressions as the batch job
(``haulage.sources.api``) and written to ``<state>/parsed/batch_id=<n>``; calls with an
unusable body also go, raw text included, to ``<state>/quarantine/batch_id=<n>``. A
replayed batch overwrites its own folders and the streaming checkpoint records what has
been read, so a restart neither loses nor repeats a batch. A call logged twice may land
in two batches; readers take one row per request id, which keeps the stream free of
per-id state that would grow with the log forever.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from haulage.sources import api as api_log
from haulage.sources.schemas import API_REQUESTS_SCHEMA


def start_api_log(spark: SparkSession, log_path: str, state_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(API_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = reader.parquet(log_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = api_log.classify(api_log.distinct_calls(batch)).persist()
        try:
            (classified.select(*api_log.PARSED_COLUMNS)
             .write.mode("overwrite").parquet(os.path.join(state_dir, "parsed", f"batch_id={batch_id}")))
            (classified.where(~F.col("body_ok"))
             .select("request_id", "received_at", "method", "path", "body", "entity", "action", "target_id")
             .write.mode("overwrite").parquet(os.path.join(state_dir, "quarantine", f"batch_id={batch_id}")))
        finally:
            classified.unpersist()

    writer = (calls.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(state_dir, "_progress")))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def classified_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    """All calls classified so far, one row per request id."""
    return (spark.read.parquet(os.path.join(state_dir, "parsed"))
            .dropDuplicates(["request_id"]).select(*api_log.PARSED_COLUMNS))


def quarantined_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "quarantine")).dropDuplicates(["request_id"]).drop("batch_id")


def stream_api_requests(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """Consume the whole log (available-now trigger) and return the classified calls."""
    from haulage.streaming.status import feed_path
    start_api_log(spark, feed_path(folder, "api_requests"), state_dir).awaitTermination()
    return classified_calls(spark, state_dir)
