"""Shipments that have not arrived by their expected time, reported while events stream in.

The clock is the latest time of any event so far. Stored shipments and status events are
both read as streams into one state row per shipment: its expected time and its earliest
arrival. Each micro-batch writes the rows it changed by the week they are due, so a clock that
moves on reads the weeks it has passed, never all shipments, to find what is overdue now.
Late events are looked up among the reports made so far and correct them.

Every batch writes to folders of its own number and reads only earlier ones, so a batch
repeated after a failure writes the same again, and a restart neither loses nor repeats a
report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from haulage.functions.labels import DELIVERED, normalize_status
from haulage.sources.schemas import ALL_SCHEMAS
from haulage.streaming.status import feed_path, read_event_feed

SHIPMENTS = "shipment_id bigint, expected timestamp_ntz, arrived timestamp_ntz, latest timestamp_ntz, batch_id int, due date"
REPORTS = "shipment_id bigint, expected_arrival_time timestamp_ntz, arrived_at timestamp_ntz, report string"


def _folder(state_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(state_dir, name, f"batch_id={batch_id}")


def _week(time: F.Column) -> F.Column:
    return F.trunc(time, "week")


def _write_batch(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("due", _week(F.col("expected"))).repartition("due")
         .write.mode("overwrite").partitionBy("due").parquet(_folder(state_dir, "shipments", batch_id)))
        known = (spark.read.schema(SHIPMENTS).parquet(os.path.join(state_dir, "shipments"))
                 .where(F.col("batch_id") <= batch_id))
        changed = known.where(F.col("batch_id") == batch_id)
        earlier_clock = spark.read.parquet(_folder(state_dir, "clock", batch_id - 1))
        (earlier_clock.unionByName(changed.select(F.col("latest").alias("clock"))).agg(F.max("clock").alias("clock"))
         .write.mode("overwrite").parquet(_folder(state_dir, "clock", batch_id)))
        # as text, so that no time zone comes in between
        before, now = (spark.read.parquet(_folder(state_dir, "clock", n)).select(F.col("clock").cast("string")).first()[0]
                       for n in (batch_id - 1, batch_id))
        before, now = (F.lit(at).cast("timestamp_ntz") for at in (before, now))

        passed = F.coalesce(F.col("expected") < before, F.lit(False))
        timely = F.coalesce(F.col("arrived") <= F.col("expected"), F.lit(False))
        just_due = (known.where(F.col("due") <= _week(now)).where(F.coalesce(F.col("due") >= _week(before), F.lit(True)))
                    .where((F.col("expected") < now) & ~passed)
                    .groupBy("shipment_id").agg(F.max("expected").alias("expected"), F.max_by("arrived", "batch_id").alias("arrived"))
                    .where(~timely).withColumn("report", F.lit("overdue")))
        earlier = (latest_reports(spark, state_dir, batch_id - 1)
                   .select("shipment_id", F.col("report").alias("was"), F.col("arrived_at").alias("arrival_was")))
        news = (F.when(F.col("was").isNull() & ~timely, "overdue")
                .when((F.col("was") != "withdrawn") & timely, "withdrawn")
                .when((F.col("was") != "withdrawn") & ~F.col("arrived").eqNullSafe(F.col("arrival_was")), "arrived"))
        corrected = (changed.where(passed).join(earlier, "shipment_id", "left")
                     .withColumn("report", news).where(F.col("report").isNotNull()))
        columns = ("shipment_id", F.col("expected").alias("expected_arrival_time"), F.col("arrived").alias("arrived_at"), "report")
        (just_due.select(*columns).unionByName(corrected.select(*columns))
         .write.mode("overwrite").parquet(_folder(state_dir, "reports", batch_id)))
    return write


def latest_reports(spark: SparkSession, state_dir: str, up_to_batch: int = 1 << 30) -> DataFrame:
    """The last report on each shipment: ``overdue``, ``arrived`` (overdue, with a new earliest
    arrival) or ``withdrawn`` (a late event proved that it was on time)."""
    reports = spark.read.schema(f"{REPORTS}, batch_id int").parquet(os.path.join(state_dir, "reports"))
    last = F.max_by(F.struct("expected_arrival_time", "arrived_at", "report"), "batch_id")
    return (reports.where(F.col("batch_id") <= up_to_batch).groupBy("shipment_id").agg(last.alias("last"))
            .select("shipment_id", "last.*"))


def overdue_shipments(spark: SparkSession, state_dir: str) -> DataFrame:
    """Shipments overdue as of the last completed batch, with their earliest arrival if any."""
    return latest_reports(spark, state_dir).where("report <> 'withdrawn'").drop("report")


def start_overdue_watch(spark: SparkSession, events_path: str, shipments_path: str, state_dir: str,
                        max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the watch; it takes what is there and ends, or goes on with a ``processing_time``.
    New files of shipments are taken in as they land, also after events that name them."""
    for name, schema in (("clock", "clock timestamp_ntz"), ("reports", REPORTS)):  # the state before the first batch
        start = spark.createDataFrame([(None,)] if name == "clock" else [], schema)
        start.write.mode("ignore").parquet(_folder(state_dir, name, -1))
    no_time = F.lit(None).cast("timestamp_ntz")
    events = (read_event_feed(spark, events_path, max_files_per_trigger)
              .select("shipment_id", no_time.alias("expected"), F.when(normalize_status("status") == DELIVERED, F.col("ts")).alias("arrived"),
                      F.col("ts").alias("latest")))
    stored = (spark.readStream.schema(ALL_SCHEMAS["shipments"]).parquet(shipments_path)
              .select("shipment_id", F.col("expected_arrival_time").alias("expected"), F.col("actual_arrival_time").alias("arrived"),
                      no_time.alias("latest")))
    state = (events.unionByName(stored).groupBy("shipment_id")
             .agg(F.max("expected").alias("expected"), F.min("arrived").alias("arrived"), F.max("latest").alias("latest")))
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", os.path.join(state_dir, "_progress"))
              .foreachBatch(_write_batch(state_dir)))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def stream_overdue_shipments(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """Consume the whole feed and return the shipments that are overdue then."""
    start_overdue_watch(spark, feed_path(folder, "status_events"), feed_path(folder, "shipments"), state_dir).awaitTermination()
    return overdue_shipments(spark, state_dir)


STREAM_OVERDUE_SHIPMENTS_SQL = """
WITH clock AS (SELECT max(ts) AS now FROM status_events),
delivered AS (SELECT shipment_id, min(ts) AS arrival FROM status_events WHERE status IN ('Delivered', 'Доставлено') GROUP BY shipment_id),
s AS (SELECT shipment_id, expected_arrival_time, least(actual_arrival_time, arrival) AS arrived_at
      FROM shipments LEFT JOIN delivered USING (shipment_id))
SELECT s.* FROM s, clock WHERE expected_arrival_time < now AND (arrived_at IS NULL OR arrived_at > expected_arrival_time)
"""
