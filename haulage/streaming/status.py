"""Continuous status tracking from the status-event feed.

Shipment and order events are folded with the same associative aggregates as the batch
jobs (``haulage.operators.events``), run as a Structured Streaming aggregation in update
mode: Spark's state store keeps one row per shipment (or order), partitioned across the
cluster, and each micro-batch emits only the keys it changed, with their full current
value. ``foreachBatch`` writes those rows to ``<state>/changes/batch_id=<n>``,
overwriting that folder if the batch is replayed after a failure, and the streaming
checkpoint records what has been read, so a stop and restart neither loses nor repeats
events. The current state is the latest change per key, joined onto the stored table.

Because the aggregates only keep maxima, late, repeated and out-of-order events need no
special handling: a late event changes the status only if it is last by (ts, seq), and
still fills a departure or arrival time when it is the last event of that kind. No
watermark is set, so state is kept for every key that ever had an event (one small row
per shipment or order).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from haulage.functions.labels import DELIVERED, IN_TRANSIT, normalize_status
from haulage.operators.events import apply_folded_shipments, fold_order_events, fold_shipment_events
from haulage.operators.orders import order_statistics
from haulage.sources.schemas import STATUS_EVENTS_SCHEMA
from haulage.sources.sinks import write_table
from haulage.sources.tables import Tables, tables_from_frames


def feed_path(folder: str, name: str) -> str:
    """Stream source path of a feed in a snapshot folder: a glob matching the feed's
    file or folder (files arriving in that folder are picked up as they land)."""
    return os.path.join(folder, f"{name}.parquet*")


def read_event_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STATUS_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _changes_writer(state_dir: str, then=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(state_dir, "changes", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(target)
        if then is not None:
            then(batch, batch_id)
    return write


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":  # nothing has been written yet
            return None
        raise


def latest_changes(spark: SparkSession, state_dir: str, key: str, up_to_batch: int | None = None) -> DataFrame | None:
    """Latest emitted value per key across the change folders (None when nothing has
    been written yet). When a compaction exists, only it and the batches after it are
    read."""
    changes = _read_or_none(spark, os.path.join(state_dir, "changes"))
    if changes is None:
        return None
    if up_to_batch is not None:
        changes = changes.where(F.col("batch_id") <= up_to_batch)
    compacted = _read_or_none(spark, os.path.join(state_dir, "compacted"))
    if compacted is not None:
        usable = compacted if up_to_batch is None else compacted.where(F.col("upto") <= up_to_batch)
        upto = usable.agg(F.max("upto")).first()[0]
        if upto is not None:
            changes = (compacted.where(F.col("upto") == upto).drop("upto")
                       .unionByName(changes.where(F.col("batch_id") > upto)))
    cols = [c for c in changes.columns if c not in (key, "batch_id")]
    packed = F.struct(*cols)
    return (changes.groupBy(key).agg(F.max_by(packed, "batch_id").alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def compact_changes(spark: SparkSession, state_dir: str, key: str) -> int | None:
    """Fold every change folder written so far into one snapshot of the latest value per
    key (``<state>/compacted/upto=<n>``), so readers stop re-reading old batches.
    Returns the last batch folded in (None when there is nothing yet)."""
    changes = _read_or_none(spark, os.path.join(state_dir, "changes"))
    if changes is None:
        return None
    upto = changes.agg(F.max("batch_id")).first()[0]
    latest = latest_changes(spark, state_dir, key, up_to_batch=upto)
    (latest.withColumn("batch_id", F.lit(upto))
     .write.mode("overwrite").parquet(os.path.join(state_dir, "compacted", f"upto={upto}")))
    return upto


def start_shipment_status(spark: SparkSession, events_path: str, shipments: DataFrame, state_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the shipment tracking streams: the folded state, and rejects for events
    naming unknown shipments (written as Parquet with exactly-once file commits)."""
    events = read_event_feed(spark, events_path, max_files_per_trigger)
    shipment_events = (events.where(F.col("shipment_id").isNotNull())
                       .select("shipment_id", "seq", "ts", normalize_status("status").alias("status")))
    folded = fold_shipment_events(shipment_events)
    # The stored shipments are the static side of a stream-static join: Spark re-reads
    # their key column for each micro-batch (pruned to that one column).
    known = shipments.select("shipment_id").withColumn("_known", F.lit(True))
    unknown = (shipment_events.join(known, "shipment_id", "left").where(F.col("_known").isNull())
               .select("seq", "ts", "shipment_id", "status", F.array(F.lit("not_found")).alias("reasons"))
               .dropDuplicates(["seq"]))  # a repeated event is one reject; few are unknown, so state stays small

    def trigger(writer):
        if processing_time:
            return writer.trigger(processingTime=processing_time)
        return writer.trigger(availableNow=True) if available_now else writer

    q_state = trigger(folded.writeStream.outputMode("update")
                      .option("checkpointLocation", os.path.join(state_dir, "_progress", "state"))
                      .foreachBatch(_changes_writer(state_dir))).start()
    q_rejects = trigger(unknown.writeStream.format("parquet").outputMode("append")
                        .option("path", os.path.join(state_dir, "rejects"))
                        .option("checkpointLocation", os.path.join(state_dir, "_progress", "rejects"))).start()
    return [q_state, q_rejects]


def _shipments_as_of_now(spark: SparkSession, state_dir: str, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report per known shipment with events, and the whole shipments table."""
    latest = latest_changes(spark, state_dir, "shipment_id")
    if latest is None:
        latest = spark.createDataFrame([], "shipment_id bigint, status string, updated_at timestamp_ntz, "
                                           "departed timestamp_ntz, arrived timestamp_ntz")
    return apply_folded_shipments(shipments, latest)


def current_shipment_status(spark: SparkSession, state_dir: str, shipments: DataFrame) -> DataFrame:
    """Current status, departure and arrival per known shipment with events."""
    return _shipments_as_of_now(spark, state_dir, shipments)[0]


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _statistics_before(spark: SparkSession, state_dir: str, orders: DataFrame, batch_id: int) -> DataFrame:
    """The statistics row as of the batch before ``batch_id``: the latest row written
    for an earlier batch, or the statistics of the stored orders before any event."""
    written = _read_or_none(spark, os.path.join(state_dir, "statistics"))
    if written is not None:
        earlier = written.where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        if last is not None:
            return earlier.where(F.col("batch_id") == last).drop("batch_id")
    return order_statistics(tables_from_frames(spark, freight_orders=orders))


def start_order_kpis(spark: SparkSession, events_path: str, orders: DataFrame, state_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the order status stream.

    Per micro-batch it writes the changed orders (``<state>/orders/batch_id=<n>``) and
    the order statistics as of that batch (``<state>/statistics/batch_id=<n>``). The
    statistics are carried forward, not recomputed: only status events change them, so
    the batch's changed orders move the Delivered and In Transit counts from their
    previous status (earlier batches, or as stored) to the new one, and the rest of the
    row is the previous batch's. A replayed batch reads the same inputs and rewrites the
    same folders."""
    events = read_event_feed(spark, events_path, max_files_per_trigger)
    order_events = (events.where(F.col("order_id").isNotNull())
                    .select("order_id", "seq", "ts", normalize_status("status").alias("status")))
    folded = fold_order_events(order_events)

    def after(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("order_id")
        stored = (orders.join(keys, "order_id", "left_semi")
                  .select("order_id", normalize_status("status").alias("_stored")))
        earlier = latest_changes(spark, state_dir, "order_id", up_to_batch=batch_id - 1)
        moved = batch.select("order_id", F.col("status").alias("_new")).join(stored, "order_id", "inner")
        if earlier is not None:
            moved = moved.join(earlier.select("order_id", F.col("status").alias("_earlier")), "order_id", "left")
            previous = F.coalesce("_earlier", "_stored")
        else:
            previous = F.col("_stored")
        delta = moved.agg(
            (F.count_if(F.col("_new") == DELIVERED) - F.count_if(previous == DELIVERED)).alias("_d"),
            (F.count_if(F.col("_new") == IN_TRANSIT) - F.count_if(previous == IN_TRANSIT)).alias("_t"))
        before = _statistics_before(spark, state_dir, orders, batch_id)
        current = (before.crossJoin(F.broadcast(delta))
                   .select("total_orders", (F.col("delivered_orders") + F.col("_d")).alias("delivered_orders"),
                           (F.col("in_transit_orders") + F.col("_t")).alias("in_transit_orders"),
                           "avg_order_cost", "total_revenue"))
        current.write.mode("overwrite").parquet(os.path.join(state_dir, "statistics", f"batch_id={batch_id}"))
        changed = (orders.join(batch.withColumnsRenamed({"status": "_s", "updated_at": "_t"}), "order_id", "inner")
                   .withColumn("status", F.col("_s")).withColumn("updated_at", F.col("_t"))
                   .select(*orders.columns))
        changed.write.mode("overwrite").parquet(os.path.join(state_dir, "orders", f"batch_id={batch_id}"))

    writer = (folded.writeStream.outputMode("update")
              .option("checkpointLocation", os.path.join(state_dir, "_progress", "state"))
              .foreachBatch(_changes_writer(state_dir, after)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def orders_as_of(spark: SparkSession, state_dir: str, orders: DataFrame, up_to_batch: int | None = None) -> DataFrame:
    """The orders table with every status event streamed so far applied."""
    latest = latest_changes(spark, state_dir, "order_id", up_to_batch)
    if latest is None:
        return orders
    hit = latest.withColumnsRenamed({"status": "_s", "updated_at": "_t"})
    return (orders.join(hit, "order_id", "left")
            .withColumn("status", F.coalesce("_s", "status"))
            .withColumn("updated_at", F.coalesce("_t", "updated_at"))
            .select(*orders.columns))


def current_order_statistics(spark: SparkSession, state_dir: str, orders: DataFrame) -> DataFrame:
    """Order statistics as of the last completed micro-batch (of the stored orders when
    no event has been streamed yet)."""
    return _statistics_before(spark, state_dir, orders, 1 << 62)


def stream_shipment_status(t: Tables, folder: str, state_dir: str) -> DataFrame:
    """Consume the whole feed (available-now trigger), write the shipments table as it then
    stands to ``<state>/shipments.parquet`` and return the current state."""
    run_to_end(start_shipment_status(t.spark, feed_path(folder, "status_events"), t.shipments, state_dir))
    report, table = _shipments_as_of_now(t.spark, state_dir, t.shipments)
    write_table(table, os.path.join(state_dir, "shipments.parquet"))
    return report


def stream_order_kpis(t: Tables, folder: str, state_dir: str) -> DataFrame:
    """Consume the whole feed, write the orders table as it then stands to
    ``<state>/freight_orders.parquet`` and return the current statistics."""
    run_to_end([start_order_kpis(t.spark, feed_path(folder, "status_events"), t.freight_orders, state_dir)])
    write_table(orders_as_of(t.spark, state_dir, t.freight_orders), os.path.join(state_dir, "freight_orders.parquet"))
    return current_order_statistics(t.spark, state_dir, t.freight_orders)
