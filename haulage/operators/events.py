"""Status events folded into the order, shipment and delivery tables.

Events carry the time of the change (``ts``) and their arrival order (``seq``); they
apply in ``(ts, seq)`` order. A replay in that order only ever keeps the *last* event's
status and stamp, and the last ``ts`` of each kind of event, so the whole replay is one
grouped aggregate per entity: ``max_by(status, (ts, seq))`` and conditional ``max(ts)``.
These aggregates are associative and idempotent, so partial aggregation splits a busy
shipment across tasks, repeated copies of an event change nothing, and late events land
where they belong. Unknown ids are returned as rejects instead of being applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from haulage.functions.labels import DELIVERED, IN_TRANSIT, normalize_status, sql_normalize_status
from haulage.sources.tables import Tables


@dataclass
class ChangeResult:
    """Outcome of a change job: the per-key report, the next state of each changed
    table and the rejected inputs with reasons."""

    changes: DataFrame
    tables: dict[str, DataFrame]
    rejects: DataFrame


def _events(t: Tables, key: str) -> DataFrame:
    return (t.status_events.where(F.col(key).isNotNull())
            .select(key, "seq", "ts", normalize_status("status").alias("status")))


def _unknown(events: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Events naming an id absent from ``table``, each event once. The distinct ids are
    checked first, so a very busy id is one row in the anti join."""
    missing = events.select(key).distinct().join(table.select(key), key, "left_anti")
    return (events.join(missing, key, "left_semi")
            .dropDuplicates(["seq"])
            .select("seq", "ts", key, "status", F.array(F.lit("not_found")).alias("reasons")))


def fold_order_events(events: DataFrame) -> DataFrame:
    """Per order: the status and stamp of its last event by (ts, seq)."""
    order = F.struct("ts", "seq")
    return (events.groupBy("order_id")
            .agg(F.max_by("status", order).alias("status"), F.max("ts").alias("updated_at")))


def set_order_status(t: Tables) -> ChangeResult:
    """Apply order status events: any status may follow any other, the last event by
    (ts, seq) wins and stamps ``updated_at``; shipments are untouched."""
    events = _events(t, "order_id")
    orders = t.freight_orders
    latest = fold_order_events(events).join(orders.select("order_id"), "order_id", "left_semi")
    nxt = (orders.join(latest.withColumnsRenamed({"status": "_status", "updated_at": "_ts"}), "order_id", "left")
           .withColumn("status", F.coalesce("_status", "status"))
           .withColumn("updated_at", F.coalesce("_ts", "updated_at"))
           .select(*orders.columns))
    return ChangeResult(latest.select("order_id", "status", "updated_at"), {"freight_orders": nxt},
                        _unknown(events, orders, "order_id"))


SET_ORDER_STATUS_SQL = f"""
SELECT order_id, status, ts AS updated_at FROM (
  SELECT e.order_id, {sql_normalize_status("e.status")} AS status, e.ts,
         row_number() OVER (PARTITION BY e.order_id ORDER BY e.ts DESC, e.seq DESC) AS rn
  FROM status_events e WHERE e.order_id IN (SELECT order_id FROM freight_orders))
WHERE rn = 1
"""


def fold_shipment_events(events: DataFrame) -> DataFrame:
    """Per shipment: last status and stamp by (ts, seq), and the last In Transit and
    Delivered times (null when there was none)."""
    order = F.struct("ts", "seq")
    return (events.groupBy("shipment_id")
            .agg(F.max_by("status", order).alias("status"),
                 F.max("ts").alias("updated_at"),
                 F.max(F.when(F.col("status") == IN_TRANSIT, F.col("ts"))).alias("departed"),
                 F.max(F.when(F.col("status") == DELIVERED, F.col("ts"))).alias("arrived")))


def apply_folded_shipments(shipments: DataFrame, folded: DataFrame, stamp: bool = True) -> tuple[DataFrame, DataFrame]:
    """Folded events onto stored shipments: the per-shipment report and the next table.
    With ``stamp=False`` only the status changes (departure and arrival times are left
    as stored), as in the application variant that did not record them."""
    f = folded.withColumnsRenamed({"status": "_status", "updated_at": "_ts"})
    joined = shipments.join(f, "shipment_id", "left")
    touched = F.col("_ts").isNotNull()
    nxt = joined.withColumn("status", F.when(touched, F.col("_status")).otherwise(F.col("status")))
    if stamp:
        nxt = (nxt.withColumn("departure_time", F.coalesce("departed", "departure_time"))
               .withColumn("actual_arrival_time", F.coalesce("arrived", "actual_arrival_time")))
    nxt = nxt.withColumn("updated_at", F.when(touched, F.col("_ts")).otherwise(F.col("updated_at")))
    report = (nxt.where(touched)
              .select("shipment_id", "status", "departure_time", "actual_arrival_time", "updated_at"))
    return report, nxt.select(*shipments.columns)


def apply_shipment_status(t: Tables, stamp: bool = True) -> ChangeResult:
    """Replay shipment status events onto shipments: every event sets status and
    ``updated_at``; In Transit overwrites the departure time, Delivered the arrival time
    (unless ``stamp=False``)."""
    events = _events(t, "shipment_id")
    report, nxt = apply_folded_shipments(t.shipments, fold_shipment_events(events), stamp)
    return ChangeResult(report, {"shipments": nxt}, _unknown(events, t.shipments, "shipment_id"))


APPLY_SHIPMENT_STATUS_SQL = f"""
WITH e AS (SELECT shipment_id, {sql_normalize_status("status")} AS status, ts, seq FROM status_events
           WHERE shipment_id IS NOT NULL),
f AS (SELECT shipment_id, max(status) FILTER (WHERE rk = 1) AS status, max(ts) AS updated_at,
             max(ts) FILTER (WHERE status = 'In Transit') AS departed,
             max(ts) FILTER (WHERE status = 'Delivered') AS arrived
      FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY ts DESC, seq DESC) AS rk FROM e)
      GROUP BY shipment_id)
SELECT s.shipment_id, f.status, coalesce(f.departed, s.departure_time) AS departure_time,
       coalesce(f.arrived, s.actual_arrival_time) AS actual_arrival_time, f.updated_at
FROM shipments s JOIN f ON f.shipment_id = s.shipment_id
"""


def complete_deliveries(t: Tables) -> ChangeResult:
    """Completion events mark deliveries Delivered with ``delivery_time`` and
    ``updated_at`` at the latest event, whatever their prior state; signature, attempts
    and the parent shipment are untouched."""
    events = t.status_events.where(F.col("delivery_id").isNotNull()).select(
        "delivery_id", "seq", "ts", normalize_status("status").alias("status"))
    last = events.groupBy("delivery_id").agg(F.max("ts").alias("_ts"))
    deliveries = t.deliveries
    joined = deliveries.join(last, "delivery_id", "left")
    done = F.col("_ts").isNotNull()
    nxt = (joined.withColumn("status", F.when(done, F.lit(DELIVERED)).otherwise(F.col("status")))
           .withColumn("delivery_time", F.when(done, F.col("_ts")).otherwise(F.col("delivery_time")))
           .withColumn("updated_at", F.when(done, F.col("_ts")).otherwise(F.col("updated_at"))))
    report = nxt.where(done).select("delivery_id", "status", "delivery_time", "updated_at")
    return ChangeResult(report, {"deliveries": nxt.select(*deliveries.columns)},
                        _unknown(events, deliveries, "delivery_id"))


COMPLETE_DELIVERIES_SQL = """
SELECT d.delivery_id, 'Delivered' AS status, e.ts AS delivery_time, e.ts AS updated_at
FROM deliveries d JOIN (SELECT delivery_id, max(ts) AS ts FROM status_events WHERE delivery_id IS NOT NULL
                        GROUP BY delivery_id) e ON e.delivery_id = d.delivery_id
"""
