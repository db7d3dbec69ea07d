"""Old closed orders moved out of the operational tables, with all that belongs to them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from haulage.functions.labels import DELIVERED, normalize_status, sql_normalize_status
from haulage.sources.tables import Tables

CUTOFF = dt.date(2024, 1, 1)
CLOSED = (DELIVERED, "Cancelled")
KEYS = {"freight_orders": "order_id", "shipments": "shipment_id", "deliveries": "delivery_id"}


@dataclass
class Archive:
    """Rows that leave, with their ``archive_month``, and rows that stay, per table."""

    archived: dict[str, DataFrame]
    remaining: dict[str, DataFrame]

    def report(self) -> DataFrame:
        """``table_name``, ``id`` and ``archive_month`` of every row that leaves."""
        found = None
        for table, key in KEYS.items():
            rows = self.archived[table].select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "archive_month")
            found = rows if found is None else found.unionByName(rows)
        return found


def archive_closed_orders(t: Tables, cutoff: dt.date = CUTOFF) -> Archive:
    """Orders delivered or cancelled that were due before ``cutoff``, their shipments whatever
    their status, and those shipments' deliveries. Rows keep their columns as stored. A row
    whose parent is missing stays."""
    closed = normalize_status("status").isin(*CLOSED) & (F.col("delivery_date") < F.lit(cutoff))
    orders = t.freight_orders.where(closed).withColumn("archive_month", F.trunc("delivery_date", "month"))
    shipments = t.shipments.join(orders.select("order_id", "archive_month").distinct(), "order_id")
    deliveries = t.deliveries.join(shipments.select("shipment_id", "archive_month").distinct(), "shipment_id")
    archived = {table: frame.select(*t[table].columns, "archive_month")
                for table, frame in zip(KEYS, (orders, shipments, deliveries))}
    return Archive(archived, {
        "freight_orders": t.freight_orders.where(~F.coalesce(closed, F.lit(False))),
        "shipments": t.shipments.join(orders.select("order_id"), "order_id", "left_anti").select(*t.shipments.columns),
        "deliveries": t.deliveries.join(shipments.select("shipment_id"), "shipment_id", "left_anti").select(*t.deliveries.columns)})


ARCHIVE_CLOSED_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, date_trunc('month', delivery_date)::DATE AS archive_month FROM freight_orders
           WHERE {sql_normalize_status("status")} IN ('Delivered', 'Cancelled') AND delivery_date < DATE '2024-01-01'),
s AS (SELECT shipment_id, archive_month FROM shipments JOIN o USING (order_id))
SELECT 'freight_orders' AS table_name, order_id AS id, archive_month FROM o
UNION ALL SELECT 'shipments', shipment_id, archive_month FROM s
UNION ALL SELECT 'deliveries', delivery_id, archive_month FROM deliveries JOIN s USING (shipment_id)
"""
