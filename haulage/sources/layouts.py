"""Older table layouts converted to the canonical nine tables.

Two earlier generations of the application stored the same data differently:

* the singular layout names its tables ``employee``, ``customer``, ``driver``,
  ``vehicle``, ``warehouse``, ``route``, ``order_item`` (the order header),
  ``shipment`` (with ``arrival_time``) and ``delivery``, with fewer columns;
* the merged layout has the singular tables but fuses shipment and delivery into one
  ``delivery`` table (``delivery_number``, ``delivery_cost``, ``delivery_time``).

Conversion is renames, casts and typed nulls for columns a layout never had -- plain
projections, so it runs partition by partition with no shuffle. A merged ``delivery``
row becomes one shipment and one delivery sharing its id.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulage.functions.labels import normalize_priority, normalize_status
from haulage.sources.schemas import SPECS
from haulage.sources.sinks import write_tables

#: Singular table names of the older layouts and their canonical tables.
SINGULAR_NAMES = {
    "employee": "employees", "customer": "customers", "driver": "drivers", "vehicle": "vehicles",
    "warehouse": "warehouses", "route": "delivery_routes", "order_item": "freight_orders",
    "shipment": "shipments", "delivery": "deliveries",
}

#: Column renames of the singular layout, per canonical table.
SINGULAR_RENAMES = {"shipments": {"arrival_time": "actual_arrival_time"}}


def to_canonical(df: DataFrame, table: str, renames: dict[str, str] | None = None) -> DataFrame:
    """``df`` under the canonical schema of ``table``: renamed, cast, missing columns as
    typed nulls, extra columns dropped, labels normalized."""
    renames = renames or {}
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for f in SPECS[table].schema.fields:
        value = F.col(present[f.name]) if f.name in present else F.lit(None)
        if f.name == "status":
            value = normalize_status(value)
        elif f.name == "priority":
            value = normalize_priority(value)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_singular(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The singular layout as canonical tables."""
    return {SINGULAR_NAMES[name]: to_canonical(df, SINGULAR_NAMES[name], SINGULAR_RENAMES.get(SINGULAR_NAMES[name]))
            for name, df in tables.items() if name in SINGULAR_NAMES}


def split_merged_delivery(delivery: DataFrame) -> dict[str, DataFrame]:
    """A merged ``delivery`` table as canonical shipments and deliveries: each row is
    one shipment and one delivery, both keyed by the merged row's id."""
    shipments = to_canonical(
        delivery.select(F.col("delivery_id").alias("shipment_id"), F.col("delivery_number").alias("shipment_number"),
                        "order_id", "vehicle_id", "driver_id", "route_id", "departure_time",
                        F.col("delivery_time").alias("actual_arrival_time"), "status",
                        F.col("delivery_cost").alias("cost")),
        "shipments")
    deliveries = to_canonical(
        delivery.select("delivery_id", F.col("delivery_id").alias("shipment_id"), "recipient_name",
                        "recipient_phone", "recipient_address", "delivery_time", "status"),
        "deliveries")
    return {"shipments": shipments, "deliveries": deliveries}


def conform_merged(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The merged layout as canonical tables."""
    singular = {k: v for k, v in tables.items() if k != "delivery"}
    out = conform_singular(singular)
    if "delivery" in tables:
        out.update(split_merged_delivery(tables["delivery"]))
    return out


def write_conformed(spark: SparkSession, layouts: dict[str, dict[str, DataFrame]], out_dir: str) -> DataFrame:
    """Write the converted tables of each layout to a folder of its own in ``out_dir``.
    Returns ``layout, table_name, rows``, counted from what was written."""
    counts = []
    for layout, tables in layouts.items():
        for name, path in write_tables(tables, os.path.join(out_dir, layout)).items():
            counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(layout).alias("layout"), F.lit(name).alias("table_name"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)
