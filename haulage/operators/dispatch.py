"""Vehicles and drivers for waiting orders, urgent ones first.

Any free driver can drive any vehicle, but a vehicle must hold the order. Vehicles are cut
into blocks by the weight they carry. The orders of one priority start at the first block
with a vehicle strong enough and try the free vehicles there; those that find none go on to
the next block, until the last. So each order has met every vehicle that could carry it,
all blocks work at the same time, and no task holds more than one block of vehicles, while
orders only pass by. Lower priorities get what is left. Drivers are then handed out in the
same order by number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from haulage.functions.ids import consecutive_ids
from haulage.functions.labels import PENDING, normalize_priority, normalize_status
from haulage.session import Scratch
from haulage.sources.tables import Tables

AS_OF = dt.date(2024, 12, 31)
#: Priorities from first to last; whatever else an order says ranks as Normal.
RANKS = ("Urgent", "High", "Normal", "Low")
#: Vehicles that one task holds.
BLOCK_VEHICLES = 50_000


def waiting_orders(t: Tables) -> DataFrame:
    """Pending orders without a shipment: ``order_id``, ``rank``, ``weight`` and ``volume``."""
    priority = normalize_priority("priority")
    rank = F.coalesce(*(F.when(priority == name, F.lit(n)) for n, name in enumerate(RANKS)), F.lit(RANKS.index("Normal")))
    return (t.freight_orders.where(normalize_status("status") == PENDING)
            .join(t.shipments.select("order_id").distinct(), "order_id", "left_anti")
            .select("order_id", rank.alias("rank"), F.coalesce(F.col("total_weight_kg").cast("double"), F.lit(0.0)).alias("weight"),
                    F.coalesce(F.col("total_volume_cubic_m").cast("double"), F.lit(0.0)).alias("volume")))


def _load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per order the vehicle that takes it, of rows (block, order_id, vehicle_id, weight,
    volume) that hold the free vehicles of a block before its orders. Of the vehicles that can
    carry an order, the one with the least room takes it."""
    block, parked, fleet = None, [], None
    for batch in batches:
        loaded = []
        for at, order_id, vehicle_id, weight, volume in zip(*(column.to_pylist() for column in batch.columns)):
            if at != block:
                block, parked, fleet = at, [], None
            if order_id is None:
                parked.append((volume, weight, vehicle_id))
                continue
            if fleet is None:  # the first order: the block's vehicles are complete
                parked.sort()
                fleet = np.array([v[:2] for v in parked]).reshape(-1, 2)
            start = np.searchsorted(fleet[:, 0], volume)
            fits = fleet[start:, 1] >= weight
            place = start + int(fits.argmax()) if fits.any() else None
            if place is not None:
                fleet[place, 1] = -1  # carries nothing more
            loaded.append((order_id, None if place is None else parked[place][2]))
        if loaded:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*loaded)], ["order_id", "vehicle_id"])


def dispatch_plan(t: Tables, as_of: dt.date = AS_OF, block_vehicles: int = BLOCK_VEHICLES) -> DataFrame:
    """One row per waiting order: ``order_id``, ``vehicle_id`` and ``driver_id``, both null if it
    is left out. No order left out could have a vehicle and a driver that are unused or serve
    an order of lower priority. Unavailable vehicles and drivers, those whose availability is
    unknown, and drivers whose licence expires before ``as_of`` are not used."""
    store = Scratch(t.spark, "dispatch")
    orders = store.written(waiting_orders(t), "orders")
    free = t.vehicles.where("is_available and capacity_kg is not null and capacity_cubic_m is not null").select(
        "vehicle_id", F.col("capacity_kg").cast("double").alias("weight"), F.col("capacity_cubic_m").cast("double").alias("volume"))
    free = store.written(free.repartitionByRange(free.count() // block_vehicles + 1, "weight", "vehicle_id").withColumn(
        "part", F.spark_partition_id()), "vehicles")
    blocks = free.groupBy("part").agg(F.max("weight").alias("strongest")).orderBy("part").collect()  # one row per block
    strongest = F.array(*(F.lit(b.strongest) for b in blocks)).cast("array<double>")
    free = free.join(F.broadcast(t.spark.createDataFrame([(b.part, n) for n, b in enumerate(blocks)], "part int, block int")), "part").drop("part")
    drivers = t.drivers.where(F.col("is_available") & (F.col("license_expiry_date") >= F.lit(as_of))).select("driver_id").distinct()
    n_drivers, served, plan = drivers.count(), 0, None

    present = {r["rank"] for r in orders.select("rank").distinct().collect()}
    for rank in sorted(present) if blocks else []:
        first = F.size(F.filter(strongest, lambda most: most < F.col("weight"))).alias("block")
        waiting = orders.where(F.col("rank") == rank).select("order_id", "weight", "volume", first)
        found = None
        for step in range(len(blocks)):
            if served >= n_drivers:
                break
            parked = free.select("block", F.lit(None).cast("long").alias("order_id"), "vehicle_id", "weight", "volume")
            tried = store.written(
                parked.unionByName(waiting.where(F.col("block") < len(blocks)).select("block", "order_id", F.lit(None).cast("long").alias("vehicle_id"), "weight", "volume"))
                .repartition("block").sortWithinPartitions("block", F.asc_nulls_first("order_id"))
                .mapInArrow(_load, "order_id long, vehicle_id long"), f"loaded-{rank}-{step}")
            loaded = tried.where("vehicle_id is not null")
            found = loaded if found is None else found.unionByName(loaded)
            free = free.join(loaded.select("vehicle_id"), "vehicle_id", "left_anti")
            waiting = store.written(waiting.join(loaded.select("order_id"), "order_id", "left_anti").withColumn("block", F.col("block") + 1),
                                    f"waiting-{rank}-{step}")
            if waiting.where(F.col("block") < len(blocks)).isEmpty():
                break
        if found is not None:
            numbered = consecutive_ids(found, "order_id", served, "number")
            plan = numbered if plan is None else plan.unionByName(numbered)
            served += found.count()
    if plan is None:
        return orders.select("order_id", F.lit(None).cast("long").alias("vehicle_id"), F.lit(None).cast("long").alias("driver_id"))
    manned = plan.join(consecutive_ids(drivers, "driver_id", 0, "number"), "number").select("order_id", "vehicle_id", "driver_id")
    return orders.select("order_id").join(manned, "order_id", "left")
