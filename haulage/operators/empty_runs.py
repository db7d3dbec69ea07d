"""Empty runs: where a vehicle's next trip starts elsewhere than its last one ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from haulage.sources.tables import Tables

KM = "decimal(12,2)"


def chain_lengths(routes: DataFrame) -> DataFrame:
    """``from_location, to_location, distance_km``: the shortest chain of active routes from
    every place where a route ends to every place that can be reached from there.

    Chains grow by a route a round, and only those that became shorter grow on. Each round is
    checkpointed, so a lost executor costs one round."""
    legs = (routes.where("is_active and distance_km >= 0")
            .groupBy(F.col("start_location").alias("at"), F.col("end_location").alias("to_location"))
            .agg(F.min("distance_km").alias("leg")).checkpoint())
    place = F.col("end_location")
    best = (routes.where(place.isNotNull()).select(place.alias("from_location"), place.alias("to_location"), F.lit(0).cast(KM).alias("distance_km"))
            .distinct().checkpoint())
    shorter = best
    while not shorter.isEmpty():
        grown = (shorter.withColumnRenamed("to_location", "at").join(legs, "at")
                 .groupBy("from_location", "to_location").agg(F.min(F.col("distance_km") + F.col("leg")).cast(KM).alias("distance_km")))
        shorter = (grown.join(best.withColumnRenamed("distance_km", "known"), ["from_location", "to_location"], "left")
                   .where("known is null or distance_km < known").drop("known").checkpoint())
        best = best.unionByName(shorter).groupBy("from_location", "to_location").agg(F.min("distance_km").alias("distance_km")).checkpoint()
    return best


def empty_runs(t: Tables, part: str = "month") -> DataFrame:
    """Per empty run: the vehicle, the later trip, from where to where, and the shortest chain of
    active routes between them (null if there is none).

    A vehicle's trips are put in order per ``part`` of time, so a very busy vehicle is the work
    of many tasks. The last trip of each part is also handed to the next one that has any."""
    ends = t.delivery_routes.select("route_id", "start_location", "end_location")
    trips = (t.shipments.where("departure_time is not null and vehicle_id is not null").join(ends, "route_id")
             .select("vehicle_id", F.date_trunc(part, "departure_time").alias("part"),
                     F.struct("departure_time", "shipment_id").alias("turn"), "start_location", "end_location"))
    last = (trips.groupBy("vehicle_id", "part").agg(F.max("turn").alias("turn"), F.max_by("end_location", "turn").alias("end_location"))
            .withColumn("part", F.lead("part").over(Window.partitionBy("vehicle_id").orderBy("part")))
            .where("part is not null").withColumn("handed_on", F.lit(True)))
    before = F.lag("end_location").over(Window.partitionBy("vehicle_id", "part").orderBy("turn"))
    runs = (trips.withColumn("handed_on", F.lit(False)).unionByName(last, allowMissingColumns=True)
            .withColumn("from_location", before).where("not handed_on and from_location <> start_location")
            .select("vehicle_id", "turn.shipment_id", "from_location", F.col("start_location").alias("to_location")))
    return (runs.join(chain_lengths(t.delivery_routes), ["from_location", "to_location"], "left")
            .select("vehicle_id", "shipment_id", "from_location", "to_location", "distance_km"))
