"""Vehicles and drivers that were on several trips at once.

Trips are not compared with each other. Each departure adds one to the trips that a driver
or vehicle has under way, each arrival takes one away, and a conflict is a stretch in which
at least two are under way. The count runs per month, from the number of trips that the
months before have left open, so a very busy driver is the work of many tasks; stretches
that cross a month's end are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from haulage.sources.tables import Tables

#: What is booked by a trip, with the column of shipments that names it.
RESOURCES = {"driver": "driver_id", "vehicle": "vehicle_id"}
WHO = ("resource", "id")


def double_bookings(t: Tables, part: str = "month") -> DataFrame:
    """Per driver or vehicle, each longest stretch with two or more trips under way, the number
    of different ``trips`` in it and the ``most_at_once``. A trip runs from its departure up
    to its later arrival; one that starts when another ends does not overlap it. ``part`` is
    the length of time that one task looks at, which does not change the result."""
    booked = F.array(*(F.struct(F.lit(name).alias("resource"), F.col(key).alias("id")) for name, key in RESOURCES.items()))
    times = F.array(F.struct(F.col("departure_time").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                    F.struct(F.col("actual_arrival_time").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    moments = (t.shipments.where("departure_time < actual_arrival_time")
               .select(F.inline(booked), "departure_time", "actual_arrival_time").where("id is not null")
               .select(*WHO, F.inline(times))
               .groupBy(*WHO, F.date_trunc(part, "at").alias("part"), "at")
               .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))

    earlier = Window.partitionBy(*WHO).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("starts") - F.col("ends")
    opening = moments.groupBy(*WHO, "part").agg(F.sum(change).alias("change")).select(
        *WHO, "part", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    within = Window.partitionBy(*WHO, "part").orderBy("at")
    level = moments.join(opening, [*WHO, "part"]).withColumn("level", F.col("opening") + F.sum(change).over(within))
    begins = (F.col("level") >= 2) & (F.col("level") - change < 2)
    # number 0 is a stretch that an earlier month began
    level = (level.withColumn("begins", begins).withColumn("number", F.sum(F.col("begins").cast("int")).over(within))
             .where((F.col("level") >= 2) | (F.col("level") - change >= 2)))
    going_on = F.col("level") >= 2
    stretches = level.groupBy(*WHO, "part", "number").agg(
        F.min(F.when(F.col("begins"), F.col("at"))).alias("conflict_start"),
        F.min(F.when(~going_on, F.col("at"))).alias("conflict_end"),
        F.sum(F.when(F.col("begins"), F.col("level")).when(going_on, F.col("starts")).otherwise(0)).alias("trips"),
        F.max(F.when(going_on, F.col("level"))).alias("most_at_once"))

    result = [*WHO, "conflict_start", "conflict_end", "trips", "most_at_once"]
    whole = F.col("conflict_start").isNotNull() & F.col("conflict_end").isNotNull()
    in_order = Window.partitionBy(*WHO).orderBy("part", "number")
    crossing = (stretches.where(~whole)  # at most two a month
                .withColumn("number", F.count("conflict_start").over(in_order))
                .groupBy(*WHO, "number").agg(
                    F.min("conflict_start").alias("conflict_start"), F.max("conflict_end").alias("conflict_end"),
                    F.sum("trips").alias("trips"), F.max("most_at_once").alias("most_at_once")))
    return stretches.where(whole).select(*result).unionByName(crossing.select(*result))


# Compares all trips of a driver or vehicle with each other, moment by moment.
DOUBLE_BOOKINGS_SQL = """
WITH trip AS (
  SELECT unnest(['driver', 'vehicle']) AS resource, unnest([driver_id, vehicle_id]) AS id, shipment_id,
         departure_time AS a, actual_arrival_time AS b FROM shipments WHERE actual_arrival_time > departure_time),
moment AS (SELECT resource, id, a AS t FROM trip UNION SELECT resource, id, b FROM trip),
busy AS (SELECT m.resource, m.id, m.t, count(y.id) AS n FROM moment m
         LEFT JOIN trip y ON y.resource = m.resource AND y.id = m.id AND y.a <= m.t AND m.t < y.b GROUP BY ALL),
edge AS (SELECT *, n >= 2 AS hot, lag(n >= 2, 1, false) OVER (PARTITION BY resource, id ORDER BY t) AS was FROM busy),
span AS (SELECT resource, id, t AS s, lead(t) OVER (PARTITION BY resource, id ORDER BY t) AS e, hot FROM edge WHERE hot <> was)
SELECT s.resource, s.id, s.s AS conflict_start, s.e AS conflict_end,
       (SELECT count(*) FROM trip y WHERE y.resource = s.resource AND y.id = s.id AND y.a < s.e AND s.s < y.b) AS trips,
       (SELECT max(n) FROM busy m WHERE m.resource = s.resource AND m.id = s.id AND m.t >= s.s AND m.t < s.e) AS most_at_once
FROM span s WHERE hot
"""
