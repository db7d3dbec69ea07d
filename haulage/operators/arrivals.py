"""Arrival times of departed shipments, predicted from earlier trips.

A trip is expected to take as long as its route's trips usually do. A route with few trips
says little, so its median is mixed with the median of all trips as if ``weight`` further
trips of that length had been made on it. The weight is the one that would have predicted the
latest fifth of the known trips best from the trips that were over before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from haulage.functions.numeric import elapsed_micros
from haulage.sources.tables import Tables

CUTOFF = dt.datetime(2024, 10, 1)
WEIGHTS = (5, 20, 100, 1000, 1_000_000)
#: Used when there is no earlier trip at all.
USUAL_HOURS = 48


def _expected_micros(trips: DataFrame, learned: DataFrame, weights: dict[str, int]) -> DataFrame:
    """The trips with their expected length for each weight, in a column of the given name."""
    median = F.percentile_approx("took", 0.5, 1000)
    routes = learned.where("route_id is not null").groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), median.alias("usual"))
    overall = learned.agg(F.coalesce(median, F.lit(USUAL_HOURS * 3_600_000_000)).alias("overall"))
    n, usual = F.coalesce("n", F.lit(0)), F.coalesce("usual", "overall")
    mixed = {name: ((n * usual.cast("double") + F.col("overall") * F.lit(float(w))) / (n + w)).cast("bigint") for name, w in weights.items()}
    return trips.join(routes, "route_id", "left").crossJoin(F.broadcast(overall)).withColumns(mixed)  # overall is one row


def predict_arrivals(t: Tables, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``shipment_id, predicted_arrival`` of every shipment that departed at or after ``cutoff``,
    from trips that were over before it. Nothing that becomes known after departure is used."""
    limit = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    known = (t.shipments.where((F.col("actual_arrival_time") < limit) & (F.col("departure_time") < F.col("actual_arrival_time")))
             .select("route_id", "departure_time", "actual_arrival_time", elapsed_micros("departure_time", "actual_arrival_time").alias("took")))
    seconds = F.unix_seconds(F.col("departure_time").cast("timestamp"))
    split = known.agg(F.percentile_approx(seconds, 0.8)).first()[0]
    weight = WEIGHTS[-1]
    if split is not None:
        at = F.timestamp_seconds(F.lit(split)).cast("timestamp_ntz")
        names = {f"with_{w}": w for w in WEIGHTS}
        tried = _expected_micros(known.where(F.col("departure_time") >= at), known.where(F.col("actual_arrival_time") < at), names)
        errors = tried.agg(*(F.avg(F.abs(F.col(name) - F.col("took"))).alias(name) for name in names)).first()
        weight = min(WEIGHTS, key=lambda w: (errors[f"with_{w}"], -w))
    due = t.shipments.where(F.col("departure_time") >= limit).select("shipment_id", "route_id", "departure_time")
    return (_expected_micros(due, known, {"expected": weight})
            .select("shipment_id", F.expr("departure_time + make_dt_interval(0, 0, 0, expected / 1e6)").alias("predicted_arrival")))
