"""Driver reports: scorecards, completion counts, activity and rating boards, licence watch.

Shipments are counted per driver id in one aggregate (partial sums per task, then a
final merge), and the result is joined onto the driver dimension, so every driver keeps
exactly one row whether or not they drove.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from haulage.functions.labels import (
    DELIVERED, FAILED, IN_TRANSIT, PENDING, normalize_status, sql_normalize_status,
)
from haulage.functions.numeric import cents, hundredths
from haulage.sources.tables import Tables

#: Rating shown for a driver who has none yet (the default of a new driver).
DEFAULT_RATING = "5.00"

_SS = sql_normalize_status("s.status")


def _named_drivers(t: Tables, how: str = "inner") -> DataFrame:
    """Drivers with their employee's full name; ``how='left'`` keeps drivers whose
    employee is missing (null name)."""
    return (t.drivers
            .join(t.employees.select("employee_id", "full_name"), "employee_id", how)
            .select("driver_id", "full_name", "rating", "is_available", "license_number",
                    "license_expiry_date", "employee_id", "experience_years"))


def _per_driver(t: Tables) -> DataFrame:
    status = normalize_status("status")
    return (t.shipments.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("n_all"),
                 F.count_if(status == DELIVERED).alias("n_delivered"),
                 F.count_if(status.isin(PENDING, IN_TRANSIT)).alias("n_open"),
                 F.count_if(status == FAILED).alias("n_failed"),
                 F.count_if(status.isin(IN_TRANSIT, DELIVERED)).alias("n_active"),
                 F.sum("distance_traveled_km").alias("dist"), F.count("distance_traveled_km").alias("n_dist"),
                 F.sum("cost").alias("cost"), F.count("cost").alias("n_cost")))


def _zero(col: str):
    return F.coalesce(F.col(col), F.lit(0))


def driver_scorecard(t: Tables) -> DataFrame:
    """Per driver: trips of any status, mean distance and cost, and a band from the
    rating (>= 4.80 Excellent, >= 4.50 Good, >= 4.00 Average, otherwise or none Poor)."""
    rating = F.col("rating")
    band = (F.when(rating >= 4.8, "Excellent").when(rating >= 4.5, "Good")
            .when(rating >= 4.0, "Average").otherwise("Poor"))
    return (_named_drivers(t).join(_per_driver(t), "driver_id", "left")
            .select("driver_id", "full_name", "rating", _zero("n_all").alias("deliveries"),
                    hundredths(cents(F.col("dist")), F.col("n_dist")).alias("avg_distance"),
                    hundredths(cents(F.col("cost")), F.col("n_cost")).alias("avg_shipment_cost"),
                    band.alias("performance"))
            .orderBy(F.desc_nulls_first("rating"), "driver_id"))


def driver_completion(t: Tables) -> DataFrame:
    """Per driver: Delivered, Pending-or-In-Transit and Failed shipment counts."""
    return (_named_drivers(t).join(_per_driver(t), "driver_id", "left")
            .select("driver_id", "full_name", _zero("n_delivered").alias("completed"),
                    _zero("n_open").alias("in_progress"), _zero("n_failed").alias("failed"))
            .orderBy(F.desc_nulls_first("completed"), "driver_id"))


DRIVER_COMPLETION_SQL = f"""
SELECT d.driver_id, e.full_name,
       CAST(count(s.shipment_id) FILTER (WHERE {_SS} = 'Delivered') AS BIGINT) AS completed,
       CAST(count(s.shipment_id) FILTER (WHERE {_SS} IN ('Pending', 'In Transit')) AS BIGINT) AS in_progress,
       CAST(count(s.shipment_id) FILTER (WHERE {_SS} = 'Failed') AS BIGINT) AS failed
FROM drivers d JOIN employees e ON e.employee_id = d.employee_id
LEFT JOIN shipments s ON s.driver_id = d.driver_id
GROUP BY d.driver_id, e.full_name
"""


def driver_activity(t: Tables) -> DataFrame:
    """The standing driver-activity view: trips, Delivered trips and rating per driver."""
    return (_named_drivers(t).join(_per_driver(t), "driver_id", "left")
            .select("driver_id", "full_name", _zero("n_all").alias("total_shipments"),
                    F.col("rating").alias("avg_rating"), _zero("n_delivered").alias("delivered_shipments")))



def driver_trip_counts(t: Tables) -> DataFrame:
    """Every driver with trips of any status; the name is null if the employee is missing."""
    return (_named_drivers(t, "left").join(_per_driver(t), "driver_id", "left")
            .select("driver_id", F.col("full_name").alias("name"), _zero("n_all").alias("deliveries")))


DRIVER_TRIP_COUNTS_SQL = """
SELECT d.driver_id, e.full_name AS name, CAST(count(s.shipment_id) AS BIGINT) AS deliveries
FROM drivers d LEFT JOIN employees e ON e.employee_id = d.employee_id
LEFT JOIN shipments s ON s.driver_id = d.driver_id
GROUP BY d.driver_id, e.full_name
"""


def driver_active_trips(t: Tables) -> DataFrame:
    """Drivers by In Transit plus Delivered trips, most first; no rating shows 5.00."""
    return (_named_drivers(t).join(_per_driver(t), "driver_id", "left")
            .select("driver_id", F.col("full_name").alias("name"), _zero("n_active").alias("deliveries"),
                    F.coalesce("rating", F.lit(DEFAULT_RATING).cast("decimal(3,2)")).alias("rating"))
            .orderBy(F.desc_nulls_first("deliveries"), "driver_id"))


DRIVER_ACTIVE_TRIPS_SQL = f"""
SELECT d.driver_id, e.full_name AS name,
       CAST(count(s.shipment_id) FILTER (WHERE {_SS} IN ('In Transit', 'Delivered')) AS BIGINT) AS deliveries,
       CAST(coalesce(d.rating, 5.00) AS DECIMAL(3,2)) AS rating
FROM drivers d JOIN employees e ON e.employee_id = d.employee_id
LEFT JOIN shipments s ON s.driver_id = d.driver_id
GROUP BY d.driver_id, e.full_name, d.rating
"""


def driver_rating_board(t: Tables) -> DataFrame:
    """Drivers with all-status trip counts, best rating first; no rating shows 5.00."""
    return (_named_drivers(t).join(_per_driver(t), "driver_id", "left")
            .select(F.col("driver_id").alias("id"), F.col("full_name").alias("fullname"),
                    _zero("n_all").alias("deliveries"),
                    F.coalesce("rating", F.lit(DEFAULT_RATING).cast("decimal(3,2)")).alias("rating"))
            .orderBy(F.desc_nulls_first("rating"), "id"))


DRIVER_RATING_BOARD_SQL = """
SELECT d.driver_id AS id, e.full_name AS fullname, CAST(count(s.shipment_id) AS BIGINT) AS deliveries,
       CAST(coalesce(d.rating, 5.00) AS DECIMAL(3,2)) AS rating
FROM drivers d JOIN employees e ON e.employee_id = d.employee_id
LEFT JOIN shipments s ON s.driver_id = d.driver_id
GROUP BY d.driver_id, e.full_name, d.rating
"""


def license_expiry_watch(t: Tables, as_of: dt.date = dt.date(2024, 12, 31), warn_days: int = 60) -> DataFrame:
    """Drivers whose licence has expired by ``as_of`` or expires within ``warn_days``.

    ``licence_status`` is ``expired`` or ``expiring``; ``days_left`` is negative for an
    expired licence. Drivers with a valid licence beyond the window are not listed.
    Also shows the driver's trips still open (Pending or In Transit), which are the ones
    a dispatcher has to reassign first.
    """
    days_left = F.datediff("license_expiry_date", F.lit(as_of))
    watched = (_named_drivers(t, "left")
               .where(F.col("license_expiry_date").isNotNull() & (days_left <= warn_days))
               .select("driver_id", "full_name", "license_number", "license_expiry_date",
                       days_left.alias("days_left"), "is_available"))
    open_trips = t.shipments.groupBy("driver_id").agg(
        F.count_if(normalize_status("status").isin(PENDING, IN_TRANSIT)).alias("open_trips"))
    return (watched.join(open_trips, "driver_id", "left")
            .select("driver_id", "full_name", "license_number", "license_expiry_date", "days_left",
                    F.when(F.col("days_left") < 0, "expired").otherwise("expiring").alias("licence_status"),
                    "is_available", _zero("open_trips").alias("open_trips"))
            .orderBy("days_left", "driver_id"))


LICENSE_EXPIRY_WATCH_SQL = f"""
SELECT d.driver_id, e.full_name, d.license_number, d.license_expiry_date,
       CAST(d.license_expiry_date - DATE '2024-12-31' AS INTEGER) AS days_left,
       CASE WHEN d.license_expiry_date < DATE '2024-12-31' THEN 'expired' ELSE 'expiring' END AS licence_status,
       d.is_available,
       CAST(coalesce((SELECT count(*) FROM shipments s WHERE s.driver_id = d.driver_id
                      AND {_SS} IN ('Pending', 'In Transit')), 0) AS BIGINT) AS open_trips
FROM drivers d LEFT JOIN employees e ON e.employee_id = d.employee_id
WHERE d.license_expiry_date IS NOT NULL AND d.license_expiry_date - DATE '2024-12-31' <= 60
"""


def license_compliance(t: Tables) -> DataFrame:
    """Per driver with departed trips: how many trips departed after the licence had
    expired (departure date later than the expiry date), and the first and last such
    departure. Drivers with none show 0 and nulls.

    The expiry date is joined onto the departed shipments by driver id, then the trips
    are counted per driver in one partial-then-final aggregate."""
    expiry = t.drivers.select("driver_id", "license_expiry_date")
    departed = (t.shipments.where(F.col("departure_time").isNotNull())
                .select("driver_id", "departure_time")
                .join(expiry, "driver_id", "inner"))
    after = F.to_date("departure_time") > F.col("license_expiry_date")
    per_driver = (departed.groupBy("driver_id")
                  .agg(F.count(F.lit(1)).alias("trips"), F.count_if(after).alias("trips_after_expiry"),
                       F.min(F.when(after, F.col("departure_time"))).alias("first_after_expiry"),
                       F.max(F.when(after, F.col("departure_time"))).alias("last_after_expiry")))
    return (per_driver.join(_named_drivers(t, "left").select("driver_id", "full_name", "license_number",
                                                              "license_expiry_date"), "driver_id", "inner")
            .select("driver_id", "full_name", "license_number", "license_expiry_date", "trips",
                    "trips_after_expiry", "first_after_expiry", "last_after_expiry")
            .orderBy(F.desc("trips_after_expiry"), "driver_id"))


LICENSE_COMPLIANCE_SQL = """
SELECT d.driver_id, e.full_name, d.license_number, d.license_expiry_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE CAST(s.departure_time AS DATE) > d.license_expiry_date) AS BIGINT)
           AS trips_after_expiry,
       min(s.departure_time) FILTER (WHERE CAST(s.departure_time AS DATE) > d.license_expiry_date)
           AS first_after_expiry,
       max(s.departure_time) FILTER (WHERE CAST(s.departure_time AS DATE) > d.license_expiry_date)
           AS last_after_expiry
FROM shipments s JOIN drivers d ON d.driver_id = s.driver_id
LEFT JOIN employees e ON e.employee_id = d.employee_id
WHERE s.departure_time IS NOT NULL
GROUP BY d.driver_id, e.full_name, d.license_number, d.license_expiry_date
"""
