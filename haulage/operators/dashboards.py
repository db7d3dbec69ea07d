"""One-row dashboards and the headline KPI list.

Each dashboard figure is a global aggregate. Every table is scanned once with all of its
conditional counts and sums in a single ``agg`` (Spark computes partial aggregates per
task and merges them), and the one-row results are placed side by side. Broadcasting a
one-row frame is always size-safe, so the side-by-side join never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from haulage.functions.labels import DELIVERED, IN_TRANSIT, PENDING, normalize_status, sql_normalize_status
from haulage.functions.numeric import (
    RESULT, hundredths, mean2, mean_whole, ratio_pct2, sql_hundredths, sql_mean2, sql_pct2,
)
from haulage.sources.tables import Tables

_S = sql_normalize_status("status")


def exact_mean_double(col: F.Column) -> F.Column:
    """Aggregate: the mean of a two-place decimal as the double nearest to the exact
    quotient (Spark's decimal ``avg`` rounds to six places first)."""
    return F.try_divide(F.sum(col), F.count(col)).cast("double")


def _side_by_side(*rows: DataFrame) -> DataFrame:
    out = rows[0]
    for row in rows[1:]:
        out = out.crossJoin(F.broadcast(row))
    return out


def _order_figures(t: Tables) -> DataFrame:
    status = normalize_status("status")
    return t.freight_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == DELIVERED).alias("delivered_orders"),
        F.count_if(status == IN_TRANSIT).alias("in_transit_orders"),
        F.count_if(status == PENDING).alias("pending_orders"),
        F.sum("cost").alias("revenue"),
        mean2("cost").alias("avg_order_cost"),
        mean_whole("cost").alias("avg_order_cost_whole"))


def _available_drivers(t: Tables) -> DataFrame:
    return t.drivers.agg(F.count_if(F.col("is_available") == F.lit(True)).alias("available_drivers"),
                         mean2("rating").alias("avg_driver_rating"))


def shipment_dashboard(t: Tables) -> DataFrame:
    """Operations dashboard row: order counts, available drivers, revenue, Delivered
    shipments and the unrounded mean cost of all shipments (0 when there are none)."""
    ships = t.shipments.agg(
        F.count_if(normalize_status("status") == DELIVERED).alias("total_shipments"),
        exact_mean_double(F.col("cost")).alias("avg_cost"))
    return (_side_by_side(_order_figures(t), _available_drivers(t), ships)
            .select("total_orders", "delivered_orders", "in_transit_orders", "available_drivers",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(RESULT).alias("total_revenue"),
                    "total_shipments",
                    F.coalesce(F.col("avg_cost"), F.lit(0.0)).alias("avg_shipment_cost")))


SHIPMENT_DASHBOARD_SQL = f"""
SELECT o.total_orders, o.delivered_orders, o.in_transit_orders, d.available_drivers, o.total_revenue,
       s.total_shipments, s.avg_shipment_cost
FROM (SELECT CAST(count(*) AS BIGINT) AS total_orders,
             CAST(count(*) FILTER (WHERE {_S} = 'Delivered') AS BIGINT) AS delivered_orders,
             CAST(count(*) FILTER (WHERE {_S} = 'In Transit') AS BIGINT) AS in_transit_orders,
             CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS total_revenue FROM freight_orders) o,
     (SELECT CAST(count(*) FILTER (WHERE is_available) AS BIGINT) AS available_drivers FROM drivers) d,
     (SELECT CAST(count(*) FILTER (WHERE {_S} = 'Delivered') AS BIGINT) AS total_shipments,
             coalesce(CAST(sum(cost) * 100 AS DOUBLE) / (count(cost) * 100), 0.0) AS avg_shipment_cost
      FROM shipments) s
"""


def delivery_dashboard(t: Tables) -> DataFrame:
    """The dashboard row of ``shipment_dashboard`` under the names of the variant that
    calls shipments deliveries."""
    return shipment_dashboard(t).withColumnsRenamed(
        {"total_shipments": "total_deliveries", "avg_shipment_cost": "avg_delivery_cost"})


DELIVERY_DASHBOARD_SQL = f"""
SELECT total_orders, delivered_orders, in_transit_orders, available_drivers, total_revenue,
       total_shipments AS total_deliveries, avg_shipment_cost AS avg_delivery_cost
FROM ({SHIPMENT_DASHBOARD_SQL})
"""


def revenue_summary(t: Tables, positive_only: bool = True) -> DataFrame:
    """Order revenue (0 without orders), shipment count and the unrounded mean shipment
    cost over shipments costing more than 0 (all shipments with ``positive_only=False``),
    0 when there are none."""
    cost = F.col("cost")
    averaged = F.when(cost > 0, cost) if positive_only else cost
    ships = t.shipments.agg(F.count(F.lit(1)).alias("total_shipments"),
                            exact_mean_double(averaged).alias("avg_cost"))
    revenue = t.freight_orders.agg(F.sum("cost").alias("revenue"))
    return (_side_by_side(revenue, ships)
            .select(F.coalesce("revenue", F.lit(0)).cast(RESULT).alias("total_revenue"), "total_shipments",
                    F.coalesce("avg_cost", F.lit(0.0)).alias("average_shipment_cost")))


REVENUE_SUMMARY_SQL = """
SELECT (SELECT CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) FROM freight_orders) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_shipments,
       coalesce(CAST(sum(cost) FILTER (WHERE cost > 0) * 100 AS DOUBLE)
                / (count(cost) FILTER (WHERE cost > 0) * 100), 0.0) AS average_shipment_cost
FROM shipments
"""


def operations_kpis(t: Tables) -> DataFrame:
    """Extended dashboard: order status shares, mean order cost, shipments, mean driver
    rating, trips per available driver, fleet size and availability, mean vehicle load
    and overall warehouse occupancy."""
    ships = t.shipments.agg(F.count(F.lit(1)).alias("total_shipments"))
    fleet = t.vehicles.agg(F.count_if(F.col("is_available") == F.lit(True)).alias("available_vehicles"),
                           F.count(F.lit(1)).alias("total_vehicles"))
    stock = t.warehouses.agg(F.sum("current_items").alias("items"), F.sum("capacity_items").alias("capacity"))
    weights = (t.freight_orders.where(F.col("total_weight_kg").isNotNull())
               .select("order_id", "total_weight_kg"))
    capacities = t.vehicles.where(F.col("capacity_kg").isNotNull()).select("vehicle_id", "capacity_kg")
    load_pct = F.try_divide(F.col("total_weight_kg") * 100, F.col("capacity_kg")).cast("double")
    load = (t.shipments.select("order_id", "vehicle_id")
            .join(weights, "order_id", "inner").join(capacities, "vehicle_id", "inner")
            .agg(F.avg(load_pct).alias("vehicle_load_pct")))
    row = _side_by_side(_order_figures(t), _available_drivers(t), ships, fleet, stock, load)
    return row.select(
        ratio_pct2(F.col("delivered_orders"), F.col("total_orders")).alias("delivered_pct"),
        ratio_pct2(F.col("in_transit_orders"), F.col("total_orders")).alias("in_transit_pct"),
        ratio_pct2(F.col("pending_orders"), F.col("total_orders")).alias("pending_pct"),
        "avg_order_cost", "total_shipments", "avg_driver_rating",
        hundredths(F.col("total_shipments"), F.col("available_drivers"), 100).alias("trips_per_available_driver"),
        "available_vehicles", "total_vehicles", "vehicle_load_pct",
        ratio_pct2(F.col("items"), F.col("capacity")).alias("occupancy_pct"))


OPERATIONS_KPIS_SQL = f"""
SELECT {sql_pct2("o.delivered", "o.n")} AS delivered_pct, {sql_pct2("o.in_transit", "o.n")} AS in_transit_pct,
       {sql_pct2("o.pending", "o.n")} AS pending_pct, o.avg_order_cost, s.total_shipments,
       d.avg_driver_rating, {sql_hundredths("s.total_shipments", "d.available", 100)} AS trips_per_available_driver,
       v.available_vehicles, v.total_vehicles, l.vehicle_load_pct,
       {sql_pct2("w.items", "w.capacity")} AS occupancy_pct
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {_S} = 'Delivered') AS delivered,
             count(*) FILTER (WHERE {_S} = 'In Transit') AS in_transit,
             count(*) FILTER (WHERE {_S} = 'Pending') AS pending, {sql_mean2("cost")} AS avg_order_cost
      FROM freight_orders) o,
     (SELECT CAST(count(*) AS BIGINT) AS total_shipments FROM shipments) s,
     (SELECT count(*) FILTER (WHERE is_available) AS available, {sql_mean2("rating")} AS avg_driver_rating
      FROM drivers) d,
     (SELECT CAST(count(*) FILTER (WHERE is_available) AS BIGINT) AS available_vehicles,
             CAST(count(*) AS BIGINT) AS total_vehicles FROM vehicles) v,
     (SELECT sum(current_items) AS items, sum(capacity_items) AS capacity FROM warehouses) w,
     (SELECT avg(CAST(o.total_weight_kg AS DOUBLE) * 100 / NULLIF(CAST(v.capacity_kg AS DOUBLE), 0)) AS vehicle_load_pct
      FROM shipments s JOIN freight_orders o ON o.order_id = s.order_id
      JOIN vehicles v ON v.vehicle_id = s.vehicle_id
      WHERE o.total_weight_kg IS NOT NULL AND v.capacity_kg IS NOT NULL) l
"""

#: Headline metric names in display order (the currency sign is the rouble).
KPI_METRICS = (
    "Total Orders", "Delivered Orders", "Total Revenue (₽)", "Average Order Cost (₽)",
    "Active Drivers", "Total Shipments",
)


def kpi_summary(t: Tables) -> DataFrame:
    """Six headline metrics as ``metric, value`` text rows; money is rounded to whole
    roubles and is null when there are no orders."""
    ships = t.shipments.agg(F.count(F.lit(1)).alias("total_shipments"))
    row = _side_by_side(_order_figures(t), _available_drivers(t), ships)
    as_text = row.select(
        F.col("total_orders").cast("string").alias(KPI_METRICS[0]),
        F.col("delivered_orders").cast("string").alias(KPI_METRICS[1]),
        F.round(F.col("revenue"), 0).cast("decimal(38,0)").cast("string").alias(KPI_METRICS[2]),
        F.col("avg_order_cost_whole").cast("string").alias(KPI_METRICS[3]),
        F.col("available_drivers").cast("string").alias(KPI_METRICS[4]),
        F.col("total_shipments").cast("string").alias(KPI_METRICS[5]))
    return as_text.unpivot([], list(KPI_METRICS), "metric", "value")


KPI_SUMMARY_SQL = f"""
WITH o AS (SELECT count(*) AS n, count(*) FILTER (WHERE {_S} = 'Delivered') AS delivered,
                  sum(cost) AS revenue, {sql_hundredths("sum(cost) * 100", "count(cost) * 100")} AS avg_h
           FROM freight_orders)
SELECT 'Total Orders' AS metric, CAST(n AS VARCHAR) AS value FROM o
UNION ALL SELECT 'Delivered Orders', CAST(delivered AS VARCHAR) FROM o
UNION ALL SELECT 'Total Revenue (₽)', CAST(CAST(round(revenue, 0) AS DECIMAL(38,0)) AS VARCHAR) FROM o
UNION ALL SELECT 'Average Order Cost (₽)', CAST(CAST(avg_h * 100 AS DECIMAL(38,0)) AS VARCHAR) FROM o
UNION ALL SELECT 'Active Drivers', CAST(count(*) FILTER (WHERE is_available) AS VARCHAR) FROM drivers
UNION ALL SELECT 'Total Shipments', CAST(count(*) AS VARCHAR) FROM shipments
"""
