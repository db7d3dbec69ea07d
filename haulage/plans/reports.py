"""Report jobs: each reads the snapshot in ``folder`` and returns the report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.operators import dashboards, drivers, fleet, orders, shipments
from haulage.sources.tables import read_tables


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status with each status's share."""
    return orders.orders_by_status(read_tables(spark, folder))


def orders_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, total and mean cost per priority."""
    return orders.orders_by_priority(read_tables(spark, folder))


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the last 30 days before the report date, with the company."""
    return orders.recent_orders(read_tables(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and mean order value per month."""
    return orders.monthly_revenue(read_tables(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten company names with the largest order value."""
    return orders.top_customers(read_tables(spark, folder))


def monthly_cost_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue against shipment costs per order month."""
    return orders.monthly_cost_ratio(read_tables(spark, folder))


def warehouse_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and mean order cost per warehouse."""
    return orders.warehouse_throughput(read_tables(spark, folder))


def order_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row order totals."""
    return orders.order_statistics(read_tables(spark, folder))


def order_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row revenue, counts and mean cost."""
    return orders.order_revenue_summary(read_tables(spark, folder))


def order_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: customer, shipments, drivers and vehicles."""
    return orders.order_detail_report(read_tables(spark, folder))


def shipment_time_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Mean transit hours of departed shipments per status."""
    return shipments.shipment_time_by_status(read_tables(spark, folder))


def fuel_by_vehicle_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fuel and distance per vehicle type."""
    return shipments.fuel_by_vehicle_type(read_tables(spark, folder))


def route_transit_time(spark: SparkSession, folder: str) -> DataFrame:
    """Transit time by route name and planned distance."""
    return shipments.route_transit_time(read_tables(spark, folder))


def route_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments, delivered share and distance per used route."""
    return shipments.route_reliability(read_tables(spark, folder))


def city_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure-to-delivery time per recipient city."""
    return shipments.city_delivery_time(read_tables(spark, folder))


def delivery_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of deliveries delivered."""
    return shipments.delivery_success_rate(read_tables(spark, folder))


def shipment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Wide shipment-by-delivery fact rows."""
    return shipments.shipment_fact(read_tables(spark, folder))


def shipments_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments with customer, plate and driver name."""
    return shipments.shipments_with_orders_view(read_tables(spark, folder))


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-driver trips, averages and performance band."""
    return drivers.driver_scorecard(read_tables(spark, folder))


def driver_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, in-progress and failed trips per driver."""
    return drivers.driver_completion(read_tables(spark, folder))


def driver_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, delivered trips and rating per driver."""
    return drivers.driver_activity(read_tables(spark, folder))


def driver_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver with the trips driven."""
    return drivers.driver_trip_counts(read_tables(spark, folder))


def driver_active_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers by In Transit and Delivered trips."""
    return drivers.driver_active_trips(read_tables(spark, folder))


def driver_rating_board(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers by rating with trip counts."""
    return drivers.driver_rating_board(read_tables(spark, folder))


def license_expiry_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with expired or soon expiring licences."""
    return drivers.license_expiry_watch(read_tables(spark, folder))


def vehicle_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments and mean distance per vehicle."""
    return fleet.vehicle_utilization(read_tables(spark, folder))


def maintenance_due(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles labelled by whether maintenance is due."""
    return fleet.maintenance_due(read_tables(spark, folder))


def warehouse_fill_level(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy percent and band per warehouse."""
    return fleet.warehouse_fill_level(read_tables(spark, folder))


def warehouse_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Stock against capacity per warehouse."""
    return fleet.warehouse_occupancy(read_tables(spark, folder))


def shipment_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One-row operations dashboard."""
    return dashboards.shipment_dashboard(read_tables(spark, folder))


def delivery_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard under delivery names."""
    return dashboards.delivery_dashboard(read_tables(spark, folder))


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, shipment count and mean positive shipment cost."""
    return dashboards.revenue_summary(read_tables(spark, folder))


def operations_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Extended one-row dashboard."""
    return dashboards.operations_kpis(read_tables(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Six headline metrics as text rows."""
    return dashboards.kpi_summary(read_tables(spark, folder))


def on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    """On-time arrivals and lateness per route and month."""
    return shipments.on_time_performance(read_tables(spark, folder))


def route_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, costs and margin per route and month."""
    return shipments.route_profitability(read_tables(spark, folder))


def license_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Trips departed after the driver's licence expired, per driver."""
    return drivers.license_compliance(read_tables(spark, folder))


def delivery_quality_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery outcomes, attempts and signatures per recipient city."""
    return shipments.delivery_quality_by_city(read_tables(spark, folder))
