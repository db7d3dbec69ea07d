"""Change jobs: apply events or API calls to the snapshot in ``folder``.

Each job writes the next state of every changed table (``<out_dir>/<table>.parquet``),
the rejected inputs (``<out_dir>/rejects.parquet``) and the per-key report
(``<out_dir>/report.parquet``), and returns the report as stored. Without ``out_dir`` they go
to a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from haulage.operators import changes, events, inserts
from haulage.operators.events import ChangeResult
from haulage.session import ensure_checkpoint_dir, scratch_path
from haulage.sources.sinks import write_table, write_tables
from haulage.sources.tables import read_tables


def materialize(result: ChangeResult, out_dir: str | None) -> DataFrame:
    """Write a change result and return its report."""
    out_dir = out_dir or scratch_path(result.changes.sparkSession, "changes")
    write_tables(result.tables, out_dir)
    write_table(result.rejects, os.path.join(out_dir, "rejects.parquet"))
    report_path = os.path.join(out_dir, "report.parquet")
    write_table(result.changes, report_path)
    return result.changes.sparkSession.read.parquet(report_path)


def set_order_status(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Order status events applied to orders."""
    return materialize(events.set_order_status(read_tables(spark, folder)), out_dir)


def apply_shipment_status(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Shipment status events folded into shipments."""
    return materialize(events.apply_shipment_status(read_tables(spark, folder)), out_dir)


def complete_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Completion events applied to deliveries."""
    return materialize(events.complete_deliveries(read_tables(spark, folder)), out_dir)


def replace_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Full order updates from the call log."""
    return materialize(changes.replace_orders(read_tables(spark, folder)), out_dir)


def patch_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Partial order updates from the call log."""
    return materialize(changes.patch_orders(read_tables(spark, folder)), out_dir)


def replace_employees_routes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Full updates of employees and routes from the call log."""
    return materialize(changes.replace_employees_routes(read_tables(spark, folder)), out_dir)


def deactivate_employees_routes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Soft deletes of employees and routes from the call log."""
    return materialize(changes.deactivate_employees_routes(read_tables(spark, folder)), out_dir)


def set_driver_availability(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Driver availability calls applied."""
    return materialize(changes.set_driver_availability(read_tables(spark, folder)), out_dir)


def delete_rows_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hard deletes with cascade, restrict and not-found outcomes."""
    ensure_checkpoint_dir(spark)
    return materialize(changes.delete_rows_cascade(read_tables(spark, folder)), out_dir)


def _inserted(spark: SparkSession, folder: str, out_dir: str | None, op) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return materialize(op(read_tables(spark, folder)), out_dir)


def insert_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Order create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_orders)


def insert_shipments(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Shipment create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_shipments)


def insert_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delivery create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_deliveries)


def insert_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Customer create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_customers)


def insert_employees(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Employee create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_employees)


def insert_drivers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Driver create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_drivers)


def insert_vehicles_warehouses_routes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Vehicle, warehouse and route create calls applied."""
    return _inserted(spark, folder, out_dir, inserts.insert_vehicles_warehouses_routes)
