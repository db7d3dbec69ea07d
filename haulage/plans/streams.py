"""Streaming jobs run to the end of the available feed.

Each job keeps its progress and output under ``state_dir``; by default a new folder under
the session's shared checkpoint folder. Running a job again with the same ``state_dir``
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.session import scratch_path
from haulage.sources.tables import read_tables
from haulage.streaming import api_log, overdue, status


def stream_shipment_status(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Shipment state tracked from the event feed."""
    state_dir = state_dir or scratch_path(spark, "shipment-status")
    return status.stream_shipment_status(read_tables(spark, folder), folder, state_dir)


def stream_order_kpis(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Order statistics kept current from the order events."""
    state_dir = state_dir or scratch_path(spark, "order-kpis")
    return status.stream_order_kpis(read_tables(spark, folder), folder, state_dir)


def stream_api_requests(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The call log classified as it grows."""
    state_dir = state_dir or scratch_path(spark, "api-log")
    return api_log.stream_api_requests(spark, folder, state_dir)


def stream_overdue_shipments(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Shipments that have not arrived by their expected time, by the clock of the event feed."""
    state_dir = state_dir or scratch_path(spark, "overdue")
    return overdue.stream_overdue_shipments(spark, folder, state_dir)
