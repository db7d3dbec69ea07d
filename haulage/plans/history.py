"""Jobs over the status feed and past trips: history, daily flow, conflicts, dispatch, archive,
empty runs and expected arrivals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulage.operators import archive, arrivals, bookings, dispatch, empty_runs as runs, history
from haulage.session import ensure_checkpoint_dir, scratch_path
from haulage.sources.sinks import write_table, write_tables
from haulage.sources.tables import read_tables


def status_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Which status every order, shipment and delivery had, and when; events for unknown ids
    are written as rejects."""
    out_dir = out_dir or scratch_path(spark, "history")
    found = history.status_history(read_tables(spark, folder))
    write_tables({"status_history": found.periods, "rejects": found.rejects}, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "status_history.parquet"))


def daily_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders, shipments and deliveries entered, left and stood in each status per day."""
    return history.daily_status_flow(status_history(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """When drivers and vehicles were on several trips at once."""
    return bookings.double_bookings(read_tables(spark, folder))


def empty_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Where vehicles drove empty from one trip to the next, and how far."""
    ensure_checkpoint_dir(spark)
    return runs.empty_runs(read_tables(spark, folder))


def predict_arrivals(spark: SparkSession, folder: str, cutoff: dt.datetime = arrivals.CUTOFF) -> DataFrame:
    """When shipments that departed since ``cutoff`` should arrive, learned from earlier trips."""
    return arrivals.predict_arrivals(read_tables(spark, folder), cutoff)


def dispatch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """A vehicle and a driver for every waiting order that can be served, urgent ones first."""
    return dispatch.dispatch_plan(read_tables(spark, folder))


def archive_closed_orders(spark: SparkSession, folder: str, out_dir: str | None = None, archive_dir: str | None = None,
                          cutoff: dt.date = archive.CUTOFF) -> DataFrame:
    """Old closed orders with all that belongs to them moved to ``archive_dir``, by month; what
    stays is written to ``out_dir``.

    Rows that the archive has already are not added again. So a run that was stopped can be
    started again from the same tables, and what earlier runs archived stays as it is."""
    out_dir = out_dir or scratch_path(spark, "remaining")
    archive_dir = archive_dir or os.path.join(out_dir, "archive")
    found = archive.archive_closed_orders(read_tables(spark, folder), cutoff)
    for table, key in archive.KEYS.items():
        path = os.path.join(archive_dir, f"{table}.parquet")
        rows = found.archived[table]
        try:
            rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti").select(*rows.columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        rows.repartition("archive_month").write.mode("append").partitionBy("archive_month").parquet(path)
    write_tables(found.remaining, out_dir)
    write_table(found.report(), os.path.join(out_dir, "report.parquet"))
    return spark.read.parquet(os.path.join(out_dir, "report.parquet"))
