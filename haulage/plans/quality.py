"""Data-quality jobs over the snapshot in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.operators import quality
from haulage.session import scratch_path
from haulage.sources.schemas import OPERATIONAL
from haulage.sources.sinks import write_table, write_tables
from haulage.sources.tables import read_stored_types, read_tables


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns."""
    return quality.check_required(read_tables(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long text and out-of-range numbers."""
    return quality.check_types(read_stored_types(spark, folder, [s.name for s in OPERATIONAL]))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys and unique values."""
    return quality.check_unique(read_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References to missing parents."""
    return quality.check_foreign_keys(read_tables(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the documented vocabularies."""
    return quality.check_domains(read_tables(spark, folder))


def data_quality_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every integrity rule and domain warning in one table, written to ``out_dir``
    (a new scratch folder by default) and read back."""
    out_dir = out_dir or scratch_path(spark, "audit")
    write_table(quality.data_quality_audit(read_tables(spark, folder)), out_dir)
    return spark.read.parquet(out_dir)


def normalize_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stored and normalized label counts; the three labelled tables are written to
    ``out_dir`` (a new scratch folder by default) with labels replaced."""
    t = read_tables(spark, folder)
    write_tables(quality.normalized_tables(t), out_dir or scratch_path(spark, "labels"))
    return quality.normalize_labels(t)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table of the snapshot."""
    return quality.table_row_counts(read_tables(spark, folder))
