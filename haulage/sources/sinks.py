"""Writing tables and results.

Results are written to a new folder per run (``mode("overwrite")`` only ever targets a
folder the caller named for this output), never over a table the same plan is reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write one table as Parquet; optionally partitioned (for partition pruning) and
    sorted within files by a key (tighter row-group statistics for key lookups)."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write a bundle of tables as ``<folder>/<name>.parquet``; returns the paths."""
    paths = {}
    for name, df in frames.items():
        path = os.path.join(folder, f"{name}.parquet")
        write_table(df, path)
        paths[name] = path
    return paths
