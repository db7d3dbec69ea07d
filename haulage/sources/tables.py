"""Reading a snapshot of the operational tables.

A snapshot folder holds one Parquet file (or folder) per table. Every table is read under
its declared schema, so a file with a drifted layout fails loudly instead of silently
changing a report, and Parquet column pruning and filter pushdown apply to every scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from haulage.sources.schemas import ALL_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a snapshot folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table of a snapshot folder, read under its declared schema."""
    reader = spark.read.schema(ALL_SCHEMAS[name]).format(fmt)
    path = table_path(folder, name) if fmt == "parquet" else os.path.join(folder, name)
    return reader.load(path)


class Tables:
    """The operational tables of one snapshot, read lazily on first use.

    Attributes are named after the tables (``t.freight_orders``, ``t.shipments``...);
    ``t.orders`` is a short alias of ``t.freight_orders``. ``replace`` returns a bundle in
    which some tables are swapped for other DataFrames (a next state, a test fixture).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name == "orders":
            name = "freight_orders"
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} is not part of this bundle")
            self._frames[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {**self._frames, **{("freight_orders" if k == "orders" else k): v for k, v in frames.items()}}
        return Tables(self.spark, self.folder, merged, self.fmt)

    def names(self) -> Iterable[str]:
        return ALL_SCHEMAS.keys()


def read_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """The snapshot in ``folder`` as a lazily read bundle of DataFrames."""
    return Tables(spark, folder, fmt=fmt)


def read_stored_types(spark: SparkSession, folder: str, names: Iterable[str]) -> Tables:
    """Tables under the types that their files have, for checks of whether the values fit
    the declared ones; read under those, a value that is too large would fail or be lost."""
    return Tables(spark, folder, {name: spark.read.parquet(table_path(folder, name)) for name in names})


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A bundle built from DataFrames already in hand (tests, derived states)."""
    return Tables(spark, None, frames)
