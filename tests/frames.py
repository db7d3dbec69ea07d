"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

from haulage.sources.schemas import ALL_SCHEMAS
from haulage.sources.tables import tables_from_frames


def frame(spark, table: str, rows: list[dict]):
    schema = ALL_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def bundle(spark, **tables: list[dict]):
    """A bundle with every table present (empty unless given)."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in ALL_SCHEMAS}
    return tables_from_frames(spark, **frames)
