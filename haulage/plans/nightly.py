"""Composite jobs: replay the API call log, and the nightly operations refresh.

The replay gives the tables that applying one call after another would give; see
``haulage.operators.replay``. Tables that no accepted call touches are passed on as they are.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulage.operators import changes, events, quality, replay
from haulage.plans.snapshot import REPORTS
from haulage.session import ensure_checkpoint_dir, scratch_path
from haulage.sources.api import DELETE
from haulage.sources.schemas import OPERATIONAL
from haulage.sources.sinks import write_table, write_tables
from haulage.sources.tables import Tables, read_tables

TABLE_NAMES = tuple(s.name for s in OPERATIONAL)


def _checkpointed(t: Tables, frames: dict[str, DataFrame]) -> Tables:
    return t.replace(**{name: df.checkpoint() for name, df in frames.items()})


def apply_api_requests(t: Tables) -> tuple[Tables, DataFrame, DataFrame]:
    """Replay every call of ``t.api_requests`` onto the nine tables in arrival order.

    Returns the next tables, the rejected calls (with reasons) and a summary of
    ``phase, accepted`` rows per kind of call."""
    ensure_checkpoint_dir(t.spark)
    after, calls = replay.replay(t)
    removing = (F.col("action") == DELETE) & F.col("entity").isin(*replay.REMOVED)
    phase = F.when(removing, "delete with cascade").otherwise(F.concat_ws(" ", "action", "entity"))
    summary = calls.where("ok").groupBy(phase.alias("phase")).agg(F.count(F.lit(1)).alias("accepted"))
    return _checkpointed(t, after), calls.where("not ok").select(*changes.REJECT_COLUMNS), summary


def _row_counts(before: Tables, after: Tables) -> DataFrame:
    parts = [before[n].agg(F.count(F.lit(1)).alias("rows_before"))
             .crossJoin(after[n].agg(F.count(F.lit(1)).alias("rows_after")))
             .select(F.lit(n).alias("table_name"), "rows_before", "rows_after") for n in TABLE_NAMES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def apply_api_requests_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replay the call log onto the snapshot in ``folder``; the nine next tables and the
    rejected calls are written to ``out_dir``, or to a scratch folder without one. Returns
    rows per table before and after."""
    out_dir = out_dir or scratch_path(spark, "api-requests")
    t = read_tables(spark, folder)
    state, rejected, _ = apply_api_requests(t)
    write_tables({n: state[n] for n in TABLE_NAMES}, out_dir)
    write_table(rejected, os.path.join(out_dir, "rejects.parquet"))
    return _row_counts(t, read_tables(spark, out_dir))


def _on_day(df: DataFrame, column: str, day: dt.date | None) -> DataFrame:
    return df if day is None else df.where(F.to_date(column) == F.lit(day))


def daily_operations_refresh(spark: SparkSession, folder: str, out_dir: str | None = None,
                             day: dt.date | None = None) -> DataFrame:
    """The nightly run: apply the day's API calls and status events (every call and
    event when ``day`` is None), re-check integrity, then rebuild every report and
    dashboard. Writes the next tables, the audit and each report under ``out_dir``
    and returns ``output, rows`` for everything written."""
    out_dir = out_dir or scratch_path(spark, "nightly")
    t = read_tables(spark, folder)
    t = t.replace(api_requests=_on_day(t.api_requests, "received_at", day),
                  status_events=_on_day(t.status_events, "ts", day))
    state, rejected, _ = apply_api_requests(t)
    written = {"rejected_calls": os.path.join(out_dir, "rejected_calls.parquet")}
    write_table(rejected, written["rejected_calls"])
    for kind, op in (("orders", events.set_order_status), ("shipments", events.apply_shipment_status),
                     ("deliveries", events.complete_deliveries)):
        result = op(state)
        written[f"rejected_{kind}_events"] = os.path.join(out_dir, f"rejected_{kind}_events.parquet")
        write_table(result.rejects, written[f"rejected_{kind}_events"])
        state = _checkpointed(state, result.tables)
    tables_dir = os.path.join(out_dir, "tables")
    write_tables({n: state[n] for n in TABLE_NAMES}, tables_dir)
    fresh = read_tables(spark, tables_dir)
    written.update({f"tables/{n}": os.path.join(tables_dir, f"{n}.parquet") for n in TABLE_NAMES})
    for name, report in REPORTS.items():
        path = os.path.join(out_dir, "reports", name)
        write_table(report(fresh), path)
        written[f"reports/{name}"] = path
    return reduce(lambda a, b: a.unionByName(b), [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, path in written.items()])


def data_quality_after(spark: SparkSession, folder: str) -> DataFrame:
    """The integrity audit of a snapshot (used after a refresh)."""
    return quality.data_quality_audit(read_tables(spark, folder))
