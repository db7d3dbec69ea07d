"""Loading a snapshot: validate, quarantine, write; and exposing it to SQL.

The loader reads each of the nine tables under its declared schema, parents before
children, normalizes labels and keeps only valid rows. A row is rejected when a required
column is null, a text is longer than its column allows, its primary key or a value of a
unique column already belongs to a row with a smaller key (the earlier row is kept; of
rows repeating one key, one is kept), or a reference names a parent row that is absent
or was itself rejected, so rejections cascade to children. Accepted tables are written
and re-read before their children are validated, which keeps every plan short. Only bad
rows are rejected, never a whole table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from haulage.functions.labels import normalize_priority, normalize_status
from haulage.operators import dashboards, drivers, fleet, orders, quality, shipments
from haulage.session import Scratch
from haulage.sources.schemas import OPERATIONAL, SPECS, TableSpec
from haulage.sources.sinks import write_table
from haulage.sources.tables import Tables, read_tables


def _normalized(df: DataFrame, spec: TableSpec) -> DataFrame:
    for column in spec.status_columns:
        df = df.withColumn(column, normalize_status(column))
    if spec.has_priority:
        df = df.withColumn("priority", normalize_priority("priority"))
    return df


def validate_table(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``reasons`` (array, empty when the row is accepted).

    Repeated and missing values are found from the columns concerned alone and stored. They
    are few as a rule, so the joins send them to the rows, and whole rows stay where they are."""
    store = Scratch(df.sparkSession, f"validation-{spec.name}")
    reasons = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in spec.required]
    reasons += [F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in spec.max_length.items()]
    # One row of a repeated key is kept (the first by all columns, for a stable choice).
    # Only rows whose key repeats are ranked, so the full table is never sorted.
    repeated = store.written(df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                             .select(spec.key, F.lit(True).alias("_repeated")), "repeated-key")
    marked = df.join(repeated, spec.key, "left")
    keep_order = Window.partitionBy(spec.key).orderBy(*[F.col(c).asc_nulls_first() for c in spec.columns])
    ranked = (marked.where(F.col("_repeated")).withColumn("_copy", F.row_number().over(keep_order))
              .drop("_repeated"))
    out = marked.where(F.col("_repeated").isNull()).drop("_repeated").withColumn("_copy", F.lit(1)).unionByName(ranked)
    reasons.append(F.when(F.col("_copy") > 1, F.lit(f"unique:{spec.key}")))
    for column in spec.unique:
        first = f"_first_{column}"
        firsts = store.written(df.where(F.col(column).isNotNull()).groupBy(column)
                               .agg(F.min(spec.key).alias(first), F.max(spec.key).alias("_last"))
                               .where(F.col(first) < F.col("_last")).drop("_last"), f"repeated-{column}")
        out = out.join(firsts, column, "left")
        reasons.append(F.when(F.col(spec.key) > F.col(first), F.lit(f"unique:{column}")))
    for column, parent in spec.references:
        refs, keys = (frame.select(F.lit(parent).alias("parent"), F.col(name).alias("value"))
                      for frame, name in ((df.where(F.col(column).isNotNull()), column), (parents[parent], SPECS[parent].key)))
        absent = store.written(quality.absent_values(refs, keys), f"absent-{column}")
        out = out.join(absent.select(F.col("value").alias(column), F.lit(True).alias(f"_absent_{column}")), column, "left")
        reasons.append(F.when(F.col(f"_absent_{column}"), F.lit(f"foreign_key:{column}")))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.withColumn("reasons", F.array_compact(F.array(*reasons))).drop(*helper).select(*spec.columns, "reasons")


def load_operational_snapshot(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Validate and write the nine tables of ``folder`` to ``out_dir`` (accepted rows,
    normalized labels) plus ``rejects.parquet`` (table, key, reasons). Returns one row
    per table: rows read, written and rejected."""
    source = read_tables(spark, folder)
    accepted: dict[str, DataFrame] = {}
    counts = []
    for spec in OPERATIONAL:
        raw = source[spec.name]
        checked = validate_table(_normalized(raw, spec), spec, accepted)
        path = os.path.join(out_dir, f"{spec.name}.parquet")
        write_table(checked.where(F.size("reasons") == 0).drop("reasons"), path)
        accepted[spec.name] = spark.read.schema(spec.schema).parquet(path)
        rejected_path = os.path.join(out_dir, "rejects", f"table_name={spec.name}")
        write_table(checked.where(F.size("reasons") > 0)
                    .select(F.col(spec.key).alias("key"), "reasons"), rejected_path)
        counts.append(raw.agg(F.count(F.lit(1)).alias("rows_read"))
                      .crossJoin(accepted[spec.name].agg(F.count(F.lit(1)).alias("rows_written")))
                      .select(F.lit(spec.name).alias("table_name"), "rows_read", "rows_written",
                              (F.col("rows_read") - F.col("rows_written")).alias("rows_rejected")))
    return reduce(lambda a, b: a.unionByName(b), counts)


#: The standing views exposed next to the tables, each an operator of this library.
VIEWS = {
    "order_statistics": orders.order_statistics,
    "driver_activity": drivers.driver_activity,
    "warehouse_occupancy": fleet.warehouse_occupancy,
    "shipments_with_orders": shipments.shipments_with_orders_view,
}


def register_views(t: Tables) -> DataFrame:
    """Register the nine tables and the four standing views as temporary views for ad
    hoc SQL; returns ``name, kind, row_count`` for each registered name."""
    spark = t.spark
    for spec in OPERATIONAL:
        t[spec.name].createOrReplaceTempView(spec.name)
    for name, view in VIEWS.items():
        view(t).createOrReplaceTempView(name)
    names = [(s.name, "table") for s in OPERATIONAL] + [(n, "view") for n in VIEWS]
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM {name}" for name, kind in names))


#: Every report and dashboard rebuilt by the nightly refresh, by output name.
REPORTS = {
    "orders_by_status": orders.orders_by_status, "orders_by_priority": orders.orders_by_priority,
    "recent_orders": orders.recent_orders, "monthly_revenue": orders.monthly_revenue,
    "top_customers": orders.top_customers, "monthly_cost_ratio": orders.monthly_cost_ratio,
    "warehouse_throughput": orders.warehouse_throughput, "order_statistics": orders.order_statistics,
    "order_revenue_summary": orders.order_revenue_summary, "order_detail_report": orders.order_detail_report,
    "shipment_time_by_status": shipments.shipment_time_by_status,
    "fuel_by_vehicle_type": shipments.fuel_by_vehicle_type, "route_transit_time": shipments.route_transit_time,
    "route_reliability": shipments.route_reliability, "city_delivery_time": shipments.city_delivery_time,
    "delivery_success_rate": shipments.delivery_success_rate, "shipment_fact": shipments.shipment_fact,
    "shipments_with_orders": shipments.shipments_with_orders_view,
    "driver_scorecard": drivers.driver_scorecard, "driver_completion": drivers.driver_completion,
    "driver_activity": drivers.driver_activity, "driver_trip_counts": drivers.driver_trip_counts,
    "driver_active_trips": drivers.driver_active_trips, "driver_rating_board": drivers.driver_rating_board,
    "license_expiry_watch": drivers.license_expiry_watch, "license_compliance": drivers.license_compliance,
    "on_time_performance": shipments.on_time_performance, "route_profitability": shipments.route_profitability,
    "delivery_quality_by_city": shipments.delivery_quality_by_city,
    "vehicle_utilization": fleet.vehicle_utilization, "maintenance_due": fleet.maintenance_due,
    "warehouse_fill_level": fleet.warehouse_fill_level, "warehouse_occupancy": fleet.warehouse_occupancy,
    "shipment_dashboard": dashboards.shipment_dashboard, "delivery_dashboard": dashboards.delivery_dashboard,
    "revenue_summary": dashboards.revenue_summary, "operations_kpis": dashboards.operations_kpis,
    "kpi_summary": dashboards.kpi_summary, "data_quality_audit": quality.data_quality_audit,
}


def _sql_accepted(spec: TableSpec) -> str:
    label = {c: f"(CASE WHEN {c} = 'Ожидает' THEN 'Pending' WHEN {c} = 'В пути' THEN 'In Transit' "
                f"WHEN {c} = 'Доставлено' THEN 'Delivered' ELSE {c} END)" for c in spec.status_columns}
    conds = [f"r.{c} IS NOT NULL" for c in spec.required]
    conds += [f"coalesce(length({label.get(c, 'r.' + c)}) <= {n}, true)" for c, n in spec.max_length.items()]
    conds += [f"NOT EXISTS (SELECT 1 FROM {spec.name} r2 WHERE r2.{u} = r.{u} AND r2.{spec.key} < r.{spec.key})"
              for u in spec.unique]
    conds += [f"(r.{c} IS NULL OR r.{c} IN (SELECT {SPECS[p].key} FROM acc_{p}))" for c, p in spec.references]
    return (f"acc_{spec.name} AS (SELECT * FROM {spec.name} r WHERE {' AND '.join(conds)} "
            f"QUALIFY row_number() OVER (PARTITION BY r.{spec.key}) = 1)")


LOAD_OPERATIONAL_SNAPSHOT_SQL = (
    "WITH " + ",\n".join(_sql_accepted(s) for s in OPERATIONAL) + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{s.name}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {s.name}) AS rows_read, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM acc_{s.name}) AS rows_written, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM {s.name}) - (SELECT CAST(count(*) AS BIGINT) FROM acc_{s.name}) "
        f"AS rows_rejected" for s in OPERATIONAL))
