"""Writes read back unchanged: BI extracts, the database, the validating loader."""

import os
import re
from haulage.sources.tables import read_tables
from support import as_multiset


def test_partitioned_sorted_write_reads_back(spark, sf001, workdir):
    from pyspark.sql import functions as F

    from haulage.sources.sinks import write_table
    orders = read_tables(spark, sf001).freight_orders.withColumn("order_month", F.trunc("order_date", "month"))
    path = os.path.join(workdir, "orders_by_month")
    write_table(orders, path, partition_by=["order_month"], sort_within=["order_id"])
    assert any(name.startswith("order_month=") for name in os.listdir(path))
    back = spark.read.parquet(path)
    assert as_multiset(back.select(*orders.columns).collect()) == as_multiset(orders.collect())
    pruned = back.where(F.col("order_month") == F.lit("2024-01-01").cast("date"))
    assert "PartitionFilters: [isnotnull(order_month" in pruned._jdf.queryExecution().executedPlan().toString()
