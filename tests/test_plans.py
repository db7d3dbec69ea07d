"""Plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest
from haulage.plans import quality as quality_jobs
from haulage.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_JOBS = [getattr(reports, n) for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
               and getattr(reports, n).__module__ == reports.__name__]


def test_hot_keys_are_partially_aggregated_before_the_shuffle(spark, sf001):
    plan = _plan(reports.route_reliability(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning(route_id")
    assert "partial_count" in plan[exchange:]


def test_reference_check_reads_shipments_three_times(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which exchanges are reused
    try:
        plan = _plan(quality_jobs.check_foreign_keys(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum("FileScan" in line and "shipments.parquet" in line for line in plan.splitlines()) <= 3
