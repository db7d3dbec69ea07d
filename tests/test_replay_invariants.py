"""The whole call log replayed: keys stay unique and no reference is left dangling."""

from pyspark.sql import functions as F

from haulage.operators import quality
from haulage.plans.nightly import apply_api_requests
from haulage.sources.schemas import OPERATIONAL
from haulage.sources.tables import read_tables


def test_replay_keeps_keys_unique_and_references_whole(spark, sf001):
    t = read_tables(spark, sf001)
    state, rejected, summary = apply_api_requests(t)
    key_columns = [s.key for s in OPERATIONAL]
    repeated_keys = quality.check_unique(state).where(F.col("column_name").isin(*key_columns))
    assert repeated_keys.count() == 0
    before = {tuple(r) for r in quality.check_foreign_keys(t).collect()}
    after = {tuple(r) for r in quality.check_foreign_keys(state).collect()}
    assert after <= before
    phases = {r.phase: r.accepted for r in summary.collect()}
    created = state.freight_orders.count() - t.freight_orders.count()
    removed = phases["delete with cascade"]
    assert phases["create orders"] > 0 and created <= phases["create orders"]
    assert removed > 0 and rejected.count() > 0
