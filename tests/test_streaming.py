"""Streams fed in several batches, stopped and restarted, end where the batch jobs do."""

import os

import pyarrow.parquet as pq

from haulage.operators.events import apply_shipment_status, set_order_status
from haulage.sources.api import parse_api_requests
from haulage.sources.tables import read_tables
from haulage.streaming import api_log, status
from support import as_multiset


def _split(source: str, target_dir: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files (in row order), so a stream
    can pick them up batch by batch; returns the file paths."""
    table = pq.read_table(source)
    os.makedirs(target_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(files: list[str], feed_dir: str, upto: int) -> None:
    os.makedirs(feed_dir, exist_ok=True)
    for path in files[:upto]:
        link = os.path.join(feed_dir, os.path.basename(path))
        if not os.path.exists(link):
            os.symlink(path, link)


def test_shipment_stream_survives_restart(spark, sf001, workdir):
    files = _split(os.path.join(sf001, "status_events.parquet"), os.path.join(workdir, "parts"), 5)
    feed = os.path.join(workdir, "feed")
    state = os.path.join(workdir, "state")
    t = read_tables(spark, sf001)
    _stage(files, feed, 2)
    status.run_to_end(status.start_shipment_status(spark, feed, t.shipments, state, max_files_per_trigger=1))
    _stage(files, feed, 5)  # more events arrive while the job is stopped
    status.run_to_end(status.start_shipment_status(spark, feed, t.shipments, state, max_files_per_trigger=1))
    streamed = status.current_shipment_status(spark, state, t.shipments).collect()
    assert as_multiset(streamed) == as_multiset(apply_shipment_status(t).changes.collect())
    batches = spark.read.parquet(os.path.join(state, "changes")).select("batch_id").distinct().count()
    assert batches >= 5
    rejects = spark.read.parquet(os.path.join(state, "rejects"))
    assert rejects.count() == apply_shipment_status(t).rejects.count()


def test_api_stream_counts_copies_once_across_batches(spark, sf001, workdir):
    files = _split(os.path.join(sf001, "api_requests.parquet"), os.path.join(workdir, "parts"), 4)
    feed = os.path.join(workdir, "feed")
    state = os.path.join(workdir, "state")
    _stage(files, feed, 4)
    api_log.start_api_log(spark, feed, state, max_files_per_trigger=1).awaitTermination()
    got = api_log.classified_calls(spark, state).collect()
    want = parse_api_requests(read_tables(spark, sf001).api_requests).collect()
    assert as_multiset(got) == as_multiset(want)


def test_compaction_keeps_the_current_state(spark, sf001, workdir):
    files = _split(os.path.join(sf001, "status_events.parquet"), os.path.join(workdir, "parts"), 4)
    feed, state = os.path.join(workdir, "feed"), os.path.join(workdir, "state")
    t = read_tables(spark, sf001)
    _stage(files, feed, 2)
    status.run_to_end(status.start_shipment_status(spark, feed, t.shipments, state, max_files_per_trigger=1))
    assert status.compact_changes(spark, state, "shipment_id") is not None
    _stage(files, feed, 4)
    status.run_to_end(status.start_shipment_status(spark, feed, t.shipments, state, max_files_per_trigger=1))
    streamed = status.current_shipment_status(spark, state, t.shipments).collect()
    assert as_multiset(streamed) == as_multiset(apply_shipment_status(t).changes.collect())
