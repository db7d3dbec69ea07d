"""The watch for overdue shipments over made-up events in random order, stopped and restarted."""

import datetime as dt
import random
from collections import Counter

import pytest

from haulage.streaming import overdue
from frames import frame

START = dt.datetime(2024, 3, 1)


def hours(n):
    return None if n is None else START + dt.timedelta(hours=n)


@pytest.mark.parametrize("batches", [1, 4])
def test_reports_do_not_depend_on_batches_or_restarts(spark, tmp_path, batches):
    pick = random.Random(batches)
    due = {n: pick.choice([None, pick.randrange(200)]) if n % 5 == 0 else pick.randrange(200) for n in range(60)}
    stored = {n: pick.randrange(250) if n % 7 == 0 else None for n in due}
    events = [(pick.randrange(150), pick.choice([None, *range(70)]), pick.choice(["Delivered", "Доставлено", "In Transit", "delivered"]))
              for _ in range(160)]
    frame(spark, "shipments", [{"shipment_id": n, "expected_arrival_time": hours(due[n]), "actual_arrival_time": hours(stored[n])}
                               for n in due]).write.parquet(f"{tmp_path}/shipments.parquet")
    feed, state = f"{tmp_path}/status_events.parquet", f"{tmp_path}/state"
    for n in range(batches):
        rows = [{"seq": i, "ts": hours(at), "shipment_id": s, "status": status}
                for i, (at, s, status) in enumerate(events) if i % batches == n or i == 0]  # the first event comes again and again
        frame(spark, "status_events", rows).coalesce(1).write.mode("append").parquet(feed)
        if n != 1:  # two files wait for the third start
            found = overdue.start_overdue_watch(spark, feed, f"{tmp_path}/shipments.parquet", state, max_files_per_trigger=1)
            found.awaitTermination()

    clock, want = max(at for at, _, _ in events), {}
    for n, expected in due.items():
        arrivals = [at for at, s, status in events if s == n and status in ("Delivered", "Доставлено")]
        first = min(arrivals + [stored[n]] * (stored[n] is not None), default=None)
        if expected is not None and expected < clock and (first is None or first > expected):
            want[n] = (hours(expected), hours(first))
    assert {r[0]: (r[1], r[2]) for r in overdue.overdue_shipments(spark, state).collect()} == want
    reports = Counter((r.shipment_id, r.report) for r in spark.read.parquet(f"{state}/reports").collect())
    assert all(times == 1 for (_, report), times in reports.items() if report != "arrived")
