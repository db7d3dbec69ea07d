"""Cross-report properties and an event-by-event replay of shipment status."""

import os

import duckdb

from haulage.operators import events
from haulage.sources.tables import read_tables

LEGACY = {"Ожидает": "Pending", "В пути": "In Transit", "Доставлено": "Delivered"}


def test_shipment_status_equals_event_by_event_replay(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "{}.parquet")
    ships = {r[0]: {"status": r[1], "dep": r[2], "arr": r[3], "upd": r[4]} for r in con.execute(
        f"SELECT shipment_id, status, departure_time, actual_arrival_time, updated_at "
        f"FROM '{path.format('shipments')}'").fetchall()}
    evs = con.execute(f"SELECT DISTINCT seq, ts, shipment_id, status FROM '{path.format('status_events')}' "
                      f"WHERE shipment_id IS NOT NULL ORDER BY ts, seq").fetchall()
    touched = {}
    for _, ts, sid, status in evs:
        if sid not in ships:
            continue
        row = touched.setdefault(sid, dict(ships[sid]))
        status = LEGACY.get(status, status)
        row["status"], row["upd"] = status, ts
        if status == "In Transit":
            row["dep"] = ts
        elif status == "Delivered":
            row["arr"] = ts
    expected = {sid: (r["status"], r["dep"], r["arr"], r["upd"]) for sid, r in touched.items()}
    got = {r.shipment_id: (r.status, r.departure_time, r.actual_arrival_time, r.updated_at)
           for r in events.apply_shipment_status(read_tables(spark, sf001)).changes.collect()}
    assert got == expected
