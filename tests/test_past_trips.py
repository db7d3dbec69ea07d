"""Status history, conflicts, dispatch, archive and tracking over small made-up tables."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

from haulage.operators import bookings, dispatch, history
from haulage.plans import history as jobs
from haulage.sources.schemas import ALL_SCHEMAS
from frames import bundle, frame

AT = dt.datetime(2024, 1, 30, 20)


def hours(n):
    return AT + dt.timedelta(hours=n)


def test_history_puts_late_and_repeated_events_in_order(spark):
    pick = random.Random(4)
    events = [{"seq": n, "ts": hours(pick.randrange(30)), "shipment_id": pick.choice([1, 2, 9]),
               "status": pick.choice(["Pending", "Ожидает", "Lost"])} for n in range(60)]
    t = bundle(spark, shipments=[{"shipment_id": 1}, {"shipment_id": 2}], status_events=events + events[:20])
    want = []
    for key in (1, 2):
        periods = []
        for e in sorted((e for e in events if e["shipment_id"] == key), key=lambda e: (e["ts"], e["seq"])):
            status = "Pending" if e["status"] == "Ожидает" else e["status"]
            if periods and periods[-1][0] == status:
                periods[-1][2] += 1
            else:
                periods.append([status, e["ts"], 1])
        ends = [p[1] for p in periods[1:]] + [None]
        want += [("shipment", key, n + 1, *p[:2], end, p[2]) for n, (p, end) in enumerate(zip(periods, ends))]
    found = history.status_history(t)
    assert sorted(map(tuple, found.periods.collect())) == want
    assert sorted(r.seq for r in found.rejects.collect()) == sorted(e["seq"] for e in events if e["shipment_id"] == 9)


@pytest.mark.parametrize("part", ["day", "year"])
def test_conflicts_do_not_depend_on_how_time_is_split(spark, part):
    pick = random.Random(5)
    trips = [(a, a + pick.choice([-1, 0, 1, 2, 60])) for a in (pick.randrange(0, 400, 2) for _ in range(70))]
    t = bundle(spark, shipments=[{"shipment_id": n, "driver_id": 1, "departure_time": hours(a), "actual_arrival_time": hours(b)}
                                 for n, (a, b) in enumerate(trips)] + [{"shipment_id": 99, "driver_id": 1, "departure_time": hours(1)}])
    want, at_once = [], [[n for n, (a, b) in enumerate(trips) if a <= h < b] for h in range(500)]
    for h, now in enumerate(at_once):
        if len(now) > 1:
            if not h or len(at_once[h - 1]) < 2:
                want.append([h, h, set(), 0])
            want[-1] = [want[-1][0], h + 1, want[-1][2] | set(now), max(want[-1][3], len(now))]
    found = bookings.double_bookings(t, part).orderBy("conflict_start").collect()
    assert [tuple(r) for r in found] == [("driver", 1, hours(a), hours(b), len(own), most) for a, b, own, most in want]


@pytest.mark.parametrize("vehicles, drivers, block", [(60, 80, 1000), (60, 80, 15), (60, 20, 15), (0, 5, 15)])
def test_no_order_is_left_out_without_need(spark, vehicles, drivers, block):
    pick, day = random.Random(vehicles + drivers), dispatch.AS_OF
    size = lambda top: D(pick.randrange(1, top))
    fleet = [{"vehicle_id": n, "capacity_kg": size(100), "capacity_cubic_m": size(100), "is_available": pick.random() < 0.9 or None} for n in range(vehicles)]
    crew = [{"driver_id": n, "is_available": n % 9 != 0, "license_expiry_date": day + dt.timedelta(days=n % 5 - 1)} for n in range(drivers)]
    orders = [{"order_id": n, "status": pick.choice(["Pending", "Ожидает", "Delivered"]), "total_weight_kg": size(110) if n % 7 else None,
               "total_volume_cubic_m": size(110), "priority": pick.choice(["Urgent", "High", "Обычный", "Low", "", None])} for n in range(120)]
    t = bundle(spark, vehicles=fleet, drivers=crew, freight_orders=orders, shipments=[{"shipment_id": 1, "order_id": 3}])
    plan = {r.order_id: (r.vehicle_id, r.driver_id) for r in dispatch.dispatch_plan(t, block_vehicles=block).collect()}
    assert set(plan) == {o["order_id"] for o in orders if o["status"] != "Delivered" and o["order_id"] != 3}

    rank = {o["order_id"]: {"Urgent": 0, "High": 1, "Low": 3}.get(o["priority"], 2) for o in orders}
    fits = lambda o, v: v["capacity_kg"] >= (o["total_weight_kg"] or 0) and v["capacity_cubic_m"] >= o["total_volume_cubic_m"]
    usable = [v for v in fleet if v["is_available"]]
    able = {d["driver_id"] for d in crew if d["is_available"] and d["license_expiry_date"] >= day}
    used = {v: o for o, (v, _) in plan.items() if v is not None}
    driving = {d: o for o, (_, d) in plan.items() if d is not None}
    assert len(used) == len(driving) == sum(v is not None for v, _ in plan.values()) and set(driving) <= able
    for o in (o for o in orders if o["order_id"] in plan):
        vehicle, driver = plan[o["order_id"]]
        assert (vehicle is None) == (driver is None)
        if vehicle is not None:
            assert any(v["vehicle_id"] == vehicle and fits(o, v) for v in usable)
            continue
        lower = lambda taken: taken is None or rank[taken] > rank[o["order_id"]]
        assert not (any(fits(o, v) and lower(used.get(v["vehicle_id"])) for v in usable) and any(lower(driving.get(d)) for d in able))


def test_archive_keeps_what_it_has_and_takes_nothing_twice(spark, tmp_path):
    due = [dt.date(2023, 5, 3), dt.date(2023, 6, 1), dt.date(2023, 6, 9), dt.date(2024, 2, 1)]
    rows = {"freight_orders": [{"order_id": n, "status": s, "delivery_date": d} for n, (s, d) in enumerate(zip(["Доставлено", "Cancelled", "Pending", "Delivered"], due))],
            "shipments": [{"shipment_id": n, "order_id": o, "status": "Pending"} for n, o in enumerate([0, 0, 1, 2, 77])],
            "deliveries": [{"delivery_id": n, "shipment_id": s} for n, s in enumerate([0, 2, 3, 4, 88])]}
    for table in ALL_SCHEMAS:
        frame(spark, table, rows.get(table, [])).write.parquet(f"{tmp_path}/now/{table}.parquet")
    archive = f"{tmp_path}/archive"
    ids = lambda folder: [sorted(r[0] for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k).collect()) for t, k in jobs.archive.KEYS.items()]
    for out in ("one", "again"):  # as if the first run had been stopped before its end
        report = jobs.archive_closed_orders(spark, f"{tmp_path}/now", f"{tmp_path}/{out}", archive)
        assert report.count() == 7 and ids(archive) == [[0, 1], [0, 1, 2], [0, 1]]
        assert ids(f"{tmp_path}/{out}") == [[2, 3], [3, 4], [2, 3, 4]]
    assert os.path.isdir(f"{archive}/deliveries.parquet/archive_month=2023-05-01")
    for table in set(ALL_SCHEMAS) - set(rows):
        frame(spark, table, []).write.parquet(f"{tmp_path}/one/{table}.parquet")
    later = jobs.archive_closed_orders(spark, f"{tmp_path}/one", f"{tmp_path}/later", archive, dt.date(2025, 1, 1))
    assert [r.id for r in later.collect()] == [3] and ids(archive)[0] == [0, 1, 3]
