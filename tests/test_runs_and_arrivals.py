"""Empty runs against a plain search, and arrival predictions against simple guesses."""

import datetime as dt
import os
import random
from decimal import Decimal as D
from statistics import median

import pytest

from haulage.operators import arrivals, empty_runs
from haulage.sources.tables import read_tables
from frames import bundle

START = dt.datetime(2024, 1, 30)


@pytest.mark.parametrize("part", ["day", "year"])
def test_empty_runs_equal_a_plain_search(spark, part):
    pick = random.Random(8)
    places = "ABCDEFGH"
    routes = [{"route_id": n, "start_location": pick.choice(places[:6]), "end_location": pick.choice(places), "distance_km": D(pick.randrange(-1, 40)),
               "is_active": pick.choice([True, True, True, False, None])} for n in range(22)]
    trips = [{"shipment_id": n, "vehicle_id": pick.choice([1, 1, 1, 2, 3]), "route_id": pick.randrange(24),
              "departure_time": START + dt.timedelta(hours=pick.randrange(200)) if n % 9 else None} for n in range(90)]
    far = {(a, b): 0 if a == b else None for a in places for b in places}
    for r in routes:
        edge = (r["start_location"], r["end_location"])
        if r["is_active"] and r["distance_km"] >= 0 and (far[edge] is None or r["distance_km"] < far[edge]):
            far[edge] = r["distance_km"]
    for k in places:
        for a in places:
            for b in places:
                if far[a, k] is not None and far[k, b] is not None and (far[a, b] is None or far[a, k] + far[k, b] < far[a, b]):
                    far[a, b] = far[a, k] + far[k, b]
    want, last = set(), {}
    for s in sorted((s for s in trips if s["departure_time"] and s["route_id"] < 22), key=lambda s: (s["departure_time"], s["shipment_id"])):
        here, there = last.get(s["vehicle_id"]), routes[s["route_id"]]["start_location"]
        if here not in (None, there):
            want.add((s["vehicle_id"], s["shipment_id"], here, there, far[here, there]))
        last[s["vehicle_id"]] = routes[s["route_id"]]["end_location"]
    found = [tuple(r) for r in empty_runs.empty_runs(bundle(spark, shipments=trips, delivery_routes=routes), part).collect()]
    assert len(found) == len(want) and set(found) == want


def test_predictions_are_about_as_good_as_the_better_simple_guess(spark, sf001):
    t = read_tables(spark, sf001)
    found = {r[0]: r[1] for r in arrivals.predict_arrivals(t).collect()}
    trips = t.shipments.select("shipment_id", "route_id", "departure_time", "actual_arrival_time").where("departure_time is not null").collect()
    assert set(found) == {s.shipment_id for s in trips if s.departure_time >= arrivals.CUTOFF}
    assert all(found[s.shipment_id] > s.departure_time for s in trips if s.shipment_id in found)
    done = [(s, (s.actual_arrival_time - s.departure_time).total_seconds()) for s in trips
            if s.actual_arrival_time and s.actual_arrival_time > s.departure_time]
    routes = {}
    for s, took in done:
        if s.actual_arrival_time < arrivals.CUTOFF:
            routes.setdefault(s.route_id, []).append(took)
    overall = median(x for some in routes.values() for x in some)
    later = [(s, took) for s, took in done if s.shipment_id in found]
    error = lambda guess: sum(abs(guess(s) - took) for s, took in later) / len(later)
    best = min(error(lambda s: overall), error(lambda s: median(routes.get(s.route_id, [overall]))))
    assert error(lambda s: (found[s.shipment_id] - s.departure_time).total_seconds()) <= 1.1 * best


def test_predictions_without_earlier_trips(spark):
    t = bundle(spark, shipments=[{"shipment_id": 1, "departure_time": arrivals.CUTOFF}, {"shipment_id": 2}])
    assert [tuple(r) for r in arrivals.predict_arrivals(t).collect()] == [(1, arrivals.CUTOFF + dt.timedelta(hours=arrivals.USUAL_HOURS))]
