"""Set-based jobs against plain-Python serial replays over the sf0.01 tables."""

import datetime as dt
import json
import os
import re
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

import duckdb

from haulage.operators import planning
from haulage.sources.tables import read_tables


def _rows(folder, sql):
    con = duckdb.connect()
    for name in ("api_requests", "drivers", "employees", "delivery_routes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


def _reject_constant(_):
    """JSON reads NaN and Infinity by default; a strict body may not contain them."""
    raise ValueError("not JSON")


def _body(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _long(v):
    t = _text(v)
    return int(t) if t is not None and re.fullmatch(r"[+-]?\d+", t.strip()) else None


def _money(v):
    t = _text(v)
    try:
        d = Decimal(t.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (InvalidOperation, AttributeError):
        return None
    return d if abs(d) < Decimal("100000000") else None


def _date(v):
    t = _text(v)
    if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _creates(folder, entity):
    return _rows(folder, f"""SELECT DISTINCT request_id, received_at, body FROM api_requests
                             WHERE upper(trim(method)) = 'POST' AND regexp_matches(path, '^/api/{entity}($|\\?)')
                             ORDER BY request_id""")


def test_route_plan_equals_floyd_warshall(spark, sf001):
    edges = _rows(sf001, """SELECT start_location, end_location, min(CAST(distance_km AS DOUBLE))
                            FROM delivery_routes WHERE coalesce(is_active, true) AND start_location <> end_location
                            GROUP BY 1, 2""")
    cities = sorted({e[0] for e in edges} | {e[1] for e in edges})
    inf = float("inf")
    dist = {(a, b): inf for a in cities for b in cities}
    for a, b, km in edges:
        dist[(a, b)] = min(dist[(a, b)], km)
    for k in cities:
        for i in cities:
            for j in cities:
                if dist[(i, k)] + dist[(k, j)] < dist[(i, j)]:
                    dist[(i, j)] = dist[(i, k)] + dist[(k, j)]
    expected = {(a, b): round(d, 2) for (a, b), d in dist.items() if a != b and d < inf}
    got = {(r.from_city, r.to_city): r.total_km for r in planning.plan_routes(read_tables(spark, sf001)).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 0.011 for k in expected)


def test_forecast_back_test_is_close(spark, sf001):
    from pyspark.sql import functions as F
    t = read_tables(spark, sf001)
    cut = dt.date(2024, 9, 30)
    fc = {r.month: r.order_count_forecast for r in planning.demand_forecast(t, 3, F.lit(cut)).collect()
          if r.warehouse_id is None}
    actual = {r.m: r.n for r in t.freight_orders.where(F.col("order_date") > F.lit(cut))
              .groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(fc) == set(actual)
    errors = [abs(fc[m] - actual[m]) / actual[m] for m in actual]
    assert sum(errors) / len(errors) < 0.25
