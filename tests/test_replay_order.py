"""The call log applied as sets equals one call after another."""

import datetime as dt
import json

from haulage.operators import replay
from haulage.plans.nightly import apply_api_requests
from haulage.sources.schemas import OPERATIONAL, SPECS
from haulage.sources.tables import read_tables
from support import as_multiset

CHILDREN = {"freight_orders": ("shipments", "order_id"), "shipments": ("deliveries", "shipment_id")}
NUMBERS = {"freight_orders": "order_number", "shipments": "shipment_number"}


def _value(text, stored_type):
    kind = stored_type.simpleString()
    if text is None or kind == "string":
        return text
    if kind == "boolean":
        return text == "true"
    if kind == "date":
        return dt.date.fromisoformat(text)
    if kind.startswith("decimal"):
        import decimal
        return decimal.Decimal(text).quantize(decimal.Decimal(1).scaleb(-stored_type.scale))
    return int(text)


def _remove(state, table, key):
    del state[table][key]
    if table in CHILDREN:
        child, column = CHILDREN[table]
        for k in [k for k, row in state[child].items() if row[column] == key]:
            _remove(state, child, k)


def _serial(t):
    """The tables by key after applying the calls one by one, and the accepted request ids."""
    state = {s.name: {r[s.key]: r.asDict() for r in t[s.name].collect()} for s in OPERATIONAL}
    last, accepted = {name: max(rows, default=0) for name, rows in state.items()}, set()
    for call in sorted(replay.read_calls(t.api_requests).where("request_id is not null").collect(), key=lambda c: c.request_id):
        if call.static:
            continue
        rows, new = state[call.table], call.action == "create"
        if any(n.id not in state[n.parent] for n in call.named if n.id is not None or not n.column):
            continue
        key = last[call.table] + 1 if new else call.target_id
        sets = {name: _value(text, SPECS[call.table].schema[name].dataType) for name, text in call.sets.items()}
        if any(sets.get(column) is not None and any(k != key and row[column] == sets[column] for k, row in rows.items())
               for table, column in replay.UNIQUE if table == call.table):
            continue
        removes = call.action == "delete" and call.entity in replay.REMOVED
        if removes and call.table == "customers" and any(o["customer_id"] == key for o in state["freight_orders"].values()):
            continue
        accepted.add(call.request_id)
        if removes:
            _remove(state, call.table, key)
            continue
        if new:
            last[call.table] = key
            rows[key] = dict.fromkeys(SPECS[call.table].columns) | {SPECS[call.table].key: key}
            if call.table in NUMBERS:
                sets[NUMBERS[call.table]] = str(key)
        for stamp in ("created_at", "updated_at"):
            if stamp in rows[key] and (new or (stamp == "updated_at" and call.entity == "orders")):
                sets[stamp] = call.received_at
        rows[key].update(sets)
    return state, accepted


def _assert_serial(t):
    expected, accepted = _serial(t)
    state, rejected, summary = apply_api_requests(t)
    for s in OPERATIONAL:
        want = [tuple(row[c] for c in s.columns) for row in expected[s.name].values()]
        assert as_multiset(state[s.name].select(*s.columns).collect()) == as_multiset(want), s.name
    assert sum(r.accepted for r in summary.collect()) == len(accepted)
    assert not accepted & {r.request_id for r in rejected.collect()}
    return state, rejected, accepted


def test_whole_log_equals_serial_replay(spark, sf001):
    _assert_serial(read_tables(spark, sf001))


def test_calls_that_depend_on_each_other(spark, sf001):
    """Calls made up for the test: each one's fate is decided by those before it."""
    t = read_tables(spark, sf001)
    order = t.freight_orders.agg({"order_id": "max"}).first()[0] + 1
    customer = t.customers.agg({"customer_id": "max"}).first()[0] + 1
    shipment = t.shipments.agg({"shipment_id": "max"}).first()[0] + 1
    parents = t.shipments.select("vehicle_id", "driver_id", "route_id").first().asDict()
    person = {"company_name": "Made up", "contact_person": "A", "phone": "1", "city": "B", "address": "C"}
    new_order = {"customer_id": customer, "delivery_date": "2025-01-01", "cost": 5}
    new_shipment = {"order_id": order, "cost": 3, **parents}
    log = [
        ("PATCH", f"/api/orders/{order}", {"cost": 1}),                      # not there yet
        ("POST", "/api/orders", new_order),                                  # nor is its customer
        ("POST", "/api/customers", {**person, "email": "x@made.up"}),
        ("POST", "/api/customers", {**person, "email": "x@made.up"}),        # e-mail is taken
        ("POST", "/api/orders", new_order),
        ("POST", "/api/orders", new_order),
        ("PATCH", f"/api/orders/{order}", {"cost": 2}),
        ("DELETE", f"/api/customers/{customer}", None),                      # has orders
        ("POST", "/api/shipments", new_shipment),
        ("DELETE", f"/api/orders/{order}", None),                            # takes the shipment along
        ("POST", "/api/deliveries", {"shipment_id": shipment, "recipient_name": "a", "recipient_phone": "1",
                                     "recipient_address": "b", "recipient_city": "c"}),
        ("POST", "/api/shipments", new_shipment),
        ("DELETE", f"/api/customers/{customer}", None),                      # one order is left
        ("DELETE", f"/api/orders/{order + 1}", None),
        ("DELETE", f"/api/orders/{order + 1}", None),                        # is gone already
        ("DELETE", f"/api/customers/{customer}", None),
        ("POST", "/api/customers", {**person, "email": "x@made.up"}),        # e-mail is free again
        ("PUT", f"/api/customers/{customer + 1}", {**person, "email": "x@made.up"}),
        ("PUT", f"/api/customers/{customer + 1}", {**person, "email": "y@made.up"}),
        ("POST", "/api/customers", {**person, "email": "x@made.up"}),
        ("GET", "/api/customers", None),
    ]
    at = dt.datetime(2025, 1, 1)
    api = spark.createDataFrame([(i + 1, at + dt.timedelta(seconds=i), method, path, None if body is None else json.dumps(body))
                                 for i, (method, path, body) in enumerate(log)], t.api_requests.schema)
    state, rejected, accepted = _assert_serial(t.replace(api_requests=api.union(api.limit(3))))
    assert accepted == {3, 5, 6, 7, 9, 10, 14, 16, 17, 18, 19, 20}
    reasons = {r.request_id: r.reasons for r in rejected.collect()}
    assert reasons[4] == ["duplicate:email"] and reasons[8] == ["restricted:customer_id"]
    assert reasons[1] == ["not_found"] and reasons[21] == ["unknown_call"]


def test_empty_log_changes_nothing(spark, sf0001):
    t = read_tables(spark, sf0001)
    state, rejected, summary = apply_api_requests(t.replace(api_requests=t.api_requests.limit(0)))
    assert rejected.count() == summary.count() == 0
    assert state.freight_orders.count() == t.freight_orders.count()
