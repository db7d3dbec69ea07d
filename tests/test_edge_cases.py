"""Hand-built boundary cases with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from haulage.operators import dashboards, drivers, events, quality
from haulage.plans.snapshot import validate_table
from haulage.sources.schemas import SPECS
from frames import bundle

T0 = dt.datetime(2024, 3, 5, 7, 8, 9)


def _order(i, cost, **kw):
    row = dict(order_id=i, order_number=f"N{i}", customer_id=1, warehouse_id=1, order_date=dt.date(2024, 5, 10),
               delivery_date=dt.date(2024, 5, 20), status="Pending", cost=D(cost))
    row.update(kw)
    return row


def _shipment(i, order_id, cost="0", **kw):
    row = dict(shipment_id=i, shipment_number=f"S{i}", order_id=order_id, vehicle_id=1, driver_id=1, route_id=1,
               status="Pending", cost=D(cost))
    row.update(kw)
    return row


def test_rating_bands_and_default_rating(spark):
    ratings = ["4.80", "4.79", "4.50", "4.49", "4.00", "3.99", None]
    t = bundle(spark,
               employees=[dict(employee_id=i, full_name=f"E{i}") for i in range(7)],
               drivers=[dict(driver_id=i, employee_id=i, rating=None if r is None else D(r))
                        for i, r in enumerate(ratings)])
    bands = {r.driver_id: r.performance for r in drivers.driver_scorecard(t).collect()}
    assert [bands[i] for i in range(7)] == ["Excellent", "Good", "Good", "Average", "Average", "Poor", "Poor"]
    shown = {r.driver_id: r.rating for r in drivers.driver_active_trips(t).collect()}
    assert shown[6] == D("5.00")


def test_completion_buckets(spark):
    statuses = ["Delivered", "Pending", "In Transit", "Failed", "Delayed"]
    t = bundle(spark, employees=[dict(employee_id=1, full_name="A")], drivers=[dict(driver_id=1, employee_id=1)],
               shipments=[_shipment(i, 1, status=s) for i, s in enumerate(statuses)])
    r = drivers.driver_completion(t).collect()[0]
    assert (r.completed, r.in_progress, r.failed) == (1, 2, 1)
    assert drivers.driver_trip_counts(t).collect()[0].deliveries == 5
    assert drivers.driver_active_trips(t).collect()[0].deliveries == 2


def test_dashboards_count_and_average(spark):
    t = bundle(spark, shipments=[_shipment(1, 1, "0", status="Pending"), _shipment(2, 1, "10", status="Delivered"),
                                 _shipment(3, 1, "20", status="Failed")])
    k1 = dashboards.shipment_dashboard(t).collect()[0]
    assert (k1.total_shipments, k1.avg_shipment_cost) == (1, 10.0)
    k3 = dashboards.revenue_summary(t).collect()[0]
    assert (k3.total_shipments, k3.average_shipment_cost, k3.total_revenue) == (3, 15.0, D("0.00"))


def test_shipment_events_in_any_order(spark):
    def at(h):
        return dt.datetime(2024, 6, 1, h)

    evs = [(1, at(8), "In Transit"), (2, at(9), "In Transit"), (3, at(12), "Delivered"), (4, at(13), "Failed")]
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [2, 0, 3, 1]):
        rows = [dict(seq=10 + i, ts=evs[j][1], shipment_id=1, status=evs[j][2]) for i, j in enumerate(order)]
        rows.append(dict(rows[0]))  # an identical repeated event counts once
        t = bundle(spark, shipments=[_shipment(1, 1)], status_events=rows)
        r = events.apply_shipment_status(t).changes.collect()[0]
        assert (r.status, r.departure_time, r.actual_arrival_time, r.updated_at) == ("Failed", at(9), at(12), at(13))


def test_unknown_event_ids_are_rejected(spark):
    t = bundle(spark, freight_orders=[_order(1, "1")],
               status_events=[dict(seq=1, ts=T0, order_id=1, status="Доставлено"),
                              dict(seq=2, ts=T0, order_id=99, status="Pending")])
    r = events.set_order_status(t)
    assert [(x.order_id, x.status) for x in r.changes.collect()] == [(1, "Delivered")]
    assert [x.order_id for x in r.rejects.collect()] == [99]


def _call(i, method, path, body=None, at=T0):
    """An API call row; every body and address the tests pass in is made up for the test."""
    return dict(request_id=i, received_at=at + dt.timedelta(seconds=i), method=method, path=path, body=body)


def test_label_normalization_is_exact_and_idempotent(spark):
    t = bundle(spark, freight_orders=[_order(1, "1", status="Доставлено"), _order(2, "1", status="Delivered"),
                                      _order(3, "1", status="Lost"), _order(4, "1", status="delivered")])
    once = quality.normalized_tables(t)
    twice = quality.normalized_tables(t.replace(**once))
    assert sorted(r.status for r in twice["freight_orders"].collect()) == ["Delivered", "Delivered", "Lost", "delivered"]
    warned = {r.value: r.rows for r in quality.check_domains(t).collect() if r.column_name == "status"}
    assert warned == {"Lost": 1, "delivered": 1}


def test_json_records_typed_with_reasons(spark):
    from haulage.sources.api import parse_records
    # Made-up request bodies for the test, one per fault.
    bodies = ['{"company_name": "A", "contact_person": "P", "phone": "1", "city": "X", "address": "S", '
              '"registration_date": "2024-01-02", "customer_id": 5}',
              '{"company_name": "A", "phone": "1", "city": "X", "address": "S", "registration_date": "2024-01-02"}',
              '{"company_name": "A", "contact_person": "P", "phone": "1", "city": "X", "address": "S", '
              '"registration_date": "soon"}',
              "{'company_name': 'A'}",
              '{"company_name": "' + "x" * 256 + '", "contact_person": "P", "phone": "1", "city": "X", '
              '"address": "S", "registration_date": "2024-01-02"}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    got = {r.n: (r.customer_id, r.registration_date, list(r.reasons))
           for r in parse_records(df, "customers").collect()}
    assert got[0] == (5, dt.date(2024, 1, 2), [])
    assert got[1][2] == ["missing:contact_person"]
    assert got[2][2] == ["bad_value:registration_date"]
    assert got[3][2][0] == "bad_body"
    assert got[4][2] == ["too_long:company_name"]


def test_merged_layout_splits_into_shipment_and_delivery(spark):
    from haulage.sources.layouts import conform_merged
    merged = spark.createDataFrame(
        [(7, "D-7", 3, 4, 5, 6, "R", "1", "Street 1", T0, T0 + dt.timedelta(hours=5), "Доставлено", D("12.50"))],
        "delivery_id long, delivery_number string, order_id long, vehicle_id long, driver_id long, route_id long, "
        "recipient_name string, recipient_phone string, recipient_address string, departure_time timestamp_ntz, "
        "delivery_time timestamp_ntz, status string, delivery_cost decimal(10,2)")
    out = conform_merged({"delivery": merged, "order_item": spark.createDataFrame(
        [(3, "O-3", 1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 5), "Pending", D("9.00"))],
        "order_id long, order_number string, customer_id long, warehouse_id long, order_date date, "
        "delivery_date date, status string, cost decimal(10,2)")})
    s = out["shipments"].collect()[0]
    d = out["deliveries"].collect()[0]
    assert (s.shipment_id, s.shipment_number, s.actual_arrival_time, s.status, s.cost) == (
        7, "D-7", T0 + dt.timedelta(hours=5), "Delivered", D("12.50"))
    assert (d.delivery_id, d.shipment_id, d.recipient_name, d.recipient_city) == (7, 7, "R", None)
    o = out["freight_orders"].collect()[0]
    assert (o.order_number, o.priority, o.total_weight_kg) == ("O-3", None, None)


def test_shipment_status_without_time_stamping(spark):
    t = bundle(spark, shipments=[_shipment(1, 1)],
               status_events=[dict(seq=1, ts=T0, shipment_id=1, status="In Transit"),
                              dict(seq=2, ts=T0 + dt.timedelta(hours=2), shipment_id=1, status="Delivered")])
    stamped = events.apply_shipment_status(t).changes.collect()[0]
    plain = events.apply_shipment_status(t, stamp=False).changes.collect()[0]
    assert (stamped.departure_time, stamped.actual_arrival_time) == (T0, T0 + dt.timedelta(hours=2))
    assert (plain.status, plain.departure_time, plain.actual_arrival_time) == ("Delivered", None, None)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broken_references_are_found_without_sorting_all_rows(spark):
    t = bundle(spark, employees=[dict(employee_id=1)], warehouses=[dict(warehouse_id=1), dict(warehouse_id=2, manager_id=1)],
               customers=[dict(customer_id=1)], freight_orders=[_order(1, "1"), _order(2, "1", customer_id=7), _order(3, "1", customer_id=7)],
               deliveries=[dict(delivery_id=5, shipment_id=1), dict(delivery_id=6)])
    found = quality.check_foreign_keys(t)
    assert "SortMergeJoin" not in _plan(found)
    assert sorted((r.table_name, r.column_name, r.key) for r in found.collect()) == [
        ("deliveries", "shipment_id", 5), ("freight_orders", "customer_id", 2), ("freight_orders", "customer_id", 3)]


def test_an_audit_sorts_no_table(spark):
    t = bundle(spark, freight_orders=[_order(1, "1", order_number="A", warehouse_id=None), _order(2, "1", order_number="A"), _order(2, "1")])
    found = quality.data_quality_audit(t)
    assert "SortMergeJoin" not in _plan(found)
    assert sorted((r.rule, r.column_name, r.key) for r in found.collect()) == [
        ("foreign_key", "customer_id", 1), ("foreign_key", "customer_id", 2), ("foreign_key", "customer_id", 2),
        ("foreign_key", "warehouse_id", 2), ("foreign_key", "warehouse_id", 2), ("required", "warehouse_id", 1),
        ("unique", "order_id", 2), ("unique", "order_number", 1), ("unique", "order_number", 2)]


def test_rows_are_validated_where_they_are(spark):
    t = bundle(spark, freight_orders=[_order(1, "1")], vehicles=[dict(vehicle_id=1)], drivers=[dict(driver_id=1)],
               delivery_routes=[dict(route_id=1)],
               shipments=[_shipment(1, 1), _shipment(2, 9), _shipment(3, 1, shipment_number="S1"), _shipment(4, 1), _shipment(4, 1)])
    checked = validate_table(t.shipments, SPECS["shipments"], {p: t[p] for _, p in SPECS["shipments"].references})
    assert "SortMergeJoin" not in _plan(checked)
    assert sorted((r.shipment_id, *r.reasons) for r in checked.collect()) == [
        (1,), (2, "foreign_key:order_id"), (3, "unique:shipment_number"), (4,), (4, "unique:shipment_id")]
