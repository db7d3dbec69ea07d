"""What the jobs write, read back and compared with answers worked out by hand."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from haulage.plans import changes, nightly, streams
from haulage.sources.schemas import ALL_SCHEMAS
from frames import frame

AT = dt.datetime(2024, 5, 1, 12)


def event(seq, status, **key):
    return {"seq": seq, "ts": AT + dt.timedelta(hours=seq), "status": status, **key}


def call(n, method, path, body=None):
    return {"request_id": n, "received_at": AT, "method": method, "path": path,
            "body": json.dumps(body) if isinstance(body, dict) else body}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A snapshot made up for these tests."""
    order = {"customer_id": 1, "warehouse_id": 1, "order_date": AT.date(), "delivery_date": AT.date(), "priority": "Normal"}
    create = {"customer_id": 1, "delivery_date": "2024-06-01", "cost": 12.5}
    rows = {
        "customers": [{"customer_id": 1, "company_name": "A"}],
        "warehouses": [{"warehouse_id": 1, "warehouse_name": "W"}],
        "employees": [{"employee_id": 1, "full_name": "E", "is_active": True}, {"employee_id": 2, "full_name": "F", "is_active": True}],
        "drivers": [{"driver_id": 1, "employee_id": 1, "is_available": True}],
        "freight_orders": [{"order_id": n, "order_number": str(n), "status": s, "cost": Decimal(n), **order}
                           for n, s in ((1, "Pending"), (2, "Ожидает"))],
        "shipments": [{"shipment_id": 5, "order_id": 1, "status": "Pending"}, {"shipment_id": 6, "order_id": 2, "status": "В пути"}],
        "deliveries": [{"delivery_id": 8, "shipment_id": 5, "status": "Pending"}, {"delivery_id": 9, "shipment_id": 6, "status": "Pending"}],
        "status_events": [event(1, "Delivered", order_id=1), event(2, "Lost", order_id=77),
                          event(3, "In Transit", shipment_id=5), event(4, "Delivered", shipment_id=78),
                          event(4, "Delivered", shipment_id=78), event(5, "Delivered", delivery_id=8)],
        "api_requests": [
            call(1, "POST", "/api/orders", create), call(2, "POST", "/api/orders", {**create, "customer_id": 50}),
            call(3, "POST", "/api/orders", '{"customer_id": 1'), call(4, "PATCH", "/api/orders/2", {"status": "Failed"}),
            call(5, "PATCH", "/api/orders/60", {"status": "Failed"}), call(6, "DELETE", "/api/employees/2"),
            call(7, "PUT", "/api/drivers/1/availability?is_available=false"),
            call(8, "PUT", "/api/drivers/70/availability?is_available=false"), call(9, "DELETE", "/api/orders/1")],
    }
    path = str(tmp_path_factory.mktemp("snapshot"))
    for table in ALL_SCHEMAS:
        frame(spark, table, rows.get(table, [])).write.parquet(os.path.join(path, f"{table}.parquet"))
    return path


@pytest.fixture()
def written(spark, folder, tmp_path):
    """Run a job into a new folder; then read columns of what it wrote there."""
    def run(job):
        job(spark, folder, str(tmp_path / "out"))
        return lambda table, *columns: sorted(
            tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / f"{table}.parquet")).select(*columns).collect())
    return run


def test_events(written):
    read = written(changes.set_order_status)
    assert read("freight_orders", "order_id", "status") == [(1, "Delivered"), (2, "Ожидает")]
    assert read("rejects", "seq", "order_id") == [(2, 77)]


def test_shipment_events(written):
    read = written(changes.apply_shipment_status)
    assert read("shipments", "shipment_id", "status", "departure_time") == [(5, "In Transit", AT + dt.timedelta(hours=3)), (6, "В пути", None)]
    assert read("rejects", "seq", "shipment_id") == [(4, 78)]


def test_completed_deliveries(written):
    assert written(changes.complete_deliveries)("deliveries", "delivery_id", "status") == [(8, "Delivered"), (9, "Pending")]


def test_created_orders(written):
    read = written(changes.insert_orders)
    assert read("freight_orders", "order_id", "cost") == [(1, Decimal(1)), (2, Decimal(2)), (3, Decimal("12.50"))]
    assert read("rejects", "request_id") == [(2,), (3,)]


def test_patched_orders(written):
    read = written(changes.patch_orders)
    assert read("freight_orders", "order_id", "status") == [(1, "Pending"), (2, "Failed")]
    assert read("rejects", "request_id") == [(5,)]


def test_soft_deletes(written):
    assert written(changes.deactivate_employees_routes)("employees", "employee_id", "is_active") == [(1, True), (2, False)]


def test_availability(written):
    read = written(changes.set_driver_availability)
    assert read("drivers", "driver_id", "is_available") == [(1, False)]
    assert read("rejects", "request_id") == [(8,)]


def test_hard_deletes_reach_the_children(written):
    read = written(changes.delete_rows_cascade)
    assert [read(t, k) for t, k in (("freight_orders", "order_id"), ("shipments", "shipment_id"), ("deliveries", "delivery_id"))] == [
        [(2,)], [(6,)], [(9,)]]


def test_streams_leave_whole_tables(written):
    assert written(streams.stream_shipment_status)("shipments", "shipment_id", "status") == [(5, "In Transit"), (6, "В пути")]


def test_order_stream_leaves_the_whole_table(written):
    assert written(streams.stream_order_kpis)("freight_orders", "order_id", "status") == [(1, "Delivered"), (2, "Ожидает")]


def test_a_job_without_a_folder_writes_to_a_new_one(spark, folder):
    from haulage.session import ensure_checkpoint_dir
    base = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(os.path.dirname(base))) | set(os.listdir(base))
    changes.set_order_status(spark, folder)
    new = [n for n in os.listdir(base) if n.startswith("changes-") and n not in before]
    assert new and os.path.isdir(os.path.join(base, new[0], "freight_orders.parquet"))


def test_call_log_is_written_without_a_given_folder(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(nightly, "scratch_path", lambda *_: str(tmp_path / "scratch"))
    nightly.apply_api_requests_job(spark, folder)
    assert spark.read.parquet(str(tmp_path / "scratch" / "rejects.parquet")).where("request_id in (2, 5, 8)").count() == 3
    assert [r.order_id for r in spark.read.parquet(str(tmp_path / "scratch" / "freight_orders.parquet")).orderBy("order_id").collect()] == [2, 3]
