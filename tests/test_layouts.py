"""Older table layouts, written as canonical tables."""

import datetime as dt
from decimal import Decimal

from haulage.sources.layouts import conform_merged, conform_singular, write_conformed
from haulage.sources.schemas import OPERATIONAL
from haulage.sources.tables import read_tables

DAY, TIME = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2, 10)
# one made-up row per older table
ROWS = {
    "employee": dict(employee_id=1, full_name="A", position="Driver", phone="1", hire_date=DAY, is_active=True),
    "customer": dict(customer_id=2, company_name="B", contact_person="C", phone="2", city="D", address="E", is_active=False),
    "driver": dict(driver_id=3, employee_id=1, license_number="L", experience_years=4, is_available=True),
    "vehicle": dict(vehicle_id=4, license_plate="P", vehicle_type="Van", brand="F", model="G", capacity_kg=900.5, is_available=True),
    "warehouse": dict(warehouse_id=5, warehouse_name="H", city="D", address="I", manager_id=1, is_active=True),
    "route": dict(route_id=6, route_name="R", start_location="J", end_location="K", distance_km=12.25, is_active=True),
    "order_item": dict(order_id=7, order_number="7", customer_id=2, warehouse_id=5, order_date=DAY, delivery_date=DAY,
                       status="В пути", cost=99.9),
    "shipment": dict(shipment_id=8, shipment_number="8", order_id=7, vehicle_id=4, driver_id=3, route_id=6,
                     departure_time=TIME, arrival_time=TIME, status="Доставлено", cost=10.0),
    "delivery": dict(delivery_id=9, shipment_id=8, recipient_name="M", recipient_phone="3", recipient_address="N",
                     delivery_time=TIME, status="Доставлено"),
}
MERGED = dict(delivery_id=9, delivery_number="9", order_id=7, vehicle_id=4, driver_id=3, route_id=6, recipient_name="M",
              recipient_phone="3", recipient_address="N", departure_time=TIME, delivery_time=TIME, status="Доставлено",
              delivery_cost=10.0)


def test_both_layouts_become_all_nine_tables(spark, workdir):
    frames = {name: spark.createDataFrame([row]) for name, row in ROWS.items()}
    merged = {**{k: v for k, v in frames.items() if k != "shipment"}, "delivery": spark.createDataFrame([MERGED])}
    counts = write_conformed(spark, {"singular": conform_singular(frames), "merged": conform_merged(merged)}, workdir)
    assert {(r.layout, r.table_name): r.rows for r in counts.collect()} == {
        (layout, s.name): 1 for layout in ("singular", "merged") for s in OPERATIONAL}
    t, m = (read_tables(spark, f"{workdir}/{layout}") for layout in ("singular", "merged"))
    for s in OPERATIONAL:
        assert t[s.name].columns == list(s.columns)
    order, vehicle, shipment = t.freight_orders.first(), t.vehicles.first(), t.shipments.first()
    assert (order.status, order.cost, order.priority) == ("In Transit", Decimal("99.90"), None)
    assert (vehicle.capacity_kg, vehicle.year) == (Decimal("900.50"), None)
    assert (shipment.actual_arrival_time.replace(tzinfo=None), shipment.status) == (TIME, "Delivered")
    assert (m.shipments.first().shipment_id, m.deliveries.first().shipment_id, m.shipments.first().cost) == (9, 9, Decimal("10.00"))
    assert t.customers.first().email is None and t.delivery_routes.first().distance_km == Decimal("12.25")
