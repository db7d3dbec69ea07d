"""Declared schemas and integrity rules of the operational tables.

Each table is read under a fixed ``StructType`` (never inferred). The rules that a
relational schema would enforce on write -- required columns, primary and unique keys,
references, text lengths and decimal precision -- are kept here as data so that the
quality checks, the snapshot loader and the change jobs all read one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
HOURS = T.DecimalType(5, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """Schema and integrity rules of one table."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()  # (column, parent table)
    max_length: dict[str, int] = field(default_factory=dict)
    status_columns: tuple[str, ...] = ()
    has_priority: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def decimal_columns(self) -> dict[str, T.DecimalType]:
        return {f.name: f.dataType for f in self.schema.fields if isinstance(f.dataType, T.DecimalType)}


EMPLOYEES = TableSpec(
    name="employees",
    schema=_struct(
        ("employee_id", LONG), ("full_name", STR), ("position", STR), ("email", STR),
        ("phone", STR), ("hire_date", DATE), ("salary", MONEY), ("is_active", BOOL),
        ("created_at", TS),
    ),
    key="employee_id",
    required=("full_name", "position", "email", "phone", "hire_date", "salary"),
    unique=("email",),
    max_length={"full_name": 255, "position": 100, "email": 100, "phone": 20},
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=_struct(
        ("customer_id", LONG), ("company_name", STR), ("contact_person", STR), ("email", STR),
        ("phone", STR), ("city", STR), ("address", STR), ("postal_code", STR),
        ("registration_date", DATE), ("is_active", BOOL), ("created_at", TS),
    ),
    key="customer_id",
    required=("company_name", "contact_person", "phone", "city", "address", "registration_date"),
    unique=("email",),
    max_length={
        "company_name": 255, "contact_person": 255, "email": 100, "phone": 20,
        "city": 100, "address": 255, "postal_code": 10,
    },
)

DRIVERS = TableSpec(
    name="drivers",
    schema=_struct(
        ("driver_id", LONG), ("employee_id", LONG), ("license_number", STR),
        ("license_expiry_date", DATE), ("experience_years", INT), ("rating", RATING),
        ("is_available", BOOL), ("created_at", TS),
    ),
    key="driver_id",
    required=("employee_id", "license_number", "license_expiry_date", "experience_years"),
    unique=("employee_id", "license_number"),
    references=(("employee_id", "employees"),),
    max_length={"license_number": 20},
)

VEHICLES = TableSpec(
    name="vehicles",
    schema=_struct(
        ("vehicle_id", LONG), ("license_plate", STR), ("vehicle_type", STR), ("brand", STR),
        ("model", STR), ("year", INT), ("capacity_kg", MONEY), ("capacity_cubic_m", MONEY),
        ("mileage", INT), ("last_maintenance", DATE), ("is_available", BOOL), ("created_at", TS),
    ),
    key="vehicle_id",
    required=("license_plate", "vehicle_type", "brand", "model", "year", "capacity_kg", "capacity_cubic_m"),
    unique=("license_plate",),
    max_length={"license_plate": 20, "vehicle_type": 50, "brand": 100, "model": 100},
)

WAREHOUSES = TableSpec(
    name="warehouses",
    schema=_struct(
        ("warehouse_id", LONG), ("warehouse_name", STR), ("city", STR), ("address", STR),
        ("postal_code", STR), ("manager_id", LONG), ("capacity_items", INT),
        ("current_items", INT), ("phone", STR), ("email", STR), ("is_active", BOOL),
        ("created_at", TS),
    ),
    key="warehouse_id",
    required=("warehouse_name", "city", "address", "capacity_items"),
    references=(("manager_id", "employees"),),
    max_length={
        "warehouse_name": 255, "city": 100, "address": 255, "postal_code": 10,
        "phone": 20, "email": 100,
    },
)

DELIVERY_ROUTES = TableSpec(
    name="delivery_routes",
    schema=_struct(
        ("route_id", LONG), ("route_name", STR), ("start_location", STR), ("end_location", STR),
        ("distance_km", MONEY), ("estimated_duration_hours", HOURS), ("is_active", BOOL),
        ("created_at", TS),
    ),
    key="route_id",
    required=("route_name", "start_location", "end_location", "distance_km", "estimated_duration_hours"),
    max_length={"route_name": 255, "start_location": 255, "end_location": 255},
)

FREIGHT_ORDERS = TableSpec(
    name="freight_orders",
    schema=_struct(
        ("order_id", LONG), ("order_number", STR), ("customer_id", LONG), ("warehouse_id", LONG),
        ("order_date", DATE), ("delivery_date", DATE), ("description", STR),
        ("total_weight_kg", MONEY), ("total_volume_cubic_m", MONEY), ("status", STR),
        ("priority", STR), ("cost", MONEY), ("notes", STR), ("created_at", TS), ("updated_at", TS),
    ),
    key="order_id",
    required=("order_number", "customer_id", "warehouse_id", "order_date", "delivery_date", "status", "cost"),
    unique=("order_number",),
    references=(("customer_id", "customers"), ("warehouse_id", "warehouses")),
    max_length={"order_number": 50, "description": 500, "status": 50, "priority": 20},
    status_columns=("status",),
    has_priority=True,
)

SHIPMENTS = TableSpec(
    name="shipments",
    schema=_struct(
        ("shipment_id", LONG), ("shipment_number", STR), ("order_id", LONG), ("vehicle_id", LONG),
        ("driver_id", LONG), ("route_id", LONG), ("departure_time", TS),
        ("expected_arrival_time", TS), ("actual_arrival_time", TS), ("status", STR),
        ("distance_traveled_km", MONEY), ("fuel_consumed_liters", MONEY), ("cost", MONEY),
        ("created_at", TS), ("updated_at", TS),
    ),
    key="shipment_id",
    required=("shipment_number", "order_id", "vehicle_id", "driver_id", "route_id", "status", "cost"),
    unique=("shipment_number",),
    references=(
        ("order_id", "freight_orders"), ("vehicle_id", "vehicles"),
        ("driver_id", "drivers"), ("route_id", "delivery_routes"),
    ),
    max_length={"shipment_number": 50, "status": 50},
    status_columns=("status",),
)

DELIVERIES = TableSpec(
    name="deliveries",
    schema=_struct(
        ("delivery_id", LONG), ("shipment_id", LONG), ("recipient_name", STR),
        ("recipient_phone", STR), ("recipient_address", STR), ("recipient_city", STR),
        ("delivery_time", TS), ("signature_required", BOOL), ("signature_obtained", BOOL),
        ("signature_date", TS), ("delivery_notes", STR), ("status", STR), ("attempts", INT),
        ("created_at", TS), ("updated_at", TS),
    ),
    key="delivery_id",
    required=("shipment_id", "recipient_name", "recipient_phone", "recipient_address", "recipient_city", "status"),
    references=(("shipment_id", "shipments"),),
    max_length={
        "recipient_name": 255, "recipient_phone": 20, "recipient_address": 255,
        "recipient_city": 100, "status": 50,
    },
    status_columns=("status",),
)

STATUS_EVENTS_SCHEMA = _struct(
    ("seq", LONG), ("ts", TS), ("order_id", LONG), ("shipment_id", LONG),
    ("delivery_id", LONG), ("status", STR),
)

API_REQUESTS_SCHEMA = _struct(
    ("request_id", LONG), ("received_at", TS), ("method", STR), ("path", STR), ("body", STR),
)

#: The nine operational tables, parents before children (the load order).
OPERATIONAL: tuple[TableSpec, ...] = (
    EMPLOYEES, CUSTOMERS, DRIVERS, VEHICLES, WAREHOUSES, DELIVERY_ROUTES,
    FREIGHT_ORDERS, SHIPMENTS, DELIVERIES,
)

SPECS: dict[str, TableSpec] = {spec.name: spec for spec in OPERATIONAL}

#: Every table a snapshot folder holds: the nine operational tables and the two feeds.
ALL_SCHEMAS: dict[str, T.StructType] = {
    **{spec.name: spec.schema for spec in OPERATIONAL},
    "status_events": STATUS_EVENTS_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
}
