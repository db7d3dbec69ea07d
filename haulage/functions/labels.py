"""Status and priority vocabularies.

Statuses and priorities are free text. Older application versions stored Russian labels;
they are mapped to their English equivalents by exact match. Every other value, including
case and spacing variants such as ``delivered`` or ``Delivered `` (trailing space), is kept
as stored, so a report shows it as a group of its own rather than guessing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Legacy Russian status labels and their English equivalents.
STATUS_LABELS = {
    "Ожидает": "Pending",
    "В пути": "In Transit",
    "Доставлено": "Delivered",
}

# Legacy Russian priority labels (two spellings of "normal") and their English equivalent.
PRIORITY_LABELS = {
    "Обычный": "Normal",
    "Обычная": "Normal",
}

# Documented vocabularies of each labelled column.
ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled", "In Transit")
SHIPMENT_STATUSES = ("Pending", "In Transit", "Delivered", "Delayed", "Failed")
DELIVERY_STATUSES = ("Pending", "In Transit", "Delivered", "Failed", "Reattempt")
PRIORITIES = ("Low", "Normal", "High", "Urgent")
VEHICLE_TYPES = ("Car", "Van", "Truck")

PENDING = "Pending"
IN_TRANSIT = "In Transit"
DELIVERED = "Delivered"
FAILED = "Failed"


def _mapped(col: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for legacy, english in mapping.items():
        expr = (F.when(col == legacy, F.lit(english)) if expr is None
                else expr.when(col == legacy, F.lit(english)))
    return expr.otherwise(col)


def normalize_status(col: Column | str) -> Column:
    """English status for a legacy label; any other value unchanged, null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return _mapped(col, STATUS_LABELS)


def normalize_priority(col: Column | str) -> Column:
    """English priority for a legacy label; any other value unchanged, null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return _mapped(col, PRIORITY_LABELS)


def with_normalized_status(df, column: str = "status"):
    """``df`` with its status column normalized in place (same name, same position)."""
    return df.withColumn(column, normalize_status(column))


def sql_normalize_status(column: str) -> str:
    """The same mapping as SQL text, for hand-written SQL over the tables."""
    whens = " ".join(f"WHEN {column} = '{k}' THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"(CASE {whens} ELSE {column} END)"


def sql_normalize_priority(column: str) -> str:
    whens = " ".join(f"WHEN {column} = '{k}' THEN '{v}'" for k, v in PRIORITY_LABELS.items())
    return f"(CASE {whens} ELSE {column} END)"
