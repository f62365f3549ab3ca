"""Column expressions for delivery timing.

``days_difference`` is the promised calendar date minus the arrival calendar date,
so positive means early; time of day never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = "order_purchase_timestamp"
CARRIER = "order_delivered_carrier_date"
ARRIVAL = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"

ON_TIME, LATE, SUPER_LATE, NOT_DELIVERED = "On Time", "Late", "Super Late", "Not Delivered"
STATUS_ORDER = [ON_TIME, LATE, SUPER_LATE, NOT_DELIVERED]

# Delay bins of delivered orders: (label, order, lower bound of days_difference inclusive).
DELAY_BINS = [
    ("8+ days early", 1, 8),
    ("1–7 days early", 2, 1),
    ("On the promised day", 3, 0),
    ("1–5 days late", 4, -5),
    ("6–10 days late", 5, -10),
    ("11+ days late", 6, None),
]


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))


def is_delivered() -> Column:
    return (F.col("order_status") == "delivered") & F.col(ARRIVAL).isNotNull() & F.col(PROMISED).isNotNull()


def days_difference() -> Column:
    return days_between(ARRIVAL, PROMISED)


def delivery_status(delivered: Column, dd: Column) -> Column:
    return (
        F.when(~delivered, F.lit(NOT_DELIVERED))
        .when(dd >= 0, F.lit(ON_TIME))
        .when(dd >= -5, F.lit(LATE))
        .otherwise(F.lit(SUPER_LATE))
    )


def status_order(status: Column) -> Column:
    expr = None
    for i, s in enumerate(STATUS_ORDER, start=1):
        expr = F.when(status == s, F.lit(i)) if expr is None else expr.when(status == s, F.lit(i))
    return expr


def delay_bin(dd: Column) -> tuple[Column, Column]:
    """(label, order) of the delay bin of ``dd``."""
    label = order = None
    for name, idx, lower in DELAY_BINS:
        if lower is None:
            label, order = label.otherwise(F.lit(name)), order.otherwise(F.lit(idx))
        elif label is None:
            label, order = F.when(dd >= lower, F.lit(name)), F.when(dd >= lower, F.lit(idx))
        else:
            label, order = label.when(dd >= lower, F.lit(name)), order.when(dd >= lower, F.lit(idx))
    return label, order


def rate(flag: Column) -> Column:
    """Share of true values among non-null ``flag`` values."""
    return F.avg(flag.cast("int"))
