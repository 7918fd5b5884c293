"""Load-level business rules and metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewright.functions.logic import is_true
from lanewright.functions.numbers import ratio
from lanewright.schema import DATE_RULES


def is_active() -> Column:
    """Return true for non-cancelled loads, also called *delivered*. A null status is neither active nor cancelled."""
    return is_true(~F.col("load_was_cancelled"))


def is_cancelled() -> Column:
    """Return true for cancelled loads, treating a null status as false."""
    return is_true(F.col("load_was_cancelled"))


def is_priced() -> Column:
    """Check that a load is active with the positive book price and mileage a rate per mile needs. Null if unknown."""
    return (
        ~F.col("load_was_cancelled")
        & (F.col("book_price") > 0)
        & (F.col("mileage") > 0)
    )


def rate_per_mile() -> Column:
    """Return book price divided by mileage, or null if mileage is zero."""
    return ratio(F.col("book_price"), F.col("mileage"))


def picked_up_after_delivery() -> Column:
    """Check whether pickup is strictly after delivery. Null if either timestamp is null."""
    return F.col("pickup_date") > F.col("delivery_date")


def delivered_on_time() -> Column:
    """Check whether delivery is at or before the appointment time. Null if either timestamp is null."""
    return F.col("delivery_date") <= F.col("delivery_appointment_time")


def date_order_failures(strict: bool = True) -> dict[str, Column]:
    """Return an out-of-order flag for each milestone pair. Equal timestamps pass when ``strict`` and fail otherwise."""
    return {
        rule: is_true(
            F.col(earlier) > F.col(later) if strict else F.col(earlier) >= F.col(later)
        )
        for rule, (earlier, later) in DATE_RULES.items()
    }
