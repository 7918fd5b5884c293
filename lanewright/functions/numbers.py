"""Arithmetic helpers that keep monetary values exact and return null on division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewright.schema import NUMBER, TOTAL


def exact(value: float) -> Column:
    """Convert a float to a decimal literal, so 0.01 is exact rather than the nearest double."""
    return F.lit(Decimal(str(value)))


def non_zero(value: Column) -> Column:
    """Replace zero with null so aggregates ignore it."""
    return F.when(value != 0, value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts, returning a double.

    Both are scaled to whole cents, which doubles represent exactly, so equal ratios are bitwise identical.
    """
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def proportion(count: Column, total: Column, scale: int) -> Column:
    """Return ``count / total``, rounded half up to ``scale`` decimal places."""
    return F.try_divide(count.cast("decimal(20,0)"), total).cast(
        DecimalType(1 + scale, scale)
    )


def percent(count: Column, total: Column, scale: int | None = None) -> Column:
    """Return a percentage as a decimal rounded half up to ``scale`` places, or an unrounded double by default."""
    if scale is None:
        return F.try_divide(count * 100.0, total)
    return F.try_divide(count.cast("decimal(17,0)") * 100, total).cast(
        DecimalType(3 + scale, scale)
    )


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return ratio(current - previous, previous) * 100


def total_or_zero(total: Column) -> Column:
    """Cast a monetary total to the reporting type, replacing the null from an empty sum with 0."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL)


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero.

    Casting to ten decimal places first removes floating-point error that could round a tie the wrong way.
    """
    return value.cast("decimal(38,10)").try_cast(NUMBER)
