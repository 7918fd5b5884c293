"""Calendar expressions for timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names in Brazilian Portuguese, the language of the report.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def month_name(month: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the full name for a 1-based month number, or null if the number is null."""
    return F.get(F.lit(list(names)), month - 1)


def month_label(month: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the capitalised three-letter abbreviation for a 1-based month number."""
    return month_name(month, [name[:3].capitalize() for name in names])


def hours_interval(hours: int) -> Column:
    """Build an interval of the given number of hours, for comparison with timestamp differences."""
    return F.make_dt_interval(hours=F.lit(hours))


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in unrounded wall-clock seconds.

    Avoids ``timestamp_diff``, which converts both timestamps to the session time zone and shifts any in a DST gap.
    """
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: str, end: str) -> Column:
    """Return ``end - start`` in unrounded wall-clock hours."""
    return seconds_between(start, end) / 3600
