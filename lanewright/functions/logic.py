"""Boolean helpers for working with SQL's three-valued logic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    return F.array_remove(
        F.array(
            *(
                F.when(condition, label).otherwise("")
                for label, condition in cases.items()
            )
        ),
        "",
    )
