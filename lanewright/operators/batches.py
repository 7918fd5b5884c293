"""Split a DataFrame into batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.logic import all_of


def split_by_range(df: DataFrame, column: str, num_batches: int = 3) -> list[DataFrame]:
    """Split on equal-width ranges of a non-null time or integer column. Each row is in exactly one batch."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value:
        return [df]
    # Pass boundaries as strings so that timezone-naive timestamps are not interpreted as local time.
    split_points = (
        min_value + (max_value - min_value) * i // num_batches
        for i in range(1, num_batches)
    )
    boundaries = [
        F.lit(str(point)).cast(df.schema[column].dataType) for point in split_points
    ]
    lower_filters = [[], *([F.col(column) > boundary] for boundary in boundaries)]
    upper_filters = [*([F.col(column) <= boundary] for boundary in boundaries), []]
    return [
        df.where(all_of(lower + upper))
        for lower, upper in zip(lower_filters, upper_filters)
    ]
