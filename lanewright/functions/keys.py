"""Deterministic hash keys, so full builds and refreshes produce the same keys without a lookup."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewright.functions.text import quoted


@cache
def surrogate_key(*columns: str) -> Column:
    """Build a non-null 128-bit surrogate key from the given string columns.

    Values are length-prefixed so they cannot collide with the null marker or the delimiter.
    """
    parts = (
        F.coalesce(
            F.concat(F.octet_length(column).cast("string"), F.lit(":"), F.col(column)),
            F.lit("null"),
        )
        for column in columns
    )
    return F.md5(F.concat_ws("|", *parts))


def fingerprint(*columns: str) -> list[Column]:
    """Return two 64-bit hashes of columns of any type. Null flags are included because ``xxhash64`` skips nulls."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(f"_fingerprint_{seed}")
        for seed in (1, 2)
    ]
