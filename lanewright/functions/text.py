"""String helpers. *Trimming* removes surrounding spaces only; *stripping* removes surrounding Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"


def quoted(name: str) -> str:
    """Quote an identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def blank_to_null(text: Column | str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_white_space(text: Column) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


def first_part(text: Column, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, 1)


def second_part(text: Column, separator: str) -> Column:
    """Return the second delimited field, or an empty string if there is no separator.

    Equivalent to ``split_part``, but avoids compiling a regex for every row.
    """
    remainder = F.substr(
        text, F.length(first_part(text, separator)) + (len(separator) + 1)
    )
    return first_part(remainder, separator)
