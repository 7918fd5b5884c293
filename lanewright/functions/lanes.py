"""Parse and validate lanes with the expected format ``City,ST -> City,ST``."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewright.functions.logic import all_of, first_matching_label, is_true
from lanewright.functions.text import WHITE_SPACE, first_part, is_missing, second_part

SEPARATOR = " -> "
_CITY_PATTERN = r"\A[^0-9]++\z"
_STATE_PATTERN = r"\A[A-Z]{2}\z"
_NORMALIZED_LOCATION_PATTERN = r"[A-Z][^,0-9>]*+,[A-Z][A-Z]"

# Lenient pattern for profiling: letters, whitespace, commas, periods and hyphens around an arrow or a dash.
# The dash is matched with a lookahead because it is also an allowed character and would backtrack on long strings.
_ALLOWED_CHARS = rf"[A-Za-z{WHITE_SPACE},.\-]"
LOOSE_LANE_PATTERN = (
    rf"(?s)\A(?:{_ALLOWED_CHARS}+->{_ALLOWED_CHARS}++|(?=.+-.){_ALLOWED_CHARS}++)\z"
)


@cache
def lane_parts(lane_column: str = "lane") -> dict[str, Column]:
    """Parse the pickup and delivery city and state. Missing parts become empty strings; extra parts are ignored."""
    locations = {
        "pickup": first_part(F.col(lane_column), SEPARATOR),
        "delivery": second_part(F.col(lane_column), SEPARATOR),
    }
    parts = {}
    for side, location in locations.items():
        parts[f"{side}_city"] = F.trim(first_part(location, ","))
        parts[f"{side}_state"] = F.upper(F.trim(second_part(location, ",")))
    return parts


@cache
def lane_is_invalid(lane_column: str | None = None) -> Column:
    """Return true unless both parsed cities are non-empty and digit-free and both parsed states are two letters.

    ``lane_column`` only enables a fast path: lanes already in normalized form pass without being parsed.
    """
    patterns = {
        "pickup_city": _CITY_PATTERN,
        "pickup_state": _STATE_PATTERN,
        "delivery_city": _CITY_PATTERN,
        "delivery_state": _STATE_PATTERN,
    }
    is_valid = all_of(F.col(part).rlike(pattern) for part, pattern in patterns.items())
    return ~is_true(
        F.col(lane_column).rlike(
            rf"\A{_NORMALIZED_LOCATION_PATTERN}{SEPARATOR}{_NORMALIZED_LOCATION_PATTERN}\z"
        )
        | is_valid
        if lane_column
        else is_valid
    )


def lane_validation_error(lane_column: str) -> Column:
    """Return the first validation error for a parsed lane. A digit in a city name has no message and yields null."""
    return first_matching_label(
        {
            "lane is null or blank": is_missing(lane_column),
            f'missing "{SEPARATOR}" separator': ~F.col(lane_column).contains(SEPARATOR),
            "empty city": (F.col("pickup_city") == "") | (F.col("delivery_city") == ""),
            "pickup state is not 2 letters": ~F.col("pickup_state").rlike(
                _STATE_PATTERN
            ),
            "delivery state is not 2 letters": ~F.col("delivery_state").rlike(
                _STATE_PATTERN
            ),
        }
    )


def lane_type() -> Column:
    """Classify a parsed lane as intrastate or interstate."""
    return F.when(
        F.col("pickup_state") == F.col("delivery_state"), "intrastate"
    ).otherwise("interstate")
