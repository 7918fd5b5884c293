"""Tests for enrichment and the fact and dimension tables against hand-computed results."""

from decimal import Decimal

from lanewright.audits.cleaning import exclusions_by_reason
from lanewright.functions.keys import surrogate_key
from lanewright.warehouse.star import build_star
from tests.support import by_key, make_df, loads

DELIVERY_BEFORE_PICKUP = {"delivery_date": "2024-01-01 23:00:00"}


def test_surrogate_key_distinguishes_nulls_empty_strings_and_embedded_delimiters(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None)]
    pairs += [("null", "a"), ("a|1:b", "c"), ("a", "b|1:c")]
    keys_df = make_df(spark, "x string, y string", pairs).select(
        surrogate_key("x", "y")
    )
    assert keys_df.dropna().distinct().count() == len(pairs)


def test_zero_mileage_is_imputed_with_lane_median_of_active_loads(spark):
    def make_lane_rows(city, *rows):
        return [{"lane": f"{city},TX -> Bel,TX", **row} for row in rows]

    cancelled = {"load_was_cancelled": True}
    raw_df = loads(
        spark,
        *make_lane_rows(
            "Aby",
            {"mileage": 100},
            {"mileage": 200},
            {"mileage": 900, **cancelled},
            {"mileage": -5},
        ),
        *make_lane_rows(
            "Aby",
            {"load_id": "active", "mileage": 0},
            {"load_id": "cancelled", "mileage": 0, **cancelled},
        ),
        *make_lane_rows(
            "Aby", {"load_id": "no status", "mileage": 0, "load_was_cancelled": None}
        ),
        *make_lane_rows("Aby", {"load_id": "missing", "mileage": None}),
        *make_lane_rows(
            "Cor",
            {"mileage": 100},
            {"mileage": 300, **DELIVERY_BEFORE_PICKUP},
            {"load_id": "with excluded", "mileage": 0},
        ),
        *make_lane_rows(
            "Dal",
            {"mileage": 100},
            {"mileage": 100.01},
            {"load_id": "half a cent", "mileage": 0},
        ),
        *make_lane_rows("Eld", {"load_id": "alone", "mileage": 0}),
    )
    enriched_df = build_star(raw_df).int_loads_unique.where("load_id NOT LIKE 'L%'")
    assert by_key(
        enriched_df,
        "load_id",
        "mileage_final",
        "mileage_imputed_flag",
        "mileage_unresolved_flag",
    ) == {
        "active": (150, True, False),
        "cancelled": (0, False, False),
        "no status": (0, False, False),
        "missing": (None, False, False),
        "with excluded": (200, True, False),
        "half a cent": (Decimal("100.01"), True, False),
        "alone": (0, False, True),
    }
