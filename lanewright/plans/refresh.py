"""Incrementally refresh a star schema from later exports without rereading the raw table.

Only updated loads are restaged, and only their old and new lanes, shippers and carriers are rebuilt. Other fact rows
are recomputed once, because a changed median or outlier bound can affect them too. The result matches a full rebuild.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.logic import sum_columns, any_of
from lanewright.operators.key_sets import KeySet
from lanewright.operators.reshape import alias_columns
from lanewright.plans.merge import get_latest_updates
from lanewright.plans.publish import Release, Warehouse, keep_busy_lanes
from lanewright.quality.suite import all_checks, quality_report, update_checks
from lanewright.session import run_concurrently
from lanewright.sources.filesystem import ScratchDir
from lanewright.warehouse import dimensions
from lanewright.warehouse.enrichment import (
    impute_mileage,
    lane_median_mileage,
    filter_fact_eligible,
)
from lanewright.warehouse.fact import (
    FACT_COLUMNS,
    derive_load_measures,
    fact_load,
    sort_partitions_by_delivery,
)
from lanewright.warehouse.outliers import (
    OUTLIER_FLAGS,
    flag_price_outliers,
    price_outlier_bounds,
)
from lanewright.warehouse.star import StoredStar, stage_with_keys

_APPLIED_UPDATES_TABLE = "applied_updates"
_REFRESHED_DIMENSION_KEYS = ("lane_id", "shipper_id", "carrier_id")
# Columns compared to detect changes in loads without an update. Price per mile is omitted as it derives from mileage.
_CHANGE_DETECTION_COLUMNS = (
    "mileage",
    "mileage_imputed_flag",
    "mileage_unresolved_flag",
    *OUTLIER_FLAGS,
)
_RECOMPUTED_COLUMNS = (*_CHANGE_DETECTION_COLUMNS, "book_price_per_mile")


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the quality-checked release and one row per load whose fact row changed."""

    release: Release
    changes: DataFrame


def refresh_star(
    warehouse: Warehouse, updates: DataFrame, base: StoredStar | None = None
) -> RefreshResult:
    """Apply updates to ``base`` (default: the current star schema) using the settings it was built with.

    Each release stores the latest update per load, so late-arriving older versions are ignored and refreshes are
    idempotent. The new tables go through the standard quality checks. The raw table is unchanged, so its counts
    are carried over, and check failures in the updates are reported under the relation ``load_updates``.
    """
    spark = warehouse.spark
    base_star = base or warehouse.current()
    draft = warehouse.draft()
    with ScratchDir(spark) as scratch:
        if _APPLIED_UPDATES_TABLE in base_star.stored:
            incoming_updates = scratch.keep(get_latest_updates(updates))
            updated_ids = KeySet(incoming_updates, "load_id", scratch.keep)
            latest_updates = updated_ids.inside(
                draft.keep(
                    _APPLIED_UPDATES_TABLE,
                    get_latest_updates(
                        base_star.stored[_APPLIED_UPDATES_TABLE].unionByName(
                            incoming_updates
                        )
                    ),
                )
            )
        else:
            latest_updates = draft.keep(
                _APPLIED_UPDATES_TABLE, get_latest_updates(updates)
            )
            updated_ids = KeySet(latest_updates, "load_id", scratch.keep)
        restaged = scratch.keep(stage_with_keys(latest_updates))
        staged = draft.keep(
            "stg_loads", updated_ids.outside(base_star.stg_loads).unionByName(restaged)
        )
        affected_keys = scratch.keep(
            updated_ids.inside(base_star.stg_loads)
            .unionByName(restaged)
            .select(*_REFRESHED_DIMENSION_KEYS)
        )
        filters = run_concurrently(
            spark,
            lambda key: KeySet(affected_keys, key, scratch.keep),
            _REFRESHED_DIMENSION_KEYS,
        )
        filters_by_key = dict(zip(_REFRESHED_DIMENSION_KEYS, filters))
        grouped_loads = dimensions.group_loads_by_dimension(staged, scratch)

        def refresh_table(
            name: str,
            key: str,
            build: Callable[[DataFrame], DataFrame],
            loads: DataFrame,
        ) -> DataFrame:
            # Filter false positives are harmless: an unaffected key is rebuilt from all its loads with the same result.
            return (
                filters_by_key[key]
                .ruled_out(base_star.stored[name])
                .unionByName(build(filters_by_key[key].candidates(loads)))
            )

        build_dim_lane = partial(dimensions.dim_lane, states=base_star.state_names)
        table_builders = {
            "int_price_outlier_bounds": lambda: price_outlier_bounds(
                staged, base_star.settings
            ),
            "lane_medians": lambda: refresh_table(
                "lane_medians", "lane_id", lane_median_mileage, staged
            ),
            "dim_lane": lambda: refresh_table(
                "dim_lane", "lane_id", build_dim_lane, staged
            ),
            "dim_shipper": lambda: refresh_table(
                "dim_shipper",
                "shipper_id",
                dimensions.dim_shipper,
                grouped_loads["shipper_id"],
            ),
            "dim_carrier": lambda: refresh_table(
                "dim_carrier",
                "carrier_id",
                dimensions.dim_carrier,
                grouped_loads["carrier_id"],
            ),
            "dim_equipment": lambda: dimensions.dim_equipment(
                grouped_loads["equipment_id"]
            ),
            "dim_date": lambda: dimensions.dim_date(
                filter_fact_eligible(grouped_loads["equipment_id"]),
                dimensions.MILESTONE_RANGE_COLUMNS,
            ),
            "state_names": lambda: base_star.state_names,
        }
        run_concurrently(
            spark, lambda name: draft.keep(name, table_builders[name]()), table_builders
        )
        keep_busy_lanes(draft, grouped_loads["lane_id"])
        lanes_to_impute = (
            grouped_loads["lane_id"]
            .where("needs_median")
            .select("lane_id")
            .hint("merge")
        )
        medians = scratch.keep(
            draft["lane_medians"].join(lanes_to_impute, "lane_id", "left_semi")
        )
        bounds = draft["int_price_outlier_bounds"]
        draft.keep_all(
            _refresh_fact(
                base_star.fact_load, updated_ids, restaged, medians, bounds, scratch
            )
        )

    checks = [
        check
        for check in all_checks(StoredStar(draft), updates, base_star.settings)
        if check.relation != "raw_loads"
    ]
    raw_check_results = base_star.stored["quality_report"].where(
        "relation = 'raw_loads'"
    )
    report = quality_report(spark, checks + update_checks(updates)).unionByName(
        raw_check_results
    )
    return RefreshResult(
        warehouse.decide(draft, report, base_star.settings), draft["fact_changes"]
    )


def _refresh_fact(
    fact: DataFrame,
    updated_ids: KeySet,
    restaged: DataFrame,
    medians: DataFrame,
    bounds: DataFrame,
    scratch: ScratchDir,
) -> dict[str, DataFrame]:
    """Build the refreshed fact table and its change set in two passes over the existing table.

    The first resolves rows that an update or recomputation may change. The second copies the rest without a shuffle.
    """
    recomputed = updated_ids.mark_candidates(
        _recompute_mileage_and_outliers(fact, medians, bounds), "may_have_update"
    )
    may_have_changed = F.col("may_have_update") | F.col("moved")
    original_columns = [
        F.col(f"old_{name}" if name in _RECOMPUTED_COLUMNS else name).alias(name)
        for name in FACT_COLUMNS
    ]
    updated_facts = fact_load(impute_mileage(restaged, medians), bounds)

    # A load excluded by its update has no new fact row, so only the updated ids distinguish it from a non-updated load.
    candidates = recomputed.where(may_have_changed).join(
        updated_ids.keys.withColumn("replaced", F.lit(True)), "load_id", "left"
    )
    versions = {
        "old": F.struct(*original_columns),
        "rescored": F.when(F.isnull("replaced"), F.struct(*FACT_COLUMNS)),
    }
    joined = candidates.select("load_id", *alias_columns(versions)).join(
        _pack_fact_columns(updated_facts, "fresh"), "load_id", "full"
    )
    change_columns = _build_change_columns(
        F.col("old"), F.coalesce("rescored", "fresh"), has_update=F.isnull("rescored")
    )
    compared = scratch.keep(joined.select("load_id", *change_columns, "rescored"))

    rewritten = (
        compared.where("NOT has_update").select("rescored.*").unionByName(updated_facts)
    )
    return {
        "fact_load": recomputed.where(~may_have_changed)
        .select(*original_columns)
        .unionByName(sort_partitions_by_delivery(rewritten)),
        "fact_changes": compared.where("change IS NOT NULL").drop("rescored"),
    }


def _pack_fact_columns(fact: DataFrame, name: str) -> DataFrame:
    return fact.select("load_id", F.struct(*FACT_COLUMNS).alias(name))


def _recompute_mileage_and_outliers(
    fact: DataFrame, medians: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Recompute fact rows with new medians and bounds, keeping ``old_`` values and flagging changes in ``moved``."""
    was_imputed = F.col("mileage_imputed_flag")
    reset_columns = {
        **{f"old_{name}": F.col(name) for name in _RECOMPUTED_COLUMNS},
        "mileage": F.when(was_imputed, 0).otherwise(F.col("mileage")),
        "zero_mileage_active_flag": was_imputed | F.col("mileage_unresolved_flag"),
    }
    recomputed = flag_price_outliers(
        derive_load_measures(impute_mileage(fact.withColumns(reset_columns), medians)),
        bounds,
    )
    return recomputed.withColumn(
        "moved",
        any_of(
            F.expr(f"NOT {name} <=> old_{name}") for name in _CHANGE_DETECTION_COLUMNS
        ),
    )


def _build_change_columns(old: Column, new: Column, has_update: Column) -> list[Column]:
    """Build the columns that compare two versions of a fact row. ``change`` is null if they are equal."""
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .when(~old.eqNullSafe(new), "updated")
    )
    output_columns = {"change": change_type, "has_update": has_update}
    for column in ("book_price", "mileage"):
        output_columns |= {f"old_{column}": old[column], f"new_{column}": new[column]}
    for side, row in {"old": old, "new": new}.items():
        output_columns[f"{side}_outlier_flags"] = sum_columns(
            row[flag].cast("int") for flag in OUTLIER_FLAGS
        )
    return alias_columns(output_columns)
