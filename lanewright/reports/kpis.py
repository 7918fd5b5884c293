"""KPI tables for the report's visuals: cards, bar charts, maps, a trend, leaderboards and a matrix.

The optional ``filters`` argument represents the slicer selection: a mapping from axis names to allowed values.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.logic import all_of, any_of
from lanewright.operators.ranking import rank_rows, top_rows
from lanewright.operators.reshape import (
    aggregate_rows,
    stack,
    union_all,
    with_global_aggregates,
)
from lanewright.reports import measures
from lanewright.warehouse.dimensions import with_state_name
from lanewright.warehouse.outliers import OUTLIER_FLAGS
from lanewright.warehouse.star import Star

Filters = Mapping[str, Sequence[Any]]

NO_AXIS = "none"
# User-selectable axes, grouped so that all axes in a group share a single aggregation of the loads.
_AXIS_GROUPS = (
    (NO_AXIS, "equipment_type", "year", "month"),
    ("lane", "pickup_state", "pickup_city", "delivery_state", "delivery_city"),
    ("shipper_name",),
    ("carrier_name",),
)
AXES = tuple(axis for group in _AXIS_GROUPS for axis in group)
ENTITIES = {"lane": "lane", "shipper": "shipper_name", "carrier": "carrier_name"}


def _validate_choices(selected: Sequence[str], allowed: Sequence[str]) -> None:
    if unknown := [name for name in selected if name not in allowed]:
        raise ValueError(f"Unknown choice {unknown}; choose from {list(allowed)}.")


def _build_filter_conditions(filters: Filters) -> dict[str, Column]:
    def null_safe_isin(axis: str, values: Sequence[Any]) -> Column:
        in_values = F.col(axis).isin([value for value in values if value is not None])
        return (
            in_values | F.isnull(axis)
            if any(value is None for value in values)
            else in_values
        )

    return {axis: null_safe_isin(axis, values) for axis, values in filters.items()}


def filter_loads(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return the loads that match the filters. ``None`` in a value list matches nulls."""
    return (
        star.restrict(star.loads, _build_filter_conditions(filters))
        if filters
        else star.loads
    )


def _sums_by(star: Star, axes: Sequence[str], filters: Filters | None) -> DataFrame:
    return star.totals(
        filter_loads(star, filters).withColumn(NO_AXIS, F.lit("all")),
        axes,
        measures.sums(),
    )


def _sums_by_each(
    star: Star, groupings: Sequence[Sequence[str]], filters: Filters | None
) -> list[DataFrame]:
    return star.totals_by_each(
        filter_loads(star, filters).withColumn(NO_AXIS, F.lit("all")),
        groupings,
        measures.sums(),
    )


def top_name_by_load_count(star: Star, axis: str) -> Column:
    """Return the non-empty name with the most loads as a scalar subquery, usable as a filter value."""
    counts_df = star.totals(star.loads, [axis], {"loads": F.count("*")}).where(
        F.col(axis) != ""
    )
    return counts_df.orderBy(F.desc("loads"), axis).limit(1).select(axis).scalar()


def kpi_cards(star: Star, selections: Mapping[str, Filters]) -> DataFrame:
    """Compute the measures for each named slicer selection in a single pass."""
    loads_df = star.attach(
        star.loads, [axis for filters in selections.values() for axis in filters]
    )
    flags = {
        f"_in_{i}": all_of(_build_filter_conditions(filters).values())
        for i, filters in enumerate(selections.values())
    }
    card_aggs = (
        {"selection": name, **measures.sums(F.col(flag))}
        for name, flag in zip(selections, flags)
    )
    return measures.finalize_measures(
        aggregate_rows(loads_df.withColumns(flags), card_aggs), ["selection"]
    )


def kpi_by_axis(
    star: Star, axes: Sequence[str] = AXES, filters: Filters | None = None
) -> DataFrame:
    """Compute the measures per ``axis`` and ``axis_value``. Nulls are kept, so each axis counts every load once."""
    _validate_choices(axes, AXES)
    groupings = [
        group_axes
        for group in _AXIS_GROUPS
        if (group_axes := [axis for axis in group if axis in axes])
    ]
    axis_dfs = []
    for group_axes, sums_df in zip(groupings, _sums_by_each(star, groupings, filters)):
        projections = (
            {"axis": axis, "axis_value": F.col(axis).cast("string")}
            for axis in group_axes
        )
        df = stack(sums_df, projections, keep=measures.ADDITIVE_MEASURES)
        axis_dfs.append(
            df.groupBy("axis", "axis_value").agg(*measures.rollup_sums())
            if len(group_axes) > 1
            else df
        )
    return measures.finalize_measures(union_all(axis_dfs), ["axis", "axis_value"])


def kpi_by_state(star: Star, filters: Filters | None = None) -> DataFrame:
    """Compute the measures per pickup state and per delivery state, including state names."""
    pairs_df = _sums_by(star, ["pickup_state", "delivery_state"], filters)
    sides = (
        {"side": side, "state": F.col(f"{side}_state")}
        for side in ("pickup", "delivery")
    )
    states_df = (
        stack(pairs_df, sides, keep=measures.ADDITIVE_MEASURES)
        .groupBy("side", "state")
        .agg(*measures.rollup_sums())
    )
    return measures.finalize_measures(
        with_state_name(states_df, star.state_names, "state"),
        ["side", "state", "state_name"],
    )


def kpi_monthly_with_baselines(
    star: Star, measure: str = "total_book_price", filters: Filters | None = None
) -> DataFrame:
    """Compute the measures per delivery month, with the mean, median and p90 of ``measure`` across months."""
    _validate_choices([measure], measures.MEASURES)
    monthly_df = measures.finalize_measures(
        _sums_by(star, ["year", "month"], filters).where("year IS NOT NULL"),
        ["year", "month"],
    )
    value = F.col(measure).cast("double")
    return with_global_aggregates(
        monthly_df,
        {
            "baseline_mean": F.avg(value),
            "baseline_median": F.median(value),
            "baseline_p90": F.percentile(value, 0.9),
        },
    )


def kpi_monthly_by_lane_type(star: Star) -> DataFrame:
    """Compute the measures per delivery month and lane type, with counts of imputed and outlier loads."""
    quality_aggs = {
        "imputed_loads": F.count_if("mileage_imputed_flag"),
        "outlier_loads": F.count_if(any_of(map(F.col, OUTLIER_FLAGS))),
    }
    sums_df = star.totals(
        star.fact_load, ["year_month", "lane_type"], {**measures.sums(), **quality_aggs}
    )
    return measures.finalize_measures(
        sums_df, [F.col("year_month").alias("month"), "lane_type"], list(quality_aggs)
    )


def kpi_leaderboards(
    star: Star,
    measure: str = "delivered_loads",
    entities: Sequence[str] = tuple(ENTITIES),
    ascending: bool = False,
    k: int | None = None,
    min_loads: int = 0,
    filters: Filters | None = None,
) -> DataFrame:
    """Rank lanes, shippers and carriers by a measure, optionally keeping only the top ``k`` of each.

    Entities with fewer than ``min_loads`` delivered loads are excluded. Nulls sort last, and ties are broken by name.
    """
    _validate_choices([measure], measures.MEASURES)
    _validate_choices(entities, list(ENTITIES))
    order_by = [
        F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure),
        F.asc_nulls_last("name"),
    ]
    entity_dfs = []
    for entity, sums_df in zip(
        entities,
        _sums_by_each(star, [[ENTITIES[entity]] for entity in entities], filters),
    ):
        keys = [F.lit(entity).alias("entity"), F.col(ENTITIES[entity]).alias("name")]
        entity_dfs.append(
            measures.finalize_measures(sums_df, keys).where(
                F.col("delivered_loads") >= min_loads
            )
        )
    if k is None:
        ranked_df = rank_rows(union_all(entity_dfs), ["entity"], order_by)
    else:
        ranked_df = union_all(
            top_rows(entity_df, order_by, k) for entity_df in entity_dfs
        )
    return ranked_df.select(
        "entity", "name", F.col("position").cast("bigint"), *measures.MEASURES
    )


def rollup_flag_name(axis: str) -> str:
    """Return the name of the flag column that marks totals across an axis, such as ``all_years``."""
    return f"all_{axis[:-1]}ies" if axis.endswith("y") else f"all_{axis}s"


def kpi_matrix(
    star: Star,
    row_axes: Sequence[str],
    column_axis: str,
    filters: Filters | None = None,
) -> DataFrame:
    """Cross-tabulate one or two row axes against a column axis, with subtotals and totals, as one row per cell.

    ``row_level`` and a flag such as ``all_years`` distinguish totals from cells with a null axis value.
    """
    axes = [*row_axes, column_axis]
    _validate_choices(axes, AXES)
    if len(row_axes) not in (1, 2) or len(set(axes)) < len(axes):
        raise ValueError(
            "A matrix needs one or two row axes and a column axis, all different."
        )
    grouping_sets = [
        [*row_axes[:depth], *cols]
        for depth in range(len(row_axes) + 1)
        for cols in ([column_axis], [])
    ]
    subtotal_label = (
        row_axes[0].removeprefix("pickup_").removeprefix("delivery_").split("_")[0]
        + "_total"
    )
    row_level = F.when(F.grouping(row_axes[0]) == 1, "grand_total").when(
        F.grouping(row_axes[-1]) == 1, subtotal_label
    )
    rollup_flag = rollup_flag_name(column_axis)
    cells_df = (
        _sums_by(star, axes, filters)
        .groupingSets(grouping_sets, *axes)
        .agg(
            row_level.otherwise("detail").alias("row_level"),
            (F.grouping(column_axis) == 1).alias(rollup_flag),
            *measures.rollup_sums(),
        )
    )
    return measures.finalize_measures(
        cells_df, ["row_level", *row_axes, rollup_flag, column_axis]
    )
