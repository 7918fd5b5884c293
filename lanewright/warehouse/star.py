"""A single interface to the star schema, either derived lazily from raw data or read from stored tables.

Reports, audits and checks accept a :class:`Star` and work with either implementation.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.calendar import year_month
from lanewright.functions.lanes import lane_type
from lanewright.functions.logic import all_of
from lanewright.operators.joins import Lookup
from lanewright.operators.reshape import alias_columns
from lanewright.session import run_concurrently
from lanewright.settings import DEFAULTS, Settings
from lanewright.sources.filesystem import materialize, scratch_path
from lanewright.sources.states import north_american_states
from lanewright.sources.tables import TableSet
from lanewright.warehouse import dimensions, enrichment, outliers, staging
from lanewright.warehouse.fact import derive_load_measures, fact_load

DIMENSION_TABLES = (
    "dim_lane",
    "dim_shipper",
    "dim_carrier",
    "dim_equipment",
    "dim_date",
)
ANALYTICS_TABLES = ("fact_load", *DIMENSION_TABLES)
BASELINE_TABLES = ("lane_medians", "int_price_outlier_bounds")
STORED_TABLES = (*ANALYTICS_TABLES, *BASELINE_TABLES, "state_names", "stg_loads")


class _Dimension(NamedTuple):
    """A dimension's table name and attributes. Like the key, the first attribute uniquely identifies a member."""

    table: str
    attributes: Sequence[str]


_DIMENSIONS = {
    "lane_id": _Dimension("dim_lane", dimensions.LANE_ATTRIBUTES),
    "shipper_id": _Dimension("dim_shipper", ["shipper_name"]),
    "carrier_id": _Dimension("dim_carrier", ["carrier_name"]),
    "equipment_id": _Dimension("dim_equipment", ["equipment_type"]),
}
_KEY_BY_ATTRIBUTE = {
    attribute: key
    for key, dimension in _DIMENSIONS.items()
    for attribute in dimension.attributes
}

# Attributes of the delivery date, which are cheaper to compute than to look up.
_CALENDAR_ATTRIBUTES = {"year": F.year, "month": F.month, "year_month": year_month}


class Star:
    """The warehouse tables, with helpers to join, filter and aggregate fact rows by dimension attributes.

    Attributes:
        stg_loads: One row per load with its flags, dimension keys and exclusion reasons.
        imputed_loads: ``stg_loads`` with imputed mileage.
        int_loads_unique: ``imputed_loads`` with the lane median on every row.
        loads: The fact rows, possibly without the columns that depend on other loads (imputed mileage and outlier
            flags). Reports prefer it because a derived star can then skip computing the medians and bounds.
        measured_loads: ``loads`` with imputed mileage.
    """

    state_names: DataFrame
    stg_loads: DataFrame
    lane_medians: DataFrame
    int_price_outlier_bounds: DataFrame
    loads: DataFrame
    measured_loads: DataFrame
    fact_load: DataFrame
    dim_lane: DataFrame
    dim_shipper: DataFrame
    dim_carrier: DataFrame
    dim_equipment: DataFrame
    dim_date: DataFrame

    @cached_property
    def imputed_loads(self) -> DataFrame:
        return enrichment.impute_mileage(self.stg_loads, self.lane_medians)

    @cached_property
    def int_loads_unique(self) -> DataFrame:
        return enrichment.impute_mileage(
            self.stg_loads, self.lane_medians, show_median=True
        )

    @property
    def delivered(self) -> DataFrame:
        """The loads that were not cancelled, with or without a delivery date."""
        return self.loads.where("is_delivered")

    def tables(self, names: Sequence[str] = STORED_TABLES) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def for_many_passes(self, df: DataFrame) -> DataFrame:
        """Prepare a projection of one of this star's tables for repeated scans, materializing it if needed."""
        return df

    def busiest_lanes(self) -> DataFrame | None:
        """Return the lanes with the most staged loads and their ``count``, or ``None`` if not precomputed."""
        return None

    def attach(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Add attributes to fact rows, joining only the required dimensions. No rows are dropped or duplicated."""
        df = _with_calendar_attributes(df, attributes)
        for key, dim_df in self._lookups(df, attributes).items():
            df = Lookup(dim_df, key).join(df)
        return df

    def restrict(self, df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
        """Filter to the fact rows that satisfy every attribute's condition.

        Dimensions are filtered before the join, so a selective filter allows a broadcast even for a large dimension.
        """
        df = _with_calendar_attributes(df, list(conditions))
        df = df.where(
            all_of(
                condition
                for name, condition in conditions.items()
                if name in df.columns
            )
        )
        for key, dim_df in self._lookups(df, list(conditions)).items():
            predicate = all_of(
                conditions[name] for name in dim_df.columns if name != key
            )
            filtered_dim = dimensions.with_unknown_member(dim_df, key).where(predicate)
            df = Lookup(filtered_dim.select(key), key).join(df, "left_semi")
        return df

    def attach_calendar(
        self, df: DataFrame, date_col: str = "delivery_date"
    ) -> DataFrame:
        """Join fact rows to the date dimension on any of their five date columns."""
        return Lookup(self.dim_date, "date_day").join(
            df.withColumn("date_day", F.to_date(date_col))
        )

    def label(self, agg_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Add attributes to rows that are already aggregated by dimension key and therefore have no key skew."""
        for key, dim_df in self._lookups(agg_df, attributes).items():
            agg_df = agg_df.join(dim_df, key, "left")
        return agg_df

    def totals(
        self, df: DataFrame, group_by: Sequence[str], aggs: Mapping[str, Column]
    ) -> DataFrame:
        """Group fact rows by attributes and compute additive aggregates (sums or counts).

        Rows are pre-aggregated by dimension key, so a high-volume lane or shipper enters the join as a single row.
        """
        df = _with_calendar_attributes(df, group_by)
        return self._regroup(
            df.groupBy(*_resolve_grain(df, group_by)).agg(*alias_columns(aggs)),
            group_by,
            aggs,
        )

    def totals_by_each(
        self,
        df: DataFrame,
        groupings: Sequence[Sequence[str]],
        aggs: Mapping[str, Column],
    ) -> list[DataFrame]:
        """Compute :meth:`totals` for several groupings in a single pass. The groupings must not share a dimension."""
        df = _with_calendar_attributes(
            df, [name for group_by in groupings for name in group_by]
        )
        grains = [_resolve_grain(df, group_by) for group_by in groupings]
        grouping_index = F.coalesce(
            *(
                F.when(F.grouping(grain[0]) == 0, index)
                for index, grain in enumerate(grains)
            )
        )
        grouped = df.groupingSets(grains, *(name for grain in grains for name in grain))
        agg_df = materialize(
            grouped.agg(grouping_index.alias("_grouping"), *alias_columns(aggs))
        )
        return [
            self._regroup(
                agg_df.where(F.col("_grouping") == index).select(*grain, *aggs),
                group_by,
                aggs,
            )
            for index, (group_by, grain) in enumerate(zip(groupings, grains))
        ]

    def _regroup(
        self, agg_df: DataFrame, group_by: Sequence[str], agg_cols: Iterable[str]
    ) -> DataFrame:
        joined = self.label(agg_df, group_by)
        join_keys = {
            _KEY_BY_ATTRIBUTE[name] for name in group_by if name not in agg_df.columns
        }
        if all(_DIMENSIONS[key].attributes[0] in group_by for key in join_keys):
            return joined.select(*group_by, *agg_cols)
        return joined.groupBy(*group_by).agg(
            *(F.sum(name).alias(name) for name in agg_cols)
        )

    def _lookups(
        self, df: DataFrame, attributes: Sequence[str]
    ) -> dict[str, DataFrame]:
        missing: dict[str, list[str]] = {}
        for name in dict.fromkeys(attributes):
            if name not in df.columns:
                missing.setdefault(_KEY_BY_ATTRIBUTE[name], []).append(name)
        return {
            key: getattr(self, _DIMENSIONS[key].table).select(key, *names)
            for key, names in missing.items()
        }


def _resolve_grain(df: DataFrame, attributes: Sequence[str]) -> list[str]:
    """Return the grouping columns: attributes present in ``df``, and dimension keys for the rest."""
    return list(
        dict.fromkeys(
            name if name in df.columns else _KEY_BY_ATTRIBUTE[name]
            for name in attributes
        )
    )


def _with_calendar_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    missing = [
        name
        for name in attributes
        if name in _CALENDAR_ATTRIBUTES and name not in df.columns
    ]
    return (
        df.withColumns(
            {name: _CALENDAR_ATTRIBUTES[name]("delivery_date") for name in missing}
        )
        if missing
        else df
    )


class StoredStar(Star):
    """A star schema backed by stored tables."""

    def __init__(self, stored: TableSet):
        self.stored = stored

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STORED_TABLES:
            raise AttributeError(name)
        return self.stored[name]

    @property
    def loads(self) -> DataFrame:
        return self.fact_load

    measured_loads = loads

    def busiest_lanes(self) -> DataFrame | None:
        if "busy_lanes" not in self.stored:
            return None
        return self.stored["busy_lanes"].selectExpr("lane_id", "lane_loads AS count")

    @cached_property
    def settings(self) -> Settings:
        """The thresholds that the star was built with, or the defaults if none were stored."""
        return (
            Settings(**self.stored["settings"].first().asDict())
            if "settings" in self.stored
            else DEFAULTS
        )


class DerivedStar(Star):
    """A star schema computed from staged loads. Each table is built lazily on first access.

    The ``keep`` callback receives the name and DataFrame of each dimension and baseline table, and may materialize it.
    """

    def __init__(
        self,
        staged: DataFrame,
        states: DataFrame | None,
        settings: Settings,
        keep: Callable[[str, DataFrame], DataFrame],
    ):
        self.stg_loads = staged
        self._states = states
        self._settings = settings
        self._keep = keep

    def tables(self, names: Sequence[str] = STORED_TABLES) -> dict[str, DataFrame]:
        """Return the requested tables. Those that depend only on the staged loads are built as concurrent jobs."""
        required = {*names, *(BASELINE_TABLES if "fact_load" in names else ())}
        independent = [
            name for name in (*BASELINE_TABLES, *DIMENSION_TABLES) if name in required
        ]
        run_concurrently(
            self.stg_loads.sparkSession, lambda name: getattr(self, name), independent
        )
        return super().tables(names)

    def for_many_passes(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    @cached_property
    def state_names(self) -> DataFrame:
        return (
            north_american_states(self.stg_loads.sparkSession)
            if self._states is None
            else self._states
        )

    @cached_property
    def lane_medians(self) -> DataFrame:
        return self._keep(
            "lane_medians", enrichment.lane_median_mileage(self.stg_loads)
        )

    @cached_property
    def int_price_outlier_bounds(self) -> DataFrame:
        return self._keep(
            "int_price_outlier_bounds",
            outliers.price_outlier_bounds(self.stg_loads, self._settings),
        )

    @cached_property
    def loads(self) -> DataFrame:
        # Lane spelling varies by load. Drop the staged column so that "lane" resolves to the dimension's label.
        return (
            enrichment.filter_fact_eligible(self.stg_loads)
            .drop("lane")
            .withColumn("lane_type", lane_type())
        )

    @cached_property
    def measured_loads(self) -> DataFrame:
        return derive_load_measures(
            enrichment.impute_mileage(self.loads, self.lane_medians)
        )

    @cached_property
    def fact_load(self) -> DataFrame:
        bounds = self.tables(BASELINE_TABLES)["int_price_outlier_bounds"]
        return fact_load(self.imputed_loads, bounds)

    @cached_property
    def dim_lane(self) -> DataFrame:
        return self._keep(
            "dim_lane", dimensions.dim_lane(self.stg_loads, self.state_names)
        )

    @cached_property
    def dim_shipper(self) -> DataFrame:
        return self._keep("dim_shipper", dimensions.dim_shipper(self.stg_loads))

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return self._keep("dim_carrier", dimensions.dim_carrier(self.stg_loads))

    @cached_property
    def dim_equipment(self) -> DataFrame:
        return self._keep("dim_equipment", dimensions.dim_equipment(self.stg_loads))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep("dim_date", dimensions.dim_date(self.loads))


def stage_with_keys(raw: DataFrame, reusable: bool = False) -> DataFrame:
    """Stage raw loads and add the enrichments that do not depend on other loads: surrogate keys and exclusions."""
    return (
        staging.stage(raw, reusable)
        .transform(enrichment.add_surrogate_keys)
        .transform(enrichment.tag_exclusions)
    )


def derive_star(
    raw: DataFrame, states: DataFrame | None = None, settings: Settings = DEFAULTS
) -> Star:
    """Return a star defined as a lazy plan over the raw data, for single-query reports."""
    return DerivedStar(stage_with_keys(raw), states, settings, keep=lambda _, df: df)


def build_star(
    raw: DataFrame, states: DataFrame | None = None, settings: Settings = DEFAULTS
) -> Star:
    """Return a star that writes its dimensions, medians and bounds to scratch space, for multi-query workloads."""
    scratch = TableSet(raw.sparkSession, scratch_path(raw.sparkSession))
    return DerivedStar(
        stage_with_keys(raw, reusable=True), states, settings, scratch.keep
    )
