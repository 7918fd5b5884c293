"""Monthly KPIs per shipper, maintained incrementally from a stream of load updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.calendar import year_month
from lanewright.functions.keys import surrogate_key
from lanewright.operators.reshape import alias_columns
from lanewright.plans.merge import (
    LATEST_FIRST_ORDER,
    with_null_version_columns,
    get_latest_updates,
)
from lanewright.reports import measures
from lanewright.sources.filesystem import ScratchDir
from lanewright.sources.upserts import UpsertTable
from lanewright.streaming import runner
from lanewright.warehouse.enrichment import tag_exclusions
from lanewright.warehouse.staging import flag_loads, stage, standardize

_GROUP_KEYS = ("month", "shipper_name")
# Track a non-null count for each monetary total, so that it reverts to null once all its values are retracted.
_VALUE_COUNTS = {
    total_col: f"{total_col}_values" for total_col in measures.MONETARY_MEASURES
}
_SUMS = ("loads", *measures.ADDITIVE_MEASURES, *_VALUE_COUNTS.values())


class MonthlyShipperKpis:
    """Maintains the six measures per delivery month and shipper, based on the latest version of each load.

    A narrow state table stores each load's contribution. Each micro-batch looks up the updated loads, retracts their
    previous contributions from the aggregates and adds the new ones, avoiding a full recomputation.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._loads = UpsertTable(
            spark,
            f"{location}/load_contributions",
            "load_id",
            LATEST_FIRST_ORDER,
            clustered=True,
        )
        self._groups = UpsertTable(
            spark,
            f"{location}/monthly_measures",
            "group_id",
            ["batch DESC"],
            removed_when="loads = 0",
        )

    def start_from(self, raw_df: DataFrame) -> None:
        """Bootstrap both tables from the raw table, unless this location is already initialized."""
        if self._groups.exists():
            return
        contributions_df = self._loads.start_from(
            _compute_load_contributions(with_null_version_columns(stage(raw_df))),
            number=0,
        )
        self._groups.start_from(
            _sum_by_group(_to_signed_deltas(contributions_df, 1)).withColumn(
                "batch", F.lit(0)
            ),
            number=0,
        )

    def start(
        self, updates_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that applies load updates to the measures."""
        return runner.start(updates_df, self.apply, self._location, trigger_interval)

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the groups affected by a micro-batch and delete those with no remaining loads."""
        incoming_df = self._loads.upsert(
            _compute_load_contributions(
                flag_loads(standardize(get_latest_updates(updates_df)))
            ),
            batch_id,
        )
        previous_df = self._loads.rows_for(incoming_df, before=batch_id)
        # Retract the previous state and add the latest. The deltas cancel out if the incoming update is stale.
        deltas_df = _to_signed_deltas(previous_df, -1).unionByName(
            _to_signed_deltas(
                get_latest_updates(previous_df.unionByName(incoming_df)), 1
            )
        )
        with ScratchDir(updates_df.sparkSession) as scratch:
            group_deltas_df = scratch.keep(_sum_by_group(deltas_df))
            partial_sums_df = (
                self._groups.rows_for(group_deltas_df, before=batch_id)
                .drop("batch")
                .unionByName(group_deltas_df)
            )
            updated_groups_df = partial_sums_df.groupBy("group_id", *_GROUP_KEYS).agg(
                *measures.rollup_sums(_SUMS)
            )
            self._groups.upsert(
                updated_groups_df.withColumn("batch", F.lit(batch_id)), batch_id
            )
        if runner.is_compaction_due(batch_id):
            self._loads.compact()
            self._groups.compact()

    def read(self) -> DataFrame:
        """Return the measures for groups that still have loads."""
        totals = {
            total_col: F.when(F.col(count_col) > 0, F.col(total_col))
            for total_col, count_col in _VALUE_COUNTS.items()
        }
        return measures.finalize_measures(
            self._groups.read().withColumns(totals), _GROUP_KEYS
        )


def _compute_load_contributions(staged_df: DataFrame) -> DataFrame:
    non_null_counts = {
        count_col: F.isnotnull(measures.MONETARY_MEASURES[total_col]).cast("int")
        for total_col, count_col in _VALUE_COUNTS.items()
    }
    derived_cols = {
        "month": year_month("delivery_date"),
        "loads": F.lit(1),
        **measures.per_load_measures(),
        **non_null_counts,
    }
    passthrough_cols = (
        "load_id",
        "changed_at",
        "update_id",
        "exclude_from_fact_flag",
        "shipper_name",
    )
    return tag_exclusions(staged_df).select(
        *passthrough_cols, *alias_columns(derived_cols)
    )


def _to_signed_deltas(contributions_df: DataFrame, sign: int) -> DataFrame:
    return contributions_df.where("NOT exclude_from_fact_flag").withColumn(
        "sign", F.lit(sign)
    )


def _sum_by_group(deltas_df: DataFrame) -> DataFrame:
    sums_df = deltas_df.groupBy(*_GROUP_KEYS).agg(
        *alias_columns({name: F.sum(F.col(name) * F.col("sign")) for name in _SUMS})
    )
    return sums_df.select(surrogate_key(*_GROUP_KEYS).alias("group_id"), "*")
