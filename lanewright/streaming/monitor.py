"""Daily counts of data quality violations in the stream of load updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from lanewright.functions.calendar import hours_interval
from lanewright.functions.text import is_missing
from lanewright.operators.reshape import alias_columns
from lanewright.reports.measures import rollup_sums
from lanewright.sources.tables import VersionedOutput
from lanewright.streaming import runner
from lanewright.warehouse.staging import flag_loads, standardize

LATE_AFTER_HOURS = 24


def _build_quality_rules() -> dict[str, Column]:
    return {
        "late_updates": F.col("exported_at") - F.col("changed_at")
        > hours_interval(LATE_AFTER_HOURS),
        "blank_ids": is_missing("load_id"),
        "invalid_lanes": F.col("lane_format_invalid_flag"),
        "pickup_after_delivery": F.col("pickup_after_delivery_flag"),
        "price_excluded": F.col("price_analysis_exclude_flag"),
        "pnl_mismatches": F.col("pnl_mismatch_flag"),
    }


class QualityMonitor:
    """Maintains counts of distinct updates and of violations per quality rule, with one row per change date.

    Updates are deduplicated against a table of processed IDs. Unlike a state store, it uses no executor memory as it
    grows without a watermark, and each micro-batch reads only the part that overlaps its own ID range.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._counted = VersionedOutput(spark, f"{location}/counted_updates")
        self._days = VersionedOutput(spark, f"{location}/daily_counts")
        self._counts = ["updates", *_build_quality_rules()]
        self._schema = StructType(
            [
                StructField("day", DateType()),
                *(StructField(name, LongType()) for name in self._counts),
            ]
        )

    def start(
        self, updates_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that adds load updates to the daily counts."""
        return runner.start(updates_df, self.apply, self._location, trigger_interval)

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and add it to the daily counts."""
        flagged_df = flag_loads(standardize(updates_df)).select(
            "update_id",
            F.to_date("changed_at").alias("day"),
            *alias_columns(_build_quality_rules()),
        )
        new_updates_df = runner.append_new_updates(flagged_df, self._counted, batch_id)
        batch_counts_df = new_updates_df.groupBy("day").agg(
            F.count("*").alias("updates"),
            *(F.count_if(name).alias(name) for name in _build_quality_rules()),
        )
        combined_df = self._days.read(self._schema, before=batch_id).unionByName(
            batch_counts_df
        )
        self._days.replace(
            combined_df.groupBy("day").agg(*rollup_sums(self._counts)), batch_id
        )

    def daily_counts(self) -> DataFrame:
        """Return the current daily counts."""
        return self._days.read(self._schema)
