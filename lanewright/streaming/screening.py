"""Streaming anomaly detection for load prices and mileage, using the published baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from lanewright.functions.loads import is_active
from lanewright.functions.numbers import exact
from lanewright.operators.dedup import drop_blank_ids
from lanewright.operators.joins import Lookup
from lanewright.operators.reshape import stack, with_summary_columns
from lanewright.schema import (
    NUMBER,
    PRICE_METRICS,
    TEXT,
    UPDATE_SCHEMA,
    ZERO_CHECK_COLUMNS,
)
from lanewright.settings import DEFAULTS
from lanewright.sources.tables import VersionedOutput
from lanewright.streaming import runner
from lanewright.warehouse.enrichment import add_surrogate_keys
from lanewright.warehouse.outliers import violated_bound
from lanewright.warehouse.staging import standardize
from lanewright.warehouse.star import BASELINE_TABLES, Star

ALERT_SCHEMA = StructType(
    [
        UPDATE_SCHEMA["update_id"],
        StructField("alert", TEXT),
        StructField("load_id", TEXT),
        StructField("value", NUMBER),
        StructField("yardstick", DoubleType()),
    ]
)


class AnomalyDetector:
    """Checks updates against a star's price bounds and lane medians, writing one alert per update and failed metric."""

    def __init__(
        self,
        star: Star,
        location: str,
        mileage_tolerance: float = DEFAULTS.mileage_spread_threshold,
    ):
        baselines = star.tables(BASELINE_TABLES)
        self._medians = Lookup(baselines["lane_medians"], "lane_id")
        self._bounds = baselines["int_price_outlier_bounds"]
        self._tolerance = mileage_tolerance
        self._location = location
        self._alerts = VersionedOutput(self._bounds.sparkSession, f"{location}/alerts")

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that checks ``updates`` for anomalies."""
        return runner.start(updates, self.apply, self._location, every)

    def apply(self, updates: DataFrame, batch_number: int) -> None:
        """Append the alerts for one micro-batch, skipping redelivered updates."""
        runner.append_new_updates(self.screen(updates), self._alerts, batch_number)

    def screen(self, updates: DataFrame) -> DataFrame:
        """Return the alerts for the given updates. Updates without a load id are skipped."""
        is_comparable = (
            is_active() & ~F.col("lane_format_invalid_flag") & (F.col("mileage") > 0)
        )
        loads = add_surrogate_keys(standardize(drop_blank_ids(updates))).withColumn(
            "comparable", is_comparable
        )
        deduped = loads.select(
            "update_id", "load_id", "lane_id", "comparable", *ZERO_CHECK_COLUMNS
        ).distinct()
        with_baselines = with_summary_columns(
            self._medians.join(deduped, spread_by="update_id"), self._bounds
        )

        median = F.col("lane_median_mileage")
        deviates = F.col("comparable") & (
            F.abs(F.col("mileage") - median) > exact(self._tolerance)
        )
        checks = {
            **{metric: violated_bound(metric) for metric in PRICE_METRICS},
            "mileage": F.when(deviates, median),
        }
        alert_rows = (
            {
                "alert": metric,
                "load_id": F.col("load_id"),
                "value": F.col(metric),
                "yardstick": baseline.cast("double"),
            }
            for metric, baseline in checks.items()
        )
        return stack(with_baselines, alert_rows, keep=["update_id"]).where(
            "yardstick IS NOT NULL"
        )

    def alerts(self) -> DataFrame:
        """Read all alerts written so far."""
        return self._alerts.read(ALERT_SCHEMA)
