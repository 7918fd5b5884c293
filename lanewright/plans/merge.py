"""Incrementally merge load updates into a table of current loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.functions.text import is_missing
from lanewright.operators.dedup import dedupe_by_id, drop_blank_ids
from lanewright.schema import RAW_COLUMNS, UPDATE_SCHEMA
from lanewright.sources.tables import VersionedOutput
from lanewright.sources.upserts import UpsertTable
from lanewright.warehouse.staging import deduplicate_loads

# Orders a load's versions from latest to oldest. Rows from the raw table are null in both columns and sort last.
LATEST_FIRST_ORDER = ("changed_at DESC NULLS LAST", "update_id DESC NULLS LAST")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-blank load id, regardless of arrival order or duplicates."""
    return dedupe_by_id(drop_blank_ids(updates), order_by=LATEST_FIRST_ORDER)


def with_null_version_columns(loads: DataFrame) -> DataFrame:
    """Add null version columns to raw rows so that any update takes precedence over them."""
    version_columns = ("update_id", "changed_at")
    return loads.withColumns(
        {
            name: F.lit(None).cast(UPDATE_SCHEMA[name].dataType)
            for name in version_columns
        }
    )


class CurrentLoads:
    """Table of the latest uncleaned row per load id. Merges are idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = UpsertTable(
            spark,
            f"{location}/current_loads",
            "load_id",
            LATEST_FIRST_ORDER,
            sticky=["in_raw"],
        )
        self._set_aside = VersionedOutput(spark, f"{location}/updates_without_id")

    def start_from(self, raw: DataFrame) -> None:
        """Overwrite the table with the raw loads, deduplicated by id as in staging."""
        self._table.start_from(
            with_null_version_columns(
                deduplicate_loads(raw).selectExpr(*RAW_COLUMNS, "true AS in_raw")
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates and quarantine those without an id."""
        self._set_aside.append(updates.where(is_missing("load_id")))
        latest_updates = get_latest_updates(updates)
        self._table.upsert(
            latest_updates.selectExpr(
                *RAW_COLUMNS, "false AS in_raw", "update_id", "changed_at"
            )
        )

    def compact(self) -> DataFrame:
        """Compact the merged batches into the table and return the same result as :meth:`read`."""
        return _with_source_metadata(self._table.compact())

    def read(self) -> DataFrame:
        """Return the raw columns with ``origin`` (kept, updated or inserted) and the latest update's id and time."""
        return _with_source_metadata(self._table.read())

    def updates_without_id(self) -> DataFrame:
        """Return the distinct updates quarantined for a missing id."""
        return self._set_aside.read(UPDATE_SCHEMA).distinct()


def _with_source_metadata(df: DataFrame) -> DataFrame:
    origin = "CASE WHEN update_id IS NULL THEN 'kept' WHEN in_raw THEN 'updated' ELSE 'inserted' END AS origin"
    return df.selectExpr(*RAW_COLUMNS, origin, "update_id", "changed_at")
