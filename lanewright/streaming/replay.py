"""Backfill a streaming job from an archive table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewright.operators.batches import split_by_range
from lanewright.sources.exports import restore_files
from lanewright.sources.filesystem import ScratchDir
from lanewright.streaming.runner import read_updates


def replay_exports(
    lines: DataFrame, start_job: Callable[[str], StreamingQuery]
) -> None:
    """Replay archived exports as files, in ``file_id`` order, to a job that monitors a directory."""
    with ScratchDir(lines.sparkSession) as landing_dir:
        _replay_batches(
            split_by_range(lines, "file_id"), restore_files, landing_dir.path, start_job
        )


def replay_updates(
    updates_df: DataFrame, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay archived updates, in ``exported_at`` order, to a job that consumes an update stream."""
    spark = updates_df.sparkSession
    with ScratchDir(spark) as landing_dir:
        _replay_batches(
            split_by_range(updates_df, "exported_at"),
            lambda df, path: df.write.parquet(path),
            landing_dir.path,
            lambda folder: start_job(read_updates(spark, folder)),
        )


def _replay_batches(
    batches: Iterable[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    landing_path: str,
    start_job: Callable[[str], StreamingQuery],
) -> None:
    """Write each batch, then restart the job from its checkpoint, as a scheduler would."""
    for batch_index, batch_df in enumerate(batches):
        write_batch(batch_df, f"{landing_path}/delivery-{batch_index}")
        start_job(landing_path).awaitTermination()
