"""Tests for crash recovery in streaming jobs."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lanewright.sources.tables import VersionedOutput
from lanewright.sources.upserts import UpsertTable
from lanewright.streaming import runner
from tests.support import loads, get_physical_plan, collect_sorted_rows, updates

STALE_CHANGE = {"changed_at": "2020-01-01 00:00:00"}


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a job to completion with frequent compaction, injecting crashes right after its second and third commits."""

    def run(start_job):
        original_commit = VersionedOutput.commit
        commit_counter = itertools.count(1)

        def commit_and_crash(output, folder):
            original_commit(output, folder)
            if next(commit_counter) in (2, 3):
                raise OSError("made-up crash")

        monkeypatch.setattr(VersionedOutput, "commit", commit_and_crash)
        monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def make_update_stream(spark, base_dir, *batches):
    for batch_id, batch in enumerate(batches):
        updates(spark, *batch).coalesce(1).write.parquet(f"{base_dir}/inbox/{batch_id}")
    return runner.read_updates(spark, f"{base_dir}/inbox", files_per_batch=1)


def test_batch_lookup_pushes_down_key_range_filter(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key", ["version DESC"], clustered=True)
    table.start_from(
        spark.range(1000).selectExpr("id * 7 % 1000 AS key", "0 AS version"), number=0
    )
    matched_df = table.rows_for(spark.range(500, 502).toDF("key"), before=1)
    assert collect_sorted_rows(matched_df) == [(500, 0), (501, 0)]
    assert "GreaterThanOrEqual(key,50" in get_physical_plan(matched_df)
    for path in tmp_path.rglob("*.parquet"):
        assert (keys := pq.read_table(path)["key"].to_pylist()) == sorted(keys)
