"""Tests for table storage, CSV reading and writing, and database import."""

import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from lanewright.schema import FLAG, NUMBER, TIME
from lanewright.sources import exports
from lanewright.sources.filesystem import ScratchDir, get_shared_root
from lanewright.sources.inference import infer_columns, read_csv_inferred
from lanewright.sources.states import north_american_states
from lanewright.sources.tables import VersionedOutput, read_table, write_table
from lanewright.tuning import LINES_PER_CHUNK
from tests.support import by_key, make_df, loads, collect_sorted_rows, settings

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    location = str(tmp_path / "a table")
    write_table(spark.range(3), location)
    with pytest.raises(PySparkException):
        write_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id"),
            location,
        )
    assert read_table(spark, location).count() == 3
    write_table(spark.range(2), location)
    assert read_table(spark, location).count() == 2
    table = VersionedOutput(spark, location)
    assert table.committed("version")[0] in table.unused_folders(versions_to_keep=1)
    assert not set(table.committed("version").values()) & set(table.unused_folders())


def test_table_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_table(spark.range(1), str(tmp_path))
    write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_batch_append_is_idempotent_before_and_after_compaction(spark, tmp_path):
    table = VersionedOutput(spark, str(tmp_path))
    assert table.read(spark.range(1).schema).isEmpty()
    for batch_id in (1, 2, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    for batch_id in (2, 3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(table.read(before=2)) == [(1,)]
    assert len(table.live_folders()) == 2


def test_read_table_accepts_catalog_name(spark):
    spark.range(4).createOrReplaceTempView("four_rows")
    assert read_table(spark, "four_rows").count() == 4


def test_scratch_dir_uses_shared_storage_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with ScratchDir(spark) as outer:
        materialized_df = outer.keep(spark.range(3))
        with ScratchDir(spark) as inner:
            inner.keep(spark.range(3))
        assert inner.path.startswith(get_shared_root(spark))
        assert not Path(inner.path.removeprefix("file:")).exists()
        assert materialized_df.count() == 3
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_parse_records_matches_strict_reference_parser_on_random_lines(spark):
    def parse_line(line):
        fields, rest = [], line + ","
        while match := re.match(r'"((?:[^"]|"")*)",|([^",]*),', rest):
            fields.append(
                match[1].replace('""', '"')
                if match[1] is not None
                else match[2] or None
            )
            rest = rest[match.end() :]
        return (
            (None, *fields)
            if not rest and len(fields) == 3
            else ("structure", None, None, None)
        )

    rng = random.Random(5)
    tokens = [
        ",",
        ",",
        '"',
        '"',
        '""',
        '","',
        "a",
        " ",
        "\\",
        "\t",
        "\r",
        "#",
        "\0",
        "é",
        "😀",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(20_000)]
    lines_df = make_df(
        spark, LINES_SCHEMA, ((1, line_no, line) for line_no, line in enumerate(lines))
    )
    parsed_df = exports.parse_records(
        lines_df, StructType.fromDDL("a string, b string, c string")
    )
    assert by_key(parsed_df, "line_no", "fault", "a", "b", "c") == dict(
        enumerate(map(parse_line, lines))
    )


def test_line_numbers_are_preserved_across_file_chunks_and_input_splits(
    spark, tmp_path
):
    rows = [(7, n, "" if n % 50 == 0 else f"line {n}") for n in range(1, 1001)] + [
        (8, 1, "alone"),
        (9, 2, "headless"),
    ]
    with settings(
        spark, {LINES_PER_CHUNK.key: "400", "spark.sql.files.maxPartitionBytes": "700"}
    ):
        exports.restore_files(
            make_df(spark, LINES_SCHEMA, rows[::-1]), str(tmp_path / "files")
        )
        assert (
            collect_sorted_rows(
                exports.read_lines(spark, str(tmp_path / "files")),
                "file_id",
                "line_no",
                "line",
            )
            == rows
        )


def test_coerce_types_counts_unparseable_values(spark):
    raw_df = make_df(
        spark,
        "n string, t string, f string",
        [("5 mi", "soon", "\tYes "), (" 5 ", None, None)],
    )
    coerced_df = exports.coerce_types(raw_df, {"n": NUMBER, "t": TIME, "f": FLAG})
    assert collect_sorted_rows(coerced_df) == [
        (5, None, False, 0),
        (None, None, True, 2),
    ]


def test_schema_inference_requires_all_values_to_match_type(spark):
    header = "a,a,b,c,d,a"
    lines = [
        header,
        "1,1,TRUE,2024-01-01 00:00:00,,1",
        '-2,2.5, false ,,"",x',
        header,
        "too,short",
    ]
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        ((1, line_no, line) for line_no, line in enumerate(lines, start=1)),
    )
    assert collect_sorted_rows(infer_columns(lines_df)) == [
        (1, "a", "integer", 2),
        (2, "a_1", "decimal", 2),
        (3, "b", "boolean", 2),
        (4, "c", "timestamp", 1),
        (5, "d", "text", 0),
        (6, "a_2", "text", 2),
    ]
    assert collect_sorted_rows(read_csv_inferred(lines_df)) == [
        (-2, 2.5, False, None, None, "x"),
        (1, 1.0, True, datetime(2024, 1, 1), None, "1"),
    ]


def test_read_csv_inferred_preserves_duplicate_columns_and_numeric_precision(spark):
    lines = [
        "a,a,a_1,A,cents,long",
        f"1,2,3,4,1234567890123456.78,{'9' * 39}",
        "5,6,7,8,-0.125,1",
    ]
    inferred_df = read_csv_inferred(
        make_df(
            spark,
            LINES_SCHEMA,
            ((1, line_no, line) for line_no, line in enumerate(lines, start=1)),
        )
    )
    assert inferred_df.columns == ["a", "a_1", "a_1_", "A_", "cents", "long"]
    assert collect_sorted_rows(inferred_df) == [
        (1, 2, 3, 4, Decimal("1234567890123456.78"), "9" * 39),
        (5, 6, 7, 8, -0.125, "1"),
    ]


def test_built_in_state_lookup_covers_us_and_canada(spark):
    states = by_key(north_american_states(spark), "state_code", "state_name", "country")
    assert len(states) == 69
    assert states["DC"] == ("District of Columbia", "US")
    assert states["PE"] == ("Prince Edward Island", "CA")
