"""Test the corpus CLI commands end to end, chained as in a scheduled pipeline."""

import numpy as np
import pytest

from lanewright.llm.cli import EXIT_REJECTED, main
from lanewright.llm.url_filter import Rule, create_rule_table
from lanewright.sources.tables import read_table, write_table
from tests.llm.support import embeddings
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command, asserts success and reads its output table from ``tmp_path/<command>``."""

    def run_command(command, *inputs, options=""):
        assert (
            main(
                [command, *map(str, inputs), f"{tmp_path}/{command}", *options.split()]
            )
            == 0
        )
        return read_table(spark, f"{tmp_path}/{command}")

    return run_command


def test_pipeline_converts_documents_to_sharded_sequences(
    run, small_dir, tmp_path, tokenizer_path
):
    docs_path = f"{small_dir}/documents.parquet"
    labels_path = f"{small_dir}/labels.parquet"
    run("drop-toxic", docs_path, labels_path)
    english_df = run(
        "keep-languages", tmp_path / "drop-toxic", docs_path, options="--languages en"
    )
    assert set(collect_sorted_rows(english_df, "lang")) == {("en",)}
    run("deduplicate", tmp_path / "keep-languages")
    run("redact", tmp_path / "deduplicate")
    encoded_df = run("encode", tmp_path / "redact", tokenizer_path)
    run(
        "pack",
        tmp_path / "redact",
        tokenizer_path,
        options="--end-id 50256 --capacity 100",
    )
    sequences = run(
        "shard", tmp_path / "pack", options="--shards 3 --key sequence_id"
    ).collect()

    assert {row.shard for row in sequences} == {0, 1, 2}
    packed_tokens = [
        token
        for row in sequences
        for token in np.frombuffer(row.token_ids, "<u4")[: row.n_tokens]
    ]
    expected = [
        token
        for row in encoded_df.collect()
        for token in (*np.frombuffer(row.token_ids, "<u4"), 50256)
    ]
    assert sorted(packed_tokens) == sorted(expected)


def test_vector_and_url_filter_commands(spark, run, tmp_path):
    vectors_path, pages_path, rules_path = (
        str(tmp_path / name) for name in ("vectors", "pages", "rules")
    )
    write_table(embeddings(spark, [[1.0, 0.0], [2.0, 0.0], [-1.0, 3.0]]), vectors_path)
    assert collect_sorted_rows(
        run("group-vectors", vectors_path), "vec_id", "kept"
    ) == [(0, True), (1, False), (2, True)]
    neighbours_df = run("search", vectors_path, vectors_path, options="-k 1 --skip-own")
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]

    # The pages are synthetic test data.
    canonical_link = '<link rel="canonical" href="http://spam.example/">'
    pages = [
        (1, "http://mirror.example/", canonical_link),
        (2, "http://news.example/", ""),
    ]
    write_table(
        make_df(spark, "page_id bigint, url string, html string", pages), pages_path
    )
    write_table(create_rule_table(spark, [Rule("block", "spam.example")]), rules_path)
    assert collect_sorted_rows(
        run("judge-urls", pages_path, rules_path), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]


def test_rejects_language_without_training_examples(spark, small_dir, tmp_path, capsys):
    docs_path = f"{small_dir}/documents.parquet"
    assert (
        main(
            [
                "keep-languages",
                docs_path,
                docs_path,
                f"{tmp_path}/out",
                "--languages",
                "xx",
            ]
        )
        == EXIT_REJECTED
    )
    assert "no text in xx" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
