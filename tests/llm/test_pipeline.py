"""End-to-end pipeline tests on a small corpus, with one synthetic test case injected for each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanewright.sources.tables import read_table
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import by_key, collect_sorted_rows


def write_corpus(corpus_dir, docs, labels):
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("mine", docs.num_rows))
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return docs.column_names


def test_applies_each_stage_and_packs_remaining_documents(
    spark, small_dir, tmp_path, tokenizer
):
    docs, labels = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    texts = dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    clean_ids, toxic_ids = (
        [row["doc_id"] for row in labels.to_pylist() if row["toxic"] == label]
        for label in (0, 1)
    )
    clean_words = [
        word for doc_id in clean_ids for word in texts[doc_id].split() if word.isalpha()
    ]
    original_text, other_text, long_text = (
        " ".join(clean_words[start::37]) for start in range(3)
    )
    injected_docs = [
        (1000, None),
        (1001, "12345 !!!"),
        (1002, "\n".join(texts[doc_id] for doc_id in toxic_ids)),
        (1003, original_text),
        (1003, original_text),
        (1004, original_text + " and more"),
        (1005, f"{other_text} nobody@mail.example"),
        (None, f"{long_text}\n" * 400),
    ]
    injected_table = pa.Table.from_pylist(
        [{"doc_id": n, "text": text} for n, text in injected_docs], docs.schema
    )
    columns = write_corpus(tmp_path, pa.concat_tables([docs, injected_table]), labels)

    segments = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )
    stage_dfs = [
        read_table(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == columns for df in stage_dfs)
    in_language_ids, non_toxic_ids, deduped_ids, redacted_ids = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    assert in_language_ids == {*texts, 1002, 1003, 1004, 1005, None}
    assert {*clean_ids, 1003, 1004, 1005} <= non_toxic_ids <= in_language_ids - {1002}
    assert {1003, 1005, None} <= deduped_ids == redacted_ids <= non_toxic_ids - {1004}

    final_docs = by_key(stage_dfs[-1], "doc_id", "text", "n_chars")
    assert (final_docs[1003], final_docs[1005]) == (
        (original_text, None),
        (f"{other_text} <EMAIL>", len(other_text) + 8),
    )
    for doc_id, (text, _) in final_docs.items():
        *token_ids, eos_id = np.frombuffer(
            b"".join(seg.token_ids for seg in segments if seg.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(token_ids), eos_id) == (text, 1)

    stage_counts = corpus_pipeline.count_documents_by_stage(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    expected_counts = [
        len(texts) + len(injected_docs),
        *(df.count() for df in stage_dfs),
        len(final_docs),
    ]
    assert [row.documents for row in stage_counts] == expected_counts


def test_resume_reuses_completed_stages_from_latest_run_only(
    spark, small_dir, tmp_path, monkeypatch
):
    def make_stage(suffix):
        return lambda _, docs, __: docs.withColumn(
            "source", F.concat("source", F.lit(suffix))
        )

    def interrupt(*_):
        raise InterruptedError

    def run(*stages, resume=False):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "second"], stages))
        )
        result = corpus_pipeline.run(spark, small_dir, str(tmp_path), resume)
        return collect_sorted_rows(result.selectExpr("right(source, 2)").distinct())

    assert run(make_stage("a"), make_stage("b"), resume=True) == [("ab",)]
    with pytest.raises(InterruptedError):
        run(make_stage("c"), interrupt)
    assert run(interrupt, make_stage("d"), resume=True) == [("cd",)]
    assert run(interrupt, interrupt, resume=True) == [("cd",)]
    assert run(make_stage("e"), make_stage("f")) == [("ef",)]


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    write_corpus(
        tmp_path,
        *(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0]
            for name in ("documents", "labels")
        ),
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
