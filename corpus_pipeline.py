"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``, which the stages use to fit their models. Each stage
consumes the full output of the previous one. Results are checkpointed as Parquet, so a lost executor requires
recomputing at most part of one stage, and an interrupted run can be resumed. All stages except the last preserve the
columns of ``documents``.

Every stage processes texts without truncation and returns no rows for empty input. The logic depends only on ``doc_id``
and ``text``, so nulls in other columns and extra columns of any name are safe.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.llm.bpe import Vocabulary
from lanewright.llm.jaccard_join import drop_near_duplicates
from lanewright.llm.language_id import LanguageModel, keep_languages
from lanewright.llm.packing import pack_documents
from lanewright.llm.pii import Tagger, redact_personal_data
from lanewright.llm.pii_examples import build_default_examples
from lanewright.llm.queries import END_OF_DOCUMENT_ID, read_corpus_table
from lanewright.llm.toxicity import ToxicityModel, drop_toxic
from lanewright.operators.reshape import alias_columns, union_all
from lanewright.session import create_session
from lanewright.sources.filesystem import scratch_path
from lanewright.sources.tables import VERSION, VersionedOutput, read_table


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose most likely language has a probability below 0.5.

    Null, empty and letterless texts are dropped. Two-language ties are kept, and duplicate rows get the same result.
    """
    return keep_languages(docs, LanguageModel.fit(read_corpus_table(spark, data_dir)))


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or higher.

    Null and empty texts contribute no evidence to the score, and duplicate rows get the same result.
    """
    return drop_toxic(
        docs,
        ToxicityModel.fit(
            read_corpus_table(spark, data_dir),
            read_corpus_table(spark, data_dir, "labels"),
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of documents connected by Jaccard similarity >= 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Rows with no ID or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and update ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged; overlapping spans get one placeholder.
    """
    return redact_personal_data(
        docs, Tagger.fit(build_default_examples(docs)), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences, returning each chunk's token IDs, checksum and position as a row.

    Null or empty text yields only the end token. Duplicate rows are packed separately, and a hash breaks length ties.
    """
    return pack_documents(docs, Vocabulary.load(), END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``. Each overwrites its table under ``output_dir`` (scratch space by default).

    With ``resume``, the latest run continues after its last completed stage; the input must be unchanged. All tables
    of a run share a version number, so stale output from an earlier run is never reused.
    """
    output_dir = output_dir or scratch_path(spark)
    tables = [VersionedOutput(spark, f"{output_dir}/{name}") for name, _ in STAGES]
    latest_version = max(tables[0].committed(VERSION), default=-1)
    run_version = max(latest_version, 0) if resume else latest_version + 1
    docs = read_corpus_table(spark, data_dir)
    for table, (_, stage) in zip(tables, STAGES):
        is_committed = run_version in table.committed(VERSION)
        docs = (
            table.read()
            if is_committed
            else table.replace(stage(spark, docs, data_dir), run_version)
        )
    return docs


def count_documents_by_stage(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Count the ``documents`` in the input and after each ``stage`` of a completed run, without reading any text."""
    tables = {"input": read_corpus_table(spark, data_dir)}
    tables |= {name: read_table(spark, f"{output_dir}/{name}") for name, _ in STAGES}
    tables["packing"] = tables["packing"].where("start = 0")
    return union_all(
        table.agg(
            *alias_columns(
                {"position": position, "stage": name, "documents": F.count("*")}
            )
        )
        for position, (name, table) in enumerate(tables.items())
    ).orderBy("position")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for one table per stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the latest run's last finished stage",
    )
    arguments = parser.parse_args()
    session = create_session()
    run(session, arguments.data_dir, arguments.output_dir, arguments.resume)
    count_documents_by_stage(session, arguments.data_dir, arguments.output_dir).show()
