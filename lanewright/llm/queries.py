"""Predefined jobs over a directory of ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet tables.

Each job applies one operator to a full table and returns a compact report. Large outputs are replaced by digests so
that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.llm import bpe
from lanewright.llm.embedding_dedup import find_near_duplicate_vectors
from lanewright.llm.jaccard_join import find_similarity_groups
from lanewright.llm.language_id import LanguageModel, identify_languages
from lanewright.llm.packing import plan_packing
from lanewright.llm.pii import Tagger, find_personal_data
from lanewright.llm.pii_examples import build_default_examples
from lanewright.llm.pii_patterns import KINDS
from lanewright.llm.sharding import assign_shards, assign_slots
from lanewright.llm.top_k import quantize, top_k_search
from lanewright.llm.toxicity import ToxicityModel, score_toxicity
from lanewright.llm.training import in_fold
from lanewright.llm.url_filter import Rule, judge_urls, create_rule_table
from lanewright.sources.filesystem import materialize
from lanewright.sources.tables import read_table

END_OF_DOCUMENT_ID = 1
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_NUM_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_similarity_groups(
        read_corpus_table(spark, data_dir), width=3, threshold=0.9
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: pattern match counts by kind, a match digest, and all spans as ``kind:start:end``."""

    def count_spans(kind: str, spans: Column) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir)
    pii_df = find_personal_data(docs, Tagger.fit(build_default_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    counts = [count_spans(kind, pattern_spans).alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum of its token ids."""
    return plan_packing(
        read_corpus_table(spark, data_dir), bpe.Vocabulary.load(), END_OF_DOCUMENT_ID
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at a cosine threshold of 0.95, its group, and whether deduplication retains it."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds, marked ``held_out``, is excluded from training."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 0, 5)
    )
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    decoded = bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        bpe.count_token_ids(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked by ``URL_RULES``, directly or through an alias."""
    return judge_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One of three folds, marked ``held_out``, is excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold("doc_id", 1, 3)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 40 shards, and its shard after resharding to 41."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(
        assign_shards(records, _NUM_SHARDS), _NUM_SHARDS + 1, shard_column="grown_shard"
    )
    manifest = assign_slots(materialize(sharded))
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth vector by inner product, after quantizing in steps of 1/256."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), 256)
    return top_k_search(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
