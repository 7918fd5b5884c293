"""Deterministic, size-bounded sampling of training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewright.llm.batches import column, clean_text_column

MAX_CLASSES = 1_000
_SAMPLING_BUCKETS = 1 << 53


def lot(key_column: str) -> Column:
    """Hash the key to a pseudorandom value in ``[0, 1)`` that is reproducible across runs."""
    return (
        F.pmod(F.xxhash64(key_column, F.lit("lot")), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )


def in_fold(id_column: str, fold: int, n_folds: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of its string id so other tools can reproduce the split."""
    return F.crc32(column(id_column).cast("string").cast("binary")) % n_folds == fold


def sample_per_class(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deterministic stratified sample of distinct, untruncated texts.

    The output columns are ``label``, ``text`` and ``class_rows`` (the class size before sampling). Each class
    contributes at most ``max_rows`` documents, up to and including the one that reaches ``max_bytes``. Rows without an
    id, label or text are dropped. Ids are sampled first to avoid shuffling text outside the sample.
    """
    ids = labels.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    ).dropna()
    class_counts = (
        ids.groupBy("label")
        .agg(F.count("*").alias("class_rows"))
        .limit(MAX_CLASSES + 1)
        .toArrow()
    )
    if class_counts.num_rows > MAX_CLASSES:
        raise ValueError(
            f"{label_column} has more than {MAX_CLASSES} values, so it is hardly a class label."
        )
    ids_with_counts = ids.join(
        F.broadcast(docs.sparkSession.createDataFrame(class_counts)), "label"
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(lot("id")))
    sampled_ids = (
        ids_with_counts.where(lot("id") * F.col("class_rows") < max_rows)
        .distinct()
        .withColumn("place", rank)
    )

    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    sample = texts.join(
        F.broadcast(sampled_ids.where(F.col("place") <= max_rows)), "id"
    ).where(F.col("text") != "")
    deduped = sample.select(
        "label", clean_text_column("text").alias("text"), "class_rows"
    ).distinct()
    running_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy(lot("text"))
    )
    return (
        deduped.withColumn("fits", running_bytes - F.octet_length("text") < max_bytes)
        .where("fits")
        .drop("fits")
    )
