"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic and one on non-toxic documents.

A text's *evidence* is its per-token log-likelihood ratio of the toxic model to the non-toxic model. Most of a toxic
document is non-toxic text, so the toxic model is a mixture that gives the toxic counts a small weight. A logistic
regression, fitted on out-of-fold evidence, calibrates evidence into a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.logic import sum_columns
from lanewright.llm.arrays import Ragged, TextBatch
from lanewright.llm.batches import (
    iter_text_chunks,
    column,
    map_partitions,
    make_text_udf,
    clean_text_column,
)
from lanewright.llm.kneser_ney import (
    BigramCounts,
    KneserNey,
    hash_bigrams,
    extract_bigrams,
)
from lanewright.llm.training import sample_per_class
from lanewright.operators.reshape import union_all
from lanewright.sources.filesystem import ScratchDir

THRESHOLD = 0.7

_NUM_FOLDS = 4
_LABELS = (0, 1)
_MIN_BIGRAM_DOC_FREQ = 5
_TOXIC_SHARE = 0.005
# Pseudocount of neutral tokens added to every length, so that short texts do not get extreme scores by chance.
_EXTRA_TOKENS = 30
_NEWTON_STEPS = 50


def evidence(models: KneserNey, texts: TextBatch) -> np.ndarray:
    """Return each text's length-normalised log-likelihood ratio of toxic to non-toxic, or 0 if it has no words."""
    contexts, tokens = extract_bigrams(texts)
    p_non_toxic, p_toxic = models.probabilities(contexts, tokens.values).T
    log_ratios = np.log1p(_TOXIC_SHARE * (p_toxic / p_non_toxic - 1), dtype=np.float64)
    return Ragged(log_ratios, tokens.offsets).sums() / (tokens.lengths + _EXTRA_TOKENS)


def _extract_distinct_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct bigrams, so that repeated lines within a document do not inflate the counts."""
    for batch in batches:
        for cell in pc.unique(batch["cell"]):
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["cell"], cell))
            ):
                contexts, tokens = extract_bigrams(chunk)
                _, first_idx = np.unique(
                    hash_bigrams(hash_bigrams(contexts, tokens.values), tokens.owners),
                    return_index=True,
                )
                cells = pa.repeat(cell, len(first_idx))
                yield pa.record_batch(
                    {
                        "context": contexts[first_idx],
                        "token": tokens.values[first_idx],
                        "cell": cells,
                    }
                )


def _count(sample: DataFrame, scratch: ScratchDir) -> Iterator[BigramCounts]:
    """Yield bigram counts with each fold held out in turn, followed by the counts for the full sample."""
    bigrams = map_partitions(
        sample.select("cell", "text"),
        _extract_distinct_bigrams,
        "context long, token long, cell int",
    )
    doc_freqs = {
        f"{held_out}_{label}": sum_columns(
            [
                F.count_if(F.col("cell") == 2 * fold + label)
                for fold in range(_NUM_FOLDS)
                if fold != held_out
            ]
        )
        for held_out in range(_NUM_FOLDS + 1)
        for label in _LABELS
    }
    count_columns = [
        count.cast("int").alias(f"n_{name}") for name, count in doc_freqs.items()
    ]
    bigram_counts = scratch.keep(
        bigrams.groupBy("context", "token").agg(*count_columns)
    )

    exploded = bigram_counts.select(
        "*", F.posexplode(F.array("context", "token")).alias("second", "key")
    )
    statistics = {
        f"after_{name}": F.sign(f"n_{name}") * F.col("second") for name in doc_freqs
    }
    statistics |= {
        f"n_{name}": F.col(f"n_{name}") * (1 - F.col("second")) for name in doc_freqs
    }
    sums = [F.sum(value).cast("int").alias(name) for name, value in statistics.items()]
    token_stats = exploded.groupBy("key").agg(*sums).toArrow()
    frequent = bigram_counts.where(
        F.col(f"n_{_NUM_FOLDS}_0") + F.col(f"n_{_NUM_FOLDS}_1") >= _MIN_BIGRAM_DOC_FREQ
    ).toArrow()

    def stack_by_label(table: pa.Table, prefix: str) -> np.ndarray:
        return np.column_stack(
            [table[f"{prefix}_{label}"].to_numpy() for label in _LABELS]
        )

    for held_out in range(_NUM_FOLDS + 1):
        train_bigrams = frequent.filter(
            stack_by_label(frequent, f"n_{held_out}").sum(axis=1)
            >= _MIN_BIGRAM_DOC_FREQ
        )
        continuations = stack_by_label(token_stats, f"after_{held_out}")
        totals = stack_by_label(token_stats, f"n_{held_out}")
        in_vocabulary = (continuations + totals).any(axis=1)
        yield BigramCounts(
            tokens=token_stats["key"].to_numpy()[in_vocabulary],
            continuations=continuations[in_vocabulary],
            totals=totals[in_vocabulary],
            pair_contexts=train_bigrams["context"].to_numpy(),
            pair_tokens=train_bigrams["token"].to_numpy(),
            pair_counts=stack_by_label(train_bigrams, f"n_{held_out}"),
        )


def _compute_out_of_fold_evidence(
    sample: DataFrame, fold_models: Iterable[KneserNey]
) -> pa.Table:
    """Compute each sampled document's evidence using the models trained without its fold."""
    spark = sample.sparkSession

    def score_fold(fold: int, models: KneserNey) -> DataFrame:
        models_bc = spark.sparkContext.broadcast(models)
        raw_score = make_text_udf(
            spark, lambda texts: pa.array(evidence(models_bc.value, texts)), "double"
        )(F.col("text"))
        return sample.where(F.col("fold") == fold).select(
            "label", "class_rows", raw_score.alias("evidence")
        )

    scored_df = union_all(
        score_fold(fold, models) for fold, models in enumerate(fold_models)
    )
    return scored_df.toArrow().sort_by(
        [("label", "ascending"), ("evidence", "ascending")]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _calibrate(
    labels: np.ndarray, class_rows: np.ndarray, raw_scores: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting classes to their proportions before sampling. The slope is never negative."""
    sample_counts = np.bincount(labels, minlength=2)
    weights = class_rows / sample_counts[labels]
    weights *= len(labels) / max(weights.sum(), 1)
    base_rate_coefs = np.array(
        [0, np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))]
    )
    if not sample_counts.all() or not raw_scores.std():
        return tuple(base_rate_coefs)
    targets = np.array([1 / (sample_counts[0] + 2), 1 - 1 / (sample_counts[1] + 2)])[
        labels
    ]
    features = np.column_stack(
        [raw_scores / raw_scores.std(), np.ones(len(raw_scores))]
    )

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = base_rate_coefs
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefs)
        hessian = features.T * (
            weights * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - predicted)))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=log_loss)
    return (
        (coefs[0] / raw_scores.std(), coefs[1])
        if coefs[0] > 0
        else tuple(base_rate_coefs)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration coefficients that map evidence to the log-odds of toxicity."""

    models: KneserNey
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4_000,
        max_bytes: int = 8 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> Self:
        """Fit on a sample limited by ``max_documents`` and ``max_bytes`` per class, which also bounds the model size.

        ``labels`` maps ids to 0 or 1. Other labels and rows without an id or text are ignored, and texts are
        deduplicated. If either class has no examples, every text gets the smoothed base rate (0.5 if both are empty).
        """
        binary_labels = labels.select(
            column(id_column), column(label_column).cast("int").alias(label_column)
        )
        binary_labels = binary_labels.where(column(label_column).isin(*_LABELS))
        sampled_docs = sample_per_class(
            docs,
            binary_labels,
            id_column,
            text_column,
            label_column,
            max_documents,
            max_bytes,
        )
        with_folds = sampled_docs.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int")
        )
        n_partitions = docs.sparkSession.sparkContext.defaultParallelism
        with ScratchDir(docs.sparkSession) as scratch:
            sample = scratch.keep(
                with_folds.withColumn(
                    "cell", 2 * F.col("fold") + F.col("label")
                ).repartition(n_partitions)
            )
            models = map(KneserNey, _count(sample, scratch))
            calibration_data = _compute_out_of_fold_evidence(
                sample, islice(models, _NUM_FOLDS)
            )
        return cls(
            next(models),
            *_calibrate(*(values.to_numpy() for values in calibration_data.columns)),
        )

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.slope * evidence(self.models, texts) + self.intercept)


def _score_column(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model_bc.value.scores(texts)),
        "double",
    )
    return score_udf(clean_text_column(text_column))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` in ``[0, 1]`` and ``predicted`` (1 if ``score >= threshold``, else 0), without a shuffle.

    Null or empty text is scored with zero evidence, and long texts are never truncated. All rows, including
    duplicates, and all other columns are preserved. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    score = _score_column(docs, model, text_column)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.where(_score_column(docs, model, text_column) < threshold)
