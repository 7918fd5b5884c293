"""Helpers shared by the price and lateness models: a linear score on numeric features plus per-category effects.

Lane and company cardinality grows with the data, so they cannot be one-hot encoded in a feature vector. Their effects
are instead learned by aggregation, stored in lookup tables and applied with a join.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.logic import sum_columns
from lanewright.operators.joins import Lookup
from lanewright.schema import TIME
from lanewright.sources.filesystem import materialize


def held_out(holdout_start_date: str) -> Column:
    """Flag loads picked up on or after ``holdout_start_date``, which must be excluded from training."""
    return F.col("pickup_date") >= F.lit(holdout_start_date).cast(TIME)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds. Null becomes the lower bound."""
    return F.least(
        F.greatest(value.cast("double"), F.lit(lower_bound)), F.lit(upper_bound)
    )


def add_linear_score(
    df: DataFrame, features: Sequence[str], estimator: Estimator, default: float
) -> DataFrame:
    """Fit a linear model of ``label`` to the rows that are not ``held_out`` and add its ``score`` to all rows.

    If the training set is empty, every row scores ``default``.
    """
    training_df = df.where("NOT held_out").select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    if training_df.isEmpty():
        return df.withColumn("score", F.lit(default))
    model = estimator.fit(training_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return df.withColumn("score", sum_columns(terms) + model.intercept)


def add_group_effect(
    df: DataFrame, key: str, residual: Column, weight: Column, prior_weight: float
) -> DataFrame:
    """Adjust each row's ``score`` by the weighted mean residual of the training rows with the same key.

    ``prior_weight`` shrinks the effects of rare keys toward zero. Unseen and null keys get no adjustment.
    """
    effect = F.sum(residual) / (F.sum(weight) + prior_weight)
    effects_df = materialize(
        df.where("NOT held_out").groupBy(key).agg(effect.alias("effect"))
    )
    adjusted_score = F.col("score") + F.coalesce("effect", F.lit(0.0))
    return (
        Lookup(effects_df, key)
        .join(df)
        .withColumn("score", adjusted_score)
        .drop("effect")
    )
