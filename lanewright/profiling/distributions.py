"""Distribution profiling for numeric columns: summary statistics, IQR outliers, histograms and normality checks."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewright.functions import normality
from lanewright.functions.loads import is_priced, rate_per_mile
from lanewright.functions.numbers import non_zero, percent, ratio
from lanewright.operators.quantiles import column_quantiles, quantile_row
from lanewright.operators.reshape import (
    aggregate_rows,
    alias_columns,
    stack,
    with_summary_columns,
)
from lanewright.schema import PRICE_METRICS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_NEAR_NORMAL_THRESHOLD = 0.5


def _get_scale_factor(df: DataFrame, column: str) -> int:
    """Return ``10 ** scale`` for a decimal column, or 1 for other numeric types."""
    data_type = df.schema[column].dataType
    return 10 ** data_type.scale if isinstance(data_type, DecimalType) else 1


def _to_unscaled_double(df: DataFrame, column: str) -> Column:
    """Cast to an unscaled double. Money becomes whole cents, so rounding cannot move a price off a fence or bin edge."""
    return (F.col(column) * _get_scale_factor(df, column)).cast("double")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, negative count, mean, sample standard deviation, min, max and exact quartiles."""
    stats = aggregate_rows(
        df,
        (
            {
                "variable": name,
                "n": F.count(name),
                "negative_count": F.count_if(F.col(name) < 0),
                "mean": ratio(F.sum(name), F.count(name)),
                "std_dev": F.stddev_samp(name),
                "min_value": F.min(name),
                "max_value": F.max(name),
            }
            for name in columns
        ),
    )
    quantiles = column_quantiles(
        df, {name: F.col(name) for name in columns}, list(QUARTILES.values())
    )
    quartiles = (
        quantiles.groupBy("variable")
        .pivot("index", list(range(len(QUARTILES))))
        .max("quantile")
    )
    return stats.join(
        quartiles.toDF("variable", *QUARTILES), "variable", "left"
    ).select(
        F.col("variable").alias("column_name"),
        *("n", "negative_count", "mean", "std_dev", "min_value"),
        *(F.col(label).cast("double") for label in QUARTILES),
        "max_value",
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Count each column's values more than ``k`` interquartile ranges below Q1 or above Q3, ignoring zeros."""
    values = with_quartiles = df.select(
        *alias_columns({name: non_zero(F.col(name)) for name in columns})
    )
    # Monetary columns keep their original type, which allows computing their quartiles in a single scan.
    for data_type in dict.fromkeys(field.dataType for field in values.schema):
        same_type_columns = {
            field.name: F.col(field.name)
            for field in values.schema
            if field.dataType == data_type
        }
        with_quartiles = with_summary_columns(
            with_quartiles,
            quantile_row(values, same_type_columns, {"q1": 0.25, "q3": 0.75}),
        )

    def build_metrics(name: str) -> dict:
        value, q1, q3 = (
            (F.col(name + suffix) * _get_scale_factor(df, name)).cast("double")
            for suffix in ("", "_q1", "_q3")
        )
        lower = q1 - k * (q3 - q1)
        upper = q3 + k * (q3 - q1)
        outlier_count = F.count_if((value < lower) | (value > upper))
        return {
            "metric": name,
            "n_valid": F.count(value),
            "n_left_out": F.count("*") - F.count(value),
            "lower_fence": F.max(lower) / _get_scale_factor(df, name),
            "upper_fence": F.max(upper) / _get_scale_factor(df, name),
            "n_outliers": outlier_count,
            "outlier_pct": percent(outlier_count, F.count(value), 1),
        }

    return aggregate_rows(with_quartiles, map(build_metrics, columns))


def price_iqr_outliers(raw: DataFrame) -> DataFrame:
    """Count IQR outliers for the price metrics over all rows, and for rate per mile over priced rows."""
    with_rate = raw.withColumn("rate_per_mile", F.when(is_priced(), rate_per_mile()))
    return iqr_outliers(with_rate, [*PRICE_METRICS, "rate_per_mile"])


def _classify_moment(
    moment: Column, near_zero_label: str, positive_label: str, negative_label: str
) -> Column:
    return (
        F.when(F.abs(moment) < _NEAR_NORMAL_THRESHOLD, near_zero_label)
        .when(moment > 0, positive_label)
        .when(moment < 0, negative_label)
    )


def distribution_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's population skewness and excess kurtosis with labels, or nulls if its variance is zero."""

    def build_metrics(name: str) -> dict:
        has_variance = F.min(name) < F.max(name)
        return {
            "variable": name,
            "n": F.count(name),
            "skewness": F.when(has_variance, F.skewness(name)),
            "excess_kurtosis": F.when(has_variance, F.kurtosis(name)),
        }

    skewness = F.col("skewness")
    kurtosis = F.col("excess_kurtosis")
    labels = {
        "skew_label": _classify_moment(
            skewness, "approximately symmetric", "right-skewed", "left-skewed"
        ),
        "tail_label": _classify_moment(
            kurtosis,
            "close to normal",
            "heavier tails than normal",
            "lighter tails than normal",
        ),
    }
    return aggregate_rows(df, map(build_metrics, columns)).withColumns(labels)


def normality_test(
    df: DataFrame, columns: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Return each column's shape and D'Agostino-Pearson omnibus test. It uses only moments, so needs no sampling."""
    n = F.when(F.col("n") >= normality.MIN_SAMPLE_SIZE, F.col("n").cast("double"))
    z_scores = {
        "_skew_score": normality.skewness_z_score(F.col("skewness"), F.col("_n")),
        "_tail_score": normality.kurtosis_z_score(
            F.col("excess_kurtosis"), F.col("_n")
        ),
    }
    return (
        distribution_shape(df, columns)
        .withColumn("_n", n)
        .withColumns(z_scores)
        .withColumn("k2", F.col("_skew_score") ** 2 + F.col("_tail_score") ** 2)
        .withColumn("p_value", normality.omnibus_p_value(F.col("k2")))
        .withColumn("reject_normality", F.col("p_value") < alpha)
        .drop("_n", *z_scores)
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 60) -> DataFrame:
    """Compute an equal-width density histogram per column, including empty bins, with the fitted normal density."""
    values = stack(
        df,
        (
            {
                "variable": name,
                "units": _get_scale_factor(df, name),
                "value": _to_unscaled_double(df, name),
            }
            for name in columns
        ),
    ).where("value IS NOT NULL")
    aggregations = {
        "n": F.count("*"),
        "least": F.min("value"),
        "span": F.max("value") - F.min("value"),
        "mean": F.avg("value"),
        "deviation": F.stddev_samp("value"),
    }
    column_stats = F.broadcast(
        values.groupBy("variable").agg(*alias_columns(aggregations)).where("span > 0")
    )
    bin_number = F.least(
        F.floor((F.col("value") - F.col("least")) * bins / F.col("span")) + 1,
        F.lit(bins),
    ).cast("int")
    group_columns = ["variable", "units", *aggregations]
    counts = (
        values.join(column_stats, "variable")
        .groupBy(*group_columns, bin_number.alias("bin"))
        .count()
    )
    all_bins = (
        counts.groupBy(*group_columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    )

    min_value, value_range, mean, std_dev = (
        F.col(name) / F.col("units") for name in ("least", "span", "mean", "deviation")
    )
    width = value_range / bins
    count = F.coalesce(F.col("counts")[F.col("bin")], F.lit(0))
    output_columns = {
        "bin_lower": min_value + (F.col("bin") - 1) * width,
        "bin_upper": min_value + F.col("bin") * width,
        "row_count": count,
        "density": count / (F.col("n") * width),
        "normal_density": normality.normal_density(
            min_value + (F.col("bin") - 0.5) * width, mean, std_dev
        ),
    }
    return all_bins.select("variable", "bin", *alias_columns(output_columns))


def qq_points(
    df: DataFrame, columns: Sequence[str], grid_percents: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Compute normal Q-Q plot points from exact sample quantiles on a fixed grid, with their least-squares fit."""
    probabilities = [pct / 100 for pct in grid_percents]
    points = column_quantiles(
        df, {name: F.col(name).cast("double") for name in columns}, probabilities
    ).select(
        "variable",
        F.lit(list(grid_percents))[F.col("index")].alias("grid_pct"),
        F.lit([NormalDist().inv_cdf(p) for p in probabilities])[F.col("index")].alias(
            "normal_quantile"
        ),
        F.col("quantile").alias("sample_quantile"),
    )
    x = "normal_quantile"
    y = "sample_quantile"
    window = Window.partitionBy("variable")
    std_dev_product = F.stddev_pop(x).over(window) * F.stddev_pop(y).over(window)
    return points.withColumns(
        {
            "slope": F.regr_slope(y, x).over(window),
            "intercept": F.regr_intercept(y, x).over(window),
            "correlation": F.try_divide(
                F.covar_pop(y, x).over(window), std_dev_product
            ),
        }
    )
