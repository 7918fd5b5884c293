"""Closed-form normality test statistics computed from sample size and moments."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SAMPLE_SIZE = 8
_UNDERFLOW_THRESHOLD = 1e-300


def _flush_to_zero(value: Column) -> Column:
    return F.when(value < _UNDERFLOW_THRESHOLD, 0.0).otherwise(value)


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal probability density function at ``x``."""
    z_score = F.try_divide(x - mean, stddev)
    return _flush_to_zero(
        F.try_divide(F.exp(-z_score * z_score / 2), stddev * math.sqrt(2 * math.pi))
    )


def skewness_z_score(skewness: Column, n: Column) -> Column:
    """Convert the population skewness of ``n`` values to a z-score (D'Agostino, 1970)."""
    standardised = skewness * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    kurtosis_of_skewness = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = F.sqrt(2 * (kurtosis_of_skewness - 1)) - 1
    return F.asinh(standardised * F.sqrt((w_squared - 1) / 2)) / F.sqrt(
        F.log(w_squared) / 2
    )


def kurtosis_z_score(excess_kurtosis: Column, n: Column) -> Column:
    """Convert the population excess kurtosis of ``n`` values to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardised = (excess_kurtosis + 6 / (n + 1)) / F.sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + F.sqrt(1 + 4 / (skew * skew)))
    cube_root = F.cbrt(
        F.try_divide(1 - 2 / dof, 1 + standardised * F.sqrt(2 / (dof - 4)))
    )
    return (1 - 2 / (9 * dof) - cube_root) / F.sqrt(2 / (9 * dof))


def omnibus_p_value(k2: Column) -> Column:
    """Return the upper-tail probability of ``k2`` under a chi-squared distribution with two degrees of freedom."""
    return _flush_to_zero(F.exp(-k2 / 2))
