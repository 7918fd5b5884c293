"""Business thresholds shared by the warehouse build, its checks and its audits."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Thresholds that a data team can tune without code changes.

    Attributes:
        mileage_spread_threshold: Maximum mileage spread within a lane, in miles, before the lane is reported.
        outlier_lower_quantile: Prices below this quantile are outliers.
        outlier_upper_quantile: Prices above this quantile are outliers.
        outlier_rate_warn_max: Maximum fraction of prices that can be outliers before a warning is raised.
    """

    mileage_spread_threshold: float = 100
    outlier_lower_quantile: float = 0.01
    outlier_upper_quantile: float = 0.99
    outlier_rate_warn_max: float = 0.04


DEFAULTS = Settings()
