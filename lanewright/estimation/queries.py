"""Entry points for running the estimation queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.estimation import lateness_model, price_model, routes, sketches
from lanewright.sources import dataset
from lanewright.warehouse.star import Star, build_star, stage_with_keys

HOLDOUT_START_DATE = "2024-12-01"


def _build_star_from_dir(spark: SparkSession, data_dir: str) -> Star:
    return build_star(dataset.raw_loads(spark, data_dir))


def approx_price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price outlier bounds with at most 0.1% rank error."""
    return sketches.approx_price_outlier_bounds(
        stage_with_keys(dataset.raw_loads(spark, data_dir))
    )


def approx_lane_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median mileage and book price per lane with at most 1% rank error."""
    return sketches.approx_lane_medians(
        stage_with_keys(dataset.raw_loads(spark, data_dir))
    )


def route_unresolved_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path over known lanes for each lane with missing mileage."""
    star = _build_star_from_dir(spark, data_dir)
    return routes.route_unresolved_mileage(star.imputed_loads, star.lane_medians)


def expected_book_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each load's expected price and flag likely data entry errors."""
    return price_model.predict_book_prices(
        _build_star_from_dir(spark, data_dir).imputed_loads, HOLDOUT_START_DATE
    )


def late_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each load's risk of missing its delivery appointment."""
    return lateness_model.predict_late_delivery_risk(
        _build_star_from_dir(spark, data_dir).imputed_loads, HOLDOUT_START_DATE
    )
