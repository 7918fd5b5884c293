"""Data quality queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from lanewright.sources import dataset
from lanewright.warehouse.outliers import flag_price_outliers
from lanewright.warehouse.star import build_star, derive_star
