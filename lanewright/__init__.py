"""Freight analytics and data quality on Spark: builds a validated star schema and reports from raw load exports."""

__version__ = "0.1.0"
