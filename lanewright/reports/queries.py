"""Report queries that run on a star schema derived from a data directory. Output files go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.reports import adhoc, extracts, kpis, periods, plain_language, questions
from lanewright.reports.wide_matrix import write_matrix
from lanewright.schema import TOTAL
from lanewright.sources import dataset
from lanewright.sources.filesystem import scratch_path
from lanewright.sources.tables import write_table
from lanewright.warehouse import dimensions
from lanewright.warehouse.star import Star, build_star, derive_star

SHIPPERS_BY_DESTINATION = """
    WITH by_key AS (
        SELECT shipper_id, lane_id, count(*) AS loads, sum(book_price) AS book_price
        FROM fact_load WHERE is_delivered GROUP BY ALL
    ), by_state AS (
        SELECT shipper_id, delivery_state_name, sum(loads) AS loads, sum(book_price) AS book_price
        FROM by_key JOIN dim_lane USING (lane_id) GROUP BY ALL
    )
    SELECT shipper_name, delivery_state_name, loads, CAST(book_price AS DECIMAL(38,2)) AS total_book_price
    FROM by_state JOIN dim_shipper USING (shipper_id)
    ORDER BY loads DESC, shipper_name NULLS LAST, delivery_state_name NULLS LAST
"""

_MATRIX_ROWS = ("pickup_state", "equipment_type")


def _load_star(spark: SparkSession, data_dir: str) -> Star:
    return derive_star(dataset.raw_loads(spark, data_dir))


def top_lanes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lanes with the most delivered loads."""
    return questions.top_lanes_by_volume(_load_star(spark, data_dir))


def top_shipper_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipper with the highest total book price."""
    return questions.top_shipper_by_revenue(_load_star(spark, data_dir))


def least_profitable_shippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five shippers with the lowest reported P&L."""
    return questions.least_profitable_shippers(_load_star(spark, data_dir))


def top_carrier_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier that moved the most loads into TX."""
    return questions.top_carrier_into_state(_load_star(spark, data_dir), "TX")


def avg_price_by_pickup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average book price per pickup state."""
    return questions.avg_price_by_pickup_state(_load_star(spark, data_dir))


def avg_price_by_lane_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average book price for intrastate and interstate lanes."""
    return questions.avg_price_by_lane_type(_load_star(spark, data_dir))


def priciest_busy_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive lane among those with at least ten priced deliveries."""
    return questions.priciest_busy_lane(_load_star(spark, data_dir))


def top_shipper_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volume of the shipper with the most loads."""
    return questions.top_shipper_monthly_volume(_load_star(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of loads that were cancelled."""
    return questions.cancellation_rate(_load_star(spark, data_dir))


def on_time_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of deliveries that were on time."""
    return questions.on_time_rate(_load_star(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-volume carriers by margin, with coverage, cost and on-time metrics."""
    return questions.carrier_scorecard(build_star(dataset.raw_loads(spark, data_dir)))


def delivered_last_full_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loads delivered in the last full month of data."""
    return periods.delivered_last_full_month(_load_star(spark, data_dir))


def lane_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's monthly volume and the change from its previous available month."""
    return periods.monthly_trend(_load_star(spark, data_dir), ["lane"])


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in volume and revenue."""
    return periods.period_growth(_load_star(spark, data_dir))


def partial_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest month-to-date totals with the same days one month and one year earlier."""
    return periods.partial_month_comparison(_load_star(spark, data_dir))


def loads_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered loads per calendar month for each milestone date."""
    return periods.loads_by_calendar_month(_load_star(spark, data_dir))


def calendar_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's calendar hierarchy for each date role."""
    return dimensions.calendar_hierarchies(_load_star(spark, data_dir).loads)


def kpi_cards_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six measures for five typical slicer selections."""
    star = _load_star(spark, data_dir)
    selections = {
        "all": {},
        "spring_2024": {"year": [2024], "month": [3, 4, 5]},
        "into_tx": {"delivery_state": ["TX"]},
        "within_tx_2024": {
            "pickup_state": ["TX"],
            "delivery_state": ["TX"],
            "year": [2024],
        },
        "top_partners": {
            axis: [kpis.top_name_by_load_count(star, axis)]
            for axis in ("shipper_name", "carrier_name")
        },
    }
    return kpis.kpi_cards(star, selections)


def kpi_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lanes, shippers and carriers by delivered loads."""
    return kpis.kpi_leaderboards(_load_star(spark, data_dir))


def kpi_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six measures per pickup state and per delivery state."""
    return kpis.kpi_by_state(
        derive_star(
            dataset.raw_loads(spark, data_dir), dataset.state_names(spark, data_dir)
        )
    )


def kpi_monthly_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six measures per month, with baselines for total book price."""
    return kpis.kpi_monthly_with_baselines(_load_star(spark, data_dir))


def kpi_by_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six measures grouped by each axis."""
    return kpis.kpi_by_axis(_load_star(spark, data_dir))


def kpi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate pickup state and equipment type by delivery year, with totals. Also write the wide format."""
    return write_matrix(
        _load_star(spark, data_dir), _MATRIX_ROWS, "year", scratch_path(spark)
    )["cells"]


def kpi_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total book price by pickup state and equipment type, pivoted on delivery year."""
    return write_matrix(
        _load_star(spark, data_dir), _MATRIX_ROWS, "year", scratch_path(spark)
    )["wide"]


def export_latest_month_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest month's deliveries to CSV and read them back."""
    star = build_star(
        dataset.raw_loads(spark, data_dir), dataset.state_names(spark, data_dir)
    )
    return extracts.export_latest_month(star, scratch_path(spark))


def refresh_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an extract of all fact rows with their dimension attributes."""
    star = build_star(
        dataset.raw_loads(spark, data_dir), dataset.state_names(spark, data_dir)
    )
    return write_table(extracts.build_report_extract(star), scratch_path(spark))


def adhoc_star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 rows of an ad hoc query for deliveries per shipper and destination state."""
    star = build_star(
        dataset.raw_loads(spark, data_dir), dataset.state_names(spark, data_dir)
    )
    return adhoc.query_star(star, SHIPPERS_BY_DESTINATION)


def shipper_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipper's monthly revenue from deliveries and the change from its previous available month."""
    return periods.monthly_trend(
        _load_star(spark, data_dir),
        ["shipper_name"],
        "revenue",
        F.sum("book_price").cast(TOTAL),
    )
