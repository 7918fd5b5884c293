"""Pivot the KPI matrix to wide format for spreadsheets, with one column per column-axis value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.operators.ranking import rank_rows
from lanewright.reports.kpis import Filters, rollup_flag_name, kpi_matrix
from lanewright.sources.tables import VersionedOutput, TableSet, write_table
from lanewright.warehouse.star import Star

PAGE_WIDTH = 250


def build_matrix_headings(
    cells: DataFrame, column_axis: str, page_width: int = PAGE_WIDTH
) -> DataFrame:
    """Assign each column-axis ``value`` a ``page`` and a ``heading`` that is unique within that page.

    Years and months that fit on one page get headings such as ``year_2024`` and ``no_year``. Other headings are
    numbered, since text values can be long or differ only in case, which makes them unsuitable as column names.
    """
    values = (
        cells.where(~F.col(rollup_flag_name(column_axis)))
        .select(F.col(column_axis).alias("value"))
        .distinct()
    )
    ranked = rank_rows(values, [], [F.asc_nulls_last("value")])
    index = F.col("position") - 1
    heading = F.format_string(
        f"column_%0{len(str(page_width))}d", index % page_width + 1
    )
    if column_axis in ("year", "month") and ranked.count() <= page_width:
        heading = F.coalesce(
            F.concat(F.lit(f"{column_axis}_"), "value"), F.lit(f"no_{column_axis}")
        )
    page = (F.floor(index / page_width) + 1).alias("page")
    return ranked.select(
        "value", page, (index % page_width + 1).alias("place"), heading.alias("heading")
    )


def pivot_matrix(
    cells: DataFrame,
    headings: DataFrame,
    row_axes: Sequence[str],
    column_axis: str,
    measure: str = "total_book_price",
) -> DataFrame:
    """Pivot one measure into a column per heading, followed by the row ``total`` across all pages and the ``page``.

    A matrix row appears on every page where it has a cell, so the pages together contain every cell.
    """
    pivot_values = [
        row.heading
        for row in sorted(headings.select("place", "heading").distinct().collect())
    ]
    long_df = cells.select(
        F.struct("row_level", *row_axes).alias("row"),
        F.col(rollup_flag_name(column_axis)).alias("is_total"),
        F.col(column_axis).alias("column"),
        F.col(measure).alias("amount"),
    )
    labelled_cells = long_df.where("NOT is_total").join(
        headings, F.col("column").eqNullSafe(F.col("value"))
    )
    pivoted = (
        labelled_cells.groupBy("row", "page")
        .pivot("heading", pivot_values)
        .agg(F.max("amount"))
    )
    totals = long_df.where("is_total").select("row", F.col("amount").alias("total"))
    return pivoted.join(totals, "row").select("row.*", *pivot_values, "total", "page")


def write_matrix(
    star: Star,
    row_axes: Sequence[str],
    column_axis: str,
    location: str,
    measure: str = "total_book_price",
    filters: Filters | None = None,
    page_width: int = PAGE_WIDTH,
) -> dict[str, DataFrame]:
    """Overwrite the matrix at ``location`` and return its tables.

    ``cells`` holds all measures and is committed first. ``wide`` holds one measure and is committed with ``headings``.
    """
    cells = write_table(
        kpi_matrix(star, row_axes, column_axis, filters), f"{location}/cells"
    )
    output = VersionedOutput(cells.sparkSession, f"{location}/pages")
    tables = TableSet(output.spark, output.begin())
    headings = tables.keep(
        "headings", build_matrix_headings(cells, column_axis, page_width)
    )
    wide = tables.keep(
        "wide", pivot_matrix(cells, headings, row_axes, column_axis, measure)
    )
    output.commit(tables.folder)
    return {"cells": cells, "headings": headings, "wide": wide}
