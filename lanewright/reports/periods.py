"""Time series reports on delivered loads. Periods are relative to the latest delivery date, never the current date.

Loads are first aggregated by day or month, so the input to later steps is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewright.functions.calendar import month_start, year_month
from lanewright.functions.numbers import growth_percent, total_or_zero
from lanewright.operators.reshape import alias_columns, stack, with_global_aggregates
from lanewright.schema import MILESTONE_DATES
from lanewright.warehouse.star import Star

_METRICS = ("loads", "revenue")
_GROWTH_LAGS = {"mom": 1, "yoy": 12}
_COMPARED_PERIODS = {"current": 0, "previous_month": 1, "previous_year": 12}


def get_dated_deliveries(star: Star) -> DataFrame:
    """Return delivered loads with a non-null delivery date."""
    return star.delivered.where("delivery_date IS NOT NULL")


def _volume_and_revenue(star: Star, period: Column) -> DataFrame:
    return (
        get_dated_deliveries(star)
        .groupBy(period)
        .agg(F.count("*").alias("loads"), F.sum("book_price").alias("revenue"))
    )


def _daily_totals_with_date_range(star: Star) -> DataFrame:
    daily_df = _volume_and_revenue(star, F.to_date("delivery_date").alias("day"))
    return with_global_aggregates(
        daily_df, {"first_delivery": F.min("day"), "last_delivery": F.max("day")}
    )


def delivered_last_full_month(star: Star) -> DataFrame:
    """Return one row with the delivery date range, its last full month and that month's delivered load count."""
    next_month = month_start(F.date_add("last_delivery", 1))
    date_bounds = {
        "first_delivery": F.col("first_delivery"),
        "last_delivery": F.col("last_delivery"),
        "month_start": F.add_months(next_month, -1),
        "next_month_start": next_month,
    }
    loads = F.sum(
        F.when(month_start("day") == date_bounds["month_start"], F.col("loads"))
    )
    return _daily_totals_with_date_range(star).agg(
        *alias_columns({name: F.max(expr) for name, expr in date_bounds.items()}),
        F.coalesce(loads, F.lit(0)).alias("loads"),
    )


def with_monthly_change(
    monthly_df: DataFrame, group_by: Sequence[str], metric: str = "volume"
) -> DataFrame:
    """Add each group's previous available month, that month's metric value and the ``change`` from it."""
    window = Window.partitionBy(*group_by).orderBy("month")
    previous_value = F.lag(metric).over(window)
    return monthly_df.withColumns(
        {
            "previous_month": F.lag("month").over(window),
            f"previous_{metric}": previous_value,
            "change": F.col(metric) - previous_value,
        }
    )


def monthly_trend(
    star: Star,
    group_by: Sequence[str] = (),
    metric: str = "volume",
    agg_expr: Column | None = None,
) -> DataFrame:
    """Compute a metric (load count by default) and its change per delivery month and group, skipping empty months."""
    aggs = {metric: F.count("*") if agg_expr is None else agg_expr}
    monthly_df = star.totals(
        get_dated_deliveries(star), [*group_by, "year_month"], aggs
    )
    return with_monthly_change(
        monthly_df.select(*group_by, F.col("year_month").alias("month"), metric),
        group_by,
        metric,
    )


def period_growth(star: Star) -> DataFrame:
    """Compute monthly volume and revenue with month-over-month and year-over-year growth, including empty months."""
    monthly_df = _volume_and_revenue(star, month_start("delivery_date").alias("start"))
    calendar_df = monthly_df.agg(
        F.map_from_entries(
            F.collect_list(F.struct("start", F.struct(*_METRICS)))
        ).alias("by_month"),
        F.min("start").alias("first"),
        F.max("start").alias("last"),
    ).withColumn("start", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")))

    def get_metric(metric: str, months_ago: int = 0) -> Column:
        return F.coalesce(
            F.col("by_month")[F.add_months("start", -months_ago)][metric], F.lit(0)
        )

    growth_cols = {
        f"{metric}_{name}_pct": growth_percent(
            get_metric(metric), get_metric(metric, lag)
        )
        for metric in _METRICS
        for name, lag in _GROWTH_LAGS.items()
    }
    base_cols = {
        "month": year_month("start"),
        "loads": get_metric("loads"),
        "revenue": total_or_zero(get_metric("revenue")),
    }
    return calendar_df.select(*alias_columns({**base_cols, **growth_cols}))


def partial_month_comparison(star: Star) -> DataFrame:
    """Compare the latest month-to-date totals with the same days one month and one year earlier."""
    periods_df = stack(
        _daily_totals_with_date_range(star).withColumn(
            "through_day", F.dayofmonth("last_delivery")
        ),
        (
            {
                "period": period,
                "month": year_month(F.add_months("last_delivery", -months_ago)),
            }
            for period, months_ago in _COMPARED_PERIODS.items()
        ),
        keep=["day", "through_day", "last_delivery", *_METRICS],
    )

    def sum_mtd(metric: str, month: Column) -> Column:
        in_period = (year_month("day") == month) & (
            F.dayofmonth("day") <= F.col("through_day")
        )
        return F.coalesce(F.sum(F.when(in_period, F.col(metric))), F.lit(0))

    mtd_totals = {metric: sum_mtd(metric, F.col("month")) for metric in _METRICS}
    growth_cols = {
        f"{metric}_growth_pct": F.when(
            F.col("period") != "current",
            growth_percent(
                sum_mtd(metric, year_month("last_delivery")), mtd_totals[metric]
            ),
        )
        for metric in _METRICS
    }
    output_cols = {
        "loads": mtd_totals["loads"],
        "revenue": total_or_zero(mtd_totals["revenue"]),
        **growth_cols,
    }
    return periods_df.groupBy("period", "month", "through_day").agg(
        *alias_columns(output_cols)
    )


def loads_by_calendar_month(
    star: Star, date_roles: Sequence[str] = MILESTONE_DATES
) -> DataFrame:
    """Count delivered loads per calendar month and date role. A null date excludes a load from that role only."""
    stacked_df = stack(
        star.delivered,
        ({"date_role": role, "start": month_start(role)} for role in date_roles),
    )
    monthly_df = (
        stacked_df.where("start IS NOT NULL")
        .groupBy("date_role", "start")
        .agg(F.count("*").alias("delivered_loads"))
    )
    return monthly_df.select(
        "date_role", year_month("start").alias("year_month"), "delivered_loads"
    )
