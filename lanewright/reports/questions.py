"""Standard business reports. Rankings sort null measures last and break ties by name, so results are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.loads import delivered_on_time
from lanewright.functions.numbers import non_zero, percent, ratio
from lanewright.operators.ranking import rank_rows, top_rows
from lanewright.operators.reshape import alias_columns
from lanewright.reports.measures import rollup_sums
from lanewright.reports.periods import with_monthly_change
from lanewright.schema import TOTAL
from lanewright.warehouse.enrichment import filter_fact_eligible
from lanewright.warehouse.star import Star

# SQL predicates selecting the loads included in each of the three definitions of "average price".
PRICE_POLICIES = {
    "all": "true",
    "non_zero": "book_price <> 0",
    "trusted": "book_price <> 0 AND NOT price_analysis_exclude_flag",
}


def rank_entities(
    star: Star,
    loads: DataFrame,
    group_col: str,
    metric: str,
    agg_expr: Column,
    k: int,
    ascending: bool = False,
) -> DataFrame:
    """Aggregate loads by ``group_col`` and return the first ``k`` groups by ``metric``, with their ``position``."""
    order = F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)
    return top_rows(
        star.totals(loads, [group_col], {metric: agg_expr}),
        [order, F.asc_nulls_last(group_col)],
        k,
    )


def top_shipper_by_revenue(star: Star, k: int = 1) -> DataFrame:
    """Return the shippers with the highest total book price, including cancelled loads."""
    revenue = F.sum("book_price").cast(TOTAL)
    return rank_entities(
        star, star.loads, "shipper_name", "total_book_price", revenue, k
    ).drop("position")


def least_profitable_shippers(star: Star, k: int = 5) -> DataFrame:
    """Return the shippers with the lowest total reported margin on delivered loads."""
    return rank_entities(
        star,
        star.delivered,
        "shipper_name",
        "total_pnl",
        F.sum("pnl").cast(TOTAL),
        k,
        ascending=True,
    )


def top_lanes_by_volume(star: Star, k: int = 5) -> DataFrame:
    """The lanes with the most delivered loads."""
    return rank_entities(
        star, star.delivered, "lane", "delivered_loads", F.count("*"), k
    )


def top_carrier_into_state(star: Star, state: str, k: int = 1) -> DataFrame:
    """Return the carriers with the most delivered loads for the given delivery state code."""
    inbound_loads = star.restrict(
        star.delivered, {"delivery_state": F.col("delivery_state") == state.upper()}
    )
    return rank_entities(
        star, inbound_loads, "carrier_name", "total_loads", F.count("*"), k
    ).drop("position")


def mean_book_price(
    star: Star, loads: DataFrame, group_col: str, price_policy: str
) -> DataFrame:
    """Return the count and mean of book prices per ``group_col``, using the given ``PRICE_POLICIES`` entry."""
    price = F.when(F.expr(PRICE_POLICIES[price_policy]), F.col("book_price"))
    totals = star.totals(
        loads, [group_col], {"revenue": F.sum(price), "priced_loads": F.count(price)}
    )
    return totals.select(
        group_col,
        "priced_loads",
        ratio(F.col("revenue"), F.col("priced_loads")).alias("avg_book_price"),
    )


def avg_price_by_pickup_state(star: Star, price_policy: str = "non_zero") -> DataFrame:
    """Return the mean book price per pickup state, over loads of any status."""
    return mean_book_price(star, star.loads, "pickup_state", price_policy).drop(
        "priced_loads"
    )


def avg_price_by_lane_type(star: Star, price_policy: str = "all") -> DataFrame:
    """The mean book price of intrastate and interstate loads. A mean of 0 is shown as null."""
    avg_prices = mean_book_price(star, star.loads, "lane_type", price_policy)
    return avg_prices.select(
        "lane_type", non_zero(F.col("avg_book_price")).alias("avg_book_price")
    )


def priciest_busy_lane(
    star: Star, min_loads: int = 10, price_policy: str = "non_zero"
) -> DataFrame:
    """Return the lane with the highest mean book price, given at least ``min_loads`` eligible delivered loads."""
    eligible_lanes = mean_book_price(star, star.delivered, "lane", price_policy).where(
        F.col("priced_loads") >= min_loads
    )
    return eligible_lanes.orderBy(F.desc_nulls_last("avg_book_price"), "lane").limit(1)


def top_shipper_monthly_volume(star: Star) -> DataFrame:
    """The monthly volume, and its change, of the shipper with the most delivered loads.

    Each shipper's months ride along through the ranking, which saves a second pass over the loads.
    """
    monthly_volumes = star.totals(
        star.delivered, ["shipper_name", "year_month"], {"volume": F.count("*")}
    )
    shippers = monthly_volumes.groupBy("shipper_name").agg(
        F.sum("volume").alias("loads"),
        F.collect_list(F.struct(F.col("year_month").alias("month"), "volume")).alias(
            "months"
        ),
    )
    top_shipper = shippers.orderBy(
        F.desc("loads"), F.asc_nulls_last("shipper_name")
    ).limit(1)
    history = top_shipper.select("shipper_name", F.inline("months")).where(
        "month IS NOT NULL"
    )
    return with_monthly_change(history, ["shipper_name"]).select(
        "shipper_name", "month", "volume", "change"
    )


def cancellation_rate(star: Star) -> DataFrame:
    """Return a single row with the percentage of all loads that were cancelled."""
    total = F.count("*")
    cancelled = F.count_if("load_was_cancelled")
    return star.loads.agg(
        *alias_columns(
            {
                "total_loads": total,
                "cancelled_loads": cancelled,
                "cancelled_pct": percent(cancelled, total),
            }
        )
    )


def on_time_rate(star: Star) -> DataFrame:
    """Return a single row with the on-time percentage of delivered loads, as stored and as recomputed from timestamps.

    Reads the staged loads because the fact table omits the unreliable on-time columns.
    """
    agg_exprs = {"delivered_loads": F.count("*")}
    for source, on_time in {
        "stored": F.col("carrier_on_time_to_delivery"),
        "recomputed": delivered_on_time(),
    }.items():
        agg_exprs[f"{source}_known"] = F.count(on_time)
        agg_exprs[f"{source}_on_time_pct"] = percent(
            F.count_if(on_time), F.count(on_time)
        )
    return (
        filter_fact_eligible(star.stg_loads)
        .where("is_delivered")
        .agg(*alias_columns(agg_exprs))
    )


def carrier_scorecard(star: Star, min_loads: int = 10) -> DataFrame:
    """Rank named carriers by margin, with their lane count, cost per mile and on-time rate.

    Carriers with fewer than ``min_loads`` delivered loads are excluded.
    """
    is_trusted = ~F.col("price_analysis_exclude_flag")
    has_valid_cost = (
        is_trusted & (F.col("source_price") > 0) & (F.col("mileage_final") > 0)
    )
    agg_exprs = {
        "delivered_loads": F.count("*"),
        "total_pnl": F.sum(F.when(is_trusted, F.col("pnl"))),
        "cost": F.sum(F.when(has_valid_cost, F.col("source_price"))),
        "miles": F.sum(F.when(has_valid_cost, F.col("mileage_final"))),
        "timed": F.count(delivered_on_time()),
        "on_time": F.count_if(delivered_on_time()),
    }
    loads = filter_fact_eligible(star.imputed_loads).where(
        "is_delivered AND carrier_name <> ''"
    )
    per_lane = loads.groupBy("carrier_name", "lane_id").agg(*alias_columns(agg_exprs))
    carriers = per_lane.groupBy("carrier_name").agg(
        F.count("*").alias("lanes"), *rollup_sums(list(agg_exprs))
    )
    scorecards = carriers.where(F.col("delivered_loads") >= min_loads).select(
        "carrier_name",
        "delivered_loads",
        "lanes",
        F.col("total_pnl").cast(TOTAL),
        ratio(F.col("cost"), F.col("miles")).alias("cost_per_mile"),
        percent(F.col("on_time"), F.col("timed")).alias("on_time_pct"),
    )
    ranked = rank_rows(
        scorecards, [], [F.desc_nulls_last("total_pnl"), F.asc("carrier_name")]
    )
    return ranked.select("carrier_name", "position", *scorecards.columns[1:])
