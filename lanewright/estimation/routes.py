"""Estimate mileage for unresolved lanes using shortest paths over lanes with known mileage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.operators.joins import Lookup
from lanewright.operators.paths import shortest_paths
from lanewright.sources.filesystem import materialize


def route_unresolved_mileage(
    enriched_df: DataFrame, medians_df: DataFrame | None = None
) -> DataFrame:
    """Return the shortest route's mileage and leg count for each lane with unresolved loads.

    Each valid lane with a median mileage is an undirected edge. Both values are null if no route exists.
    If ``medians_df`` is provided, the loads do not need ``lane_median_mileage``, which avoids joining it to every load.
    """
    in_fact = ~F.col("exclude_from_fact_flag")
    endpoint_cols = [
        F.concat_ws(",", f"{side}_city", f"{side}_state").alias(side)
        for side in ("pickup", "delivery")
    ]
    lanes_df = (
        enriched_df.where("NOT lane_format_invalid_flag")
        .groupBy("lane_id", *endpoint_cols)
        .agg(
            F.min(F.when(in_fact, F.col("lane"))).alias("lane"),
            F.count_if(in_fact & F.col("mileage_unresolved_flag")).alias(
                "unresolved_loads"
            ),
        )
    )
    mileage_by_lane = (enriched_df if medians_df is None else medians_df).groupBy(
        "lane_id"
    )
    lanes_df = lanes_df.join(
        mileage_by_lane.agg(F.max("lane_median_mileage").alias("length")),
        "lane_id",
        "left",
    )
    edges_df = _assign_node_ids(materialize(lanes_df.drop("lane_id")))
    unresolved_df = edges_df.where("unresolved_loads > 0").drop("length")
    routes_df = shortest_paths(edges_df.where("length IS NOT NULL"), unresolved_df)
    return unresolved_df.join(routes_df, ["a", "b"], "left").select(
        "lane", "unresolved_loads", F.col("length").alias("route_miles"), "legs"
    )


def _assign_node_ids(lanes_df: DataFrame) -> DataFrame:
    """Add numeric node IDs ``a`` (pickup) and ``b`` (delivery) to shrink the path search's repeated shuffles."""
    locations_df = lanes_df.select(F.explode(F.array("pickup", "delivery"))).distinct()
    nodes_df = materialize(
        locations_df.withColumn("number", F.monotonically_increasing_id())
    )
    with_pickup_id_df = Lookup(nodes_df.toDF("pickup", "a"), "pickup").join(
        lanes_df, spread_by="delivery"
    )
    return Lookup(nodes_df.toDF("delivery", "b"), "delivery").join(
        with_pickup_id_df, spread_by="pickup"
    )
