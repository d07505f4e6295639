"""City-level network analysis: delay clusters, delay sources and the most reliable paths.

All public functions take the current route performance rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.dates import week_start
from parcelclock.operators.graph import (
    Graph,
    find_max_product_paths,
    connected_components,
    page_rank,
    solve_ridge,
)
from parcelclock.operators.joins import look_up
from parcelclock.operators.route_days import filter_intercity, filter_valid_rates
from parcelclock.runtime import checkpoint, save_with_metrics


def find_weekly_clusters(
    current_perf: DataFrame, gap_threshold: float = -30.0
) -> DataFrame:
    """Find weekly connected components of cities over routes with a gap below ``gap_threshold``."""
    delayed_routes = filter_intercity(current_perf).filter(
        F.col("gap_pct") < gap_threshold
    )
    edges = delayed_routes.select(
        week_start("dt").alias("week_start"), *_edge_columns("origin_city", "dest_city")
    )
    members = connected_components(edges, ["week_start"]).withColumnsRenamed(
        {"node": "city", "root": "cluster_city"}
    )
    cluster_keys = ["week_start", "cluster_city"]
    cluster_sizes = members.groupBy(*cluster_keys).agg(
        F.count("*").alias("cluster_size")
    )
    members_with_size = look_up(members, cluster_sizes, cluster_keys)
    return members_with_size.select(
        "week_start", "city", "cluster_city", "cluster_size"
    )


def rank_cities_by_delay(current_perf: DataFrame) -> DataFrame:
    """Rank cities by PageRank over destination-to-origin edges weighted by affected parcels."""
    edges = (
        filter_intercity(current_perf)
        .filter(F.col("impact_qty") > 0)
        .groupBy(*_edge_columns("dest_city", "origin_city"))
        .agg(F.sum("impact_qty").alias("weight"))
    )
    return page_rank(Graph(edges)).select(
        F.col("node").alias("city"),
        F.col("in_weight").alias("origin_impact_qty"),
        "score",
    )


def find_most_reliable_paths(current_perf: DataFrame) -> DataFrame:
    """Find the most reliable path from the busiest origin city to every reachable city."""
    rate = F.col("attainment_pct")
    edges = checkpoint(
        filter_intercity(current_perf)
        .filter((rate > 0) & (rate <= 100))
        .groupBy(*_edge_columns("origin_city", "dest_city"))
        .agg((F.avg(rate) / 100).alias("weight"), F.count("*").alias("days"))
    )
    days_per_origin = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("days").alias("days")
    )
    busiest_origin = checkpoint(
        days_per_origin.orderBy(F.desc("days"), "node").limit(1).select("node")
    )
    source_city = busiest_origin.scalar()
    direct_edges = edges.filter(F.col("src") == source_city).select(
        F.col("dst").alias("node"), "weight"
    )
    paths = find_max_product_paths(Graph(edges), busiest_origin).filter(
        F.col("previous").isNotNull()
    )
    return paths.join(direct_edges, "node", "left").select(
        F.col("node").alias("city"),
        source_city.alias("source_city"),
        F.col("value").alias("best_reliability"),
        F.col("weight").alias("direct_reliability"),
        F.col("previous").alias("previous_city"),
    )


def fit_city_effects(
    current_perf: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8
) -> DataFrame:
    """Estimate each city's on-time rate as origin and as destination, adjusted for partner cities.

    Fits the mean rate of every city pair as the overall mean plus an origin effect plus a
    destination effect. The ridge ``penalty`` shrinks cities with few partners towards the mean.
    """
    city_columns = {"origin": "origin_city", "destination": "dest_city"}
    node_ids = [
        F.concat(F.lit(f"{side}:"), column).alias(side)
        for side, column in city_columns.items()
    ]
    rates = filter_valid_rates(current_perf).dropna(subset=list(city_columns.values()))
    pair_rates, metrics = save_with_metrics(
        checkpoint,
        rates.groupBy(*node_ids).agg(F.avg("attainment_pct").alias("rate")),
        mean=F.avg("rate"),
    )
    overall_mean = metrics["mean"] or 0.0
    forward_edges = pair_rates.select(*_edge_columns("origin", "destination"), "rate")
    symmetric_edges = forward_edges.union(
        pair_rates.select(*_edge_columns("destination", "origin"), "rate")
    )
    targets = symmetric_edges.groupBy(F.col("src").alias("node")).agg(
        F.sum(F.col("rate") - overall_mean).alias("target"), F.count("*").alias("pairs")
    )
    graph = Graph(symmetric_edges.withColumn("weight", F.lit(1.0)))
    return targets.join(solve_ridge(graph, targets, penalty, tolerance), "node").select(
        F.substring_index("node", ":", 1).alias("side"),
        F.split("node", ":", 2)[1].alias("city"),
        "pairs",
        (overall_mean + F.col("x")).alias("adjusted_pct"),
    )


def _edge_columns(src: str, dst: str) -> list[Column]:
    return [F.col(src).alias("src"), F.col(dst).alias("dst")]
