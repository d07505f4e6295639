"""Analytics jobs over the staged route tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelclock.analytics import estimates, rankings, rollups, trends
from parcelclock.operators.route_days import (
    deduplicate_partitioned_by_route,
    latest_date,
    plan_route_partitions,
)
from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sources.tables import TableReader


def route_week_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily metrics to one row per route and week, and per route and month.

    Rates are unweighted means, quantities are sums, and weeks start on Monday.
    """
    reader = TableReader(spark, data_dir)
    partitioning = plan_route_partitions(
        reader.read("route_perf"), reader.read("stage_delay")
    )
    return rollups.rollup_by_week_and_month(
        reader.current("route_perf", partitioning),
        reader.current("stage_delay", partitioning),
    )


def stage_delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by stage, origin city, service standard and month, with subtotals.

    Only route-days present in both exports are included. ``rolled_up`` distinguishes subtotals
    from null dimension values.
    """
    reader = TableReader(spark, data_dir)
    return rollups.build_stage_cube(
        reader.current("route_perf"), reader.current("stage_delay")
    )


def route_direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both directions of each city pair to find one-way problems.

    Only dates with data in both directions are included, so a bad day affects both equally.
    """
    return rollups.compute_direction_imbalance(
        TableReader(spark, data_dir).current("route_perf")
    )


def worst_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three routes by affected parcels for each origin city and date.

    Each row includes the route's share of the city's affected parcels and its dominant stage.
    """
    reader = TableReader(spark, data_dir)
    return rankings.rank_worst_routes_per_origin(
        reader.current("route_perf"), reader.current("stage_delay")
    )


def missed_parcel_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by missed parcels and flag those that account for 80 percent of the total.

    The route that crosses the threshold is also flagged.
    """
    return rankings.compute_pareto(
        TableReader(spark, data_dir).current_by_route("stage_delay")
    )


def week_over_week_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty most degraded and twenty most improved routes for each week.

    Routes present in both weeks are ranked by their week-over-week change in missed parcels.
    """
    return rankings.rank_weekly_movers(
        TableReader(spark, data_dir).current_by_route("stage_delay")
    )


def daily_versus_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily export with the period's last week and add each route's network rank.

    Each route is classified as 'new', 'persisting' or 'dropped'. Rank 1 is the furthest behind.
    """
    inputs = TableReader(spark, data_dir).read_all(
        "route_perf", "route_perf_daily", "all_routes"
    )
    return rankings.classify_route_churn(*inputs.values())


def route_rolling_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 28-day rolling averages of each route's on-time rate.

    Windows are measured in calendar days. Missing rates are skipped rather than imputed.
    """
    return trends.compute_rolling_attainment(
        TableReader(spark, data_dir).current_by_route("route_perf")
    )


def route_lagging_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes more than ten points behind first place for at least three consecutive days.

    Returns one row per streak. A day with no gap value ends the streak.
    """
    perf = TableReader(spark, data_dir).read("route_perf")
    return trends.find_lagging_streaks(
        deduplicate_partitioned_by_route(perf), latest_date(perf)
    )


def dominant_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition probabilities between routes' dominant delay stages.

    Returns one row per stage pair, with the probability conditional on the first stage. Days
    without delays use the stage 'none'.
    """
    return trends.compute_stage_transitions(
        TableReader(spark, data_dir).current_by_route("stage_delay")
    )


def attainment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a route's on-time rate fell far below its baseline.

    Scores use the route's median and median absolute deviation, which are robust to outliers.
    Requires at least ten days of history per route.
    """
    return trends.detect_attainment_drops(
        TableReader(spark, data_dir).current_by_route("route_perf")
    )


def city_incident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents at a city's branches or hub from a spike in one stage's delays.

    A day is flagged if it covers at least three routes and its delays exceed three times the mean
    of the previous two weeks. That baseline must have at least seven days of data.
    """
    reader = TableReader(spark, data_dir)
    partitioning = plan_route_partitions(
        reader.read("route_perf"), reader.read("stage_delay")
    )
    return trends.detect_city_incidents(
        reader.current("route_perf", partitioning),
        reader.current("stage_delay", partitioning),
        tasks=partitioning.tasks,
    )


def approx_attainment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of on-time rates per origin city and month.

    Returns the 5th, 50th and 95th percentiles over all rows, including duplicates.
    """
    return estimates.attainment_quantiles(
        TableReader(spark, data_dir).read("route_perf")
    )


def approx_delayed_route_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct delayed routes per stage.

    Distinct counts are not additive, but sketches are mergeable, so weekly and monthly estimates
    do not need to rescan the source rows.
    """
    sketches = estimates.build_delayed_route_sketches(
        TableReader(spark, data_dir).read("stage_delay")
    )
    published = VersionedOutput(
        spark, output_dir, "delayed_route_sketches"
    ).publish_tables(rows=sketches)
    return estimates.estimate_delayed_route_counts(published["rows"])


def approx_heavy_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin cities with at least 0.5 percent of all affected parcels.

    Rows are included regardless of their date. The sums are exact.
    """
    return estimates.find_heavy_hitter_origins(
        TableReader(spark, data_dir).read("route_perf")
    )
