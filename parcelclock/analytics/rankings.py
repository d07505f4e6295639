"""Route rankings for prioritizing delivery problems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.dates import week_start
from parcelclock.functions.numbers import total
from parcelclock.functions.stages import dominant_stage
from parcelclock.operators.joins import look_up
from parcelclock.operators.ordering import (
    sort_with_position,
    add_running_totals,
    top_n_per_group,
)
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    deduplicate_route_days,
    latest_date,
    latest_per_key,
    filter_valid_route_days,
)


def rank_worst_routes_per_origin(
    current_perf: DataFrame, current_delay: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top routes by affected parcels per origin city and date, with dominant stages."""
    city_day_keys = ["dt", "origin_city"]
    affected = current_perf.filter(
        F.col("origin_city").isNotNull() & (F.col("impact_qty") > 0)
    )
    origin_totals = affected.groupBy(*city_day_keys).agg(
        F.sum("impact_qty").alias("origin_qty")
    )
    worst_routes = top_n_per_group(
        affected, city_day_keys, [F.desc("impact_qty"), "route"], top_n
    )
    dominant_stages = current_delay.select(
        *ROUTE_DAY_KEYS, dominant_stage().alias("dominant_stage")
    )
    return (
        worst_routes.join(origin_totals, city_day_keys)
        .join(dominant_stages, ROUTE_DAY_KEYS, "left")
        .withColumn("origin_share", F.col("impact_qty") / F.col("origin_qty"))
        .select(
            *city_day_keys,
            "place",
            "route",
            "impact_qty",
            "origin_share",
            "dominant_stage",
        )
    )


def compute_pareto(current_delay: DataFrame) -> DataFrame:
    """Rank routes with missed parcels and flag those that make up the first 80 percent."""
    missed_qty = F.col("missed_qty")
    route_totals = current_delay.groupBy("route").agg(
        F.sum(missed_qty).alias("missed_qty")
    )
    ranked = sort_with_position(
        route_totals.filter(missed_qty > 0), [missed_qty.desc(), "route"]
    )
    grand_total = ranked.agg(F.sum(missed_qty)).scalar()
    return add_running_totals(ranked, {"place": F.lit(1), "so_far": missed_qty}).select(
        "route",
        missed_qty,
        "place",
        (F.col("so_far") / grand_total).alias("cumulative_share"),
        ((F.col("so_far") - missed_qty) * 5 < grand_total * 4).alias("in_top_80"),
    )


def rank_weekly_movers(current_delay: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the routes with the largest week-over-week rises and falls in missed parcels."""
    weekly_totals = current_delay.groupBy(
        "route", week_start("dt").alias("week_start")
    ).agg(total("missed_qty").alias("missed_qty"))
    route_window = Window.partitionBy("route").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(route_window)) == 7
    )
    change = F.col("change_qty")
    weekly_changes = (
        weekly_totals.withColumn(
            "previous_qty",
            F.when(is_consecutive, F.lag("missed_qty").over(route_window)),
        )
        .withColumn("change_qty", F.col("missed_qty") - F.col("previous_qty"))
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "worse").otherwise("better"))
    )
    group_keys = ["week_start", "direction"]
    top_movers = top_n_per_group(
        weekly_changes, group_keys, [F.abs(change).desc(), "route"], top_n
    )
    return top_movers.select(
        *group_keys, "place", "route", "missed_qty", "previous_qty", "change_qty"
    )


def rank_network_routes(network: DataFrame) -> DataFrame:
    """Rank routes by their minimum gap in the snapshot, ascending. Ties share a rank."""
    min_gaps = network.dropna().groupBy("route").agg(F.min("gap_bp").alias("gap_bp"))
    gap_counts = sort_with_position(min_gaps.groupBy("gap_bp").count(), ["gap_bp"])
    ranks = add_running_totals(gap_counts, {"so_far": F.col("count")}).select(
        "gap_bp", (F.col("so_far") - F.col("count") + 1).alias("network_place")
    )
    return look_up(min_gaps, ranks, ["gap_bp"]).select(
        "route", (F.col("gap_bp") / 100).alias("network_gap_pct"), "network_place"
    )


def classify_route_churn(
    perf: DataFrame, daily_perf: DataFrame, network: DataFrame
) -> DataFrame:
    """Label routes new, persisting or dropped in the daily export versus the period's last week.

    Takes raw export rows and filters before deduplicating, so only the last week is shuffled.
    """

    def aggregate_by_route(df: DataFrame, prefix: str) -> DataFrame:
        day_count = F.count("*")
        latest_gap = F.max_by("gap_pct", "dt")
        return df.groupBy("route").agg(
            day_count.alias(f"{prefix}_days"), latest_gap.alias(f"{prefix}_gap")
        )

    last_week = filter_valid_route_days(perf).filter(
        F.datediff(latest_date(perf), "dt") < 7
    )
    recent = aggregate_by_route(latest_per_key(last_week, ROUTE_DAY_KEYS), "recent")
    status = (
        F.when(F.col("recent_days").isNull(), "new")
        .when(F.col("daily_days").isNull(), "dropped")
        .otherwise("persisting")
    )
    return (
        recent.join(
            aggregate_by_route(deduplicate_route_days(daily_perf), "daily"),
            "route",
            "full",
        )
        .select(
            "route", status.alias("status"), "recent_days", "recent_gap", "daily_gap"
        )
        .fillna({"recent_days": 0})
        .join(rank_network_routes(network), "route", "left")
    )
