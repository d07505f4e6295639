"""Reconstruct the review's follow-up status as of each export date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.operators.joins import semi_join, skew_safe_join
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    get_distinct_dates,
    filter_valid_route_days,
)
from parcelclock.runtime import run_concurrently, materialize


def compute_daily_status_counts(plan: DataFrame, perf: DataFrame) -> DataFrame:
    """Count reviewed, listed, cleared and returned routes per province and export date.

    A *case* is a province and route pair, opened when first reported. To avoid cross joining cases
    with dates, reviewed cases are pre-aggregated by opening date and only listed cases are joined.
    """
    reported = plan.dropna(subset=ROUTE_DAY_KEYS)
    cases, calendar = run_concurrently(
        plan.sparkSession,
        lambda: materialize(
            reported.groupBy("province", "route").agg(F.min("dt").alias("opened"))
        ),
        lambda: materialize(
            get_distinct_dates(perf).agg(
                F.sort_array(F.collect_list("dt")).alias("dates")
            )
        ),
    )
    export_dates = calendar.scalar()  # At most one element per calendar day.
    reviewed_counts = (
        cases.groupBy("province", "opened")
        .count()
        .withColumn("dates", export_dates)
        .withColumn("dt", F.explode("dates"))
        .filter(F.col("dt") > F.col("opened"))
        .groupBy("province", "dt")
        .agg(F.sum("count").alias("reviewed_routes"))
    )
    previous_exports = calendar.select(
        "dates", F.posexplode("dates").alias("place", "dt")
    ).select("dt", F.get("dates", F.col("place") - 1).alias("export_before"))
    listings = (
        filter_valid_route_days(
            semi_join(perf.select(*ROUTE_DAY_KEYS), cases, ["route"])
        )
        .distinct()
        .withColumn(
            "listed_before", F.lag("dt").over(Window.partitionBy("route").orderBy("dt"))
        )
        .join(F.broadcast(previous_exports), "dt")
    )
    previous_export_dt = F.col("export_before")
    was_cleared = (
        previous_export_dt > F.col("opened")
    ) & ~previous_export_dt.eqNullSafe(F.col("listed_before"))
    listed_cases = (
        skew_safe_join(cases, listings, ["route"])
        .filter(F.col("dt") > F.col("opened"))
        .select(
            "province", "dt", F.lit(True).alias("listed"), was_cleared.alias("returned")
        )
    )
    return (
        reviewed_counts.unionByName(listed_cases, allowMissingColumns=True)
        .groupBy("province", "dt")
        .agg(
            F.sum("reviewed_routes").alias("reviewed_routes"),
            F.count("listed").alias("listed_routes"),
            (F.sum("reviewed_routes") - F.count("listed")).alias("cleared_routes"),
            F.count_if("returned").alias("returned_routes"),
        )
    )
