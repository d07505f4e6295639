"""Aggregations of deduplicated route-days by period, city and service standard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.dates import month_start, explode_periods
from parcelclock.functions.numbers import total
from parcelclock.functions.stages import dominant_stage, stage_shares
from parcelclock.layout import STAGE_QUANTITIES
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    filter_intercity,
    get_task_columns,
)


def rollup_by_week_and_month(
    current_perf: DataFrame, current_delay: DataFrame
) -> DataFrame:
    """Aggregate each route by week and by month, over the days on which it appears.

    Inputs co-partitioned with ``plan_route_partitions`` are joined and aggregated without another
    shuffle.
    """
    qty_cols = ("impact_qty", "missed_qty", *STAGE_QUANTITIES)
    task_cols = get_task_columns(current_perf)
    return (
        current_perf.join(current_delay, [*ROUTE_DAY_KEYS, *task_cols], "left")
        .select(
            "route",
            *task_cols,
            "attainment_pct",
            *qty_cols,
            explode_periods("dt", "week", "month"),
        )
        .groupBy("grain", "period_start", "route", *task_cols)
        .agg(
            F.count("*").alias("days_listed"),
            F.avg("attainment_pct").alias("mean_attainment"),
            *(total(name).alias(name) for name in qty_cols),
        )
        .withColumn("dominant_stage", dominant_stage())
        .drop(*task_cols)
    )


def build_stage_cube(current_perf: DataFrame, current_delay: DataFrame) -> DataFrame:
    """Build a cube of per-stage delays over origin city, service standard and month.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 mark the respective dimension as rolled up.
    Rows are pre-aggregated at the finest grain, so the cube expands groups rather than route-days.
    """
    dimensions = ("origin_city", "standard", "month_start")
    sum_aggs = [total(name).alias(name) for name in ("route_days", *STAGE_QUANTITIES)]
    return (
        current_perf.join(current_delay, ROUTE_DAY_KEYS)
        .withColumns({"month_start": month_start("dt"), "route_days": F.lit(1)})
        .groupBy(*dimensions)
        .agg(*sum_aggs)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_aggs)
        .select("rolled_up", *dimensions, "route_days", stage_shares())
        .select("rolled_up", *dimensions, "stage", "route_days", "qty", "share")
    )


def compute_direction_imbalance(current_perf: DataFrame) -> DataFrame:
    """Compare on-time rates in both directions of each city pair, on dates with data for both."""
    is_a_to_b = F.col("origin_city") < F.col("dest_city")
    daily_rates = (
        filter_intercity(current_perf)
        .filter(F.col("attainment_pct").isNotNull())
        .groupBy(
            F.least("origin_city", "dest_city").alias("city_a"),
            F.greatest("origin_city", "dest_city").alias("city_b"),
            "dt",
        )
        .agg(
            F.max_by("attainment_pct", F.when(is_a_to_b, F.col("row_no"))).alias(
                "a_to_b"
            ),
            F.max_by("attainment_pct", F.when(~is_a_to_b, F.col("row_no"))).alias(
                "b_to_a"
            ),
        )
    )
    return (
        daily_rates.dropna(subset=["a_to_b", "b_to_a"])
        .groupBy("city_a", "city_b")
        .agg(
            F.count("*").alias("shared_days"),
            F.avg("a_to_b").alias("mean_a_to_b"),
            F.avg("b_to_a").alias("mean_b_to_a"),
            F.count_if(F.col("a_to_b") < F.col("b_to_a")).alias("days_a_to_b_worse"),
        )
    )
