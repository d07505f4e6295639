"""Sessionize each route's days with high missed-parcel counts into episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.operators.route_days import ROUTE_DAY_KEYS, filter_valid_route_days


def build_single_day_episodes(
    delay_df: DataFrame, min_missed_qty: int = 100
) -> DataFrame:
    """Create a single-day episode for each row with at least ``min_missed_qty`` missed parcels."""
    return filter_valid_route_days(
        delay_df.filter(F.col("missed_qty") >= min_missed_qty)
    ).select(
        "route",
        F.array("dt").alias("dates"),
        F.col("missed_qty").alias("peak_missed_qty"),
    )


def merge_episodes(episodes: DataFrame, max_pause_days: int = 2) -> DataFrame:
    """Merge episodes at most ``max_pause_days`` apart. A late-arriving day may bridge two."""
    peak = F.max("peak_missed_qty").alias("peak_missed_qty")
    route_window = Window.partitionBy("route").orderBy("dt")
    return (
        episodes.withColumn("dt", F.explode("dates"))
        .groupBy(*ROUTE_DAY_KEYS)
        .agg(peak)
        .withColumn("pause", F.datediff("dt", F.lag("dt").over(route_window)))
        .withColumn(
            "episode", F.count_if(F.col("pause") > max_pause_days).over(route_window)
        )
        .groupBy("route", "episode")
        .agg(F.collect_list("dt").alias("dates"), peak)
        .drop("episode")
    )


def with_date_range(episodes: DataFrame) -> DataFrame:
    """Replace each episode's ``dates`` with its start date, end date and day count."""
    return episodes.select(
        "route",
        F.array_min("dates").alias("start_dt"),
        F.array_max("dates").alias("end_dt"),
        F.size("dates").cast("bigint").alias("heavy_days"),
        "peak_missed_qty",
    )
