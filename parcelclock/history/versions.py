"""Track changes across successive versions of a route-day and of a route's service standard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.layout import STAGE_QUANTITIES
from parcelclock.operators.ordering import with_previous_row
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    first_non_null,
    has_hot_route,
    filter_valid_route_days,
)

_MEASURES = ("missed_qty", *STAGE_QUANTITIES)


def get_first_known_values(delay_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per route-day, taking the first non-null value of each column."""
    first_values = [
        first_non_null(name, F.col("row_no")) for name in ("top3_stages", *_MEASURES)
    ]
    row_count = F.count("*").alias("source_rows")
    return (
        filter_valid_route_days(delay_df)
        .groupBy("dt", "route")
        .agg(row_count, *first_values)
    )


def find_restatements(delay_df: DataFrame) -> DataFrame:
    """Return one row for each measure that changed from the previous version of its route-day."""
    versions_df = filter_valid_route_days(delay_df).select(
        *ROUTE_DAY_KEYS, "row_no", *_MEASURES
    )
    changes = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in _MEASURES
    ]
    return (
        with_previous_row(
            versions_df, ROUTE_DAY_KEYS, "row_no", hot=has_hot_route(delay_df)
        )
        .select(
            "*",
            F.col("previous.row_no").alias("previous_row_no"),
            F.inline(F.array(*changes)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "row_no",
            "measure",
            "previous_row_no",
            "dt",
            "route",
            "old_value",
            "new_value",
        )
    )


def build_service_standard_history(current_perf_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each route's service standard.

    ``valid_to`` is exclusive, and null for the current version.
    """
    route_window = Window.partitionBy("route").orderBy("dt")
    version_starts_df = (
        current_perf_df.filter(F.col("standard").isNotNull())
        .withColumns(
            {
                "earlier_standard": F.lag("standard").over(route_window),
                "day_no": F.row_number().over(route_window),
                "days": F.count("*").over(Window.partitionBy("route")),
            }
        )
        .filter(~F.col("standard").eqNullSafe(F.col("earlier_standard")))
    )
    next_day_no = F.coalesce(F.lead("day_no").over(route_window), F.col("days") + 1)
    return version_starts_df.select(
        "route",
        F.col("dt").alias("valid_from"),
        F.lead("dt").over(route_window).alias("valid_to"),
        "standard",
        (next_day_no - F.col("day_no")).alias("days_seen"),
    )
