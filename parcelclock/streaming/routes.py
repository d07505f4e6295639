"""Streaming transformations for the latest metrics per route-day and per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.stages import dominant_quantity, dominant_stage, stage_total
from parcelclock.layout import STAGE_QUANTITIES
from parcelclock.operators.hot_keys import aggregate_high_cardinality
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    latest_per_key,
    filter_valid_route_days,
)

# Metric columns on each side of the live report, keyed by the row number column that versions them.
_REPORT_SIDES = {
    "perf_row_no": ("attainment_pct", "gap_pct"),
    "delay_row_no": ("missed_qty", *STAGE_QUANTITIES),
}


def union_report_sides(perf_df: DataFrame, delay_df: DataFrame) -> DataFrame:
    """Union the performance and delay streams, leaving the other side's columns null."""
    perf_side, delay_side = (
        df.select(
            *ROUTE_DAY_KEYS, F.col("row_no").alias(row_no), *_REPORT_SIDES[row_no]
        )
        for df, row_no in ((perf_df, "perf_row_no"), (delay_df, "delay_row_no"))
    )
    return filter_valid_route_days(
        perf_side.unionByName(delay_side, allowMissingColumns=True)
    )


def merge_latest_sides(halves: DataFrame) -> DataFrame:
    """Merge the latest row of each side per route-day, retaining unmatched delay rows."""
    latest_aggs = [
        F.max_by(name, row_no).alias(name)
        for row_no, metric_cols in _REPORT_SIDES.items()
        for name in (row_no, *metric_cols)
    ]
    return aggregate_high_cardinality(
        halves, ROUTE_DAY_KEYS, latest_aggs, F.coalesce(*_REPORT_SIDES)
    )


def build_live_report(lines: DataFrame) -> DataFrame:
    """Build the live report from the route-days that have a performance row."""
    matched = F.col("delay_row_no").isNotNull()
    with_perf_df = lines.filter(F.col("perf_row_no").isNotNull())
    return with_perf_df.select(
        "dt",
        "route",
        "attainment_pct",
        "gap_pct",
        matched.alias("matched"),
        "missed_qty",
        F.when(matched, stage_total()).alias("stage_total"),
        dominant_stage().alias("dominant_stage"),
        F.try_divide(dominant_quantity(), stage_total()).alias("dominant_share"),
    )


def compute_route_status(perf_df: DataFrame) -> DataFrame:
    """Return one row per route with its latest date's metrics, even if older rows arrive late."""
    metric_cols = ("standard", "attainment_pct", "gap_pct")
    latest = F.max(F.struct("dt", "row_no", *metric_cols))
    return (
        filter_valid_route_days(perf_df)
        .groupBy("route")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            *(latest[name].alias(name) for name in metric_cols),
            F.count("*").alias("rows_seen"),
            F.min("gap_pct").alias("worst_gap"),
        )
    )


def get_latest_status(lines: DataFrame) -> DataFrame:
    """Return the status row with the highest ``rows_seen`` for each route."""
    return latest_per_key(lines, ["route"], "rows_seen")
