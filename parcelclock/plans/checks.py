"""Reconcile province reports with measured data. All functions take the forward-filled plan.

The plan can be heavily skewed towards one route, so plan rows are either pre-aggregated per key
before a join or joined with ``look_up``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.dates import week_start
from parcelclock.functions.numbers import parse_number, total
from parcelclock.functions.stages import (
    NO_STAGE,
    dominant_stage,
    value_for_stage,
    fill_missing_stage,
    stage_quantity,
)
from parcelclock.layout import LAGGING_GAP, STAGE_QUANTITIES, STAGES
from parcelclock.operators.fuzzy import find_nearest_texts
from parcelclock.operators.joins import look_up
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    deduplicate_selected_route_days,
)
from parcelclock.runtime import checkpoint, materialize


def count_stage_keywords(plan: DataFrame) -> DataFrame:
    """Count the rows that mention and that are attributed to each stage, including ``NO_STAGE``."""
    attributed_stage = fill_missing_stage(F.col("stage"))
    match_conditions = {
        stage.name: F.col("core_stage").contains(stage.keyword) for stage in STAGES
    }
    match_conditions[NO_STAGE] = F.col("stage").isNull()
    stage_counts = [
        F.struct(
            F.lit(name).alias("stage"),
            F.count_if(is_match).alias("matching_rows"),
            F.count_if(attributed_stage == name).alias("deciding_rows"),
        )
        for name, is_match in match_conditions.items()
    ]
    return plan.agg(F.array(*stage_counts).alias("tallies")).select(F.inline("tallies"))


def find_discrepancies(
    plan: DataFrame, perf: DataFrame, delay: DataFrame, gap_tolerance: float = 0.05
) -> DataFrame:
    """Find reported counts that differ from measured ones, and gaps off by over the tolerance."""
    reported_columns = ("reported_missed_qty", "reported_delay_qty", "reported_gap")
    plan = materialize(
        plan.select("row_no", "province", *ROUTE_DAY_KEYS, "stage", *reported_columns)
    )
    gaps = deduplicate_selected_route_days(perf, plan).select(
        *ROUTE_DAY_KEYS, "gap_pct"
    )
    counts = deduplicate_selected_route_days(delay, plan).select(
        *ROUTE_DAY_KEYS, "missed_qty", *STAGE_QUANTITIES
    )
    joined = look_up(look_up(plan, gaps, ROUTE_DAY_KEYS), counts, ROUTE_DAY_KEYS)
    measures = {
        "missed_qty": (F.col("reported_missed_qty"), F.col("missed_qty"), 0),
        "delay_qty": (
            F.col("reported_delay_qty"),
            value_for_stage(F.col("stage"), stage_quantity),
            0,
        ),
        "gap_pct": (
            parse_number(F.col("reported_gap")) * 100,
            F.col("gap_pct"),
            gap_tolerance,
        ),
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("measure"),
            reported.cast("double").alias("reported"),
            measured.cast("double").alias("measured"),
            (F.abs(reported - measured) > tolerance).alias("differs"),
        )
        for name, (reported, measured, tolerance) in measures.items()
    ]
    return (
        joined.select("*", F.inline(F.array(*comparisons)))
        .filter("differs")
        .select("row_no", "measure", "province", "dt", "route", "reported", "measured")
    )


def build_stage_confusion_matrix(plan: DataFrame, delay: DataFrame) -> DataFrame:
    """Cross-tabulate each province's reported stages against the measured dominant stages."""
    reported_stage = fill_missing_stage(F.col("stage")).alias("named_stage")
    measured_stage = fill_missing_stage(dominant_stage()).alias("measured_stage")
    reported_counts = materialize(
        plan.groupBy("province", *ROUTE_DAY_KEYS, reported_stage).count()
    )
    reported_stage_total = F.sum("plan_rows").over(
        Window.partitionBy("province", "named_stage")
    )
    return (
        reported_counts.join(
            deduplicate_selected_route_days(delay, reported_counts), ROUTE_DAY_KEYS
        )
        .groupBy("province", "named_stage", measured_stage)
        .agg(F.sum("count").alias("plan_rows"))
        .withColumn("share", F.col("plan_rows") / reported_stage_total)
    )


def find_unreported_weeks(
    plan: DataFrame, current_perf: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find weeks in which a route lagged on at least ``min_days`` days but was not reported."""
    lagging_weeks = (
        current_perf.filter(F.col("gap_pct") < LAGGING_GAP)
        .groupBy("route", week_start("dt").alias("week_start"))
        .agg(
            F.count("*").alias("lagging_days"),
            F.min("gap_pct").alias("worst_gap"),
            total("impact_qty").alias("impact_qty"),
        )
        .filter(F.col("lagging_days") >= min_days)
    )
    reported_weeks = plan.groupBy("route").agg(
        F.collect_set(week_start("dt")).alias("weeks")
    )
    ever_reported = F.col("weeks").isNotNull()
    return (
        lagging_weeks.join(reported_weeks, "route", "left")
        .filter(~ever_reported | ~F.array_contains("weeks", F.col("week_start")))
        .withColumn("ever_reported", ever_reported)
        .drop("weeks")
    )


def find_nearest_measurements(
    plan: DataFrame, current_perf: DataFrame, max_offset_days: int = 7
) -> DataFrame:
    """Find the nearest measurement within ``max_offset_days`` for rows with none on their date.

    Each distinct route-day is exploded into its few candidate dates to allow an equi-join. Ties
    go to the earlier date.
    """
    plan_rows = checkpoint(plan.select("row_no", *ROUTE_DAY_KEYS).dropna())
    measurements = current_perf.select(
        "route", F.col("dt").alias("nearest_dt"), "attainment_pct", "gap_pct"
    )
    offset = F.col("offset_days")
    distance_key = F.abs(offset) * 2 + (offset > 0).cast("int")
    result_columns = ("nearest_dt", "offset_days", "attainment_pct", "gap_pct")
    nearest = (
        plan_rows.select(*ROUTE_DAY_KEYS)
        .distinct()
        .withColumn(
            "offset_days",
            F.explode(F.sequence(F.lit(-max_offset_days), F.lit(max_offset_days))),
        )
        .withColumn("nearest_dt", F.date_add("dt", offset))
        .join(measurements, ["route", "nearest_dt"])
        .groupBy(*ROUTE_DAY_KEYS)
        .agg(*(F.min_by(name, distance_key).alias(name) for name in result_columns))
    )
    return look_up(plan_rows, nearest, ROUTE_DAY_KEYS).filter(~offset.eqNullSafe(0))


def suggest_routes(plan: DataFrame, known_routes: DataFrame) -> DataFrame:
    """Return plan routes missing from ``known_routes``, each with its closest fuzzy match."""
    distinct_routes = materialize(known_routes.select("route").dropna().distinct())
    reported_routes = (
        plan.dropna(subset="route")
        .groupBy("route")
        .agg(F.count("*").alias("plan_rows"))
    )
    unmatched_routes = materialize(
        reported_routes.join(distinct_routes, "route", "left_anti")
    )
    suggestions = find_nearest_texts(unmatched_routes, distinct_routes, "route")
    return unmatched_routes.join(suggestions, "route", "left").fillna({"candidates": 0})
