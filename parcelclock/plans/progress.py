"""Track problem resolution and overdue actions, based on the forward-filled plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.dates import parse_date
from parcelclock.functions.numbers import total
from parcelclock.functions.stages import value_for_stage, stage_quantity
from parcelclock.operators.joins import flag_members, look_up, skew_safe_join
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    deduplicate_partitioned_by_route,
    deduplicate_selected_route_days,
    get_distinct_dates,
    filter_valid_or_null_dates,
)
from parcelclock.runtime import checkpoint, materialize


def with_deadline(plan: DataFrame) -> DataFrame:
    """Add ``due_dt``, the parsed deadline, which is null if the deadline is free text or missing."""
    return plan.withColumn("due_dt", parse_date(F.col("due_date")))


def get_listed_routes(daily_perf: DataFrame) -> DataFrame:
    """Return the routes of rows that the daily report accepts; any other route has cleared."""
    return filter_valid_or_null_dates(daily_perf).select("route")


def build_scorecard(
    plan: DataFrame, perf: DataFrame, delay: DataFrame, daily_perf: DataFrame
) -> DataFrame:
    """Count each province's plan rows, problems, confirmed problems and cleared routes."""
    plan_counts = materialize(
        plan.groupBy("province", *ROUTE_DAY_KEYS).agg(F.count("*").alias("plan_rows"))
    )
    measured_days = deduplicate_selected_route_days(perf, plan_counts).select(
        *ROUTE_DAY_KEYS, F.lit(True).alias("measured")
    )
    missed_counts = deduplicate_selected_route_days(delay, plan_counts).select(
        *ROUTE_DAY_KEYS, "missed_qty"
    )
    has_route = F.col("route").isNotNull()
    route_stats = (
        plan_counts.join(measured_days, ROUTE_DAY_KEYS, "left")
        .join(missed_counts, ROUTE_DAY_KEYS, "left")
        .groupBy("province", "route")
        .agg(
            F.sum("plan_rows").alias("plan_rows"),
            F.count_if(has_route & F.col("dt").isNotNull()).alias("problems"),
            F.count("measured").alias("measured_problems"),
            total("missed_qty").alias("missed_qty"),
        )
    )
    return (
        flag_members(route_stats, get_listed_routes(daily_perf), ["route"], "listed")
        .groupBy("province")
        .agg(
            *(F.sum(name).alias(name) for name in route_stats.columns[2:]),
            F.count("route").alias("routes"),
            F.count_if(has_route & ~F.col("listed")).alias("cleared_routes"),
        )
        .withColumn("cleared_share", F.try_divide("cleared_routes", "routes"))
    )


def compute_overdue_backlog(plan: DataFrame, daily_perf: DataFrame) -> DataFrame:
    """Summarise each owner's overdue actions on routes that are still listed.

    The as-of date is the daily export's latest date.
    """
    as_of_date = get_distinct_dates(daily_perf).agg(F.max("dt")).scalar()
    listed_routes = get_listed_routes(daily_perf).distinct()
    is_overdue = F.col("days_overdue") > 0
    return (
        skew_safe_join(with_deadline(plan), listed_routes, ["route"], "left_semi")
        .withColumn("days_overdue", F.datediff(as_of_date, "due_dt"))
        .groupBy("province", "owner_dept", "owner")
        .agg(
            F.count("*").alias("open_actions"),
            F.count_if(is_overdue).alias("overdue_actions"),
            F.count_if(F.col("due_dt").isNull()).alias("undated_actions"),
            F.count_distinct(F.when(is_overdue, F.col("route"))).alias(
                "overdue_routes"
            ),
            F.max("days_overdue").alias("max_days_overdue"),
        )
        .filter(F.col("overdue_actions") > 0)
    )


def compare_before_after(
    plan: DataFrame,
    current_perf: DataFrame,
    current_delay: DataFrame,
    window_days: int = 7,
) -> DataFrame:
    """Compare each action's route and reported stage metrics before and after its deadline.

    Metrics are computed once per distinct route, deadline and stage.
    """
    keys = ["route", "due_dt", "stage"]
    actions = checkpoint(
        with_deadline(plan).select("row_no", *keys).dropna(subset=keys[:2])
    )
    daily_metrics = (
        actions.select(*keys)
        .distinct()
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days)))
        )
        .withColumn("dt", F.date_add("due_dt", "offset"))
        .join(current_perf, ROUTE_DAY_KEYS, "left")
        .join(current_delay, ROUTE_DAY_KEYS, "left")
    )
    rate = F.col("attainment_pct")
    stage_qty = value_for_stage(F.col("stage"), stage_quantity)
    periods = {"before": F.col("offset") < 0, "after": F.col("offset") > 0}
    metrics = {
        "days": (F.count, rate),
        "attainment": (F.avg, rate),
        "stage_qty": (F.avg, stage_qty),
    }
    aggregated = daily_metrics.groupBy(*keys).agg(
        *(
            agg_func(F.when(in_period, value)).alias(f"{name}_{period}")
            for name, (agg_func, value) in metrics.items()
            for period, in_period in periods.items()
        )
    )
    return look_up(actions, aggregated, keys)


def find_recurrences(plan: DataFrame) -> DataFrame:
    """Find routes reported for one stage on multiple dates, counting those after a deadline."""
    reports = (
        with_deadline(plan)
        .dropna(subset=[*ROUTE_DAY_KEYS, "stage"])
        .groupBy("route", "stage", "dt")
        .agg(F.min("due_dt").alias("due_dt"))
    )
    route_stage_window = Window.partitionBy("route", "stage")
    days_since_previous = F.datediff(
        "dt", F.lag("dt").over(route_stage_window.orderBy("dt"))
    )
    is_after_due = F.col("dt") > F.min("due_dt").over(route_stage_window)
    return (
        reports.withColumns({"pause": days_since_previous, "after_due": is_after_due})
        .groupBy("route", "stage")
        .agg(
            F.count("*").alias("report_dates"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.max("pause").alias("longest_pause_days"),
            F.min("due_dt").alias("first_due_dt"),
            F.count_if("after_due").alias("dates_after_due"),
        )
        .filter(F.col("report_dates") > 1)
    )


def estimate_clearance_curve(plan: DataFrame, perf: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of how long routes stay listed, per reported stage.

    A route clears on the first later export date that omits it. If it never does, it is censored
    on the last export date.
    """
    subjects = plan.select(*ROUTE_DAY_KEYS, "stage").dropna().distinct()
    event_counts = (
        subjects.join(_find_listing_end_dates(perf), ROUTE_DAY_KEYS)
        .groupBy("stage", F.datediff("end_dt", "dt").alias("days"))
        .agg(
            F.count_if("clears").alias("cleared"),
            F.count_if(~F.col("clears")).alias("censored"),
        )
    )
    stage_window = Window.partitionBy("stage")
    at_risk = F.sum(F.col("cleared") + F.col("censored")).over(
        stage_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("cleared") / F.col("at_risk")).over(
        stage_window.orderBy("days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "stage", "days", "at_risk", "cleared", "censored", survival.alias("still_open")
    )


def _find_listing_end_dates(perf: DataFrame) -> DataFrame:
    """Find when each route-day's run of consecutive listings ends, and whether it clears."""
    calendar = get_distinct_dates(perf).withColumn(
        "next_export", F.lead("dt").over(Window.orderBy("dt"))
    )
    route_days = deduplicate_partitioned_by_route(perf).select(*ROUTE_DAY_KEYS)
    descending_window = Window.partitionBy("route").orderBy(F.desc("dt"))
    in_next_export = (
        F.lag("dt").over(descending_window).eqNullSafe(F.col("next_export"))
    )
    cleared_dt = F.min(F.when(~F.col("goes_on"), F.col("next_export"))).over(
        descending_window
    )
    return (
        route_days.join(
            F.broadcast(calendar), "dt"
        )  # At most one row per calendar day.
        .withColumn("goes_on", in_next_export)
        .select(
            *ROUTE_DAY_KEYS,
            F.coalesce(cleared_dt, F.max("dt").over(descending_window)).alias("end_dt"),
            cleared_dt.isNotNull().alias("clears"),
        )
    )
