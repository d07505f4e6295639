"""Jobs that process the staged action plan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelclock.plans import checks, progress, replay
from parcelclock.plans.filling import find_fill_leaks, fill_plan
from parcelclock.sources.tables import TableReader


def plan_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the plan's merged cells, then parse its dates.

    Each column is filled independently, with no limit on distance. Empty strings count as values.
    """
    return _read_filled_plan(TableReader(spark, data_dir)).drop("stage")


def plan_fill_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls that would be filled from another problem, such as the previous route's owner.

    Returns one row per affected cell, with its source row and whether that is in another province.
    """
    return find_fill_leaks(TableReader(spark, data_dir).read("action_plan"))


def stage_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plan rows that mention each stage, and those finally attributed to it.

    A row can mention several stages but is attributed to one, or to 'none'.
    """
    return checks.count_stage_keywords(_read_filled_plan(TableReader(spark, data_dir)))


def reported_figure_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discrepancies between the metrics that provinces reported and the measured values.

    Returns one row per plan row and mismatched metric: missed parcels, the reported stage's
    quantity, or the gap if it differs by more than 0.05 points.
    """
    tables = TableReader(spark, data_dir)
    return checks.find_discrepancies(
        _read_filled_plan(tables), tables.read("route_perf"), tables.read("stage_delay")
    )


def named_versus_measured_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the stage each province reported against the one that caused the most delay.

    Plan rows with no delay row on their date are excluded.
    """
    tables = TableReader(spark, data_dir)
    return checks.build_stage_confusion_matrix(
        _read_filled_plan(tables), tables.read("stage_delay")
    )


def unreported_problem_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that lagged in a week for which no province reported them.

    A route qualifies if it was over ten points behind first place on at least three days.
    ``ever_reported`` indicates whether the route appears anywhere in the plan.
    """
    tables = TableReader(spark, data_dir)
    return checks.find_unreported_weeks(
        _read_filled_plan(tables), tables.current_by_route("route_perf")
    )


def plan_nearest_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest measured day for reported problems with no measurement on their date.

    Searches up to seven days in either direction. Without a match, the measurement columns are null.
    """
    tables = TableReader(spark, data_dir)
    return checks.find_nearest_measurements(
        _read_filled_plan(tables), tables.current("route_perf")
    )


def mistyped_route_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmatched plan routes, which would otherwise be shown as cleared.

    Returns one row per unknown route, with the first of the closest known routes within an edit
    distance of two and the number of tied ``candidates``.
    """
    tables = TableReader(spark, data_dir)
    route_tables = tables.read_all(
        "route_perf", "route_perf_daily", "all_routes"
    ).values()
    known_routes = reduce(DataFrame.union, (df.select("route") for df in route_tables))
    return checks.suggest_routes(_read_filled_plan(tables), known_routes)


def province_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each province by its reported, confirmed and cleared problems.

    A problem is keyed by date and route. It is confirmed if the period export measured it, and its
    route has cleared if the daily export no longer lists it.
    """
    tables = TableReader(spark, data_dir)
    return progress.build_scorecard(
        _read_filled_plan(tables),
        tables.read("route_perf"),
        tables.read("stage_delay"),
        tables.read("route_perf_daily"),
    )


def overdue_open_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's backlog of overdue actions on routes that are still listed.

    The as-of date is the daily export's latest date. Free-text deadlines count as undated.
    """
    tables = TableReader(spark, data_dir)
    return progress.compute_overdue_backlog(
        _read_filled_plan(tables), tables.read("route_perf_daily")
    )


def action_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each action's route and reported stage in the weeks before and after its deadline.

    Returns one row per action with a valid deadline, with unweighted means. The due date itself is
    excluded from both weeks.
    """
    tables = TableReader(spark, data_dir)
    return progress.compare_before_after(
        _read_filled_plan(tables),
        tables.current("route_perf"),
        tables.current("stage_delay"),
    )


def recurring_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes reported repeatedly for the same stage, including after an action was due.

    Returns one row per route and stage that was reported on at least two dates.
    """
    return progress.find_recurrences(_read_filled_plan(TableReader(spark, data_dir)))


def time_to_clear_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per reported stage, how long reported routes stay in the exports.

    Returns one row per stage and duration in days at which a problem clears or is censored.
    ``still_open`` is the estimated share of problems that last longer.
    """
    tables = TableReader(spark, data_dir)
    return progress.estimate_clearance_curve(
        _read_filled_plan(tables), tables.read("route_perf")
    )


def review_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each province's listed, cleared and returned routes on every export date.

    A reported route is reviewed on each export date after the province first reported it. It has
    returned if it is listed, but was reviewed and not listed on the previous export date.
    """
    tables = TableReader(spark, data_dir)
    perf = tables.read("route_perf").union(tables.read("route_perf_daily"))
    return replay.compute_daily_status_counts(_read_filled_plan(tables), perf)


def _read_filled_plan(tables: TableReader) -> DataFrame:
    return fill_plan(tables.read("action_plan"))
