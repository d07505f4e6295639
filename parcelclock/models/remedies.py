"""Estimate the effect of each remedy type using matched difference-in-differences.

Routes are reported when they are at their worst, so most would partly recover without treatment
(regression to the mean). A route's change from the seven days up to its deadline to the seven days
after is therefore compared with that of not-yet-treated control routes. Controls are matched as of
a day in the same week on their mean gap to first place, their on-time rate trend, and how often
they were listed, both recently and overall. Control eligibility uses only what was known that day.

There are two outcomes. A route has *cleared* if it no longer appears in the exports, which list
underperforming routes. To compute the *change* in a cleared route's on-time rate, its rate is
imputed from the best-performing routes that are still listed.

Effects of remedies applied together are not separated. A deadline before its problem's date is
treated as a typo and excluded. A case is unmatched if its route was not listed in the two weeks up
to the deadline, the exports end at the deadline, or it has no matching control.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.dates import week_start
from parcelclock.operators.joins import skew_safe_join
from parcelclock.operators.route_days import filter_valid_rates
from parcelclock.plans.progress import with_deadline
from parcelclock.runtime import (
    run_concurrently,
    materialize,
    choose_task_count,
    save_with_metrics,
)

_WINDOW_DAYS = 7
_OUTCOMES = ("change", "cleared")
_STRATUM_COLUMNS = [
    "outcome",
    "week",
    "export_days",
    "gap_band",
    "trend_band",
    "lately_listed",
    "listed",
]
_GAP_BAND = 5.0
_TREND_BAND = 2.0
_DAYS_BAND = 2
_SHARE_BAND = 0.2
_CLEARED_QUANTILE = 0.95
_REMEDY_SEPARATOR_PATTERN = r"[；;。\r\n]+"
_NUMBERING_AND_PARENTHESES_PATTERN = r"^\s*\d+[.、)]|（[^（）]*）|\([^()]*\)"
_Z_SCORE_95 = 1.96


def estimate_remedy_effects(plan: DataFrame, current_perf: DataFrame) -> DataFrame:
    """Estimate each remedy's effect on on-time rate (percentage points) and clearing probability."""
    actions, (rates, num_route_days) = run_concurrently(
        plan.sparkSession,
        lambda: materialize(_extract_actions(plan)),
        lambda: _materialize_valid_rates(current_perf),
    )
    num_tasks = choose_task_count(plan.sparkSession, num_route_days * len(_OUTCOMES))
    trajectories = materialize(
        _build_route_trajectories(rates.repartition(num_tasks, "route"))
    )
    calendar = materialize(_build_export_calendar(trajectories))
    cases = (
        actions.dropna().groupBy("route", "remedy").agg(F.min("due_dt").alias("due_dt"))
    )
    treated = skew_safe_join(
        cases, trajectories, ["route", "due_dt"], size=num_route_days
    )
    controls = materialize(
        _compute_control_means(
            _compute_outcomes(trajectories.repartition(num_tasks, "route"), calendar),
            actions,
        )
    )
    estimates = materialize(
        _estimate_mean_differences(
            skew_safe_join(
                _compute_outcomes(treated, calendar), controls, _STRATUM_COLUMNS
            )
        )
    )
    change_effects = estimates.filter(F.col("outcome") == "change").drop("outcome")
    clearing_effects = estimates.filter(F.col("outcome") == "cleared").select(
        "remedy",
        F.col("effect").alias("clearing_effect"),
        F.col("std_error").alias("clearing_std_error"),
    )
    margin = _Z_SCORE_95 * F.col("std_error")
    return (
        cases.groupBy("remedy")
        .agg(F.count("*").alias("cases"))
        .join(change_effects, "remedy", "left")
        .fillna({"matched_cases": 0})
        .withColumns(
            {"low_95": F.col("effect") - margin, "high_95": F.col("effect") + margin}
        )
        .join(clearing_effects, "remedy", "left")
    )


def _extract_actions(plan: DataFrame) -> DataFrame:
    """Return each ``remedy``, its deadline and the first date it is known to be due within a week."""
    remedy = F.nullif(
        F.trim(F.regexp_replace("remedy", _NUMBERING_AND_PARENTHESES_PATTERN, "")),
        F.lit(""),
    )
    impending_dt = F.greatest("dt", F.date_sub("due_dt", _WINDOW_DAYS)).alias(
        "impending"
    )
    return (
        with_deadline(plan)
        .filter(
            F.col("route").isNotNull() & (F.col("due_dt") >= F.coalesce("dt", "due_dt"))
        )
        .withColumn(
            "remedy", F.explode_outer(F.split("action", _REMEDY_SEPARATOR_PATTERN))
        )
        .select("route", remedy.alias("remedy"), "due_dt", impending_dt)
        .distinct()
    )


def _materialize_valid_rates(current_perf: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized valid rates and an approximate upper bound on trajectory rows."""
    rates = filter_valid_rates(current_perf).select(
        "route", "dt", "attainment_pct", "gap_pct"
    )
    span_days = F.datediff(F.max("dt"), F.min("dt")) + 2 * _WINDOW_DAYS
    num_route_days = F.least(
        F.count("*") * 2 * _WINDOW_DAYS, F.approx_count_distinct("route") * span_days
    )
    rates, metrics = save_with_metrics(materialize, rates, route_days=num_route_days)
    return rates, metrics["route_days"]


def _build_route_trajectories(rates: DataFrame) -> DataFrame:
    """Compute each route's pre-period covariates and post-period rate for every possible deadline."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(2 * _WINDOW_DAYS - 1)))
    is_observed = F.col("days_later") == 0
    daily_rates = (
        rates.withColumn("days_later", day_offset)
        .groupBy("route", F.date_add("dt", "days_later").alias("due_dt"))
        .agg(
            F.max(F.when(is_observed, F.col("attainment_pct"))).alias("rate"),
            F.max(F.when(is_observed, F.col("gap_pct"))).alias("gap"),
        )
    )
    cumulative_window = Window.partitionBy("route").orderBy("day")
    week_window, two_week_window = (
        cumulative_window.rangeBetween(1 - days, 0)
        for days in (_WINDOW_DAYS, 2 * _WINDOW_DAYS)
    )
    baseline_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -_WINDOW_DAYS
    )
    post_window = cumulative_window.rangeBetween(1, _WINDOW_DAYS)
    rate_before = F.coalesce(
        F.avg("rate").over(week_window), F.avg("rate").over(two_week_window)
    )
    trend = F.coalesce(rate_before - F.avg("rate").over(baseline_window), F.lit(0))
    return daily_rates.withColumn("day", F.unix_date("due_dt")).select(
        "route",
        "due_dt",
        F.floor(F.avg("gap").over(cumulative_window) / _GAP_BAND).alias("gap_band"),
        F.floor(trend / _TREND_BAND).alias("trend_band"),
        F.floor(F.count("rate").over(week_window) / _DAYS_BAND).alias("lately_listed"),
        F.count("rate").over(cumulative_window).alias("days_before"),
        rate_before.alias("rate_before"),
        F.avg("rate").over(post_window).alias("rate_after"),
        F.count("rate").over(post_window).alias("days_after"),
    )


def _build_export_calendar(trajectories: DataFrame) -> DataFrame:
    """Compute each day's export count to date, and the next week's count and upper-quantile rate."""
    return trajectories.groupBy("due_dt").agg(
        F.max("days_before").alias("export_days_before"),
        F.max("days_after").alias("export_days"),
        F.percentile_approx("rate_after", _CLEARED_QUANTILE).alias("best_rate"),
    )


def _compute_outcomes(trajectories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the ``value`` of each ``outcome`` for route-days with an export in the next week."""
    rate_after = F.coalesce("rate_after", F.greatest("best_rate", "rate_before"))
    values = rate_after - F.col("rate_before"), F.col("rate_after").isNull().cast(
        "double"
    )
    outcomes = [
        F.struct(F.lit(name).alias("outcome"), value.alias("value"))
        for name, value in zip(_OUTCOMES, values, strict=True)
    ]
    listed_share_band = F.ceil(
        F.col("days_before") / F.col("export_days_before") / _SHARE_BAND
    )
    return (
        trajectories.join(
            F.broadcast(calendar.dropna()), "due_dt"
        )  # One row per calendar day.
        .withColumns({"week": week_start("due_dt"), "listed": listed_share_band})
        .select("*", F.inline(F.array(*outcomes)))
    )


def _compute_control_means(outcomes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the mean outcome of not-yet-treated routes in each stratum.

    For the variance of the mean, the sample size is the number of distinct routes, not route-days.
    """
    first_actions = actions.groupBy("route").agg(F.min("impending").alias("impending"))
    # Count routes within their own partition; a distinct count would reshuffle nearly every row.
    row_number = F.row_number().over(
        Window.partitionBy("route", *_STRATUM_COLUMNS).orderBy("due_dt")
    )
    variance_of_mean = F.try_divide(
        F.var_pop("value"), F.count_if(F.col("visit") == 1) - 1
    )
    return (
        outcomes.join(first_actions, "route", "left")
        .filter(F.col("impending").isNull() | (F.col("due_dt") < F.col("impending")))
        .withColumn("visit", row_number)
        .groupBy(*_STRATUM_COLUMNS)
        .agg(
            F.avg("value").alias("control_value"),
            variance_of_mean.alias("control_variance"),
        )
        .dropna()
    )


def _estimate_mean_differences(matched: DataFrame) -> DataFrame:
    """Estimate the mean treated-minus-control difference per remedy and outcome.

    Cases in a stratum share the same controls, so the standard error includes their covariance.
    """
    difference = F.col("value") - F.col("control_value")
    strata = matched.groupBy("remedy", *_STRATUM_COLUMNS).agg(
        F.count("*").alias("size"),
        F.sum("value").alias("value"),
        F.sum(difference).alias("excess"),
        F.sum(difference * difference).alias("squares"),
        F.max("control_variance").alias("control_variance"),
    )
    stratum_size = F.col("size")
    num_cases = F.sum("size")
    effect = F.sum("excess") / num_cases
    sampling_variance = F.try_divide(
        F.abs(F.sum("squares") / num_cases - effect * effect), num_cases - 1
    )
    control_covariance = (
        F.sum(stratum_size * (stratum_size - 1.0) * F.col("control_variance"))
        / num_cases
        / num_cases
    )
    return strata.groupBy("remedy", "outcome").agg(
        num_cases.alias("matched_cases"),
        (F.sum("value") / num_cases).alias("treated_change"),
        (F.sum("value") / num_cases - effect).alias("control_change"),
        effect.alias("effect"),
        F.sqrt(sampling_variance + control_covariance).alias("std_error"),
    )
