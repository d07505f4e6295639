"""The province review: compare each reported problem with its historical and current metrics.

All steps take the forward-filled plan and the numeric route reports. Nothing is deduplicated:
duplicate keys in a report fan out the plan's rows, and joins on route are null-safe. Metrics stay
numeric through the joins and the sort, and are formatted as percent strings last.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.numbers import (
    is_invalid_number,
    format_percent,
    parse_number,
    parse_percent_or_zero,
)
from parcelclock.functions.stages import value_for_stage, share_percent, stage_total
from parcelclock.layout import CLEARED, REVIEW_SHEET, STANDARD_LAYOUT, Layout
from parcelclock.operators.hot_keys import (
    find_hot_keys,
    is_hot,
    left_join_row_count,
    count_rows_per_key,
    salted_left_join,
    plan_salt_buckets,
)
from parcelclock.operators.joins import look_up, semi_join, bloom_prefilter
from parcelclock.operators.ordering import sort_with_position
from parcelclock.operators.route_days import ROUTE_DAY_KEYS, first_non_null
from parcelclock.reports.routes import SOURCE_ORDER
from parcelclock.runtime import fits_one_task, run_concurrently, materialize
from parcelclock.sinks.sheets import Sheet

PROBLEM_COLUMNS = ("row_no", "dt", "route", "stage")


def add_verified_columns(
    plan_df: DataFrame, period_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add the four ``verified_`` columns: the period report's metrics for the date and route.

    ``period_df`` is materialized unfiltered, so it should contain only the plan's dates and routes.
    """
    matches_df = materialize(_select_metrics(period_df, ROUTE_DAY_KEYS, layout))
    hot_keys_df = find_hot_keys(plan_df, matches_df, ROUTE_DAY_KEYS)
    verified_df = _join_metrics(
        plan_df, matches_df, ROUTE_DAY_KEYS, hot_keys_df, "verified", layout
    )
    return _format_metrics(verified_df, "verified")


def add_review_columns(
    plan_df: DataFrame, daily_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add the five ``review_`` columns: the route's metrics in the daily report, or 'cleared'."""
    matches_df = _find_matches(plan_df, daily_df, ["route"], layout)
    hot_keys_df = find_hot_keys(plan_df, matches_df, ["route"])
    return _format_review_columns(
        _join_metrics(plan_df, matches_df, ["route"], hot_keys_df, "review", layout)
    )


def compare_with_network(
    verified_df: DataFrame, network_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add the route's gap in the network snapshot and its change since the reported date.

    The baseline is the formatted verified gap (two decimals), or 0 if it is missing.
    """
    verified_df = materialize(verified_df)
    hot_keys_df = find_hot_keys(verified_df, network_df, ["route"])
    return _format_gap_change(
        _join_network(verified_df, network_df, ["route"], hot_keys_df), layout
    )


def build_review_sheet(
    plan_df: DataFrame,
    daily_df: DataFrame,
    period_df: DataFrame,
    network_df: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    scope: Sequence[str] = (),
) -> Sheet:
    """Build the review sheet from all three steps, sorted by plan order, then matched row order.

    Only each problem's keys pass through the joins. Its long text columns are joined back afterwards.
    """
    route_day_keys = [*scope, *ROUTE_DAY_KEYS]
    route_keys = [*scope, "route"]
    period_matches_df, daily_matches_df = run_concurrently(
        plan_df.sparkSession,
        lambda: _find_matches(plan_df, period_df, route_day_keys, layout),
        lambda: _find_matches(plan_df, daily_df, route_keys, layout),
    )
    period_hot_keys_df, daily_hot_keys_df, network_hot_keys_df = (
        _find_hot_keys_per_join(
            plan_df, period_matches_df, daily_matches_df, network_df, route_keys
        )
    )
    rows = _join_metrics(
        plan_df.select(*scope, *PROBLEM_COLUMNS),
        period_matches_df,
        route_day_keys,
        period_hot_keys_df,
        "verified",
        layout,
    )
    rows = _join_metrics(
        rows, daily_matches_df, route_keys, daily_hot_keys_df, "review", layout
    )
    rows = _join_network(rows, network_df, route_keys, network_hot_keys_df)
    rows = look_up(rows, plan_df.drop(*ROUTE_DAY_KEYS, "stage"), [*scope, "row_no"])
    formatted_df = (
        sort_with_position(
            rows, [*scope, "row_no", "verified_order", "review_order", "network_order"]
        )
        .withColumn(
            "reported_gap", format_percent(parse_number(F.col("reported_gap")) * 100)
        )
        .transform(_format_metrics, "verified")
        .transform(_format_review_columns)
        .transform(_format_gap_change, layout)
    )
    return Sheet(REVIEW_SHEET, layout.review_fields, formatted_df)


def find_unparseable_gaps(plan_df: DataFrame) -> DataFrame:
    """Return the plan rows whose reported gap is present but not numeric, such as '-3.1%'."""
    return plan_df.filter(is_invalid_number(F.col("reported_gap")))


def _select_metrics(
    report_df: DataFrame, keys: Sequence[str], layout: Layout
) -> DataFrame:
    order = F.struct(*SOURCE_ORDER).alias("_order")
    return report_df.select(
        *keys, order, "gap_pct", "missed_qty", *(s.qty for s in layout.stages)
    )


def _find_matches(
    plan_df: DataFrame, report_df: DataFrame, keys: Sequence[str], layout: Layout
) -> DataFrame:
    """Return the metrics of the report rows whose join key appears in the plan.

    A large plan is not broadcast, so the report is Bloom-filtered before the shuffle and sort.
    """
    metrics_df = _select_metrics(report_df, keys, layout)
    if not fits_one_task(plan_df.count()):
        metrics_df = materialize(bloom_prefilter(metrics_df, plan_df, keys))
    return materialize(semi_join(metrics_df, plan_df, keys))


def _find_hot_keys_per_join(
    plan_df: DataFrame,
    period_df: DataFrame,
    daily_df: DataFrame,
    network_df: DataFrame,
    route_keys: Sequence[str],
) -> list[DataFrame | None]:
    """Find each join's hot keys, deriving intermediate row counts from one count per key."""
    null_date = F.lit(None).cast("date")
    sides = {
        "plan": plan_df,
        "then": period_df,
        "now": daily_df.withColumn("dt", null_date),
        "network": network_df.withColumn("dt", null_date),
    }
    route_window = Window.partitionBy(*route_keys)  # At most one row per calendar day.
    key_counts_df = count_rows_per_key(sides, [*route_keys, "dt"]).withColumns(
        {
            "verified": F.sum(left_join_row_count(F.col("plan"), F.col("then"))).over(
                route_window
            ),
            "now": F.sum("now").over(route_window),
            "network": F.sum("network").over(route_window),
        }
    )
    joins = [
        ([*route_keys, "dt"], F.col("plan"), F.col("then")),
        (route_keys, F.col("verified"), F.col("now")),
        (
            route_keys,
            left_join_row_count(F.col("verified"), F.col("now")),
            F.col("network"),
        ),
    ]
    has_hot_keys = key_counts_df.agg(
        *(F.bool_or(is_hot(*counts)) for _, *counts in joins)
    ).first()
    return [
        plan_salt_buckets(key_counts_df, *join) if has_hot_keys[i] else None
        for i, join in enumerate(joins)
    ]


def _join_metrics(
    plan_df: DataFrame,
    matches_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    prefix: str,
    layout: Layout,
) -> DataFrame:
    """Add each match's gap and missed parcels, and the reported stage's quantity and share.

    With duplicate matches, the quantity is the first non-null value, while the share comes from the
    first match even if missing. Both require a plan row with a date, a route and a stage. Gap and
    share are null without a match, and NaN where the matched row lacks the metric.
    """
    qty_columns = [stage.qty for stage in layout.stages]
    order = F.col("_order")
    first_values_df = matches_df.groupBy(*keys).agg(
        F.min_by(F.array(*qty_columns), order).alias("_first_row"),
        F.min_by(stage_total(layout.stages), order).alias("_first_total"),
        F.array(
            *(first_non_null(qty_column, order) for qty_column in qty_columns)
        ).alias("_first_known"),
    )
    is_matched = order.isNotNull()
    nan = F.lit(math.nan)
    stage_index = value_for_stage(
        F.col("stage"), lambda s: F.lit(layout.stages.index(s)), layout.stages
    )
    matched_stage_index = F.when(
        is_matched & F.isnotnull("dt") & F.isnotnull("route"), stage_index
    )
    share = share_percent(F.get("_first_row", "_blamed"), F.col("_first_total"))
    metrics = {
        "order": order,
        "gap_pct": F.when(is_matched, F.coalesce("gap_pct", nan)),
        "missed_qty": F.col("missed_qty"),
        "delay_qty": F.get("_first_known", "_blamed"),
        "delay_share": F.when(F.isnotnull("_blamed"), F.coalesce(share, nan)),
    }
    return (
        salted_left_join(
            plan_df,
            look_up(matches_df.drop(*qty_columns), first_values_df, keys),
            keys,
            hot_keys_df,
        )
        .withColumn("_blamed", matched_stage_index)
        .select(
            *plan_df.columns,
            *(metrics[name].alias(f"{prefix}_{name}") for name in metrics),
        )
    )


def _join_network(
    rows: DataFrame,
    network_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    gaps_df = network_df.select(*keys, "gap_bp", F.col("row_no").alias("network_order"))
    return salted_left_join(rows, gaps_df, keys, hot_keys_df)


def _format_metrics(rows: DataFrame, prefix: str) -> DataFrame:
    percent_columns = {
        name: F.col(name) for name in (f"{prefix}_gap_pct", f"{prefix}_delay_share")
    }
    return rows.withColumns(
        {
            n: F.when(p.isNotNull(), format_percent(p))
            for n, p in percent_columns.items()
        }
    )


def _format_review_columns(rows: DataFrame) -> DataFrame:
    matched_route = F.when(F.col("review_order").isNotNull(), F.col("route"))
    result = F.coalesce(matched_route, F.lit(CLEARED))
    return _format_metrics(rows, "review").withColumn("review_result", result)


def _format_gap_change(rows: DataFrame, layout: Layout) -> DataFrame:
    current_gap = F.col("gap_bp") / layout.gap_divisor
    baseline_gap = parse_percent_or_zero(F.col("verified_gap_pct")) / 100
    percent_columns = {
        "network_gap": current_gap * 100,
        "gap_change": (current_gap - baseline_gap) * 100,
    }
    formatted_columns = {name: format_percent(F.col(name)) for name in percent_columns}
    return (
        rows.withColumns(percent_columns).withColumns(formatted_columns).drop("gap_bp")
    )
