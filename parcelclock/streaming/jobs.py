"""Streaming jobs. By default, each processes all available input and returns its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelclock.layout import STANDARD_LAYOUT
from parcelclock.plans.filling import fill_plan
from parcelclock.runtime import materialize
from parcelclock.sources.catalog import catalog_csv_files
from parcelclock.sources.exports import ParsedExports, filter_accepted_records
from parcelclock.streaming import alerts, episodes, routes, totals
from parcelclock.streaming.runner import TriggerConfig, StreamJob


def stream_delay_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Ingest delay CSV exports as they land, each exactly once, into one typed table.

    Records are parsed as in ``route_csv_ingest``, and errors are recorded with a ``reason``.
    """
    job = StreamJob(spark, "stream_delay_file_ingest", data_dir, output_dir, pace)
    role = STANDARD_LAYOUT.roles["stage_delay"]
    exports = ParsedExports.parse(catalog_csv_files(job.source("export_files")), [role])
    return filter_accepted_records(job.append("records", exports.judged_records(role)))


def stream_route_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Maintain a live route report by joining performance and delay rows as they arrive.

    The report has one row per route-day, built from the latest row on each side. Either side may
    arrive first.
    """
    job = StreamJob(spark, "stream_route_report", data_dir, output_dir, pace)
    report_table = job.table("report", routes.merge_latest_sides)
    unioned_df = routes.union_report_sides(
        job.source("route_perf"), job.source("stage_delay")
    )
    job.apply(unioned_df, report_table.append)
    return routes.build_live_report(report_table.read())


def stream_stage_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Maintain deduplicated network-wide delay totals per stage over sliding seven-day windows.

    Rows with the same date, route and quantities are counted once. The window slides by one day.
    """
    job = StreamJob(spark, "stream_stage_totals", data_dir, output_dir, pace)
    dedup_table = job.table("reports")
    totals_table = job.table("totals", totals.aggregate_windows)
    delay_df = totals.select_delay_dedup_keys(job.source("stage_delay"))
    job.apply(delay_df, partial(totals.add_to_windows, dedup_table, totals_table))
    return totals.unpivot_stages(totals_table.read())


def stream_origin_impact_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Maintain each pickup city's weekly impact, retracting values that are later restated.

    Only the latest row per route-day counts, even if it changes the city.
    """
    job = StreamJob(spark, "stream_origin_impact_board", data_dir, output_dir, pace)
    route_days_table = job.table("route_days", totals.get_latest_route_days)
    board_table = job.table("board", totals.aggregate_board)
    perf_df = totals.select_board_inputs(job.source("route_perf"))
    job.apply(perf_df, partial(totals.update_board, route_days_table, board_table))
    return board_table.read().filter("route_days > 0")


def stream_route_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Maintain one status row per route, which late data for older dates does not overwrite.

    Each row holds the metrics for the route's latest date and the worst gap seen so far.
    """
    job = StreamJob(spark, "stream_route_status", data_dir, output_dir, pace)
    status_table = job.table("status", routes.get_latest_status)
    status_df = routes.compute_route_status(job.source("route_perf"))
    job.apply(status_df, status_table.append)
    return status_table.read()


def stream_delay_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Sessionize each route's heavy days into episodes, merging those that a late row bridges.

    A heavy day has at least 100 missed parcels. Heavy days up to two days apart share an episode.
    """
    job = StreamJob(spark, "stream_delay_episodes", data_dir, output_dir, pace)
    episodes_table = job.table("episodes", episodes.merge_episodes)
    heavy_days_df = episodes.build_single_day_episodes(job.source("stage_delay"))
    job.apply(heavy_days_df, episodes_table.append)
    return episodes.with_date_range(episodes_table.read())


def stream_relapse_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Alert a route's owner, once per date, when it lags again after all its actions were due.

    The plan is read once at stream startup. Later restatements do not retract alerts.
    """
    job = StreamJob(spark, "stream_relapse_alerts", data_dir, output_dir, pace)
    alerts_table = job.table("alerts")
    deadlines_df = materialize(
        alerts.get_latest_deadlines(fill_plan(job.tables.read("action_plan")))
    )
    lagging_days_df = alerts.get_lagging_days(job.source("route_perf"))
    job.apply(
        lagging_days_df, partial(alerts.append_alerts, alerts_table, deadlines_df)
    )
    return alerts_table.read()
