"""Build and publish the reports for all folders."""

from __future__ import annotations

import logging
import math
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.folders.copies import WorkbookCsvCache
from parcelclock.folders.inputs import (
    BAD_CELL_TYPE,
    DONE,
    FolderInputs,
    select_input_files,
    map_report_by_folder,
)
from parcelclock.folders.settings import REVIEW, Report, Settings
from parcelclock.functions.paths import sanitize_path
from parcelclock.operators.joins import semi_join
from parcelclock.plans.filling import fill_plan
from parcelclock.reports import routes
from parcelclock.reports.review import build_review_sheet
from parcelclock.runtime import run_concurrently, new_scratch_path, materialize
from parcelclock.sinks.releases import VersionedOutput, Release
from parcelclock.sinks.sheets import Bundles, Sheet, write_csv_bundles
from parcelclock.sinks.workbooks import write_workbooks
from parcelclock.sources.catalog import CSV, WORKBOOK
from parcelclock.sources.tables import RUN_KEYS
from parcelclock.storage import Storage

logger = logging.getLogger(__name__)

# Target limit on the total size of landed files per batch. A single larger folder is not split.
BATCH_BYTES = 256 << 30

_INDEX_SCHEMA = (
    "folder string, source string, report string, status string, missing_inputs array<string>, "
    f"report_rows bigint, bad_cell {BAD_CELL_TYPE}, fingerprint bigint, release string"
)


@dataclass(frozen=True)
class FolderReports:
    """The written output: the ``sheets`` of all runs, their ``manifest`` and any ``workbooks``."""

    sheets: list[Sheet]
    manifest: DataFrame
    workbooks: DataFrame | None


def make_reports(
    files_df: DataFrame,
    settings: Settings,
    release: Release,
    csv_cache: WorkbookCsvCache,
) -> FolderReports:
    """Write the report for every selected folder to ``release``.

    The release contains ``reports`` and the ``manifest`` and ``problems`` tables. Workbooks are
    read through ``csv_cache``. A failed or stopped run is recorded and does not affect other runs.
    """
    inputs = FolderInputs(files_df, settings, csv_cache)
    sheets, *_ = run_concurrently(
        files_df.sparkSession,
        lambda: _build_sheets(inputs, settings),
        lambda: inputs.problems().write.parquet(release.path("problems")),
        inputs.log_counts,
    )
    sheet_titles = F.explode(
        map_report_by_folder(settings, lambda report: list(report.sheets))
    )
    required_sheets_df = inputs.complete_runs.withColumn("sheet", sheet_titles)
    bundles = Bundles(sheets, ["source", "folder"], required_sheets_df)
    workbooks_df, manifest_df = run_concurrently(
        files_df.sparkSession,
        lambda: _write_reports(bundles, settings, release.path("reports")),
        lambda: materialize(
            _build_manifest(inputs.runs, bundles.contents, settings),
            release.path("manifest"),
        ),
    )
    return FolderReports(sheets, manifest_df, workbooks_df)


def run_folders(
    files_df: DataFrame, settings: Settings, output_dir: str | None
) -> DataFrame:
    """Incrementally update the selected reports and return the manifest with each ``release``.

    Folders are processed in batches, at least one per report. Each batch is published as a release
    with an ``index`` of all runs so far, which records a fingerprint of the folder's files and the
    settings, and the release containing its last successful report. Folders with an unchanged
    fingerprint are skipped, so an interrupted job resumes after its last completed batch and a new
    export reprocesses only its own folder.

    When conversion is disabled, conversions cached by earlier runs count as a folder's CSV files.
    """
    spark = files_df.sparkSession
    output = VersionedOutput(spark, output_dir, settings.report)
    csv_cache = WorkbookCsvCache(spark, output_dir)
    if WORKBOOK not in settings.sources:
        files_df = csv_cache.added_to(files_df)
    files_df = select_input_files(files_df, settings)
    folders_df = materialize(_compute_folder_fingerprints(files_df, settings))
    index_df = _read_index(spark, output).join(folders_df, "folder", "left_semi")
    pending_df = materialize(
        folders_df.join(index_df, ["folder", "fingerprint"], "left_anti")
    )
    for batch_df, batch_settings in _iter_batches(files_df, pending_df, settings):
        with output.publish() as release:
            manifest_df = make_reports(
                batch_df, batch_settings, release, csv_cache
            ).manifest
            last_successful_release = F.when(
                F.col("status") == DONE, release.name
            ).otherwise(F.col("release"))
            updated_df = (
                manifest_df.join(pending_df.select("folder", "fingerprint"), "folder")
                .join(index_df.select(*RUN_KEYS, "release"), list(RUN_KEYS), "left")
                .withColumn("release", last_successful_release)
            )
            unchanged_df = index_df.join(manifest_df, "folder", "left_anti")
            index_df = materialize(
                unchanged_df.unionByName(updated_df), release.path("index")
            )
            referenced_releases = (
                index_df.select("release").dropna().distinct().collect()
            )
            release.notes["builds_on"] = sorted(
                row.release for row in referenced_releases
            )
    return index_df.drop("fingerprint")


def _compute_folder_fingerprints(files_df: DataFrame, settings: Settings) -> DataFrame:
    settings_hash = F.sha2(F.lit(repr(replace(settings, batches=1))), 256)
    return files_df.groupBy("folder", "kind").agg(
        F.bit_xor(F.xxhash64(settings_hash, "file_path", "content")).alias(
            "fingerprint"
        ),
        F.sum(F.octet_length("content")).alias("bytes"),
    )


def _iter_batches(
    files_df: DataFrame, pending_df: DataFrame, settings: Settings
) -> Iterator[tuple[DataFrame, Settings]]:
    """Yield each batch's files, with the settings narrowed to that batch's report.

    The files of the folders in ``pending_df`` are written once, partitioned by batch, so that each
    batch reads only its own partition.
    """
    spark = files_df.sparkSession
    bytes_by_kind = dict(pending_df.groupBy("kind").sum("bytes").collect())
    if not bytes_by_kind:
        logger.info("all folders are up to date")
        return

    def assign_batch(report: Report) -> Column:
        num_batches = max(
            settings.batches, math.ceil(bytes_by_kind.get(report.kind, 0) / BATCH_BYTES)
        )
        return F.concat_ws(
            "-", F.lit(report.name), F.pmod(F.xxhash64("folder"), F.lit(num_batches))
        )

    scratch = Storage(spark, new_scratch_path(spark, "batches"))
    batched_df = files_df.withColumn(
        "batch", map_report_by_folder(settings, assign_batch)
    )
    semi_join(batched_df, pending_df, ["folder"]).write.partitionBy("batch").parquet(
        scratch.root
    )
    for name in sorted(scratch.list_names(scratch.root)):
        if partition_match := re.fullmatch(r"batch=(\w+)-\d+", name):
            batch_df = spark.read.schema(files_df.schema).parquet(
                f"{scratch.root}/{name}"
            )
            yield batch_df, replace(settings, report=partition_match[1])


def _read_index(spark: SparkSession, output: VersionedOutput) -> DataFrame:
    release = output.current()
    paths = [release.path("index")] if release else []
    return spark.read.schema(_INDEX_SCHEMA).parquet(*paths)


def _build_sheets(inputs: FolderInputs, settings: Settings) -> list[Sheet]:
    layout = settings.layout
    perf_df = inputs.rows("route_perf")
    delay_df = inputs.rows("stage_delay")
    daily, period = routes.RouteExports(
        perf_df, delay_df, layout, [*RUN_KEYS, "horizon"]
    ).ordered_by_horizon()
    sheets = [
        routes.build_daily_sheet(daily, layout),
        routes.build_period_sheet(period, layout),
    ]
    if REVIEW in settings.reports:
        plan_df = materialize(fill_plan(inputs.rows("action_plan"), layout, RUN_KEYS))
        sheets.insert(
            0,
            build_review_sheet(
                plan_df, daily, period, inputs.rows("all_routes"), layout, RUN_KEYS
            ),
        )
    required_titles = {title for report in settings.reports for title in report.sheets}
    return [sheet for sheet in sheets if sheet.title in required_titles]


def _write_reports(bundles: Bundles, settings: Settings, root: str) -> DataFrame | None:
    """Write each run as a CSV directory or a workbook; return the workbook listing, if any."""
    if settings.output_format == CSV:
        write_csv_bundles(bundles, root)
        return None
    source_dir = F.concat(F.lit("from-"), "source")
    file_name = map_report_by_folder(
        settings, lambda report: f"{report.title}.{WORKBOOK}"
    )
    path = F.concat_ws(
        "/", F.lit(root), sanitize_path(F.col("folder")), source_dir, file_name
    )
    return write_workbooks(bundles, path)


def _build_manifest(
    runs_df: DataFrame, contents_df: DataFrame, settings: Settings
) -> DataFrame:
    main_sheets_df = contents_df.filter(
        F.col("sheet") == map_report_by_folder(settings, lambda r: r.sheets[0])
    )
    return runs_df.join(main_sheets_df, list(RUN_KEYS), "left").select(
        *RUN_KEYS,
        map_report_by_folder(settings, lambda report: report.name).alias("report"),
        "status",
        "missing_inputs",
        F.col("data_rows").alias("report_rows"),
        "bad_cell",
    )
