"""Jobs that process ``export_files``, the table of landed files from all reporting desks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.folders import audits
from parcelclock.folders.copies import WorkbookCsvCache
from parcelclock.folders.inputs import map_report_by_folder
from parcelclock.folders.runs import FolderReports, make_reports, run_folders
from parcelclock.folders.settings import REVIEW, Settings
from parcelclock.folders.staging import stage_tables
from parcelclock.functions.numbers import total
from parcelclock.layout import STANDARD_LAYOUT, names
from parcelclock.operators.joins import skew_safe_join
from parcelclock.operators.ordering import add_row_numbers
from parcelclock.runtime import spread
from parcelclock.sinks import xlsx
from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sinks.workbooks import read_workbook_rows
from parcelclock.sources.catalog import (
    CSV,
    WORKBOOK,
    catalog,
    catalog_csv_files,
    catalog_workbook_files,
)
from parcelclock.sources.exports import (
    ParsedExports,
    filter_accepted_records,
    read_exports,
)
from parcelclock.sources.tables import RUN_KEYS, TableReader
from parcelclock.sources.workbooks import read_staged_rows

_ROLES = STANDARD_LAYOUT.roles
_ROUTE_ROLES = [_ROLES["route_perf"], _ROLES["stage_delay"]]


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed exports with the roles and horizon inferred from their file names.

    Only CSV files and workbooks directly in a day, week or report folder are listed, including
    corrupt ones.
    """
    return catalog(_read_landed_files(spark, data_dir)).select(
        "file_path",
        "folder",
        "file_name",
        F.col("source").alias("file_format"),
        F.length("content").cast("bigint").alias("size_bytes"),
        "roles",
        "horizon",
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export's header against its role's schema before any report runs.

    Returns one row per file and role. A file is marked as unreadable if it is not valid UTF-8, has
    an unclosed quote or has no header.
    """
    return _open_landed_exports(spark, data_dir).select(
        "file_path",
        "role",
        F.col("problem").isNull().alias("readable"),
        F.array_size("header").alias("header_fields"),
        "missing_headers",
        "extra_headers",
    )


def input_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an audit table of CSV file and record counts per folder and input.

    The counts include superseded versions and records that a run would reject.
    """
    counts_df = (
        _open_landed_exports(spark, data_dir)
        .groupBy("folder", "role", "horizon")
        .agg(
            F.count("*").alias("files"),
            F.count("problem").alias("unreadable_files"),
            total("record_count").alias("records"),
        )
    )
    return VersionedOutput(spark, output_dir, "input_counts").publish_tables(
        counts=counts_df
    )["counts"]


def misfiled_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV exports that are routed to the wrong report because of their file name length."""
    return audits.find_misfiled_exports(
        catalog_csv_files(_read_landed_files(spark, data_dir)), _ROUTE_ROLES
    )


def overlapping_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV exports that overlap another export in the same folder and cause duplicate rows."""
    return audits.find_overlapping_exports(
        catalog_csv_files(_read_landed_files(spark, data_dir)), _ROUTE_ROLES
    )


def lost_figure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable values, such as formulas, in numeric fields of CSV files and workbooks."""
    catalog_df = WorkbookCsvCache(spark, None).catalog(
        _read_landed_files(spark, data_dir), (CSV, WORKBOOK)
    )
    return audits.count_unparseable_numbers(catalog_df, list(_ROLES.values()))


def export_table_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    convert: str = "both",
    folder: str | None = None,
) -> DataFrame:
    """Load each run's CSV files or workbooks into staged tables and return the file ledger.

    The release can be used as a data directory: for every run, the three report jobs produce the
    same output from it as from the original files. If it is staged from a single ``folder`` and a
    single source, all other jobs can read it too.
    """
    csv_cache = WorkbookCsvCache(spark, output_dir)
    with VersionedOutput(spark, output_dir, "staged_tables").publish() as release:
        return stage_tables(
            _read_landed_files(spark, data_dir), convert, release, csv_cache, folder
        )


def route_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all route performance CSV exports into one typed table with source positions.

    Columns are resolved by header name, so their order does not matter. Unreadable files and
    records with too many fields are written to the same table with a ``reason``, but not returned.
    """
    role = _ROLES["route_perf"]
    records_df = ParsedExports.parse(
        catalog_csv_files(_read_landed_files(spark, data_dir)), [role]
    ).judged_records(role)
    tables = VersionedOutput(spark, output_dir, "route_csv_ingest").publish_tables(
        records=records_df
    )
    return filter_accepted_records(tables["records"])


def plan_snapshot_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each desk's latest action plan from CSV as entered, skipping its title record.

    The latest plan is the last readable file in name order. Blank values are not filled, and dates
    remain strings.
    """
    return _ingest_snapshot(
        _read_landed_files(spark, data_dir), "action_plan", output_dir
    )


def network_snapshot_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each desk's latest snapshot of the gaps for all routes from CSV."""
    return _ingest_snapshot(
        _read_landed_files(spark, data_dir), "all_routes", output_dir
    )


def workbook_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache each workbook's active sheet as CSV, so that later runs can skip the conversion.

    The CSV files are written to ``workbook_staging/staged``, mirroring the desks' folder structure.
    Only new and changed workbooks are converted. Workbooks that cannot be opened have no
    ``copy_path`` in the ``index`` table.
    """
    return read_staged_rows(
        WorkbookCsvCache(spark, output_dir).update(
            catalog_workbook_files(_read_landed_files(spark, data_dir))
        )
    )


def daily_report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the daily route report for every ``day`` folder from its CSV files.

    Within a folder, files with the same role are concatenated in name order. Rows are never joined
    across folders. A folder with a missing input produces no rows and is listed in ``problems``.
    """
    [sheet] = _publish_reports(
        spark, data_dir, output_dir, Settings("daily", convert="no")
    ).sheets
    return sheet.rows.select("folder", *names(sheet.fields))


def period_report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the period route report for every ``week`` folder from its CSV files.

    Each report is limited to the dates covered by both of its folder's inputs, and its lines are
    numbered from 1.
    """
    [sheet] = _publish_reports(
        spark, data_dir, output_dir, Settings("period", convert="no")
    ).sheets
    numbered_df = add_row_numbers(sheet.rows, "line_no", within=RUN_KEYS)
    return numbered_df.select("folder", "line_no", *names(sheet.fields))


def province_review_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the review and both route reports for every ``report`` folder from CSV.

    A folder requires both route exports for both horizons, a plan and a snapshot of all routes.
    Returns the review rows, each with its ``record_no`` in the plan.
    """
    review, *_ = _publish_reports(
        spark, data_dir, output_dir, Settings("review", convert="no")
    ).sheets
    return review.rows.select(
        "folder", F.col("row_no").alias("record_no"), *names(review.fields)
    )


def route_reports_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one report workbook for every ``day`` and ``week`` folder from its input workbooks.

    CSV files in the same folders are ignored. Returns the rows of all reports.
    """
    settings = Settings("routes", convert="yes", output_format=WORKBOOK)
    daily, period = _publish_reports(spark, data_dir, output_dir, settings).sheets
    report_name = map_report_by_folder(settings, lambda report: report.name).alias(
        "report"
    )
    return daily.rows.unionByName(period.rows).select(
        "folder", report_name, *names(daily.fields)
    )


def review_bundle_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a three-sheet review from each ``report`` folder's workbooks and return its cells.

    The sheets are the review, the daily report and the period report. The cells are read back from
    the written files, one row per data row.
    """
    settings = Settings("review", convert="yes", output_format=WORKBOOK)
    rows_df = read_workbook_rows(
        _publish_reports(spark, data_dir, output_dir, settings).workbooks
    )
    return rows_df.select(
        "folder", "sheet", "line_no", xlsx.cells(F.col("xml")).alias("cells")
    )


def reports_from_staged_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    convert: bool = True,
) -> DataFrame:
    """Build every folder's report from its cached workbook conversions and its other CSV files.

    The cache is refreshed first unless ``convert`` is false; building the reports never opens a
    landed workbook. A cached file overrides a landed file with the same path. Returns the cells
    read back from each written report (only the review sheet for a bundle).
    """
    files_df = _read_landed_files(spark, data_dir)
    csv_cache = WorkbookCsvCache(spark, output_dir)
    if convert:
        csv_cache.update(catalog_workbook_files(files_df))
    settings = Settings(convert="no", output_format=WORKBOOK)
    with VersionedOutput(
        spark, output_dir, "reports_from_staged_copies"
    ).publish() as release:
        workbooks_df = make_reports(
            csv_cache.added_to(files_df), settings, release, csv_cache
        ).workbooks
    rows_df = read_workbook_rows(workbooks_df).filter(
        F.col("sheet") == map_report_by_folder(settings, lambda r: r.sheets[0])
    )
    report_name = map_report_by_folder(settings, lambda report: report.name).alias(
        "report"
    )
    return rows_df.select(
        "folder", report_name, "line_no", xlsx.cells(F.col("xml")).alias("cells")
    )


def run_all_report_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build every folder's report, resuming after any interruption, and return the manifest.

    The manifest has one row per folder and source (CSV or workbooks): either 'done' with the
    report's row count, or 'failed' with the missing inputs.
    """
    manifest_df = run_folders(
        _read_landed_files(spark, data_dir), settings or Settings(), output_dir
    )
    return manifest_df.drop("bad_cell", "release")


def strict_folder_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Process all folders in strict mode, skipping reports with an invalid date or gap.

    A run is 'stopped' by an invalid date in an export that it uses, or by a non-numeric reported
    gap; its previous report is retained. The ``bad_`` columns identify the first invalid cell,
    checking daily before period inputs, delays before performance, and the plan last.
    """
    settings = replace(settings or Settings(), strict=True)
    manifest_df = run_folders(_read_landed_files(spark, data_dir), settings, output_dir)
    field_names = manifest_df.select("bad_cell.*").columns
    bad_cell_cols = [
        F.col("bad_cell")[name].alias(f"bad_{name}") for name in field_names
    ]
    return manifest_df.select(
        *RUN_KEYS, "report", "status", "report_rows", *bad_cell_cols
    )


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).read("export_files")


def _open_landed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = catalog_csv_files(
        spread(_read_landed_files(spark, data_dir), "file_path")
    )
    return read_exports(files_df, list(_ROLES.values()))


def _publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> FolderReports:
    [source] = settings.sources
    with VersionedOutput(
        spark, output_dir, f"{settings.report}_from_{source}"
    ).publish() as release:
        return make_reports(
            _read_landed_files(spark, data_dir),
            settings,
            release,
            WorkbookCsvCache(spark, output_dir),
        )


def _ingest_snapshot(
    files_df: DataFrame, role_name: str, output_dir: str | None
) -> DataFrame:
    """Publish the records of each report folder's last readable file for a role, in name order."""
    role = _ROLES[role_name]
    exports = ParsedExports.parse(
        catalog_csv_files(files_df).filter(F.col("kind") == REVIEW.kind), [role]
    ).stored()
    latest_files_df = exports.used_files().select("file_path")
    records_df = skew_safe_join(
        exports.records(role), latest_files_df, ["file_path"], "left_semi"
    )
    tables = VersionedOutput(
        files_df.sparkSession, output_dir, f"{role_name}_snapshots"
    ).publish_tables(
        rows=records_df.select("file_path", "record_no", *names(role.fields)),
        problems=exports.problems(),
    )
    return tables["rows"]
