"""Load and validate the report inputs in each folder.

A *run* is one folder read from one source format, either CSV files or workbooks. All runs are
processed by the same Spark jobs, with the run included in every key. A very large folder is
therefore distributed across the cluster, and many small folders add no per-folder overhead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.folders.copies import WorkbookCsvCache
from parcelclock.folders.settings import REVIEW, Report, Settings
from parcelclock.functions.dates import is_invalid_date
from parcelclock.functions.numbers import is_invalid_number
from parcelclock.operators.joins import skew_safe_join
from parcelclock.quality.loose_dates import reworded_export
from parcelclock.runtime import materialize
from parcelclock.sources.catalog import (
    CSV,
    filter_job_folder_files,
    input_name,
    classify_folder,
)
from parcelclock.sources.exports import ParsedExports
from parcelclock.sources.tables import RUN_KEYS

logger = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
STOPPED = "stopped"
BAD_CELL_TYPE = (
    "struct<input: string, file_path: string, record_no: bigint, text: string>"
)

# The order in which inputs are validated in strict mode.
_VALIDATED_INPUTS = [
    "stage_delay_daily",
    "route_perf_daily",
    "stage_delay",
    "route_perf",
    "action_plan",
]


def select_input_files(files_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the landed files located directly in a folder of a kind selected by ``settings``."""
    kinds = [report.kind for report in settings.reports]
    return filter_job_folder_files(files_df, settings.layout).filter(
        F.col("kind").isin(kinds)
    )


def map_report_by_folder(
    settings: Settings, value_fn: Callable[[Report], Any]
) -> Column:
    """Map each row's ``folder`` to the result of ``value_fn`` for that folder's report."""
    kind = classify_folder(F.col("folder"), settings.layout)
    return F.coalesce(
        *(F.when(kind == r.kind, F.lit(value_fn(r))) for r in settings.reports)
    )


class FolderInputs:
    """Parses the files required by the selected reports once and validates each run.

    ``runs`` has one row per run with its ``status``. A run is 'failed' if it has
    ``missing_inputs``. In strict mode it is 'stopped' at its first ``bad_cell``: an invalid date in
    an export, or a non-numeric reported gap. All other runs are marked 'done'.
    """

    def __init__(
        self, files_df: DataFrame, settings: Settings, csv_cache: WorkbookCsvCache
    ):
        self._settings = settings
        self._needs = map_report_by_folder(
            settings, lambda report: sorted(report.inputs)
        )
        files_df = select_input_files(files_df, settings)
        required_roles = F.filter(
            "roles", lambda role: F.array_contains(self._needs, input_name(role))
        )
        catalog_df = csv_cache.catalog(files_df, settings.sources, settings.layout)
        self._exports = ParsedExports.parse(
            catalog_df.withColumn("roles", required_roles), settings.roles
        ).stored()
        if settings.worded_dates:
            self._exports = ParsedExports(
                reworded_export(self._exports.lines), settings.roles
            ).stored()
        sources = F.explode(F.lit(list(settings.sources)))
        runs_df = self._with_inputs(
            files_df.select("folder").distinct().withColumn("source", sources)
        )
        if settings.strict:
            runs_df = self._with_bad_cells(materialize(runs_df))
        else:
            runs_df = runs_df.withColumn("bad_cell", F.lit(None).cast(BAD_CELL_TYPE))
        status = (
            F.when(F.size("missing_inputs") > 0, FAILED)
            .when(F.col("bad_cell").isNotNull(), STOPPED)
            .otherwise(DONE)
        )
        self.runs = materialize(runs_df.withColumn("status", status))

    @property
    def complete_runs(self) -> DataFrame:
        """The runs that passed validation."""
        return self.runs.filter(F.col("status") == DONE)

    def used_files(self) -> DataFrame:
        """Return the readable files used by each run, with the ``input`` they belong to."""
        return self._exports.used_files().withColumn("input", input_name(F.col("role")))

    def rows(self, role_name: str) -> DataFrame:
        """Return a role's records for the complete runs, with the source order as ``row_no``."""
        role = self._settings.layout.roles[role_name]
        records_df = self._exports.records(role)
        if role.snapshot:
            latest_file = F.col("last_files")[role_name].alias("file_name")
            latest_files_df = self.complete_runs.select(*RUN_KEYS, latest_file)
            selected_df = skew_safe_join(
                records_df, latest_files_df, [*RUN_KEYS, "file_name"], "left_semi"
            )
            return selected_df.withColumn("row_no", F.col("record_no"))
        excluded_runs_df = self.runs.filter(F.col("status") != DONE).select(*RUN_KEYS)
        selected_df = skew_safe_join(
            records_df, excluded_runs_df, RUN_KEYS, "left_anti"
        )
        return selected_df.withColumn("row_no", F.struct("file_name", "record_no"))

    def problems(self) -> DataFrame:
        """Return unreadable files, rejected or flagged records and failed runs, with reasons."""
        warning_reason = F.when(_is_plan(), "gap is no number").otherwise(
            "unreadable date"
        )
        failure_reason = F.concat(
            F.lit("missing inputs: "), F.array_join("missing_inputs", ", ")
        )
        failures_df = self.runs.filter(F.col("status") == FAILED).select(
            *RUN_KEYS, failure_reason.alias("reason")
        )
        problems_df = self._exports.problems(
            F.when(self._bad_text().isNotNull(), warning_reason)
        )
        return problems_df.unionByName(failures_df, allowMissingColumns=True)

    def log_counts(self) -> None:
        """Log how many files and records were read for each input."""
        counts_df = (
            self.used_files().groupBy("input").agg(F.count("*"), F.sum("record_count"))
        )
        for name, file_count, record_count in sorted(counts_df.collect()):
            logger.info("%s: %d files, %d rows", name, file_count, record_count)

    def _with_inputs(self, runs_df: DataFrame) -> DataFrame:
        """Add each run's ``missing_inputs`` and the latest file name for each available input.

        An input is available if each of its headers appears in at least one of the files used.
        """
        missing_header_sets = F.collect_set(
            "missing_headers"
        )  # Bounded: a role has few headers.
        missing_from_all_files = F.aggregate(
            missing_header_sets, missing_header_sets[0], F.array_intersect
        )
        available_df = (
            self.used_files()
            .groupBy(*RUN_KEYS, "input")
            .agg(
                F.max("file_name").alias("last_file"),
                F.size(missing_from_all_files).alias("missing"),
            )
            .filter(F.col("missing") == 0)
            .groupBy(*RUN_KEYS)
            .agg(F.collect_list(F.struct("input", "last_file")).alias("present"))
        )
        available_inputs = F.coalesce("present.input", F.array())
        return runs_df.join(available_df, list(RUN_KEYS), "left").select(
            *RUN_KEYS,
            F.array_except(self._needs, available_inputs).alias("missing_inputs"),
            F.map_from_entries("present").alias("last_files"),
        )

    def _bad_text(self) -> Column:
        """Return the text of a record's invalid cell, or null if it has none."""
        invalid_text = F.when(~_is_plan() & is_invalid_date(F.col("dt")), F.col("dt"))
        if REVIEW in self._settings.reports:
            invalid_text = invalid_text.when(
                is_invalid_number(F.col("reported_gap")), F.col("reported_gap")
            )
        return invalid_text

    def _with_bad_cells(self, runs_df: DataFrame) -> DataFrame:
        cell = F.struct(
            input_name(F.col("role")).alias("input"),
            F.concat(F.regexp_replace("file_path", rf"{CSV}\z", ""), "source").alias(
                "file_path"
            ),
            "record_no",
            self._bad_text().alias("text"),
        )
        cells_df = self._exports.accepted().select(
            *RUN_KEYS, "role", "file_name", cell.alias("cell")
        )
        complete_runs_df = runs_df.filter(F.size("missing_inputs") == 0)
        input_rank = F.array_position(F.lit(_VALIDATED_INPUTS), F.col("cell.input"))
        first_bad_cells_df = (
            skew_safe_join(
                cells_df.filter(F.col("cell.text").isNotNull()),
                complete_runs_df,
                RUN_KEYS,
            )
            .filter(
                ~_is_plan() | (F.col("file_name") == F.col("last_files")["action_plan"])
            )
            .groupBy(*RUN_KEYS)
            .agg(F.min(F.struct(input_rank, "cell"))["cell"].alias("bad_cell"))
        )
        return runs_df.join(first_bad_cells_df, list(RUN_KEYS), "left")


def _is_plan() -> Column:
    return F.col("role") == "action_plan"
