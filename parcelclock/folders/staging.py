"""Load landed CSV files and workbooks into staged tables, keeping each desk's data separate."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import InputError, SettingsError
from parcelclock.folders.copies import WorkbookCsvCache
from parcelclock.folders.inputs import FolderInputs, select_input_files
from parcelclock.folders.settings import Settings
from parcelclock.operators.joins import skew_safe_join
from parcelclock.operators.ordering import sort_with_position, add_running_totals
from parcelclock.runtime import run_concurrently, materialize
from parcelclock.sinks.releases import Release
from parcelclock.sources.catalog import DAILY_SUFFIX, input_name
from parcelclock.sources.tables import RUN_KEYS, SCHEMAS, WORDED_SUFFIX

_FILE_KEY = ["file_path", "source"]


def stage_tables(
    files_df: DataFrame,
    convert: str,
    release: Release,
    csv_cache: WorkbookCsvCache,
    folder: str | None = None,
) -> DataFrame:
    """Write staged tables to ``release`` as a data directory and return the ledger of input files.

    Each complete run contributes exactly the rows that its report would read, in the same order:
    sorted by file name, using only the latest plan and snapshot. The ledger provides row-level
    lineage: a row's ``row_no`` is its file's ``rows_before`` plus its record number in that file.
    Excluded data is listed in ``problems``.

    Tables staged from a single ``folder`` and a single source work with every job. Otherwise, each
    row includes its run's ``folder`` and ``source``; the three report jobs then process each run
    separately, and other jobs reject the tables.
    """
    settings = Settings(convert=convert)
    if folder is not None:
        if len(settings.sources) > 1:
            raise SettingsError(
                "stage a folder from its CSV files or its workbooks, not from both"
            )
        files_df = select_input_files(files_df, settings).filter(
            F.col("folder") == folder
        )
    inputs = FolderInputs(files_df, settings, csv_cache)
    if folder is not None and inputs.complete_runs.isEmpty():
        raise InputError(f"{folder} is no job folder with all its inputs")
    ledger_df = materialize(_build_ledger(inputs), release.path("ledger"))
    run_keys = RUN_KEYS if folder is None else ()
    outputs = {"problems": inputs.problems()}
    for name, columns in SCHEMAS.items():
        if name == "export_files":
            table_df = files_df.select(*columns)
        else:
            table_df = _assign_row_numbers(inputs, ledger_df, name).select(
                *run_keys, *columns
            )
        outputs[f"{name}.parquet"] = table_df
    write_tasks = [
        partial(df.write.parquet, release.path(name)) for name, df in outputs.items()
    ]
    run_concurrently(files_df.sparkSession, *write_tasks)
    return ledger_df


def _build_ledger(inputs: FolderInputs) -> DataFrame:
    used_files_df = inputs.used_files().join(
        inputs.complete_runs, list(RUN_KEYS), "left_semi"
    )
    entries_df = used_files_df.select(
        F.col("input").alias("staged_table"),
        *_FILE_KEY,
        "landed_at",
        F.col("record_count").cast("bigint").alias("records"),
    )
    sorted_df = sort_with_position(entries_df, ["staged_table", "source", "file_path"])
    cumulative_df = add_running_totals(sorted_df, {"so_far": F.col("records")})
    return cumulative_df.withColumn(
        "rows_before", F.col("so_far") - F.col("records")
    ).drop("so_far")


def _assign_row_numbers(
    inputs: FolderInputs, ledger_df: DataFrame, table_name: str
) -> DataFrame:
    role_name = table_name.removesuffix(DAILY_SUFFIX).removesuffix(WORDED_SUFFIX)
    records_df = inputs.rows(role_name).filter(input_name(F.col("role")) == table_name)
    offsets_df = ledger_df.filter(F.col("staged_table") == table_name).select(
        *_FILE_KEY, "rows_before"
    )
    row_no = F.col("rows_before") + F.col("record_no")
    numbered_df = skew_safe_join(records_df, offsets_df, _FILE_KEY).withColumns(
        {"row_no": row_no, "src_file": F.col("file_path")}
    )
    # Tables without a row_no column rely on the physical row order in their files, so sort them.
    return (
        numbered_df
        if "row_no" in SCHEMAS[table_name]
        else numbered_df.orderBy("row_no")
    )
