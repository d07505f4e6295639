"""Schemas and a reader for the staged tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.errors import InputError
from parcelclock.functions.numbers import finite_or_null
from parcelclock.layout import STANDARD_LAYOUT
from parcelclock.operators.columns import require_columns
from parcelclock.operators.hot_keys import PartitionPlan
from parcelclock.operators.route_days import (
    deduplicate_route_days,
    deduplicate_partitioned_by_route,
)
from parcelclock.runtime import run_concurrently


def _get_role_schema(role: str) -> dict[str, str]:
    return {field.name: field.dtype for field in STANDARD_LAYOUT.roles[role].fields}


_LINEAGE_SCHEMA = {
    "row_no": "bigint",
    "src_file": "string",
    "landed_at": "timestamp_ntz",
}

# A *run* is one folder read from one source: either its CSV files or its workbooks.
RUN_KEYS = ("folder", "source")
WORDED_SUFFIX = "_worded"

SCHEMAS = {
    "route_perf": _LINEAGE_SCHEMA | _get_role_schema("route_perf"),
    "route_perf_daily": _LINEAGE_SCHEMA | _get_role_schema("route_perf"),
    "route_perf_worded": _LINEAGE_SCHEMA | _get_role_schema("route_perf"),
    "stage_delay": _LINEAGE_SCHEMA | _get_role_schema("stage_delay"),
    "stage_delay_daily": _LINEAGE_SCHEMA | _get_role_schema("stage_delay"),
    "stage_delay_worded": _LINEAGE_SCHEMA | _get_role_schema("stage_delay"),
    "action_plan": {"row_no": "bigint"} | _get_role_schema("action_plan"),
    "all_routes": _get_role_schema("all_routes"),
    "export_files": {
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
}


def get_scope_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the run key columns of ``df``, or an empty tuple for a single-run table."""
    return RUN_KEYS if set(RUN_KEYS) <= set(df.columns) else ()


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in ``data_dir`` and conforms them to their declared schemas.

    Tables staged from multiple runs can only be read when ``by_run`` is set.
    """

    spark: SparkSession
    data_dir: str
    by_run: bool = False

    def read(self, name: str) -> DataFrame:
        """Read a table as exported. Dates remain strings; NaN and infinities become null.

        Raises an ``InputError`` naming the missing table or columns.
        """
        path = f"{self.data_dir}/{name}.parquet"
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            raise InputError(
                f"the input {name} is missing: no table at {path}"
            ) from error
        require_columns(df, SCHEMAS[name], f"the input {name}")
        if get_scope_columns(df) and not self.by_run:
            raise InputError(
                f"the input {name} holds many folders; stage one of them for this job"
            )
        return _conform_to_schema(
            df, dict.fromkeys(get_scope_columns(df), "string") | SCHEMAS[name]
        )

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables up front, keyed by name, to fail fast if one is missing."""
        tables = run_concurrently(
            self.spark, *(partial(self.read, name) for name in names)
        )
        return dict(zip(names, tables, strict=True))

    def read_in_file_order(self, name: str) -> DataFrame:
        """Read a table that has no ``row_no``, deriving one from the file name and row index."""
        file_position = F.struct("_metadata.file_name", "_metadata.row_index")
        return self.read(name).withColumn("row_no", file_position)

    def current(
        self, name: str, partition_plan: PartitionPlan | None = None
    ) -> DataFrame:
        """Read a route table, deduplicated to the latest row per route-day."""
        return deduplicate_route_days(self.read(name), partition_plan)

    def current_by_route(self, name: str) -> DataFrame:
        """Return the same rows as ``current``, partitioned by route for per-route processing."""
        return deduplicate_partitioned_by_route(self.read(name))

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving Parquet files."""
        self.read(name)
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in SCHEMAS[name].items()
        )
        reader = self.spark.readStream.schema(schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source accepts a glob matching a single file, but not its plain path.
        return _conform_to_schema(
            reader.parquet(f"{self.data_dir}/{{{name}.parquet}}"), SCHEMAS[name]
        )


def _conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    actual_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column | str:
        if dtype == "double":
            return finite_or_null(F.col(name).cast(dtype)).alias(name)
        return name if actual_types[name] == dtype else F.col(name).cast(dtype)

    return df.select(*(cast_column(name, dtype) for name, dtype in schema.items()))
