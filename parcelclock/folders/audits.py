"""Data quality checks for export issues that silently corrupt a report without failing the run."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.layout import Role
from parcelclock.operators.joins import look_up
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    filter_valid_dates,
    filter_valid_route_days,
)
from parcelclock.runtime import materialize
from parcelclock.sources.exports import PARSERS_BY_TYPE, ParsedExports


def find_misfiled_exports(
    files: DataFrame, roles: Sequence[Role], daily_threshold: float = 0.75
) -> DataFrame:
    """Find route exports whose dates contradict the horizon inferred from the file name length.

    A file is considered daily if a single date's share of records is at least ``daily_threshold``.
    """
    grouped_by_date = filter_valid_dates(_records(files, roles, ["dt"])).groupBy(
        "file_path", "role", "horizon", "dt"
    )
    file_stats = (
        grouped_by_date.count()
        .groupBy("file_path", "role", "horizon")
        .agg(
            F.count("*").alias("dates"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            (F.max("count") / F.sum("count")).alias("main_date_share"),
        )
    )
    return file_stats.filter(
        (F.col("main_date_share") >= daily_threshold) != (F.col("horizon") == "daily")
    )


def find_overlapping_exports(files: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Find route exports that duplicate route-days from an earlier file of the same folder and input.

    Files are appended in name order, so each duplicate multiplies rows in the report.
    """
    keys = ["folder", "role", "horizon", *ROUTE_DAY_KEYS]
    records = filter_valid_route_days(_records(files, roles, ROUTE_DAY_KEYS))
    file_route_days = materialize(records.select(*keys, "file_path").distinct())
    first_paths = file_route_days.groupBy(*keys).agg(
        F.min("file_path").alias("first_path")
    )
    earlier_path = F.nullif("first_path", "file_path")
    return (
        look_up(file_route_days, first_paths, keys)
        .groupBy("file_path", "role")
        .agg(
            F.count("*").alias("route_days"),
            F.count(earlier_path).alias("repeated_route_days"),
            F.min(earlier_path).alias("repeats_file"),
        )
        .filter(F.col("repeated_route_days") > 0)
    )


def count_unparseable_numbers(files: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Count non-null cells that parse to null, per file and numeric column.

    Common causes are placeholders such as '--', numbers with units, and formulas.
    """
    dtypes = {
        f.name: f.dtype for role in roles for f in role.fields if f.dtype != "string"
    }
    file_keys = ["file_path", "source", "role"]
    text = F.col("text")
    is_bigint = F.col("column_name").isin(
        [name for name in dtypes if dtypes[name] == "bigint"]
    )
    parsed_value = F.when(is_bigint, PARSERS_BY_TYPE["bigint"](text)).otherwise(
        PARSERS_BY_TYPE["double"](text)
    )
    return (
        _records(files, roles, list(dtypes))
        .unpivot([*file_keys, "record_no"], list(dtypes), "column_name", "text")
        .filter(text.isNotNull() & parsed_value.isNull())
        .groupBy(*file_keys, "column_name")
        .agg(
            F.count("*").alias("lost_cells"),
            F.count_if(text.startswith("=")).alias("formulas"),
            F.min("record_no").alias("first_record_no"),
            F.min_by(text, "record_no").alias("first_text"),
        )
    )


def _records(
    files: DataFrame, roles: Sequence[Role], columns: Sequence[str]
) -> DataFrame:
    """Return the accepted records for all roles, reading only ``columns``, as strings."""

    def project_as_strings(role: Role) -> Role:
        fields = (replace(f, dtype="string") for f in role.fields if f.name in columns)
        return replace(role, fields=tuple(fields))

    return ParsedExports.parse(
        files, [project_as_strings(role) for role in roles]
    ).accepted()
