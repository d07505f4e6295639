"""Parse CSV exports with any column layout into typed rows with file and record lineage."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.functions import csv_text
from parcelclock.functions.dates import parse_date
from parcelclock.functions.evaluation import pushdown_barrier
from parcelclock.functions.numbers import parse_count, parse_number
from parcelclock.layout import Role, get_headers, names
from parcelclock.operators.route_days import latest_per_key
from parcelclock.runtime import materialize, choose_task_count

FILE_COLUMNS = (
    "folder",
    "source",
    "file_path",
    "file_name",
    "landed_at",
    "role",
    "horizon",
)
PARSERS_BY_TYPE = {
    "string": csv_text.null_if_token,
    "double": parse_number,
    "bigint": parse_count,
}

_FILE_METADATA_COLUMNS = ("problem", "missing_headers", "record_count")
_RECORDS_PER_CHUNK = 1000


def read_exports(files_df: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Return one row per catalogued CSV file and role, with its ``header`` and data ``records``.

    Both are null for an unreadable file, and ``problem`` holds the reason. Null ``content``
    indicates a workbook that could not be converted.
    """
    text = csv_text.decode_utf8(F.col("content"))
    lines = F.col("lines")
    title_records = _literal_by_role(roles, lambda role: role.title_records, "int")
    expected_headers = _literal_by_role(
        roles, lambda role: get_headers(role.fields), "array<string>"
    )
    problem = (
        F.when(F.col("content").isNull(), "not an intact workbook")
        .when(lines.isNull(), "not UTF-8")
        .when(F.size(lines) <= title_records, "no header record")
        .when(csv_text.has_unclosed_quote(lines), "ends inside quotes")
    )
    is_readable = F.col("problem").isNull()
    role_names = F.array_intersect("roles", F.lit([role.name for role in roles]))
    return (
        files_df.withColumn("role", F.explode(role_names))
        .withColumn("lines", pushdown_barrier(csv_text.split_records(text)))
        .withColumn("problem", problem)
        .select(
            *FILE_COLUMNS,
            "problem",
            F.when(
                is_readable, csv_text.split_fields(F.get(lines, title_records))
            ).alias("header"),
            F.when(is_readable, F.slice(lines, title_records + 2, F.size(lines))).alias(
                "records"
            ),
        )
        .withColumns(
            {
                "record_count": F.array_size("records"),
                "missing_headers": F.sort_array(
                    F.array_except(expected_headers, "header")
                ),
                "extra_headers": F.sort_array(
                    F.array_except("header", expected_headers)
                ),
            }
        )
    )


@dataclass(frozen=True)
class ParsedExports:
    """Records from many CSV files of one or more roles, parsed in a single pass.

    ``lines`` has a column for every field of every role. Each file, even an unreadable one, has a
    metadata row with ``record_no`` 0. Its data records are numbered from 1.
    """

    lines: DataFrame
    roles: Sequence[Role]

    @classmethod
    def parse(cls, files_df: DataFrame, roles: Sequence[Role]) -> ParsedExports:
        """Parse catalogued CSV files (batch or streaming), matching fields by exact header text.

        Missing columns, missing trailing fields, null tokens and non-numeric text in numeric
        columns all become null. Headers are resolved once per file. Records are then chunked and
        repartitioned so that a very large file does not skew a single task.
        """
        dtypes = {field.name: field.dtype for role in roles for field in role.fields}
        by_type = {
            dtype: [n for n in dtypes if dtypes[n] == dtype]
            for dtype in dtypes.values()
        }
        positions = {
            f"{dtype}_at": _header_positions(cols, roles)
            for dtype, cols in by_type.items()
        }
        is_metadata_row = F.col("record_no") == 0
        lines_df = (
            read_exports(files_df, roles)
            .withColumns({"width": F.array_size("header"), **positions})
            .select("*", F.inline(_chunk_records()))
            .repartition(
                choose_task_count(files_df.sparkSession), "file_path", "first_no"
            )
            .select("*", F.posexplode("piece").alias("place", "record"))
            .withColumn("record_no", F.col("first_no") + F.col("place"))
            .withColumn(
                "fields", pushdown_barrier(csv_text.split_fields(F.col("record")))
            )
            .withColumns(
                {f"{dtype}_values": _parse_values_of_type(dtype) for dtype in by_type}
            )
            .select(
                *FILE_COLUMNS,
                F.col("record_no").cast("bigint"),
                *(
                    F.when(is_metadata_row, F.col(name)).alias(name)
                    for name in _FILE_METADATA_COLUMNS
                ),
                (F.size("fields") > F.col("width")).alias("overlong"),
                *(
                    F.get(f"{t}_values", by_type[t].index(n)).alias(n)
                    for n, t in dtypes.items()
                ),
            )
        )
        return cls(lines_df, roles)

    def stored(self) -> ParsedExports:
        """Materialize the parsed records to shared storage for reuse.

        File metadata rows and each role's records are clustered so that scans can skip the rest.
        """
        sort_key = F.when(F.col("record_no") > 0, F.col("role"))
        return ParsedExports(
            materialize(self.lines.sortWithinPartitions(sort_key)), self.roles
        )

    def files(self) -> DataFrame:
        """Return one row per file and role, with its problem, missing headers and record count."""
        return self.lines.filter(F.col("record_no") == 0).select(
            *FILE_COLUMNS, *_FILE_METADATA_COLUMNS
        )

    def used_files(self) -> DataFrame:
        """Return readable ``files``, keeping only a folder's last version of a snapshot by name."""
        snapshot_roles = [role.name for role in self.roles if role.snapshot]
        dedup_key = F.when(~F.col("role").isin(snapshot_roles), F.col("file_name"))
        readable_df = (
            self.files().filter(F.col("problem").isNull()).withColumn("part", dedup_key)
        )
        latest_df = latest_per_key(
            readable_df, ["folder", "source", "role", "part"], "file_name"
        )
        return latest_df.drop("part")

    def accepted(self) -> DataFrame:
        """Return the data records of all roles, except those with more fields than the header."""
        return self.lines.filter((F.col("record_no") > 0) & ~F.col("overlong"))

    def records(self, role: Role) -> DataFrame:
        """Return the ``accepted`` records of one role, with that role's fields."""
        role_df = self.accepted().filter(F.col("role") == role.name)
        return role_df.select(*FILE_COLUMNS, "record_no", *names(role.fields))

    def judged_records(self, role: Role) -> DataFrame:
        """Return a role's records for downstream use, with parsed dates and validation results.

        Rejected records and unreadable files (null ``record_no``) are included with a ``reason``.
        """
        reason = _rejection_reason()
        record_no = F.nullif("record_no", F.lit(0))
        role_df = self.lines.filter(F.col("role") == role.name)
        return role_df.filter(record_no.isNotNull() | reason.isNotNull()).select(
            "file_path",
            record_no.alias("record_no"),
            "horizon",
            F.col("dt").alias("dt_text"),
            parse_date(F.col("dt")).alias("dt"),
            *(name for name in names(role.fields) if name != "dt"),
            reason.alias("reason"),
        )

    def problems(self, extra_reason: Column | None = None) -> DataFrame:
        """Return unreadable files (null ``record_no``) and rejected records with a ``reason``."""
        reasons = [
            _rejection_reason(),
            *([] if extra_reason is None else [extra_reason]),
        ]
        return self.lines.select(
            "folder",
            "source",
            "file_path",
            "role",
            F.nullif("record_no", F.lit(0)).alias("record_no"),
            F.coalesce(*reasons).alias("reason"),
        ).filter(F.col("reason").isNotNull())


def filter_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Keep the rows from ``judged_records`` that have no rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def _rejection_reason() -> Column:
    return F.coalesce(
        "problem", F.when(F.col("overlong"), "more fields than the header")
    )


def _chunk_records() -> Column:
    """Split a file's records into chunks with a ``first_no``, prepending an empty record 0."""
    records = F.coalesce("records", F.array())

    def build_chunk(offset: Column) -> Column:
        chunk = F.slice(records, offset + 1, _RECORDS_PER_CHUNK)
        return F.struct(
            F.when(offset > 0, offset + 1).otherwise(0).alias("first_no"),
            F.when(offset > 0, chunk)
            .otherwise(F.array_prepend(chunk, ""))
            .alias("piece"),
        )

    return F.transform(
        F.sequence(F.lit(0), F.size(records), F.lit(_RECORDS_PER_CHUNK)), build_chunk
    )


def _literal_by_role(
    roles: Sequence[Role], get_value: Callable[[Role], Any], dtype: str
) -> Column:
    """Look up a constant by the row's role."""
    values_json = json.dumps({role.name: get_value(role) for role in roles})
    return F.from_json(F.lit(values_json), f"map<string, {dtype}>")[F.col("role")]


def _header_positions(columns: Sequence[str], roles: Sequence[Role]) -> Column:
    """Return each column's zero-based index in the file header; negative or null if missing."""

    def get_expected_headers(role: Role) -> list[str | None]:
        header_by_name = {field.name: field.header for field in role.fields}
        return [header_by_name.get(name) for name in columns]

    headers = _literal_by_role(roles, get_expected_headers, "array<string>")
    return F.transform(
        headers, lambda header: (F.array_position("header", header) - 1).cast("int")
    )


def _parse_values_of_type(dtype: str) -> Column:
    """Parse a record's values of one type. Per-column codegen would be too large for the JIT."""
    raw_values = F.transform(f"{dtype}_at", lambda position: F.get("fields", position))
    return F.transform(raw_values, PARSERS_BY_TYPE[dtype])
