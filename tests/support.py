"""Test helpers for comparing results and running SQL over a data directory."""

import csv
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sources.tables import SCHEMAS
from parcelclock.statements import with_shared_ctes


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may reference shared CTEs such as ``current_perf``."""
    return run_sql(data_dir, with_shared_ctes(query))[1]


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert rows are equal, including duplicates, in any order and with floats within ``tolerance``."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _same(a, b, tolerance) for a, b in pairs
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def current_release_dir(spark: SparkSession, output_dir: Path, name: str) -> Path:
    """Return the local directory of an output's current release."""
    return Path(
        VersionedOutput(spark, str(output_dir), name)
        .current()
        .path()
        .removeprefix("file:")
    )


def read_csv_report(report_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read a report's CSV part files in filename order and return the header and rows."""
    header, rows = [], []
    for part_file in sorted(report_dir.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
            rows += records
    return header, rows


def to_report_cells(row: Iterable, date_suffix: str = "") -> list[str]:
    """Format a row's values as they appear in a written report."""
    return [
        "" if v is None else f"{v}{date_suffix if isinstance(v, date) else ''}"
        for v in row
    ]


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _same(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
