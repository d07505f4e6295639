"""Write the period report as one set of workbooks per origin city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.functions.dates import parse_date
from parcelclock.functions.numbers import parse_count, total
from parcelclock.functions.paths import unique_filename
from parcelclock.layout import STANDARD_LAYOUT, names
from parcelclock.operators.joins import skew_safe_join
from parcelclock.operators.ordering import POSITION_COLUMN, add_row_numbers
from parcelclock.reports import routes
from parcelclock.runtime import run_concurrently, materialize
from parcelclock.sinks import xlsx
from parcelclock.sinks.sheets import Bundles
from parcelclock.sinks.workbooks import (
    read_workbook_rows,
    write_workbooks,
    write_workbooks_without_shuffle,
)
from parcelclock.sources.xlsx import MAX_SHEET_ROWS

_CITY_KEYS = ["origin_city"]
_WORKBOOK_KEYS = (*_CITY_KEYS, "workbook_no")


def write_origin_workbooks(
    period_df: DataFrame,
    output_dir: str,
    sheet_rows: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Write each city's rows, in report order, into as many workbooks as they need.

    The rows are materialized and counted first. A city that fits on one sheet is assigned to a
    single partition and written from there. Only larger cities are numbered across range
    partitions and shuffled again, so even the largest is spread over tasks, one sheet each.
    Returns ``origin_city, workbook_no, workbook_path``.
    """
    if not 2 <= sheet_rows <= MAX_SHEET_ROWS:
        raise SettingsError(
            f"sheet_rows must lie from 2 to {MAX_SHEET_ROWS}, not {sheet_rows}"
        )
    max_data_rows = sheet_rows - 1
    period_df = materialize(period_df)
    city_counts = materialize(period_df.groupBy(*_CITY_KEYS).count())
    fits_one_sheet = F.col("count") <= max_data_rows
    large_cities = F.broadcast(
        city_counts.filter(~fits_one_sheet)
    )  # At most one per full sheet of rows.
    large_city_rows, small_city_rows = (
        skew_safe_join(period_df, large_cities, _CITY_KEYS, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )
    large_city_rows = routes.sort_period_rows(
        large_city_rows, _CITY_KEYS, num_partitions
    )
    small_city_rows = routes.sort_period_rows_keeping_groups(
        small_city_rows, _CITY_KEYS, city_counts.filter(fits_one_sheet), num_partitions
    )
    numbered_rows = add_row_numbers(
        large_city_rows, "line_no", within=_CITY_KEYS
    ).withColumns(
        {
            "workbook_no": F.expr(f"(line_no - 1) div {max_data_rows} + 1").cast("int"),
            POSITION_COLUMN: F.col("line_no"),
        }
    )
    file_stem = F.concat_ws("-", unique_filename(F.col("origin_city")), "workbook_no")
    path = F.concat(F.lit(f"{output_dir}/"), file_stem, F.lit(".xlsx"))
    single_workbook_columns = {"workbook_no": F.lit(1)}
    large_city_workbooks, _ = run_concurrently(
        period_df.sparkSession,
        lambda: write_workbooks(
            Bundles([routes.build_period_sheet(numbered_rows)], _WORKBOOK_KEYS), path
        ),
        lambda: write_workbooks_without_shuffle(
            routes.build_period_sheet(
                small_city_rows.withColumns(single_workbook_columns)
            ),
            path,
        ),
    )
    small_city_workbooks = (
        city_counts.filter(fits_one_sheet)
        .select(*_CITY_KEYS)
        .withColumns(single_workbook_columns)
    )
    return large_city_workbooks.unionByName(
        small_city_workbooks.withColumn("workbook_path", path)
    )


def summarise_workbooks(workbooks: DataFrame) -> DataFrame:
    """Read back the written workbooks and return each one's row count, date range and missed total."""
    columns = names(STANDARD_LAYOUT.report_fields)
    dt_cell, missed_cell = (
        xlsx.extract_cell(F.col("xml"), columns.index(name))
        for name in ("dt", "missed_qty")
    )
    parsed_rows = read_workbook_rows(workbooks).withColumns(
        {"dt": parse_date(dt_cell), "missed_qty": parse_count(missed_cell)}
    )
    aggregations = {
        "data_rows": F.count("*"),
        "first_dt": F.min("dt"),
        "last_dt": F.max("dt"),
        "missed_qty": total("missed_qty"),
    }
    return (
        parsed_rows.groupBy(*workbooks.columns)
        .agg(*(value.alias(name) for name, value in aggregations.items()))
        .select(*_WORKBOOK_KEYS, *aggregations, "workbook_path")
    )
