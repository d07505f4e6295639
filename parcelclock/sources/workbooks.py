"""Read workbooks in parallel. Zip archives are not splittable, so each is read by one task."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.functions import csv_text
from parcelclock.functions.paths import sanitize_path
from parcelclock.runtime import choose_task_count
from parcelclock.sources.catalog import CSV, WORKBOOK
from parcelclock.sources.xlsx import CORRUPT_FILE_ERRORS, Workbook
from parcelclock.storage import create_in_task, open_in_task


def to_csv_name(workbook_name: Column | str) -> Column:
    """Replace the ``.xlsx`` extension of a workbook name or path with ``.csv``."""
    return F.regexp_replace(workbook_name, rf"\.{WORKBOOK}\z", f".{CSV}")


def convert_workbooks(workbooks_df: DataFrame, staging_root: str) -> DataFrame:
    """Convert each workbook's active sheet to a CSV file under the qualified ``staging_root``.

    Each CSV file keeps its workbook's relative path and overwrites any earlier version. The result
    replaces ``content`` with ``copy_path``, which is null if the workbook could not be opened.
    The files are written as a side effect every time the result is evaluated.
    """
    copy_path = F.concat(
        F.lit(f"{staging_root}/"), sanitize_path(to_csv_name("file_path"))
    )
    partitioned_df = workbooks_df.repartition(
        choose_task_count(workbooks_df.sparkSession), "file_path"
    )
    with_path_df = partitioned_df.withColumn("copy_path", copy_path)
    return with_path_df.mapInArrow(
        _convert_batches, with_path_df.drop("content").schema.toNullable()
    )


def read_converted_files(converted_df: DataFrame) -> DataFrame:
    """Replace ``copy_path`` with that file's ``content``, which is null if the path is null."""
    partitioned_df = converted_df.repartition(
        choose_task_count(converted_df.sparkSession), "file_path"
    )
    content = F.arrow_udf(_read_files, "binary")("copy_path")
    return partitioned_df.withColumn("content", content).drop("copy_path")


def read_staged_rows(converted_df: DataFrame) -> DataFrame:
    """Return the ``cells`` of every converted row, with its sheet row number as ``record_no``."""
    records = F.posexplode(csv_text.split_records(F.col("content").cast("string")))
    lines_df = read_converted_files(converted_df).select(
        "file_path", records.alias("index", "record")
    )
    return lines_df.select(
        to_csv_name("file_path").alias("csv_path"),
        (F.col("index").cast("bigint") + 1).alias("record_no"),
        csv_text.split_fields(F.col("record")).alias("cells"),
    )


def _convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch["content"], batch["copy_path"].to_pylist(), strict=True)
        csv_paths = pa.array(
            [_convert_to_csv(content.as_py(), path) for content, path in files],
            pa.string(),
        )
        yield batch.drop_columns(["content", "copy_path"]).append_column(
            "copy_path", csv_paths
        )


def _convert_to_csv(content: bytes, path: str) -> str | None:
    try:
        rows = Workbook(io.BytesIO(content)).active_rows()
        with create_in_task(path) as stream, io.TextIOWrapper(
            stream, "utf-8", newline=""
        ) as csv_file:
            csv.writer(csv_file).writerows(rows)
    except CORRUPT_FILE_ERRORS:
        return None
    return path


def _read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for paths in batches:
        for path in paths.to_pylist():
            yield pa.array([path and _read_bytes(path)], pa.binary())


def _read_bytes(path: str) -> bytes:
    with open_in_task(path) as stream:
        return stream.read()
