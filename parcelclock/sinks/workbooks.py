"""Parallel workbook writer. Each workbook is streamed by one task and bounded by the sheet row limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import SheetTooLargeError
from parcelclock.functions.evaluation import pushdown_barrier
from parcelclock.layout import get_headers, names
from parcelclock.operators.ordering import POSITION_COLUMN
from parcelclock.runtime import choose_task_count
from parcelclock.sinks import xlsx
from parcelclock.sinks.sheets import Bundles
from parcelclock.sources.xlsx import MAX_SHEET_ROWS
from parcelclock.storage import create_in_task, open_in_task


def write_workbooks(bundles: Bundles, path: Column) -> DataFrame:
    """Write each bundle as a workbook, and return the bundles' keys with their ``workbook_path``.

    ``path`` must derive a unique, fully qualified path from the keys. If any sheet would exceed
    the row limit, a ``SheetTooLargeError`` is raised before anything is written.
    """
    _validate_sheet_sizes(bundles)
    keys, sheets = bundles.keys, bundles.sheets
    titles = F.lit([sheet.title for sheet in sheets])
    sheet_no = (F.array_position(titles, F.col("sheet")) - 1).alias("sheet_no")

    # A marker row with a null position sorts before each sheet's rows and carries the output path.
    combined_df = bundles.contents.select(*keys, sheet_no, path.alias("workbook_path"))
    for index, sheet in enumerate(sheets):
        sheet_df = sheet.rows.select(
            *keys, F.lit(index).alias("sheet_no"), POSITION_COLUMN, _cell_texts(sheet)
        )
        combined_df = combined_df.unionByName(sheet_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartition(
        choose_task_count(combined_df.sparkSession, bundles.size), *keys
    )
    _write_sheet_rows(
        partitioned_df.sortWithinPartitions(*keys, "sheet_no", POSITION_COLUMN), sheets
    )
    return bundles.contents.select(*keys).distinct().withColumn("workbook_path", path)


def write_workbooks_without_shuffle(sheet: Sheet, path: Column) -> None:
    """Write single-sheet workbooks without a shuffle.

    The rows for each ``path`` must be contiguous within one partition, and fit on a sheet.
    """
    destination_columns = path.alias("workbook_path"), F.lit(0).alias("sheet_no")
    _write_sheet_rows(
        sheet.rows.select(*destination_columns, _cell_texts(sheet)), [sheet]
    )


def read_workbook_rows(workbooks_df: DataFrame) -> DataFrame:
    """Read the data rows of written workbooks, adding ``sheet, line_no, xml`` to the input columns.

    ``line_no`` starts at 1 below each header; ``xlsx.cells`` and ``xlsx.extract_cell`` decode ``xml``.
    """
    schema = (
        workbooks_df.schema.toNullable().add("sheet", "string").add("line_no", "long")
    )
    partitioned_df = workbooks_df.repartition(
        choose_task_count(workbooks_df.sparkSession), "workbook_path"
    )
    rows_df = partitioned_df.mapInArrow(
        _read_workbook_batches, schema.add("xml", "string")
    )
    return rows_df.filter(F.col("line_no") > 0)


def _cell_texts(sheet: Sheet) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in names(sheet.fields)))
    return pushdown_barrier(values).alias("texts")


def _write_sheet_rows(df: DataFrame, sheets: Sequence[Sheet]) -> None:
    dtypes = F.lit([[field.dtype for field in sheet.fields] for sheet in sheets])
    xml = F.coalesce(xlsx.row_xml(F.col("texts"), dtypes[F.col("sheet_no")]), F.lit(""))
    write_batches = partial(
        _write_workbook_batches,
        tabs=[(sheet.title, get_headers(sheet.fields)) for sheet in sheets],
    )
    (
        df.select("workbook_path", "sheet_no", xml.alias("xml"))
        .mapInArrow(write_batches, "workbook_path string")
        .write.save(format="noop", mode="append")
    )


def _validate_sheet_sizes(bundles: Bundles) -> None:
    if bundles.most_rows < MAX_SHEET_ROWS:
        return
    *workbook_key, title, row_count = bundles.contents.filter(
        F.col("data_rows") == bundles.most_rows
    ).first()
    raise SheetTooLargeError(
        f"the sheet {title} of {', '.join(map(str, workbook_key))} would have {row_count + 1:,} rows, "
        f"but a sheet holds {MAX_SHEET_ROWS:,}; write it as CSV instead"
    )


def _write_workbook_batches(
    batches: Iterable[pa.RecordBatch], tabs: Sequence[tuple[str, list[str]]]
) -> Iterator[pa.RecordBatch]:
    for path, workbook_chunks in groupby(_iter_sheet_chunks(batches), itemgetter(0)):
        with create_in_task(path) as target, closing(
            xlsx.WorkbookWriter(target)
        ) as writer:
            for sheet_no, chunks in groupby(workbook_chunks, itemgetter(1)):
                writer.add_sheet(*tabs[sheet_no], map(itemgetter(2), chunks))
        yield pa.record_batch([pa.array([path])], ["workbook_path"])


def _iter_sheet_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Array]]:
    """Split each batch into contiguous chunks of rows that belong to the same workbook and sheet."""
    destination = None
    for batch in batches:
        paths, sheet_numbers, xml = batch.columns
        destination_changed = pc.or_(
            *(
                pc.not_equal(column[1:], column[:-1])
                for column in (paths, sheet_numbers)
            )
        )
        is_chunk_start = pc.and_(
            paths[1:].is_valid(), destination_changed.fill_null(True)
        )
        chunk_starts = [
            index + 1 for index in pc.indices_nonzero(is_chunk_start).to_pylist()
        ]
        for start, end in pairwise(sorted({0, *chunk_starts, len(batch)})):
            if paths[start].is_valid:
                destination = paths[start].as_py(), sheet_numbers[start].as_py()
            yield *destination, xml[start:end].cast(pa.string())


def _read_workbook_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path in enumerate(batch["workbook_path"].to_pylist()):
            with open_in_task(path) as source:
                for title, row_offset, rows in xlsx.iter_row_chunks(source):
                    line_numbers = pa.array(
                        range(row_offset, row_offset + len(rows)), "int64"
                    )
                    yield (
                        batch.take(pa.repeat(index, len(rows)))
                        .append_column("sheet", pa.repeat(title, len(rows)))
                        .append_column("line_no", line_numbers)
                        .append_column("xml", rows)
                    )
