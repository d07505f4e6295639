"""Cache of workbook-to-CSV conversions, so each workbook is converted only once."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.layout import STANDARD_LAYOUT, Layout
from parcelclock.runtime import materialize
from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sources.catalog import (
    CSV,
    WORKBOOK,
    catalog_csv_files,
    catalog_workbook_files,
)
from parcelclock.sources.workbooks import (
    convert_workbooks,
    to_csv_name,
    read_converted_files,
)

_INDEX_SCHEMA = (
    "file_path string, landed_at timestamp_ntz, digest string, copy_path string"
)


class WorkbookCsvCache:
    """An output folder's copies, in ``workbook_staging/staged`` under their workbooks' paths.

    The table ``index`` lists every workbook that was converted with a digest of its bytes and its
    ``copy_path``, which is null if it could not be opened.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self._output = VersionedOutput(spark, output_dir, "workbook_staging")

    def update(self, workbooks: DataFrame) -> DataFrame:
        """Convert new or changed workbooks and return the index entries for all ``workbooks``."""
        digest = F.sha2("content", 256).alias("digest")
        workbooks = workbooks.select("file_path", "landed_at", digest, "content")
        index_df = self._index()
        if index_df is None:
            return self._publish(workbooks, others=None)
        input_digests = materialize(workbooks.select("file_path", "digest"))
        changed = materialize(
            input_digests.join(index_df, ["file_path", "digest"], "left_anti")
        )
        if not changed.isEmpty():
            index_df = self._publish(
                workbooks.join(changed, "file_path", "left_semi"),
                others=index_df.join(changed, "file_path", "left_anti"),
            )
        return index_df.join(input_digests, "file_path", "left_semi")

    def catalog(
        self,
        files: DataFrame,
        sources: Collection[str],
        layout: Layout = STANDARD_LAYOUT,
    ) -> DataFrame:
        """Return a catalog of landed CSV files, refreshed workbook copies, or both.

        Each copy has its own name and content but inherits its workbook's ``source``. The content
        is null if the workbook could not be opened.
        """
        landed_csvs = catalog_csv_files(files, layout)
        if WORKBOOK not in sources:
            return landed_csvs
        entries = catalog_workbook_files(
            self.update(catalog_workbook_files(files, layout)), layout
        )
        csv_name_cols = {name: to_csv_name(name) for name in ("file_path", "file_name")}
        converted = read_converted_files(entries.drop("digest")).withColumns(
            csv_name_cols
        )
        return (
            converted.unionByName(landed_csvs.select(converted.columns))
            if CSV in sources
            else converted
        )

    def added_to(self, files: DataFrame) -> DataFrame:
        """Union ``files`` with the cached copies, which replace landed files with the same path."""
        index_df = self._index()
        if index_df is None:
            return files
        cached = index_df.dropna(subset="copy_path").withColumn(
            "file_path", to_csv_name("file_path")
        )
        uncached = files.join(cached, "file_path", "left_anti")
        return uncached.unionByName(read_converted_files(cached).select(files.columns))

    def _index(self) -> DataFrame | None:
        release = self._output.current()
        return release and self._spark.read.schema(_INDEX_SCHEMA).parquet(
            release.path("index")
        )

    def _publish(self, workbooks: DataFrame, others: DataFrame | None) -> DataFrame:
        entries = convert_workbooks(workbooks, f"{self._output.root}/staged")
        entries = entries if others is None else entries.unionByName(others)
        return self._output.publish_tables(index=entries)["index"]
