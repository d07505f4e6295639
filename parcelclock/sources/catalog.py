"""Identify export files in the landing directory and classify them by path and file name.

Landed files are rows of ``file_path`` (relative), ``landed_at`` and ``content``. A *job folder*
has the *kind* ``day``, ``week`` or ``report``, which is also its default name.
"""

from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.errors import InputError
from parcelclock.layout import JOB_KINDS, STANDARD_LAYOUT, Layout
from parcelclock.storage import Storage

CSV = "csv"
WORKBOOK = "xlsx"
DAILY_SUFFIX = "_daily"


def read_landed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir``, skipping hidden ones (names starting with _ or a dot)."""
    storage = Storage(spark, str(input_dir))
    if not storage.exists(storage.root):
        raise InputError(f"the input folder {input_dir} does not exist")
    files_df = spark.read.format("binaryFile").load(
        storage.root, recursiveFileLookup=True
    )
    loaded_df = files_df.select(
        F.substr("path", F.lit(len(storage.root) + 2)).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )
    # Spark lists empty files but returns no rows for them, so add them back.
    prefix_len = len(storage.root_path) + 1
    paths = [unquote(urlsplit(uri).path)[prefix_len:] for uri in files_df.inputFiles()]
    listed_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(paths, pa.string())})
    )
    empty_df = listed_df.join(loaded_df, "file_path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    return loaded_df.unionByName(empty_df, allowMissingColumns=True)


def classify_folder(folder: Column, layout: Layout) -> Column:
    """Return the kind of a job folder, or null for any other folder."""
    name = F.substring_index(folder, "/", -1)
    name_kind_pairs = zip(layout.folder_names, JOB_KINDS, strict=True)
    return F.coalesce(
        *(F.when(name == folder_name, kind) for folder_name, kind in name_kind_pairs)
    )


def filter_job_folder_files(
    files_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Keep files directly inside a job folder, adding ``folder``, ``kind`` and ``file_name``."""
    folder = F.regexp_extract("file_path", r"(?s)^(.*)/", 1)
    classified_df = files_df.withColumns(
        {
            "folder": folder,
            "kind": classify_folder(folder, layout),
            "file_name": F.substring_index("file_path", "/", -1),
        }
    )
    return classified_df.filter(F.col("kind").isNotNull())


def catalog(files_df: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the CSV files and workbooks in job folders, with ``source``, ``roles``, ``horizon``.

    ``source`` is the case-sensitive file extension. A file is assigned every role whose keyword
    appears in its name, and a workbook gets the same horizon as its converted CSV file.
    """
    name = F.col("file_name")
    source = F.coalesce(
        *(F.when(name.endswith(f".{ext}"), ext) for ext in (CSV, WORKBOOK))
    )
    roles = [
        F.when(name.contains(role.keyword), role.name) for role in layout.roles.values()
    ]
    is_daily = F.length(name) - F.length(source) + len(CSV) < layout.daily_name_limit
    catalog_df = filter_job_folder_files(files_df, layout).withColumns(
        {
            "source": source,
            "roles": F.array_compact(F.array(*roles)),
            "horizon": F.when(is_daily, "daily").otherwise("period"),
        }
    )
    return catalog_df.filter(F.col("source").isNotNull())


def input_name(role: Column) -> Column:
    """Return the input table name for a file's ``role``. Daily route exports get their own."""
    non_snapshot_roles = [
        name for name, spec in STANDARD_LAYOUT.roles.items() if not spec.snapshot
    ]
    is_daily = role.isin(non_snapshot_roles) & (F.col("horizon") == "daily")
    return F.concat(role, F.when(is_daily, DAILY_SUFFIX).otherwise(""))


def catalog_csv_files(
    files_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the ``catalog`` filtered to CSV files."""
    return catalog(files_df, layout).filter(F.col("source") == CSV)


def catalog_workbook_files(
    files_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the ``catalog`` filtered to workbooks."""
    return catalog(files_df, layout).filter(F.col("source") == WORKBOOK)
