"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from parcelclock.errors import SettingsError
from parcelclock.storage import ManagedDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Target row count per sort, join or aggregation task. Takes a few hundred MB of memory.
TASK_ROWS = 500_000

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have many short stages. These three settings reduce per-stage planning and compile time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM interprets methods above this size, which is far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_checkpoint_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("parcelclock")
    spark = builder.config(map=_STARTUP_DEFAULTS | dict(settings or {})).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the ``defaults`` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the setting; it then uses a temporary directory that lasts
    for the lifetime of the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _checkpoint_lock:
        if not sc.getCheckpointDir():
            if not configured_dir and not sc.master.startswith("local"):
                raise SettingsError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{_get_scratch_dir(spark, get_shared_dir(spark)).root}/{label}-{uuid.uuid4().hex}"


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Remove only the scratch directory that this process created for its intermediate tables.

    DataFrames that jobs have returned may still read from it, so call this last.
    """
    _get_scratch_dir(spark, get_shared_dir(spark)).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    # Without fresh column ids, the optimizer can fail when the result is joined to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size
    statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the table on exit, so long-running streams do not leak files."""
    temp_dir = ManagedDirectory(
        rows.sparkSession, get_shared_dir(rows.sparkSession), "parcelclock-batch"
    )
    try:
        yield materialize(rows, f"{temp_dir.root}/rows")
    finally:
        temp_dir.remove()


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply ``checkpoint`` or ``materialize``, computing the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return save_fn(observed_df), observation.get


def fits_one_task(rows: int) -> bool:
    """Return whether this row count fits in one task, and so is safe under any partitioning."""
    return rows <= TASK_ROWS


def choose_task_count(spark: SparkSession, rows: int = 0) -> int:
    """Choose a task count, at least one per core, for work that costs more than its size suggests.

    Given a row count in ``rows``, a larger input gets more tasks instead of larger ones.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    tasks_for_rows = math.ceil(rows / TASK_ROWS)
    return max(
        spark.sparkContext.defaultParallelism, shuffle_partitions, tasks_for_rows
    )


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, unique_column)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _get_scratch_dir(spark: SparkSession, parent: str) -> ManagedDirectory:
    return ManagedDirectory(spark, parent, "parcelclock")


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="parcelclock-", ignore_cleanup_errors=True
    )
