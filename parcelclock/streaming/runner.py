"""Run streaming queries and manage their checkpoint and output table locations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parcelclock.runtime import set_defaults, choose_task_count
from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sources.tables import TableReader
from parcelclock.streaming.changes import ChangeTable, MergeFn

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: ``processingTime`` if ``interval`` is set, otherwise ``availableNow``.

    ``max_files_per_batch`` caps the micro-batch size, which limits the work lost on interruption.
    """

    interval: str | None = None
    max_files_per_batch: int = 1000


class StreamJob:
    """A streaming job that resumes from its checkpoint when rerun with the same ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig | None,
    ):
        self._spark = spark
        self._pace = pace or TriggerConfig()
        self.tables = TableReader(spark, data_dir)
        self.root = VersionedOutput(spark, output_dir, name).root

    def source(self, name: str) -> DataFrame:
        """Read a staged table as a streaming DataFrame."""
        return self.tables.stream(name, self._pace.max_files_per_batch)

    def table(self, name: str, merge_fn: MergeFn | None = None) -> ChangeTable:
        """Return the named change table under this job's output root."""
        return ChangeTable(self._spark, self.root, name, merge_fn)

    def apply(self, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]) -> None:
        """Call ``batch_fn`` with each micro-batch's new or updated rows and its batch ID."""
        self._run(df.writeStream.outputMode("update").foreachBatch(batch_fn))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append a stream to a plain Parquet table, exactly once, and return the table."""
        path = f"{self.root}/{name}"
        self._run(df.writeStream.format("parquet").option("path", path))
        return self._spark.read.schema(df.schema).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _state_store_defaults(self._spark):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/progress"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the on-disk RocksDB state store, respecting existing session config."""
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(choose_task_count(spark)),
    }
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
