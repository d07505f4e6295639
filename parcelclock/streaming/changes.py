"""A merge-on-read Parquet table to which each micro-batch appends only its changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelclock.errors import InputError
from parcelclock.operators.joins import skew_safe_join
from parcelclock.runtime import fits_one_task, materialize, save_with_metrics
from parcelclock.sinks.releases import VersionedOutput

MergeFn = Callable[[DataFrame], DataFrame]


class ChangeTable:
    """A log of micro-batch changes that ``merge_fn`` merges on read.

    Each batch is published as a release. It also compacts the most recent releases once their
    combined size reaches that of the release before them. This keeps both the number of releases
    and the number of rewrites per row logarithmic. ``merge_fn`` must give the same result
    regardless of how its input is split into batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, merge_fn: MergeFn | None = None
    ):
        self._spark = spark
        self._condense = merge_fn or (lambda df: df)
        self.output = VersionedOutput(spark, root, name)

    def read(self) -> DataFrame:
        """Return the merged rows of the table."""
        metadata = self._notes()
        if not metadata:
            raise InputError(f"no table has been written to {self.output.root}")
        df = self._rows(StructType.fromJson(metadata["schema"]), metadata["builds_on"])
        return self._condense(df) if len(metadata["builds_on"]) > 1 else df

    def look_up(self, batch_df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the merged rows that match ``batch_df`` on ``keys``.

        ``batch_df`` must be materialized, have the table's schema and contain no hot keys, and
        ``keys`` must include ``dt``. Only the batch's dates are read, and a small batch is
        broadcast to avoid shuffling the stored rows.
        """
        releases = self._notes().get("builds_on", {})
        if not releases:
            return batch_df.limit(0)
        date_counts = dict(batch_df.groupBy("dt").count().collect())
        stored_df = self._rows(batch_df.schema, releases).filter(
            F.col("dt").isin(list(date_counts))
        )
        batch_count = sum(date_counts.values())
        size = 0 if fits_one_task(batch_count) else batch_count + stored_df.count()
        keys_df = batch_df.select(*keys)
        matched_df = skew_safe_join(
            stored_df, keys_df, keys, "left_semi", nulls_match=True, size=size
        )
        return self._condense(matched_df)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping the write if it is already committed."""
        metadata = self._notes()
        if batch_id <= metadata.get("batch_id", -1):
            # Spark commits streaming state only when the batch is evaluated, so run a no-op write.
            df.write.save(format="noop", mode="append")
            return
        retained, to_compact = _split_for_compaction(metadata.get("builds_on", {}))
        merged_df = self._condense(
            df.union(self._rows(df.schema, to_compact)) if to_compact else df
        )
        if "dt" in merged_df.columns:
            merged_df = merged_df.sortWithinPartitions("dt")
        with self.output.publish() as release:
            save = partial(materialize, path=release.path("rows"))
            _, metrics = save_with_metrics(save, merged_df, size=F.count("*"))
            release.notes.update(
                batch_id=batch_id,
                schema=merged_df.schema.jsonValue(),
                builds_on=retained | {release.name: metrics["size"]},
            )

    def _notes(self) -> dict:
        release = self.output.current()
        return release.notes if release else {}

    def _rows(self, schema: StructType, releases: Mapping[str, int]) -> DataFrame:
        paths = [f"{self.output.root}/{name}/rows" for name in releases]
        return self._spark.read.schema(schema).parquet(*paths)


def _split_for_compaction(
    sizes: Mapping[str, int],
) -> tuple[dict[str, int], dict[str, int]]:
    """Split releases, ordered oldest first, into those to retain and those to compact.

    Compaction starts at the first release that is no larger than all newer ones combined.
    """
    releases = list(sizes.items())
    newer_size = sum(sizes.values())
    for index, (_, size) in enumerate(releases):
        newer_size -= size
        if size <= newer_size:
            return dict(releases[:index]), dict(releases[index:])
    return dict(releases), {}
