"""Hot key detection, skew-aware aggregation and salted joins.

Row counts may be estimated from a sample. They affect only partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.operators.joins import look_up, skew_safe_join
from parcelclock.runtime import (
    checkpoint,
    fits_one_task,
    materialize,
    choose_task_count,
    save_with_metrics,
)

# A key with more input or output rows than this is hot. Also caps the salt bucket size per side.
PIECE_ROWS = 20_000
_SAMPLED_ROWS_PER_BUCKET = 200

# Salt bucket size when both sides are large. Its square caps the output rows of any bucket pair.
_SQUARE_BUCKET_ROWS = 400

TASK_COLUMN = "_task_no"


@dataclass(frozen=True)
class PartitionPlan:
    """A plan for co-partitioning several tables by ``key`` across the same number of ``tasks``.

    ``hot`` holds the key values with too many rows for one task, if there are any.
    If every table fits in one task, ``tasks`` is None and partitioning is left to Spark: running all
    steps in the same task would use more memory, since each holds at least one memory page.
    """

    key: str
    tasks: int | None = None
    hot: DataFrame | None = None

    def apply(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by ``TASK_COLUMN`` so joins and aggregations on it need no shuffle."""
        partition_id = F.pmod(F.hash(self.key), F.lit(self.tasks))
        return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
            self.tasks, TASK_COLUMN
        )


def is_sampled(row_id: Column | str) -> Column:
    """Return whether a row is in the hash sample by ``row_id`` used for ``estimate_row_count``."""
    return F.pmod(F.xxhash64(row_id), F.lit(_sampling_step())) == 0


def estimate_row_count(sample_count: Column) -> Column:
    """Estimate a key's row count from its sample count. The first sampled row is not scaled up."""
    return F.greatest((sample_count - 1) * _sampling_step() + 1, F.lit(0))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``rows`` has any hot key, based on a sample."""
    sample_counts = rows.sample(1 / _sampling_step(), seed=0).groupBy(*keys).count()
    return not sample_counts.filter(
        estimate_row_count(F.col("count")) > PIECE_ROWS
    ).isEmpty()


def plan_partitions(
    tables: Sequence[DataFrame], key: str, row_id: Column | str
) -> PartitionPlan:
    """Build a shared partition plan for ``tables``, sized from a hash sample by ``row_id``.

    Each row is counted twice, because its task first aggregates it and then also joins and groups it.
    """
    samples = {
        f"table_{i}": rows.filter(is_sampled(row_id)) for i, rows in enumerate(tables)
    }
    sample_counts = count_rows_per_key(samples, [key])
    is_hot_key = estimate_row_count(sum(map(F.col, samples))) > PIECE_ROWS
    *sample_sizes, any_hot = sample_counts.agg(
        *map(F.sum, samples), F.bool_or(is_hot_key)
    ).first()
    estimated_sizes = [(count or 0) * _sampling_step() for count in sample_sizes]
    if fits_one_task(max(estimated_sizes)):
        return PartitionPlan(key)
    num_tasks = choose_task_count(sample_counts.sparkSession, 2 * sum(estimated_sizes))
    return PartitionPlan(
        key,
        num_tasks,
        materialize(sample_counts.filter(is_hot_key).select(key)) if any_hot else None,
    )


def aggregate_high_cardinality(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    row_id: Column | str,
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Aggregate ``rows`` by nearly unique ``keys`` in tasks of bounded size.

    Map-side aggregation of such rows would hold a whole input split in memory without shrinking the
    shuffle. Only hot keys, detected from a sample by ``row_id``, are therefore pre-aggregated.

    A ``partition_plan`` on one of the keys replaces that sample, and the result keeps its
    ``TASK_COLUMN``. Hot keys are then aggregated twice, so the ``aggregates`` must also be valid
    when applied to their own output.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    if partition_plan is not None:
        if partition_plan.tasks is None:
            return aggregate(rows)
        if partition_plan.hot is not None:
            hot_rows, non_hot_rows = _split_by_hot_keys(
                rows, partition_plan.hot, [partition_plan.key]
            )
            rows = non_hot_rows.unionByName(aggregate(hot_rows))
        return partition_plan.apply(rows).groupBy(*keys, TASK_COLUMN).agg(*aggregates)
    sample_counts = rows.filter(is_sampled(row_id)).groupBy(*keys).count()
    is_hot_key = estimate_row_count(F.col("count")) > PIECE_ROWS
    sample_size, any_hot = sample_counts.agg(
        F.sum("count"), F.bool_or(is_hot_key)
    ).first()
    estimated_size = (sample_size or 0) * _sampling_step()
    if fits_one_task(estimated_size):
        return aggregate(rows)
    num_tasks = choose_task_count(rows.sparkSession, estimated_size)
    if not any_hot:
        return aggregate(rows.repartition(num_tasks, *keys))
    hot_rows, non_hot_rows = _split_by_hot_keys(
        rows, materialize(sample_counts.filter(is_hot_key).select(*keys)), keys
    )
    return aggregate(non_hot_rows.repartition(num_tasks, *keys)).union(
        aggregate(hot_rows)
    )


def count_rows_per_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key, with one count column named after each entry of ``tables``."""
    tagged = (
        rows.select(*keys, F.lit(name).alias("_side")) for name, rows in tables.items()
    )
    counts = (F.count_if(F.col("_side") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def left_join_row_count(left_count: Column, right_count: Column) -> Column:
    """Return the number of output rows a key produces in a left join."""
    return left_count.cast("double") * F.greatest(right_count, F.lit(1))


def is_hot(left_count: Column, right_count: Column) -> Column:
    """Return whether a join key is hot, given its row count on each side."""
    return (
        left_join_row_count(F.greatest(left_count, F.lit(1)), right_count) > PIECE_ROWS
    )


def plan_salt_buckets(
    sizes: DataFrame, keys: Sequence[str], left_count: Column, right_count: Column
) -> DataFrame:
    """Return the hot keys in ``sizes`` with the number of salt buckets for each side of the join."""

    def max_bucket_size(other_side_count: Column) -> Column:
        return F.least(
            _SQUARE_BUCKET_ROWS**2 / F.greatest(other_side_count, F.lit(1)),
            F.lit(PIECE_ROWS),
        )

    right_bucket_size = max_bucket_size(F.least(left_count, F.lit(_SQUARE_BUCKET_ROWS)))
    left_bucket_size = max_bucket_size(F.least(right_count, right_bucket_size))
    fractional_counts = {
        "_left": left_count / left_bucket_size,
        "_right": right_count / right_bucket_size,
    }
    bucket_counts = (
        F.greatest(F.ceil(count), F.lit(1)).alias(name)
        for name, count in fractional_counts.items()
    )
    return materialize(
        sizes.filter(is_hot(left_count, right_count))
        .select(*keys, *bucket_counts)
        .distinct()
    )


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Run ``plan_salt_buckets`` on a join's exact row counts, or return None if no key is hot."""
    count_columns = F.col("left"), F.col("right")
    hot_key_counts = count_rows_per_key({"left": left, "right": right}, keys).filter(
        is_hot(*count_columns)
    )
    hot, metrics = save_with_metrics(checkpoint, hot_key_counts, keys=F.count("*"))
    return plan_salt_buckets(hot, keys, *count_columns) if metrics["keys"] else None


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    size: int = 0,
    together: Sequence[Column | str] = (),
) -> DataFrame:
    """Perform a null-safe, many-to-many left join, salting the hot keys.

    Spark sizes tasks by input rather than output, and cannot split the right side of a left join.
    Each row of a key in ``hot`` (from ``plan_salt_buckets``) is therefore assigned to one salt bucket
    on its own side and replicated for every bucket of the other side. The partition count is fixed
    so that Spark cannot coalesce it, and scales with ``size``, the combined row count of both sides,
    if given. Without hot keys, ``together`` co-locates rows as in ``skew_safe_join``.
    """
    if hot is None:
        return skew_safe_join(
            left, right, keys, "left", nulls_match=True, size=size, together=together
        )
    num_tasks = choose_task_count(left.sparkSession, size)
    left = _add_salt(left, hot, keys, own="_left", other="_right")
    right = _add_salt(right, hot, keys, own="_right", other="_left").drop(
        *keys, "_left", "_right"
    )
    left, right = (side.repartition(num_tasks, "_cell") for side in (left, right))
    joined = left.join(
        right.withColumn("_found", F.lit(True)).hint("merge"), "_cell", "left"
    )
    # A key salted on the right always has matches, so drop unmatched rows caused by empty buckets.
    filtered = joined.filter(F.col("_found") | (F.col("_right") == 1))
    return filtered.drop("_cell", "_found", "_left", "_right")


def _split_by_hot_keys(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split ``rows`` into those with a ``hot`` key and the rest, without a shuffle."""
    return [
        skew_safe_join(rows, F.broadcast(hot), keys, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    ]


def _add_salt(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Add the salted join key. The salt is a row hash, so it is deterministic across task retries."""
    salts = {
        f"{own}_piece": F.pmod(F.xxhash64(*rows.columns), F.col(own)),
        f"{other}_piece": F.explode(F.sequence(F.lit(0), F.col(other) - 1)),
    }
    salted = look_up(rows, hot, keys).fillna(1, [own, other]).withColumns(salts)
    # Make all fields nullable; a nullability mismatch would add a cast and an extra shuffle.
    key_fields = [*keys, *sorted(salts)]
    salted_key = F.struct(*key_fields).cast(
        salted.select(key_fields).schema.toNullable()
    )
    return salted.withColumn("_cell", salted_key).drop(*salts)


def _sampling_step() -> int:
    return max(PIECE_ROWS // _SAMPLED_ROWS_PER_BUCKET, 1)
