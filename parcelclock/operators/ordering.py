"""Row numbers and running totals over a whole table, without a global window.

A table is sorted into range partitions (slices). Each partition is aggregated independently,
and only the partition totals, one row each, are accumulated in order.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.numbers import total
from parcelclock.operators.joins import look_up
from parcelclock.runtime import checkpoint, materialize, choose_task_count

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"


def sort_with_position(
    rows: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ``rows`` and add a partition ID (``SLICE_COLUMN``) and increasing ``POSITION_COLUMN``.

    Unless ``num_partitions`` is given, Spark chooses it from the data size. The result is
    checkpointed because range bounds are sampled, so recomputing could partition it differently.
    """
    if num_partitions is None:
        return _checkpoint_with_position(rows.orderBy(*order))
    return _checkpoint_with_position(
        rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    )


def sort_keeping_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    sizes: DataFrame,
    order: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Like ``sort_with_position`` by ``group_keys`` then ``order``, but never split a group.

    ``sizes`` holds each group's row ``count``, and every group must fit in one task. A group
    larger than half a partition gets a dedicated one; the rest are hash partitioned. This needs
    neither sampling nor a checkpoint, but there is no ordering across partitions.
    """
    total_rows = sizes.agg(total("count")).first()[0]
    rows_per_partition = max(
        total_rows
        / (num_partitions or choose_task_count(rows.sparkSession, total_rows)),
        1,
    )
    large_groups = sizes.filter(
        F.col("count") > rows_per_partition / 2
    )  # At most two rows per partition.
    num_dedicated, large_group_rows = large_groups.agg(
        F.count("*"), total("count")
    ).first()
    num_shared = max(math.ceil((total_rows - large_group_rows) / rows_per_partition), 1)
    assignments = large_groups.select(
        *group_keys,
        (F.row_number().over(Window.orderBy(*group_keys)) - 1).alias(SLICE_COLUMN)
    )
    return (
        look_up(rows, F.broadcast(assignments), group_keys)
        .withColumn(
            SLICE_COLUMN,
            F.coalesce(
                SLICE_COLUMN,
                num_dedicated + F.pmod(F.hash(*group_keys), F.lit(num_shared)),
            ),
        )
        .repartitionById(num_dedicated + num_shared, SLICE_COLUMN)
        .sortWithinPartitions(*group_keys, *order)
        .withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
    )


def sorted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    bounds: Sequence[str],
    then_by: Sequence[str],
) -> DataFrame:
    """Left join on the string ``key`` and sort by it first, in a single shuffle.

    The result has the same partition ID and position columns as ``sort_with_position``.
    """
    joined = range_partitioned_left_join(left, right, key, bounds)
    return _checkpoint_with_position(
        joined.sortWithinPartitions(key, *then_by).drop(key)
    )


def range_partitioned_left_join(
    left: DataFrame, right: DataFrame, key: str, bounds: Sequence[str]
) -> DataFrame:
    """Left join on the string ``key``, range partitioned by it with IDs in ``SLICE_COLUMN``.

    Both sides are co-partitioned on the same sorted ``bounds``, so the join needs no further
    shuffle. All rows of a key land in one partition, so there must be no hot keys.
    """

    def partition_by_bounds(df: DataFrame) -> DataFrame:
        bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        for power in reversed(range(len(bounds).bit_length())):
            candidate_id = F.col(SLICE_COLUMN) + 2**power
            meets_lower_bound = F.get(bounds_array, candidate_id - 1) <= F.col(key)
            df = df.withColumn(
                SLICE_COLUMN,
                F.when(meets_lower_bound, candidate_id).otherwise(F.col(SLICE_COLUMN)),
            )
        return df.repartitionById(len(bounds) + 1, SLICE_COLUMN)

    return partition_by_bounds(left).join(
        partition_by_bounds(right).hint("merge"), [key, SLICE_COLUMN], "left"
    )


def add_row_numbers(
    sorted_df: DataFrame, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number the output of ``sort_with_position`` consecutively from 1 per ``within`` group.

    The ``within`` columns must be a prefix of the sort order. A group may span many partitions.
    """
    keys = [*within, SLICE_COLUMN]
    partition_stats = sorted_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.max(POSITION_COLUMN).alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(SLICE_COLUMN)
    )
    offsets = partition_stats.select(
        *keys, (cumulative_rows - F.col("_last")).alias("_shift")
    )
    # Without groups there is one row per partition, which is safe to broadcast. With groups,
    # Spark picks the join strategy from the materialized size.
    offsets = materialize(offsets) if within else F.broadcast(offsets)
    return (
        look_up(sorted_df, offsets, keys)
        .withColumn(name, F.col(POSITION_COLUMN) + F.col("_shift"))
        .drop(SLICE_COLUMN, POSITION_COLUMN, "_shift")
    )


def add_running_totals(sorted_df: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Add an inclusive running sum of each non-null value to ``sort_with_position`` output."""
    preceding_partitions = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        F.coalesce(F.sum(n).over(preceding_partitions), F.lit(0)).alias(n)
        for n in totals
    ]
    partition_offsets = (
        sorted_df.groupBy(SLICE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(SLICE_COLUMN, F.struct(*offsets).alias("_carry"))
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col("_carry")[name] + F.sum(v).over(running_window)
        for name, v in totals.items()
    }
    with_offsets = sorted_df.join(
        F.broadcast(partition_offsets), SLICE_COLUMN
    )  # One row per partition.
    return with_offsets.withColumns(running_sums).drop(
        SLICE_COLUMN, POSITION_COLUMN, "_carry"
    )


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark applies the limit in every map task before the shuffle, so a hot group stays small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: str, *, hot: bool
) -> DataFrame:
    """Add the preceding row of the same key as the struct ``previous``; drop rows without one.

    A window puts all rows of a key in one task. If a key is ``hot``, the rows are instead
    numbered across partitions and self-joined on the previous row number.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    if not hot:
        previous = F.lag(values).over(Window.partitionBy(*keys).orderBy(order))
        return rows.withColumn("previous", previous).dropna(subset="previous")
    numbered = add_row_numbers(sort_with_position(rows, [*keys, order]), "_line")
    previous_rows = numbered.select(
        *keys, (F.col("_line") + 1).alias("_line"), values.alias("previous")
    )
    return numbered.join(previous_rows, ["_line", *keys]).select(
        *rows.columns, "previous"
    )


def _checkpoint_with_position(sorted_df: DataFrame) -> DataFrame:
    position_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_columns))
