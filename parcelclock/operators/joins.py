"""Equi-joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.runtime import (
    fits_one_task,
    materialize,
    choose_task_count,
    save_with_metrics,
)

_BROADCAST_KEYS = 100_000
_BLOOM_FILTER_WORDS = 1 << 20


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    size: int = 0,
    together: Sequence[Column | str] = (),
) -> DataFrame:
    """Join on identically named ``keys`` so that adaptive query execution can split hot keys.

    Spark only splits a skewed join if no other operator relies on its two shuffles, so a lookup in a
    table just grouped by the same keys would never be split. Adding a hash of the keys to the join
    condition forces dedicated shuffles. Spark can still broadcast a side that is small enough.

    If no key is hot, pass the combined row count of both sides as ``size`` to bound the sort in each
    task. Rows with equal values of ``together``, which must be functionally dependent on the keys,
    are then co-located in one partition and output contiguously.
    """
    helper_columns = ["_hash"]
    partition_columns = together or keys
    if not fits_one_task(size):
        num_tasks = choose_task_count(left.sparkSession, size)
        partition_id = F.pmod(F.hash(*partition_columns), F.lit(num_tasks))
        left, right = (
            side.withColumn("_task", partition_id).repartitionById(num_tasks, "_task")
            for side in (left, right)
        )
        helper_columns.append("_task")
    right_aliases = {key: f"_other_{key}" for key in [*helper_columns, *keys]}
    equality_ops = {
        key: "<=>" if nulls_match and key in keys else "=" for key in right_aliases
    }
    condition = " AND ".join(
        f"`{key}` {equality_ops[key]} `{alias}`" for key, alias in right_aliases.items()
    )
    key_hash = F.xxhash64(*partition_columns)
    right = right.withColumn("_hash", key_hash).withColumnsRenamed(right_aliases)
    joined = left.withColumn("_hash", key_hash).join(right, F.expr(condition), how)
    return joined.drop(*helper_columns, *right_aliases.values())


def look_up(rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``lookup_table``, which has at most one row per key, using a null-safe join.

    Using a left join prevents Spark from broadcasting ``rows``, which would process all rows of a
    hot key in a single task.
    """
    return skew_safe_join(rows, lookup_table, keys, "left", nulls_match=True)


def skew_safe_lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``look_up``, for a ``lookup_table`` that has every key of ``rows`` and its row ``count``.

    If the table is too large to broadcast, only its most frequent keys are broadcast. Only rows with
    the remaining keys are shuffled, and none of those keys is hot.
    """
    lookup_table, metrics = save_with_metrics(
        materialize, lookup_table, keys=F.count("*"), uses=F.sum("count")
    )
    if metrics["keys"] <= _BROADCAST_KEYS:
        return look_up(rows, F.broadcast(lookup_table.drop("count")), keys)
    is_frequent = F.col("count") > metrics["uses"] / _BROADCAST_KEYS
    frequent_lookup = F.broadcast(lookup_table.filter(is_frequent).drop("count"))
    rare_lookup = lookup_table.filter(~is_frequent)
    size = rare_lookup.agg(F.sum(F.col("count") + 1)).first()[0]
    rare_rows = skew_safe_join(
        rows, frequent_lookup, keys, "left_anti", nulls_match=True
    )
    return skew_safe_join(rows, frequent_lookup, keys, nulls_match=True).unionByName(
        skew_safe_join(
            rare_rows,
            rare_lookup.drop("count"),
            keys,
            "left",
            nulls_match=True,
            size=size,
        )
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``others``, using null-safe equality.

    If ``others`` is materialized, Spark knows its size at planning time and avoids shuffling ``rows``
    whenever it is small enough to broadcast.
    """
    distinct_keys = others.select(*keys).distinct()
    return skew_safe_join(rows, distinct_keys, keys, "left_semi", nulls_match=True)


def bloom_prefilter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``semi_join`` result plus a few false positives, without shuffling ``rows``.

    Each key of ``others`` sets two bits in one word of a Bloom filter, whose size is fixed so that
    it can always be broadcast.
    """
    hash_columns = {
        "_bits": F.xxhash64(*keys),
        "_word": F.pmod(F.xxhash64(*keys), F.lit(_BLOOM_FILTER_WORDS)),
    }
    bitmask = F.expr(
        "shiftleft(1L, int(_bits >>> 58)) | shiftleft(1L, int((_bits >>> 52) & 63))"
    )
    bloom_filter = (
        others.withColumns(hash_columns)
        .groupBy("_word")
        .agg(F.bit_or(bitmask).alias("_set"))
    )
    probed = rows.withColumns(hash_columns).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(F.col("_set").bitwiseAND(bitmask) == bitmask).select(
        *rows.columns
    )


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys do not occur in ``others``, using null-safe equality."""
    distinct_keys = others.select(*keys).distinct()
    return skew_safe_join(rows, distinct_keys, keys, "left_anti", nulls_match=True)


def flag_members(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's keys occur in ``members``."""
    flagged_keys = members.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return skew_safe_join(rows, flagged_keys, keys, "left").fillna({flag_column: False})
