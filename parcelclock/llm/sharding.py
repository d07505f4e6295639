"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from
its key whose shard still has capacity. This guarantees balance, and adding a shard moves few rows
other than those assigned to the new shard.

All rows on the arc before a node probe the ring in the same order. It is therefore enough to count
the rows per arc, derive shard boundaries in the global sort order from those counts, and number
the rows in that order. Rows are processed only by built-in Spark functions, and no shard or key is
ever collected into a single task.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.llm.tables import create_literal_df, materialise_for_join
from parcelclock.operators.ordering import sort_with_position, add_row_numbers
from parcelclock.runtime import materialize

VIRTUAL_NODES = 128
RING_SIZE = 1 << 62

# The ring and its per-arc counts are broadcast, so their size must be bounded.
_MAX_NODES = 200_000


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return each node's ``(position, shard)``, clockwise. Positions don't depend on other shards."""

    def hash_node(shard: int, replica: int) -> int:
        digest = hashlib.sha256(f"{shard}/{replica}".encode()).digest()
        return int.from_bytes(digest) % RING_SIZE

    return sorted(
        (hash_node(s, r), s) for s in range(num_shards) for r in range(virtual_nodes)
    )


def ring_position(key: Column | str) -> Column:
    """Hash a key to its position on the ring."""
    return F.pmod(F.xxhash64(key), F.lit(RING_SIZE))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a ``shard`` below ``num_shards`` and a contiguous, zero-based ``slot`` within the shard.

    No shard gets more than ``1 + slack`` times its share of the rows, rounded up; with no slack,
    shard sizes differ by at most one. Rows with the same ``key`` share a shard unless it reaches
    capacity partway through the group. Larger groups are assigned first, so a group that fits in a
    shard is rarely split.

    Every row is assigned, including duplicates, and null is treated as a regular key. Rows with the
    same key are ordered by ``doc_id``, nulls first. Text and all other columns pass through, except
    that an existing ``shard`` or ``slot`` is overwritten. Empty input returns no rows.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > _MAX_NODES
        or slack < 0
    ):
        raise SettingsError(
            f"a ring has 1 to {_MAX_NODES} nodes, and slack cannot be negative"
        )
    ring = build_hash_ring(num_shards, virtual_nodes)
    # The serial is a tiebreaker that lets the sort split duplicates. It is stable once materialized.
    sort_cols = ring_position(key).alias(
        "position"
    ), F.monotonically_increasing_id().alias("serial")
    df = materialize(docs.select(F.struct("*").alias("row"), *sort_cols))
    key_tiers = (
        df.groupBy("position")
        .agg(-F.ceil(F.log2(F.count("*"))))
        .toDF("position", "tier")
    )
    df = df.join(
        materialise_for_join(key_tiers.filter(F.col("tier") < 0)), "position", "left"
    )

    bounds = [0, *(position + 1 for position, _ in ring), RING_SIZE]
    arcs = [(start, stop, arc) for arc, (start, stop) in enumerate(pairwise(bounds))]
    df = _join_ranges(df.fillna(0, "tier"), "position", arcs, "arc int")
    arc_counts = sorted(df.groupBy("tier", "arc").count().collect())
    total_capacity = math.ceil((1 + slack) * sum(size for _, _, size in arc_counts))
    capacities = [
        total_capacity // num_shards + (shard < total_capacity % num_shards)
        for shard in range(num_shards)
    ]
    shard_ranges = list(
        _allocate_shard_ranges(
            ring, ((arc, size) for _, arc, size in arc_counts), capacities
        )
    )

    sorted_df = sort_with_position(
        df.drop("arc"), ["tier", "position", "row.doc_id", "serial"]
    )
    sharded_df = _join_ranges(
        add_row_numbers(sorted_df, "line"),
        "line",
        shard_ranges,
        "shard int, shift long",
    )
    slot = F.col("line") + F.col("shift")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A large shard is written by many tasks. Reading its files in name order yields slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _allocate_shard_ranges(
    ring: Sequence[tuple[int, int]],
    arc_counts: Iterable[tuple[int, int]],
    capacities: Sequence[int],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, stop, shard, shift)`` row-number ranges, where slot = row number + shift."""
    loads, row_number = [0] * len(capacities), 1
    for node, remaining in arc_counts:
        while remaining:
            _, shard = ring[node % len(ring)]
            if assigned := min(remaining, capacities[shard] - loads[shard]):
                yield row_number, row_number + assigned, shard, loads[
                    shard
                ] - row_number
            loads[shard] += assigned
            row_number = row_number + assigned
            remaining = remaining - assigned
            node = node + 1


def _join_ranges(
    df: DataFrame, column: str, ranges: Sequence[tuple], value_schema: str
) -> DataFrame:
    """Range-join ``column`` to ``(start, stop, ...)`` tuples, adding the ``value_schema`` columns.

    The ranges are binned into roughly as many equal-width buckets, which enables a hash join.
    """
    bucket_bits = (ranges[-1][1] // len(ranges)).bit_length() if ranges else 0
    ranges_df = create_literal_df(
        df.sparkSession, ranges, f"start long, stop long, {value_schema}"
    )
    buckets = F.sequence(
        F.shiftright("start", bucket_bits), F.shiftright(F.col("stop") - 1, bucket_bits)
    )
    bucketed_ranges = F.broadcast(ranges_df.withColumn("cell", F.explode(buckets)))
    in_range = F.col(column).between(F.col("start"), F.col("stop") - 1)
    joined = df.join(
        bucketed_ranges, (F.shiftright(column, bucket_bits) == F.col("cell")) & in_range
    )
    return joined.drop("start", "stop", "cell")
