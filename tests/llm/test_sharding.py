"""Test bounded-load consistent hashing against sequential assignment on the hash ring."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.llm.sharding import (
    assign_shards,
    build_hash_ring,
    ring_position,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, override_spark_conf


def numbered(spark, count):
    return spark.range(count, numPartitions=5).toDF("doc_id")


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(row.shard for row in assignments)
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected_slots


@pytest.mark.parametrize(
    ("slack", "room"), [(0, [334] * 2 + [333] * 4), (0.05, [350] * 6)]
)
def test_assigns_rows_to_next_shard_on_ring_with_capacity(spark, slack, room):
    docs = numbered(spark, 2000)
    ring = build_hash_ring(6, virtual_nodes=4)
    loads, expected = [0] * 6, []
    for position, doc_id in sorted(
        docs.select(ring_position("doc_id"), "doc_id").collect()
    ):
        node_index = bisect_left(ring, (position,))
        shard = next(s for _, s in ring[node_index:] + ring if loads[s] < room[s])
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert_same_rows(assign_shards(docs, 6, slack=slack, virtual_nodes=4), expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        assign_shards(numbered(spark, 20_000), num_shards) for num_shards in (16, 17)
    )
    assert before.join(after, ["doc_id", "shard"], "left_anti").count() < 0.15 * 20_000


def test_rows_with_same_key_are_colocated_unless_they_exceed_shard_capacity(spark):
    key = F.expr("if(doc_id < 1000, -1, if(doc_id < 1300, doc_id % 100, doc_id))")
    assignments = assign_shards(
        numbered(spark, 3000).withColumn("key", key), 16, key="key"
    ).collect()
    assert_shards_balanced_and_contiguous(assignments, 16)
    shards_per_key = Counter(
        key for key, _ in {(row.key, row.shard) for row in assignments}
    )
    assert {key: count for key, count in shards_per_key.items() if count > 1} == {-1: 6}


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs, 4, key="text")
    assert sharded_df.columns == docs.columns
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written = []
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written += [(row["doc_id"], row["text"], row["position"]) for row in rows]
    assert_same_rows(written, [(*row, "extra") for row in EDGE_CASE_ROWS])


def test_rejects_zero_shards(spark):
    with pytest.raises(SettingsError):
        assign_shards(numbered(spark, 1), 0)


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs = documents(spark, [(1, "one row")] * 8000)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = (
            assign_shards(docs, 4)
            .select("shard", "slot", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in assignments) == [
        divmod(index, 2000) for index in range(8000)
    ]
    partition_ids = [partition_id for *_, partition_id in assignments]
    assert max(map(partition_ids.count, set(partition_ids))) < 2000
