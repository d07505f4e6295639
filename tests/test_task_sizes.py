"""Test that larger inputs increase partition count, not partition size, with the same results."""

import pytest
from pyspark.sql import functions as F

from parcelclock import runtime
from parcelclock.operators import joins
from parcelclock.operators.route_days import deduplicate_route_days
from parcelclock.reports.routes import RouteExports
from parcelclock.sources.tables import TableReader
from parcelclock.streaming import totals
from parcelclock.streaming.changes import ChangeTable
from parcelclock.streaming.routes import merge_latest_sides, union_report_sides
from tests.made_up import day, write_tables
from tests.support import assert_same_rows, override_spark_conf, final_plan

TASK_ROWS = 4000
ROUTES, DAYS = 3000, 30


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    rows = [
        {
            "dt": day(offset),
            "route": f"r{n}",
            "origin_city": f"c{n % 50}",
            "attainment_pct": 90.0,
        }
        for offset in range(DAYS)
        for n in range(ROUTES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"), route_perf=rows, stage_delay=rows
    )


@pytest.fixture
def exports(spark, long_dir, monkeypatch):
    """Return the performance and delay DataFrames, with TASK_ROWS lowered to force many tasks."""
    monkeypatch.setattr(runtime, "TASK_ROWS", TASK_ROWS)
    return list(
        TableReader(spark, long_dir).read_all("route_perf", "stage_delay").values()
    )


def assert_partition_sizes_bounded(rows, expected_count=ROUTES * DAYS):
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == expected_count
    assert max(sizes) < 1.5 * TASK_ROWS


def test_large_period_report_has_bounded_partitions(exports):
    assert_partition_sizes_bounded(RouteExports(*exports).ordered_period_rows())


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).withColumn("key", F.nullif("id", F.lit(0)).cast("string"))
    candidate_ids = [
        row.id
        for row in joins.bloom_prefilter(
            df, df.filter("id % 20 = 0"), ["key"]
        ).collect()
    ]
    assert set(range(0, 100_000, 20)) <= set(candidate_ids)
    assert len(candidate_ids) == len(set(candidate_ids)) < 5100


def test_skew_safe_lookup_avoids_shuffling_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 500)
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", 10)
    join_key = F.when(F.col("id") % 10 == 0, F.col("id"))
    df = spark.range(40_000, numPartitions=10).withColumn("key", join_key)
    lookup_df = (
        df.groupBy("key").count().withColumn("value", F.coalesce("key", F.lit(-1)))
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.skew_safe_lookup(df, lookup_df, ["key"])
        assert_partition_sizes_bounded(
            joined_df.filter("value = coalesce(key, -1)"), 40_000
        )


def with_skewed_key(rows):
    """Reassign half of the rows to a single route-day key, preserving the row count."""
    hot_key = {"route": "r0", "dt": day(0)}
    is_reassigned = F.col("row_no") % 2 == 1
    return rows.withColumns(
        {n: F.when(is_reassigned, v).otherwise(F.col(n)) for n, v in hot_key.items()}
    )


def test_large_exports_are_joined_in_bounded_partitions_and_shuffled_once(exports):
    joined_df = RouteExports(*exports).period_rows()
    assert_partition_sizes_bounded(joined_df)
    assert final_plan(joined_df.select("row_no", "delay_row_no")).count(
        "Exchange"
    ) == len(exports)


def test_period_report_with_hot_key_has_bounded_partitions(exports):
    perf_df, delay_df = exports
    assert_partition_sizes_bounded(
        RouteExports(with_skewed_key(perf_df), delay_df).ordered_period_rows()
    )


def test_large_streaming_report_batch_is_merged_in_bounded_partitions(exports):
    assert_partition_sizes_bounded(merge_latest_sides(union_report_sides(*exports)))
    merged_df = merge_latest_sides(union_report_sides(*map(with_skewed_key, exports)))
    assert_partition_sizes_bounded(merged_df, ROUTES * DAYS // 2 + 1)
    hot_key_df = merged_df.filter("route = 'r0'").select("perf_row_no", "delay_row_no")
    assert_same_rows(hot_key_df, [(ROUTES * DAYS - 1,) * 2])


def test_route_days_are_deduplicated_in_bounded_partitions(exports):
    assert_partition_sizes_bounded(deduplicate_route_days(exports[0]))


def test_large_batches_update_board_in_bounded_partitions(spark, exports, tmp_path):
    initial_df = totals.select_board_inputs(exports[0])
    assert_partition_sizes_bounded(totals.get_latest_route_days(initial_df))
    updated_df = initial_df.withColumns(
        {"row_no": F.col("row_no") + 10**6, "origin_city": F.lit("new")}
    )
    route_days = ChangeTable(
        spark, tmp_path, "route_days", totals.get_latest_route_days
    )
    board = ChangeTable(spark, tmp_path, "board", totals.aggregate_board)
    for batch_id, batch_df in enumerate([initial_df, updated_df]):
        totals.update_board(
            route_days, board, batch_df.filter(F.col("dt") < day(3)), batch_id
        )
    active_cities_df = (
        board.read().filter("route_days > 0").select("origin_city", "route_days")
    )
    assert_same_rows(active_cities_df, [("new", 3 * ROUTES)])
