"""Test that shuffles are minimized for any key distribution without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelclock import runtime
from parcelclock.operators import hot_keys
from parcelclock.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    sort_keeping_groups,
)
from parcelclock.operators.route_days import (
    deduplicate_route_days,
    plan_route_partitions,
)
from parcelclock.reports import by_origin
from parcelclock.reports.routes import RouteExports
from parcelclock.sources.tables import TableReader
from parcelclock.sources.xlsx import MAX_SHEET_ROWS
from tests.made_up import day, write_tables
from tests.support import assert_same_rows

TASK_ROWS = 2000
ROUTES, DAYS = 400, 30
EXPECTED_SHUFFLES = {"route_week_month_rollup": 2, "city_incident_days": 3}


@pytest.fixture(scope="module")
def routes_dir(tmp_path_factory):
    rows = [
        {
            "dt": day(offset),
            "route": f"r{n}",
            "origin_city": f"c{n % 20}",
            "dest_city": f"c{n % 7}",
        }
        for offset in range(DAYS)
        for n in range(ROUTES)
    ]
    # If sized independently, the two tables would get different partition counts.
    return write_tables(
        tmp_path_factory.mktemp("routes"), route_perf=rows * 2, stage_delay=rows
    )


@pytest.fixture
def exports(spark, routes_dir, monkeypatch):
    """Return the performance and delay DataFrames, with TASK_ROWS lowered to force many tasks."""
    monkeypatch.setattr(runtime, "TASK_ROWS", TASK_ROWS)
    return list(
        TableReader(spark, routes_dir).read_all("route_perf", "stage_delay").values()
    )


def with_skewed_route(df, route):
    """Reassign half of the rows, across all dates, to the given route."""
    is_reassigned = F.col("row_no") % 2 == 1
    return df.withColumn(
        "route", F.when(is_reassigned, F.lit(route)).otherwise(F.col("route"))
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_workbook_export_evaluates_join_once(spark, exports, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    period_df = RouteExports(*exports).period_rows().filter(count_row_udf())
    workbooks_df = by_origin.write_origin_workbooks(
        period_df, f"file:{tmp_path}", MAX_SHEET_ROWS, 8
    )
    assert workbooks_df.count() == 20
    assert row_counter.value == 2 * ROUTES * DAYS


def test_join_output_is_clustered_by_route(exports):
    period_df = RouteExports(*exports).period_rows(by_route=True)
    indexed_df = period_df.withColumn("place", F.monotonically_increasing_id())
    lagged_df = indexed_df.withColumn(
        "previous", F.lag("route").over(Window.orderBy("place"))
    )
    assert lagged_df.filter("route != previous").count() == ROUTES - 1


@pytest.mark.parametrize("name", ["r0", None])
def test_join_spreads_hot_or_null_route_across_partitions(exports, monkeypatch, name):
    monkeypatch.setattr(hot_keys, "PIECE_ROWS", TASK_ROWS)
    perf_df, delay_df = exports
    sizes = get_partition_sizes(
        RouteExports(with_skewed_route(perf_df, name), delay_df).period_rows(
            by_route=True
        )
    )
    assert sum(sizes) == 2 * ROUTES * DAYS
    assert max(sizes) < sum(sizes) / 5


def test_sort_keeps_groups_intact_and_gives_large_group_its_own_slice(spark):
    df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") >= 2000, F.col("id") % 200)
    )
    sorted_df = sort_keeping_groups(
        df, ["key"], df.groupBy("key").count(), [F.desc("id")], 8
    )
    groups = {}
    for row in sorted_df.orderBy(POSITION_COLUMN).collect():
        groups.setdefault((row[SLICE_COLUMN], row.key), []).append(row.id)
    assert len(groups) == 201
    assert all(ids == sorted(ids, reverse=True) for ids in groups.values())
    assert [key for slice_id, key in groups if slice_id == 0] == [None]


def test_partition_plan_bounds_partition_sizes_with_hot_route(exports, monkeypatch):
    monkeypatch.setattr(hot_keys, "PIECE_ROWS", TASK_ROWS)
    partition_sizes = []
    original_apply = hot_keys.PartitionPlan.apply

    def record_sizes_and_apply(partition_plan, df):
        partition_sizes.extend(get_partition_sizes(original_apply(partition_plan, df)))
        return original_apply(partition_plan, df)

    monkeypatch.setattr(hot_keys.PartitionPlan, "apply", record_sizes_and_apply)
    perf_df = with_skewed_route(exports[0], "r0")
    deduplicated_df = deduplicate_route_days(perf_df, plan_route_partitions(perf_df))
    assert_same_rows(
        deduplicated_df.drop(hot_keys.TASK_COLUMN), deduplicate_route_days(perf_df)
    )
    assert max(partition_sizes) < TASK_ROWS
