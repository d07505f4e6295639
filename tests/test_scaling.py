"""Test that query plans stay distributed: hot key salting, column pruning and no Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F
from parcelclock.operators import hot_keys, ordering
from parcelclock.operators.hot_keys import find_hot_keys, salted_left_join
from parcelclock.operators.joins import look_up
from parcelclock.reports import review
from parcelclock.reports.routes import RouteExports
from parcelclock.sources.tables import TableReader
from tests.made_up import write_tables
from tests.support import assert_same_rows, override_spark_conf, final_plan

ROWS = 1_200_000


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_side):
    skewed_df = spark.range(ROWS).withColumn("key", F.lit("hot"))
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, partner int")
    sides = (skewed_df, lookup_df) if hot_side == "left" else (lookup_df, skewed_df)
    joined_df = salted_left_join(*sides, ["key"], find_hot_keys(*sides, ["key"]))
    stats_df = joined_df.groupBy(F.spark_partition_id()).agg(F.count_distinct("id"))
    sizes = [size for _, size in stats_df.collect()]
    assert sum(sizes) == ROWS
    assert max(sizes) < ROWS / 2


def test_high_fanout_key_is_salted_when_both_sides_are_small(spark):
    left, right = (
        spark.range(5000).toDF(name).withColumn("key", F.lit("hot")) for name in "ab"
    )
    joined_df = salted_left_join(
        left, right, ["key"], find_hot_keys(left, right, ["key"])
    )
    stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.expr("a * b"))
    )
    _, sizes, product_sums = zip(*stats_df.collect(), strict=True)
    assert (sum(sizes), sum(product_sums)) == (5000**2, sum(range(5000)) ** 2)
    assert max(sizes) < 5000**2 / 4


def test_reports_detect_high_fanout_key_from_sample(spark, tmp_path):
    rows = [
        {"dt": ["2024-01-22", "20240122"][n % 2], "route": "hot"} for n in range(5000)
    ]
    reader = TableReader(
        spark, write_tables(tmp_path, route_perf=rows, stage_delay=rows)
    )
    joined_df = RouteExports(
        reader.read("route_perf"), reader.read("stage_delay")
    ).period_rows()
    sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 5000**2
    assert max(sizes) < 5000**2 / 4


def test_period_report_is_joined_and_sorted_in_one_shuffle(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "checkpoint", lambda df: df)
    inputs = TableReader(spark, sample_dir).read_all("route_perf", "stage_delay")
    sorted_df = RouteExports(*inputs.values()).ordered_period_rows()
    shuffle_keys = re.findall(r" Exchange .*?(\w+)#", final_plan(sorted_df))
    assert shuffle_keys == [ordering.SLICE_COLUMN] * len(inputs)
    sizes = [
        size for _, size in sorted_df.groupBy(ordering.SLICE_COLUMN).count().collect()
    ]
    assert len(sizes) == pytest.approx(8, abs=3)
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


def test_hot_key_count_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "PIECE_ROWS", 1)
    df = spark.range(60_000).select((F.col("id") % 30_000).alias("key"))
    assert find_hot_keys(df, df, ["key"]).count() == 30_000


def test_review_sizes_each_join_from_previous_join_output(spark):
    def make_duplicates(count):
        return spark.range(count).select(
            F.lit("a").alias("route"), F.current_date().alias("dt")
        )

    for daily_rows, expected_skew in (
        (3, [False, False, True]),
        (30, [False, True, True]),
    ):
        hot_keys_per_join = review._find_hot_keys_per_join(
            *map(make_duplicates, (30, 30, daily_rows, 30)), ["route"]
        )
        assert [keys is not None for keys in hot_keys_per_join] == expected_skew


def test_aqe_skew_join_applies_to_lookup_table_grouped_by_join_key(spark):
    df = spark.range(ROWS, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(ROWS // 10))
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with override_spark_conf(spark, skew_join_conf):
        plan = final_plan(
            look_up(df, counts_df, ["key"]).agg(F.sum(F.col("id") + F.col("count")))
        )
    assert "skew=true" in plan


def test_hot_route_is_partially_aggregated_before_shuffle(spark, odd_dir, monkeypatch):
    reader = TableReader(spark, odd_dir)
    baseline_df = reader.current_by_route("stage_delay")
    monkeypatch.setattr(hot_keys, "PIECE_ROWS", 10)
    skew_safe_df = reader.current_by_route("stage_delay")
    assert "partial_max_by" in final_plan(skew_safe_df)
    assert_same_rows(skew_safe_df.select(baseline_df.columns), baseline_df)
