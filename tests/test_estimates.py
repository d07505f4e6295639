"""Test that approximate aggregations stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from parcelclock.analytics import estimates, jobs
from parcelclock.layout import STAGE_QUANTITIES
from tests.support import assert_same_rows, sql_rows


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = sql_rows(
        data_dir,
        """SELECT origin_city, date_trunc('month', day)::DATE, list_sort(list(attainment_pct))
           FROM perf WHERE day NOT NULL AND origin_city NOT NULL AND attainment_pct NOT NULL
           GROUP BY ALL""",
    )
    rows = jobs.approx_attainment_quantiles(spark, data_dir).collect()
    result = {row[:2]: row[2:] for row in rows}
    assert len(result) == len(groups)
    for city, month, values in groups:
        count, *quantiles = result[city, month]
        assert count == len(values)
        for q, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * count), 1)
            max_rank = min(math.ceil((q + 0.01) * count + 1), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_small_route_counts_are_exact(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT grain, date_trunc(grain, day)::DATE, stage, count(DISTINCT route)
           FROM delay_days, stages, (VALUES ('day'), ('week'), ('month')) grains (grain)
           WHERE qtys[stage_no] > 0 GROUP BY ALL""",
    )
    assert_same_rows(jobs.approx_delayed_route_counts(spark, data_dir), expected)


def test_large_route_counts_are_within_tolerance_and_ignore_duplicates(spark):
    num_routes = 200_000
    delay_df = spark.range(num_routes).select(
        F.col("id").cast("string").alias("route"),
        F.concat(F.lit("2024-1-"), F.col("id") % 2 + 1).alias("dt"),
        *(F.lit(int(name == "routing_qty")).alias(name) for name in STAGE_QUANTITIES),
    )
    counts, counts_with_duplicates = (
        estimates.estimate_delayed_route_counts(
            estimates.build_delayed_route_sketches(df)
        ).collect()
        for df in (delay_df, delay_df.union(delay_df).repartition(3))
    )
    assert_same_rows(counts_with_duplicates, counts)
    assert len(counts) == 4
    for row in counts:
        assert row.routes == pytest.approx(
            num_routes / (2 if row.grain == "day" else 1), rel=0.05
        )
