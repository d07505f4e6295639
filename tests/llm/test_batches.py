"""Tests for the byte limit on Arrow batches sent to Python workers."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelclock.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF, make_batched_udf

TEXT_BYTES = 100_000
ROWS = 200


def collect_batch_sizes(spark) -> list[int]:
    """Run a UDF over one partition of long texts and return each row's batch size in bytes."""

    def measure_batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.repeat(len(texts) * TEXT_BYTES, len(texts))

    text = F.lpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    sizes_df = spark.range(ROWS, numPartitions=1).select(
        make_batched_udf(measure_batch_bytes, "long")(text)
    )
    return [size for (size,) in sizes_df.collect()]


@pytest.fixture
def unbounded(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(BATCH_BYTES_CONF)


def test_long_text_batches_respect_default_byte_limit(unbounded):
    sizes = collect_batch_sizes(unbounded)
    assert len(sizes) == ROWS
    assert max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_session_byte_limit_overrides_default(unbounded):
    unbounded.conf.set(BATCH_BYTES_CONF, 2 * BATCH_BYTES)
    assert max(collect_batch_sizes(unbounded)) == pytest.approx(
        2 * BATCH_BYTES, abs=TEXT_BYTES
    )
