"""Test that streaming results are independent of batch boundaries, batch order and restarts."""

import time

import pyarrow.parquet as pq
import pytest
from parcelclock.sources.tables import SCHEMAS
from parcelclock.streaming.changes import ChangeTable
from tests.support import assert_same_rows

NUM_BATCHES = 3


def write_input_batch(source_dir, target_dir, batch_index):
    """Write every third row of each table to a new file; action_plan is always written in full."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name == "action_plan":
            pq.write_table(table, table_dir / "all.parquet")
        else:
            pq.write_table(table[batch_index::NUM_BATCHES], table_dir / ".landing")
            (table_dir / ".landing").rename(table_dir / f"{batch_index}.parquet")


def test_compaction_bounds_release_count_and_write_amplification(spark, tmp_path):
    table = ChangeTable(spark, tmp_path, "table")
    num_batches = 24
    for batch_id in [*range(num_batches), num_batches - 1]:
        table.append(
            spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1), batch_id
        )
        assert len(table.output.current().notes["builds_on"]) <= 5
    assert_same_rows(table.read(), spark.range(10 * num_batches))
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
    )
    assert rows_written <= 10 * num_batches * 4
