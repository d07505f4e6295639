"""Test budget allocation, quota splitting across shards, and source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelclock.llm.jobs import cyclic_weights
from parcelclock.llm.mixing import mix_sources, allocate_budget, split_quotas
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SOURCES = ["hot"] * 12 + ["b"] * 4 + [None] * 3 + ["tiny"]
ROWS = [(n, generate_text(n, 1 + n * 7 % 40), SOURCES[n % 20]) for n in range(2000)]
WEIGHTS = {"hot": 1, "b": 2, None: 1.5, "tiny": 3}


def test_excess_budget_is_redistributed_until_no_target_exceeds_cap():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0}
    weights = {"a": 3, "b": 1, "c": 1, "d": 5}
    assert allocate_budget(sizes, weights, 100, 3) == {"a": 3, "b": 30, "c": 67, "d": 0}


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    docs = documents(
        spark, [(0, "", source) for source in ("𠀀", None, "a", "～", "B", "a")]
    )
    assert cyclic_weights(docs) == {"B": 1, "a": 2, "～": 3, "𠀀": 1, None: 2}


def test_quota_split_is_exact_and_matches_random_shuffle_variance(spark):
    quotas, num_shards = [60_000, 0, 30_001, 7], 300
    splits = split_quotas(spark, quotas, num_shards, seed=1).collect()
    draws = np.zeros((num_shards, len(quotas)))
    for split in splits:
        draws[split.shard, split.number] = split.draws
    for quota_index, quota in enumerate(quotas):
        ranges = [
            range(s.first, s.first + s.draws) for s in splits if s.number == quota_index
        ]
        assert sorted(index for draw_range in ranges for index in draw_range) == list(
            range(quota)
        )
    assert np.ptp(draws.sum(axis=1)) <= 1
    assert draws[:, 0].var() == pytest.approx(300 * 2 / 3 * 1 / 3, rel=0.25)


def test_sources_reach_their_targets_in_shuffled_shards(spark):
    def run_mix(num_partitions):
        mix = mix_sources(
            documents(spark, ROWS, num_partitions), WEIGHTS, shards=5, block_documents=8
        )
        samples = mix.draws.select(
            "row.doc_id", "epoch", "shard", F.spark_partition_id()
        )
        return mix, [tuple(sample) for sample in samples.collect()]

    mix, samples = run_mix(3)
    inputs = {row.doc_id: row for row in mix.inputs.collect()}
    sample_counts = Counter(s[0] for s in samples)
    by_source = defaultdict(list)
    for doc_id, text, source in ROWS:
        assert inputs[doc_id].size == len(split_words(text))
        by_source[source].append(inputs[doc_id])
    for source_rows in by_source.values():
        epochs = source_rows[0].target / source_rows[0].source_size
        sampled_size = sum(sample_counts[row.doc_id] * row.size for row in source_rows)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert {sample_counts[row.doc_id] for row in source_rows} == {
            np.floor(epochs),
            np.ceil(epochs),
        }
    assert sample_counts[19] == 3
    assert len({sample[:2] for sample in samples}) == len(samples)
    assert all(shard == partition for _, _, shard, partition in samples)
    source_order = np.array([SOURCES[doc_id % 20] or "" for doc_id, *_ in samples])
    assert np.mean(source_order[1:] == source_order[:-1]) < 0.4
    assert run_mix(7)[1] == samples


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (20, "", "no words"),
        (21, None, "no weight"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, {"odd": 1, "no words": 1, "absent": 1}, share=2, shards=1)
    assert mix.documents.dtypes == docs.dtypes
    sample_counts = Counter((row.doc_id, row.text) for row in mix.documents.collect())
    assert sample_counts == Counter(EDGE_CASE_ROWS * 2)
    assert mix.inputs.filter("target = 0").count() == 2
