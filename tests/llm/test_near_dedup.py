"""Test near-duplicate detection against brute-force pairwise Jaccard similarity."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelclock.errors import SettingsError
from parcelclock.llm.minhash import SimilarityConfig
from parcelclock.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def get_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows, width):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if Fraction(len(a & b), len(a) + len(b) - len(a & b)) >= Fraction(4, 5)
    ]
    roots = connected_components([doc_id for doc_id, _ in shingle_sets], edges)
    return [(i, len(shingles), roots[i], i == roots[i]) for i, shingles in shingle_sets]


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    at_threshold = [(20, numbered_words(0, 11)), (21, numbered_words(0, 9))]
    below_threshold = [(22, numbered_words(100, 201)), (23, numbered_words(100, 180))]
    chain = [(60 - n, numbered_words(1000 + 8 * n, 1100 + 8 * n)) for n in range(20)]
    rows = [*EDGE_CASE_ROWS, *at_threshold, *below_threshold, *chain]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_near_duplicates(docs, SimilarityConfig(shingle_words=2)).collect()
    assert_same_rows(result, brute_force_near_dedup(rows, 2))
    components = {row.doc_id: row.component_id for row in result}
    assert [components[doc_id] for doc_id in (2, 5, 8, 21, 23, 60)] == [
        2,
        4,
        7,
        20,
        23,
        41,
    ]


def test_splitting_large_candidate_group_preserves_all_matches(spark):
    """A large cluster, isolated pairs and singletons all share a common passage."""
    passage = generate_text(0, 100)
    cluster = [replace_random_words(passage, n, 1 + n % 7) for n in range(120)]
    pairs = [f"{passage} {generate_text(1 + n // 2, 40)} end{n}" for n in range(60)]
    singletons = [f"{passage} {generate_text(100 + n, 40)}" for n in range(40)]
    rows = list(enumerate([*singletons, *pairs, *cluster, *[passage] * 50]))
    result = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=2), piece_load=3000
    )
    assert_same_rows(result, brute_force_near_dedup(rows, 2))


def test_drop_keeps_first_document_per_cluster_and_preserves_schema(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (20 + n, replace_random_words(generate_text(n % 5, 150), n, n % 4))
            for n in range(30)
        ),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept in brute_force_near_dedup(rows, 5)
        if is_kept
    ]
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


@pytest.mark.parametrize(
    ("shared_words", "low", "high"), [(80, 0.998, 1), (16, 0, 0.002)]
)
def test_lsh_collision_rate_is_within_bounds(shared_words, low, high):
    """The two cases have Jaccard similarities of 0.8 and about 0.1."""
    config = SimilarityConfig(shingle_words=1)
    offset = 90 - shared_words
    a, b = (
        config.sketch(
            pa.array([numbered_words(n, n + 90) for n in range(start, 600_000, 200)])
        )
        for start in (0, offset)
    )
    collisions = [
        (
            np.array(a.field(side).to_pylist()) == np.array(b.field(side).to_pylist())
        ).any(axis=1)
        for side in ("left", "right")
    ]
    assert config.halves == 12
    assert low <= np.mean(collisions[0] & collisions[1]) <= high


def test_rejects_invalid_threshold():
    with pytest.raises(SettingsError):
        SimilarityConfig(threshold=0)


def test_duplicate_rows_are_collapsed_before_comparison(spark):
    class TileLimitConfig(SimilarityConfig):
        def link(self, tile):
            if len(tile) > 2:
                raise ValueError(f"a tile of {len(tile)} rows")
            return SimilarityConfig.link(self, tile)

    text = generate_text(1, 200)
    docs = documents(spark, [(1, replace_random_words(text, 1, 1)), *[(2, text)] * 500])
    counts_df = (
        find_near_duplicates(docs, TileLimitConfig())
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert sorted(counts_df.collect()) == [(1, 1, 1), (2, 1, 500)]
