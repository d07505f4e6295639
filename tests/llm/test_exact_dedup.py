"""Tests for exact deduplication against a reference that groups by the full text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelclock.llm import exact_dedup, tables
from parcelclock.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, override_spark_conf, final_plan

HOT_KEY_ROWS = [(1000 + n, "the hot text") for n in range(300)]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    *((100 + n, generate_text(n % 450, 5)) for n in range(600)),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), not rank, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("spare_bits", [16, 0], ids=["rare chance matches", "many"])
def test_groups_byte_identical_texts(spark, spare_bits):
    docs = with_conflicting_columns(documents(spark, ROWS, partitions=7))
    assert_same_rows(
        find_exact_duplicates(docs, spare_bits=spare_bits), reference_exact_dedup(ROWS)
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS, partitions=7))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, "extra")
        for doc_id, _, _, is_kept, _ in reference_exact_dedup(ROWS)
        if is_kept
    ]
    assert_same_rows(deduped_df.select("doc_id", "key"), expected)


def test_candidates_include_only_duplicates(spark):
    rows = [(n, generate_text(n % 1990, 4)) for n in range(2000)]
    docs = documents(spark, rows, partitions=6)
    candidates_df = exact_dedup._find_duplicate_candidates(
        docs, F.col("text"), len(rows), exact_dedup.EXTRA_HASH_BITS
    )
    assert {row.key for row in candidates_df.collect()} == {
        *range(10),
        *range(1990, 2000),
    }


def test_bucketed_table_is_not_shuffled_when_candidates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    writer = (
        documents(spark, ROWS)
        .write.bucketBy(8, "doc_id")
        .option("path", f"{tmp_path}/docs")
    )
    writer.saveAsTable("bucketed_documents")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_exact_duplicates(spark.table("bucketed_documents"))
        plan = final_plan(deduped_df)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(doc_id" not in plan
    assert deduped_df.count() == len({text or "" for _, text in ROWS})


def test_deduplicates_on_normalised_text(spark):
    docs = documents(spark, [(1, "Same"), (2, "sAME"), (3, "other")])
    deduped_df = drop_exact_duplicates(docs, normalise=F.lower)
    assert_same_rows(deduped_df.select("doc_id", "text"), [(2, "sAME"), (3, "other")])
