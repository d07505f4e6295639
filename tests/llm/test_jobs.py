"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelclock.llm import jobs
from parcelclock.llm.statements import get_job_sql
from parcelclock.llm.tables import read_table
from parcelclock.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, final_plan

TABLES = ("documents", "embeddings", "labels")


def read_rows_by_id(data_dir, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name",
    [
        "embedding_near_dedup",
        "minhash_near_dedup",
        "language_model_scores",
        "exact_dedup",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(get_job_sql(name))
        actual = getattr(jobs, name)(spark, sample_dir)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label", "threshold", "accuracy"),
    [
        (jobs.quality_scores, "quality", 0.3, 0.98),
        (jobs.toxicity_scores, "toxic", 0.5, 0.94),
    ],
)
def test_held_out_accuracy(spark, sample_dir, job, label, threshold, accuracy):
    labels = read_rows_by_id(sample_dir, "labels")
    scores = job(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        read_rows_by_id(sample_dir, "documents")
    )
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= threshold)
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    correct_rows = [
        row for row in held_out_rows if row.predicted == labels[row.doc_id][label]
    ]
    assert len(correct_rows) >= accuracy * len(held_out_rows)


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = read_table(spark, small_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(jobs.quality_scores(spark, str(path)) for path in (tmp_path, small_dir))
    )


def test_source_mix_samples_each_source_to_target_size(spark, sample_dir):
    docs = read_rows_by_id(sample_dir, "documents")
    sampled_sizes = Counter()
    targets = {}
    mix = jobs.source_mix(spark, sample_dir).collect()
    for row in mix:
        assert row.taken <= 3 * row.size
        sampled_sizes[docs[row.doc_id]["source"]] += row.taken
        targets[docs[row.doc_id]["source"]] = row.target
    assert len(mix) == len(docs)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mix))
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_shards_are_balanced_and_colocate_identical_texts(spark, sample_dir):
    docs = read_rows_by_id(sample_dir, "documents")
    shards_df = jobs.document_shards(spark, sample_dir)
    rows = shards_df.collect()
    for row in rows:
        content = docs[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
    counts = Counter(row.shard for row in rows)
    assert sorted(counts) == list(range(16))
    assert max(counts.values()) - min(counts.values()) <= 1
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )
    assert "Python" not in final_plan(shards_df)


def test_detects_secrets_without_python_udf_or_shuffle(spark, tmp_path):
    # A fake key for this test. Its entropy is too low to be classified as random.
    rows = [(1, f"é token = '{'ab' * 12}'"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.secret_spans(spark, str(tmp_path))
    spans = "assign:2:35,hex:11:35"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    assert_same_rows(
        actual, [(1, 1, 0, 1, digest, spans, 0), (2, 0, 0, 0, empty_digest, "", 0)]
    )
    assert not any(node in final_plan(actual) for node in ("Python", "Exchange"))


@pytest.mark.parametrize(
    "job",
    [
        jobs.embedding_near_dedup,
        jobs.minhash_near_dedup,
        jobs.source_mix,
        jobs.language_model_scores,
        jobs.exact_dedup,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.secret_spans,
        jobs.document_shards,
        jobs.sentencepiece_tokens,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_produces_expected_rows(spark, small_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_rows_by_id(small_dir, "documents").items()
    }
    labels = read_rows_by_id(small_dir, "labels")
    high_quality_text = max((texts[n] for n in labels if labels[n]["quality"]), key=len)
    duplicate_rows = [
        (1000, replace_random_words(high_quality_text, 0, 2)),
        (1001, replace_random_words(high_quality_text, 0, 2)),
    ]
    edge_case_rows = [
        (doc_id and 2000 + doc_id, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    sources = ["a", "b", None, None, None]
    rows = [
        (*row, sources[n % 5])
        for n, row in enumerate([*texts.items(), *duplicate_rows])
    ] + edge_case_rows
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, small_dir))
        counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert all(
        (n in counts_by_stage["quality"]) == bool(labels[n]["quality"]) for n in labels
    )
    assert [
        counts_by_stage[name][1000] + counts_by_stage[name][1001]
        for name in counts_by_stage
    ] == [2, 1, 0, 0, 0]
    assert set(counts_by_stage["mix"]) < set(counts_by_stage["near_dedup"])
    assert 2 <= max(counts_by_stage["mix"][n] for n in texts) <= 3
    assert counts_by_stage["tokenize"] == counts_by_stage["mix"]
    assert docs.filter("NOT round_trip").isEmpty()
