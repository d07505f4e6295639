"""Test Stupid Backoff scoring against a reference implementation using Python counters."""

import math
from collections import Counter

import pytest

from parcelclock.llm import language_model
from parcelclock.llm.language_model import compute_backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, final_plan

PLAIN_ROWS = [(100 + n, generate_text(n, 3 * n, vocabulary=12 + n)) for n in range(60)]
ROWS_WITH_DUPLICATES = [
    *PLAIN_ROWS,
    *[PLAIN_ROWS[5], (None, generate_text(1, 9, 12)), (None, None)] * 500,
]


def count_ngrams(texts, order):
    """Count n-grams up to ``order``. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(split_words, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[i:] for i in range(n)), strict=False))
    return counts


def reference_backoff_scores(rows, corpus, order):
    counts = count_ngrams([text for _, text in corpus or rows], order)
    for doc_id, text in rows:
        held_out_counts, words = count_ngrams(
            [] if corpus else [text], order
        ), split_words(text)
        backoffs, unseen, score = 0, 0, 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            ngram_count, context_count = (
                counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
            )
            unseen += not ngram_count
            score += math.log(max(ngram_count, 0.5) / max(context_count, 1))
        score += backoffs * math.log(0.4)
        perplexity = math.exp(-score / len(words)) if words else None
        yield doc_id, len(words), backoffs, unseen, score, perplexity


def test_score_matches_hand_computed_value(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    [row] = compute_backoff_scores(
        documents(spark, [(9, "A b c d a x")]), corpus
    ).collect()
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.16 * 2 / 8, 0.16 * 0.5 / 8]
    assert row[:5] == (9, 6, 5, 1, pytest.approx(math.log(math.prod(factors))))


def test_leave_one_out_scores_match_reference(spark):
    rows = [*EDGE_CASE_ROWS, *PLAIN_ROWS]
    scores = compute_backoff_scores(
        with_conflicting_columns(documents(spark, rows)), block_words=10_000
    )
    assert_same_rows(scores, reference_backoff_scores(rows, None, 3), tolerance=1e-6)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_custom_ngram_order_with_separate_corpus(spark, order):
    rows, corpus = PLAIN_ROWS[::3], PLAIN_ROWS[10:]
    scores = compute_backoff_scores(
        documents(spark, rows), documents(spark, corpus), order=order
    )
    assert_same_rows(scores, reference_backoff_scores(rows, corpus, order))


@pytest.mark.parametrize(
    "corpus", [None, ROWS_WITH_DUPLICATES[30:]], ids=["others", "own"]
)
def test_duplicate_rows_are_all_counted_and_scored(spark, monkeypatch, corpus):
    monkeypatch.setattr(language_model, "_REPEATS_PER_PIECE", 250)
    corpus_df = corpus and documents(spark, corpus)
    scores = compute_backoff_scores(
        documents(spark, ROWS_WITH_DUPLICATES), corpus_df, block_words=2000
    )
    assert_same_rows(
        scores,
        reference_backoff_scores(ROWS_WITH_DUPLICATES, corpus, 3),
        tolerance=1e-6,
    )


def test_duplicate_rows_do_not_inflate_blocks(spark):
    blocks = language_model._Blocks.of(
        documents(spark, ROWS_WITH_DUPLICATES), block_words=2000
    )
    assert sum(size for _, size in blocks.groups.count().collect()) == len(
        set(ROWS_WITH_DUPLICATES)
    )


def test_empty_corpus_treats_all_words_as_unseen(spark):
    [row] = compute_backoff_scores(
        documents(spark, [(1, "a b")]), documents(spark, [])
    ).collect()
    assert (row.n_unseen, row.log_score) == (
        2,
        pytest.approx(math.log(0.5 * 0.4 * 0.5)),
    )


def test_texts_are_shuffled_once_for_both_passes(spark, small_dir):
    plan = final_plan(
        compute_backoff_scores(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    assert "ENSURE_REQUIREMENTS" not in plan
