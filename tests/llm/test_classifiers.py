"""Tests for the quality and toxicity classifiers on held-out texts.

The spam, insults and invalid bytes used here are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelclock.llm.examples import sample_labelled_texts
from parcelclock.llm.lexicon import Lexicon
from parcelclock.llm.quality import Gaussian, fit_quality_model, text_statistics
from parcelclock.llm.toxicity import (
    FEATURES,
    fit_toxicity_model,
    extract_toxicity_features,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_LABELS = [
    (1, 1),
    (2, 0),
    (9, 1),
    (9, 0),
    (None, 1),
    (4, None),
    (5, 7),
    (99_999, 1),
]


def generate_spam_text(seed):
    words = generate_text(seed, 80).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80][
        seed % 3
    ]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for index in rng.sample(range(80), 3):
        words[index] = rng.choice(["grumph", "blargh"]) + rng.choice(
            ["", "s", "ish", "er"]
        )
    return " ".join(words)


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def assert_edge_cases_are_scored(scores):
    by_id = dict(scores)
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert by_id[1] == by_id[2]


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, *((n, "text") for n in range(100, 1100))])
    edge_case_df = sample_labelled_texts(
        docs, create_labels_df(spark, EDGE_CASE_LABELS), 100
    ).select("doc_id", "label")
    assert sorted(edge_case_df.collect()) == [(1, 1), (2, 0), (9, 1), (9, 1)]
    labels = create_labels_df(spark, ((n, n % 2) for n in range(100, 1100)))
    assert sample_labelled_texts(docs, labels, 50).count() == 50


def test_gaussian_log_density_matches_closed_form():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 9)))
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(distances + np.linalg.slogdet(covariance).logabsdet) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_quality_model_fits_moments_of_all_examples(spark):
    rows = [
        (n, generate_text(n, 10 + n % 150) if n % 4 else generate_spam_text(n))
        for n in range(100, 700)
    ]
    labels = create_labels_df(spark, ((n, int(n % 4 > 0)) for n in range(100, 500)))
    model = fit_quality_model(documents(spark, rows), labels)
    spam_stats = text_statistics(pa.array([text for _, text in rows[:400:4]]))
    assert model.densities[0].mean == pytest.approx(spam_stats.mean(axis=0))

    held_out_df = with_conflicting_columns(documents(spark, rows[400:]))
    accepted_df = model.accepted(held_out_df, 0.3)
    assert accepted_df.dtypes == held_out_df.dtypes
    assert {row.doc_id for row in accepted_df.collect()} == {
        n for n in range(500, 700) if n % 4
    }
    edge_case_df = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", model.score("text")
    )
    assert_edge_cases_are_scored(edge_case_df.collect())


def test_single_class_models_return_prior(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = create_labels_df(spark, [(2, 0), (4, 0), (5, 0)])
    quality_df = docs.select(fit_quality_model(docs, labels).score("text"))
    assert [score for (score,) in quality_df.collect()] == pytest.approx(
        [0.2] * len(EDGE_CASE_ROWS)
    )
    assert {
        row.score for row in fit_toxicity_model(docs, labels).score(docs).collect()
    } == {0}


def test_toxicity_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grum", "toad "]), np.array([0.6, 0.9]))
    texts = pa.array(["You GRUMPH! a b c d e t0ad, toads t.o.a.d", "you", "grumph"])
    rows = extract_toxicity_features(lexicon, texts).to_pylist()
    first, _, last = (dict(zip(FEATURES, row, strict=True)) for row in rows)
    expected = {
        "lexicon_density_0.5": 3 / 10,
        "lexicon_density_0.85": 2 / 10,
        "lexicon_density_0.95": 0,
        "heaviest_term": 0.9,
        "second_person_rate": 1 / 10,
        "lexicon_near_second_person": 1 / 3,
        "capitals_rate": 7 / 26,
        "shouted_word_rate": 1 / 10,
        "exclamation_rate": 1 / 41,
        "obfuscation_rate": 2 / 10,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert last["lexicon_near_second_person"] == 0


def test_toxicity_model_generalizes_to_new_suffixes_and_obfuscation(spark):
    rows = [
        (n, generate_text(n, 80) if n % 5 else generate_toxic_text(n))
        for n in range(100, 900)
    ]
    labels = create_labels_df(
        spark, [*EDGE_CASE_LABELS, *((n, int(n % 5 == 0)) for n in range(100, 700))]
    )
    model = fit_toxicity_model(
        documents(spark, [*EDGE_CASE_ROWS, *rows]), labels, trees=5
    )
    obfuscated_row = (900, f"{generate_text(900, 77)} BL4RGH! grumphily g.r.u.m.p.h")
    scores = model.score(documents(spark, [*rows[600:], obfuscated_row])).collect()
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(700, 901, 5))
    assert all(np.diff(model.calibration.predictions.toArray()) >= 0)
    edge_case_df = model.score(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_edge_cases_are_scored(edge_case_df.collect())
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert 0 <= model.score(invalid_utf8_df).first().score <= 1
