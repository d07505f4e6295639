"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad texts are each modelled as a Gaussian over a few transformed text statistics. Class
moments are aggregated on the cluster, and the covariances are shrunk and factorised once. Scoring
is then a single pass over the texts with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.functions.evaluation import pushdown_barrier
from parcelclock.llm.batches import make_sliced_udf, is_run_start, run_sums, iter_slices
from parcelclock.llm.examples import sample_labelled_texts
from parcelclock.llm.words import TokenizedTexts, count_character_kinds

MAX_EXAMPLES = 200_000

# Smoothing added to the denominator of each ratio, so one word cannot dominate a very short text.
_PADDING_WORDS = 20
_CHARACTERS_PER_WORD = 6
_SHORT_WORD_LENGTH = 3
_MIN_VARIANCE = 1e-4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log sizes and arcsine-square-root transformed ratios."""
    words = TokenizedTexts(texts)
    char_counts = count_character_kinds(texts)
    length = sum(char_counts.values())
    row_indices, _, frequencies = words.distinct()
    max_frequency = np.ones(len(texts), int)
    np.maximum.at(max_frequency, row_indices, frequencies)
    word_counts = [
        words.counts - np.bincount(row_indices, minlength=len(texts)),
        max_frequency - 1,
        run_sums(~is_run_start(words.codes) & ~is_run_start(words.rows), words.counts),
        words.count_where(
            pc.less_equal(pc.utf8_length(words.vocabulary), _SHORT_WORD_LENGTH)
        ),
        words.counts
        - words.count_where(pc.match_substring_regex(words.vocabulary, r"\pL")),
        char_counts["newline"],
    ]
    character_kinds = ("upper", "digit", "shout", "punctuation", "symbol")
    smoothed_length = length + _PADDING_WORDS * _CHARACTERS_PER_WORD
    ratios = [count / (words.counts + _PADDING_WORDS) for count in word_counts]
    ratios += [char_counts[kind] / smoothed_length for kind in character_kinds]
    sizes = [
        words.counts + _PADDING_WORDS,
        smoothed_length / (words.counts + _PADDING_WORDS),
    ]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its ``mean`` and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian, factorising ``covariance`` once for all later evaluations."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(self.inverse_factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds that a text is good, and the ``(bad, good)`` class densities if fitted."""

    prior_log_odds: float
    densities: tuple[Gaussian, ...] = ()

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.densities:
            bad, good = self.densities
            features = text_statistics(texts)
            log_odds += good.log_density(features) - bad.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability that ``text`` is good, based only on the full text.

        Null is scored as the empty string, and identical texts get identical scores.
        """
        return make_sliced_udf(self.probabilities, "double")(text)

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, preserving all columns."""
        score = pushdown_barrier(self.score("text")).alias("score")
        scored_df = docs.select(F.struct("*").alias("row"), score)
        return scored_df.filter(F.col("score") >= threshold).select("row.*")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` of ``labels`` (``doc_id, label``, where 1 is good).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of overall feature variances by ``shrinkage``, so it is never singular. If a class has
    no examples, as with empty input, every text is scored as the smoothed fraction of good examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise SettingsError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _class_moments(sample_labelled_texts(docs, labels, max_examples))
    class_counts = [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not all(class_counts):
        return QualityModel(prior_log_odds)
    means, covariances = zip(
        *(_mean_and_covariance(moments[k]) for k in (0, 1)), strict=True
    )
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    _, overall_cov = _mean_and_covariance(moments[0] + moments[1])
    variances = np.diag(np.maximum(overall_cov.diagonal(), _MIN_VARIANCE))
    regularised_covs = [
        (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
        + shrinkage * variances
        for class_cov in covariances
    ]
    return QualityModel(
        prior_log_odds, tuple(map(Gaussian.of, means, regularised_covs))
    )


def _class_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of the feature vectors per label, with a constant 1 prepended."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    features = np.column_stack(
                        [np.ones(len(texts)), text_statistics(texts)]
                    )
                    yield pa.record_batch(
                        {"label": [label], "sums": [(features.T @ features).ravel()]}
                    )

    matrix_entries = (
        examples.mapInArrow(compute_partial_sums, "label long, sums array<double>")
        .select("label", F.posexplode("sums"))
        .groupBy("label", "pos")
        .sum("col")
    )
    sums: dict[int, list[float]] = {}
    for label, _, value in sorted(matrix_entries.collect()):
        sums.setdefault(label, []).append(value)
    return {
        label: np.reshape(flat, (math.isqrt(len(flat)), -1))
        for label, flat in sums.items()
    }


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
