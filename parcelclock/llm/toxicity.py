"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Features include the density of learned lexicon terms, their proximity to second-person pronouns,
and the rates of capitals, punctuation and obfuscation. Training examples are featurized with
out-of-fold lexicons, so the trees learn how well the lexicon generalizes to unseen text. One fold
is held out from tree training and used to calibrate the scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.llm.batches import make_sliced_udf, matrix_to_list_array, run_sums
from parcelclock.llm.examples import sample_labelled_texts
from parcelclock.llm.lexicon import (
    NUM_FOLDS,
    MIN_WEIGHT,
    Lexicon,
    normalise_words,
    iter_by_fold_and_label,
    fit_lexicons,
)
from parcelclock.llm.tables import create_literal_df, select_texts
from parcelclock.llm.words import TokenizedTexts, count_character_kinds
from parcelclock.runtime import materialize, save_with_metrics

MAX_EXAMPLES = 30_000
MAX_TERMS = 100_000

_WEIGHT_THRESHOLDS = (MIN_WEIGHT, 0.5, 0.7, 0.85, 0.95)
_PROXIMITY_WINDOW_WORDS = 4
_CALIBRATION_FOLD = 0

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

# Matches digits or symbols inside a word, letters split by separators, and elongated vowels.
_OBFUSCATION_PATTERN = r"^\pL+[0-9@$!*#]+\pL+$|^(\pL[._-]){2,}\pL$|aaa|eee|iii|ooo|uuu"

FEATURES = (
    *(f"lexicon_density_{threshold}" for threshold in _WEIGHT_THRESHOLDS),
    "weighted_lexicon_density",
    "heaviest_term",
    "distinct_lexicon_words",
    "second_person_rate",
    "lexicon_near_second_person",
    "capitals_rate",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "symbol_rate",
    "obfuscation_rate",
    "words",
)


def extract_toxicity_features(lexicon: Lexicon, texts: pa.Array) -> pa.ListArray:
    """Compute a feature vector for each text, in ``FEATURES`` order."""
    words = TokenizedTexts(texts)
    char_counts = count_character_kinds(texts)
    normalised_vocab = normalise_words(words.vocabulary)
    vocabulary_weights = lexicon.weigh(normalised_vocab)
    hits = np.flatnonzero((vocabulary_weights > 0)[words.codes])
    hit_rows = words.rows[hits]
    hit_weights = vocabulary_weights[words.codes[hits]]
    sum_per_text = partial(np.bincount, minlength=len(texts))
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, hit_rows, hit_weights)

    is_pronoun = pc.is_in(normalised_vocab, pa.array(_SECOND_PERSON_PRONOUNS)).to_numpy(
        zero_copy_only=False
    )[words.codes]
    window_indices = (
        hits + np.arange(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1)[:, None]
    ).clip(0, len(is_pronoun) - 1)
    is_near_pronoun = (
        is_pronoun[window_indices] & (words.rows[window_indices] == hit_rows)
    ).any(axis=0)

    num_words = np.maximum(words.counts, 1)
    num_chars = np.maximum(sum(char_counts.values()), 1)
    features = [
        *(
            sum_per_text(hit_rows[hit_weights >= threshold]) / num_words
            for threshold in _WEIGHT_THRESHOLDS
        ),
        sum_per_text(hit_rows, hit_weights) / num_words,
        max_weights,
        sum_per_text(np.unique(hit_rows << 32 | words.codes[hits]) >> 32),
        run_sums(is_pronoun, words.counts) / num_words,
        sum_per_text(hit_rows[is_near_pronoun]) / np.maximum(sum_per_text(hit_rows), 1),
        char_counts["upper"]
        / np.maximum(char_counts["upper"] + char_counts["lower"], 1),
        words.count_where(pc.utf8_is_upper(words.vocabulary)) / num_words,
        *(char_counts[kind] / num_chars for kind in ("shout", "punctuation", "symbol")),
        words.count_where(
            pc.match_substring_regex(normalised_vocab, _OBFUSCATION_PATTERN)
        )
        / num_words,
        words.counts,
    ]
    return matrix_to_list_array(np.column_stack(features))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Without ``trees``, it predicts ``prior``, the toxic base rate."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability, ``score``, for each row of ``docs``.

        The score depends only on the text, which is never truncated; null text is treated as
        empty. Ids pass through and may be null or duplicated. Other columns are ignored, and empty
        input returns no rows. No shuffle is required.
        """
        if self.trees is None:
            return select_texts(docs).select("doc_id", F.lit(self.prior).alias("score"))
        features_udf = make_sliced_udf(
            partial(extract_toxicity_features, self.lexicon), "array<double>"
        )
        features_df = _sanitize_utf8(docs).withColumn(
            "features", array_to_vector(features_udf("text"))
        )
        calibrated_df = self.calibration.transform(
            _add_tree_scores(self.trees, features_df)
        )
        return calibrated_df.select("doc_id", "score")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    trees: int = 20,
    depth: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on at most ``max_examples`` rows of ``labels`` (``doc_id, label``, where 1 is toxic).

    Identical texts share a fold. If the training folds do not contain both classes, as with empty
    input, the model predicts the fraction of toxic examples, or 0 if there are no examples.
    """
    is_training = F.col("fold") != _CALIBRATION_FOLD
    fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
    examples, metrics = save_with_metrics(
        materialize,
        sample_labelled_texts(_sanitize_utf8(docs), labels, max_examples).withColumn(
            "fold", fold
        ),
        prior=F.coalesce(F.avg("label"), F.lit(0.0)),
        spread=F.var_pop(F.when(is_training, F.col("label"))),
    )
    if not metrics["spread"]:
        return ToxicityModel(metrics["prior"])
    lexicon, out_of_fold_lexicons = fit_lexicons(examples, max_terms)
    features_df = materialize(
        examples.mapInArrow(
            partial(_featurize_batches, out_of_fold_lexicons),
            "fold long, label double, features array<double>",
        )
    ).withColumn("features", array_to_vector("features"))
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=2,
        seed=0,
    )
    gbt_model = gbt.fit(features_df.filter(is_training))
    # Anchor both endpoints so that calibration spans [0, 1] even if the fold is missing a class.
    endpoints = create_literal_df(
        docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "vote double, label double"
    )
    calibration_df = (
        _add_tree_scores(gbt_model, features_df.filter(~is_training))
        .select("vote", "label")
        .union(endpoints)
    )
    calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        calibration_df
    )
    return ToxicityModel(metrics["prior"], lexicon, gbt_model, calibration)


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes, which would make case conversion fail."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _featurize_batches(
    lexicons: list[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fold, label, texts in iter_by_fold_and_label(batches):
        constant_cols = {
            "fold": np.full(len(texts), fold),
            "label": np.full(len(texts), float(label)),
        }
        yield pa.record_batch(
            {
                **constant_cols,
                "features": extract_toxicity_features(lexicons[fold], texts),
            }
        )


def _add_tree_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "vote", vector_to_array("probability")[1]
    )
