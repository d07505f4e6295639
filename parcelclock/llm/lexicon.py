"""A lexicon of the words and prefixes that indicate toxicity, learned from labelled texts.

Because it is learned, it needs no per-language word list. Prefixes cover a stem's other inflections.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.llm.batches import iter_slices, count_sorted_values
from parcelclock.llm.words import TokenizedTexts

NUM_FOLDS = 5
MIN_WEIGHT = 0.3
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_VOTES = 5
_CONFIDENCE_Z = 1.96

# Leetspeak characters that are substituted for letters to evade filters.
_LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip their leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Undo leetspeak, then return each word's prefixes and the full space-terminated word."""
    is_obfuscated = pc.invert(pc.utf8_is_alpha(words))
    decoded = words.filter(is_obfuscated)
    for letter, symbols in _LEET_SUBSTITUTIONS.items():
        decoded = pc.replace_substring_regex(decoded, f"[{symbols}]", letter)
    cleaned = pc.replace_with_mask(
        words, is_obfuscated, pc.replace_substring_regex(decoded, r"\PL", "")
    )
    full_words = pc.binary_join_element_wise(cleaned.cast(pa.string()), "", " ")
    return [
        *(pc.utf8_slice_codeunits(full_words, 0, length) for length in _STEM_LENGTHS),
        full_words,
    ]


@dataclass(frozen=True)
class Lexicon:
    """``terms`` with ``weights`` of up to 1 that measure how strongly each indicates toxicity."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the highest term weight, or 0, for each word from ``normalise_words``."""
        terms = _extract_terms(words)
        indices = (
            pc.index_in(pa.concat_arrays(terms), self.terms).fill_null(-1).to_numpy()
        )
        return np.append(self.weights, 0)[indices].reshape(len(terms), -1).max(axis=0)


def fit_lexicons(examples: DataFrame, max_terms: int) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on all ``text, label, fold`` examples, and an out-of-fold one for each fold.

    A text gives a term one vote per distinct word that has it, capped at ``_MAX_VOTES``, so a stem
    can be learned from two or three texts. A term's weight is the Wilson lower bound of its share
    of toxic votes, rescaled so that the prior toxic rate maps to 0 and the maximum stays 1. The top
    ``max_terms`` terms by weight are kept.
    """
    prior = examples.agg(
        F.coalesce(F.sum("label"), F.lit(0)) / (F.count("*") + 1)
    ).first()[0]
    counts = examples.mapInArrow(
        _count_terms, "term string, fold long, label long, votes long"
    )

    def compute_weight(held_out_fold: int) -> Column:
        votes = F.when(F.col("fold") != held_out_fold, F.col("votes"))
        lower_bound = _wilson_bound(F.sum(votes * F.col("label")), F.sum(votes))
        return F.coalesce((lower_bound - prior) / (1 - prior), F.lit(0.0))

    max_weight = F.array_max("weights")
    top_terms = (
        counts.groupBy("term")
        .agg(F.array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter((max_weight >= MIN_WEIGHT) & (F.col("term") != " "))
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].combine_chunks().cast(pa.string())
    fold_weights = (
        pc.list_flatten(top_terms["weights"]).to_numpy().reshape(-1, NUM_FOLDS + 1).T
    )
    lexicons = [
        Lexicon(terms.filter(w >= MIN_WEIGHT), w[w >= MIN_WEIGHT]) for w in fold_weights
    ]
    return lexicons[NUM_FOLDS], lexicons[:NUM_FOLDS]


def iter_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Array]]:
    """Yield ``(fold, label, texts)`` for slices of examples with the same fold and label."""
    for batch in batches:
        group_keys = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy().astype(
            int
        )
        for key in np.unique(group_keys):
            for texts in iter_slices(batch["text"].filter(group_keys == key)):
                yield *divmod(int(key), 2), texts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, label, texts in iter_by_fold_and_label(batches):
        words = TokenizedTexts(texts)
        rows, word_ids, _ = words.distinct()
        terms_by_length = _extract_terms(normalise_words(words.vocabulary))
        terms = pa.concat_arrays(terms_by_length).dictionary_encode()
        vocab_term_ids = terms.indices.to_numpy().reshape(len(terms_by_length), -1)
        _, distinct_indices = np.unique(
            rows << 32 | vocab_term_ids[-1, word_ids], return_index=True
        )
        term_ids = vocab_term_ids[:, word_ids[distinct_indices]]
        is_new_term = np.diff(term_ids, axis=0, prepend=-1) != 0
        doc_term_keys, votes = count_sorted_values(
            np.sort((rows[distinct_indices] << 32 | term_ids)[is_new_term])
        )
        votes = np.bincount(
            doc_term_keys & 0xFFFFFFFF, np.minimum(votes, _MAX_VOTES)
        ).astype(np.int64)
        constant_columns = {
            "fold": np.full(len(votes), fold),
            "label": np.full(len(votes), label),
        }
        yield pa.record_batch(
            {"term": terms.dictionary, **constant_columns, "votes": votes}
        )


def _wilson_bound(successes: Column, trials: Column) -> Column:
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * F.sqrt(
        successes * (1 - successes / trials) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
