"""Shingle sets, tensored MinHash sketches, and exact Jaccard matching within a bounded group."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelclock.errors import SettingsError
from parcelclock.llm.batches import (
    is_run_start,
    run_offsets,
    matrix_to_list_array,
    run_ids,
    run_sums,
    splitmix64,
    starts_of,
)
from parcelclock.llm.words import TokenizedTexts

SKETCH_TYPE = (
    "struct<n_shingles: long, digest: binary, left: array<long>, right: array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate criterion, and the LSH settings for finding candidate pairs.

    A text's shingle set holds its distinct ASCII-lowercased n-grams of ``shingle_words`` words; a
    shorter text is a single shingle. Shingles are identified by 64-bit hashes. Two sets are linked
    if their Jaccard similarity is at least ``threshold``. A pair exactly at the threshold shares no
    LSH key with probability at most ``miss_rate``, and more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 0.0005
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes_per_half) < 1:
            raise SettingsError("a shingle needs a word, and a half key needs a hash")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise SettingsError(
                "the threshold must lie in (0, 1] and the miss rate in (0, 1)"
            )

    @property
    def halves(self) -> int:
        """The number of half keys per side (left and right). Its square is the LSH table count.

        A pair is missed only if none of its left half keys match, or none of its right ones do.
        """
        mismatch_prob = 1 - self.threshold**self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle hashes in one flat array, and the size of each set."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        *_, hashes = words.ngram_hashes(self.shingle_words)
        is_complete = (
            words.places() + 1
            >= np.minimum(words.counts, self.shingle_words)[words.rows]
        )
        hashes = hashes[is_complete]
        sizes = run_sums(is_complete, words.counts)
        for start, stop in pairwise(run_offsets(sizes)):
            hashes[start:stop].sort()
        is_distinct = is_run_start(hashes) | is_run_start(words.rows[is_complete])
        return hashes[is_distinct], run_sums(is_distinct, sizes)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest, and left and right half keys."""
        shingles, sizes = self.shingle_sets(texts)
        shingles32 = shingles.astype(np.uint32)
        starts = starts_of(sizes)[sizes > 0]
        shape = (2 * self.halves, self.hashes_per_half, 2)
        permutations = np.random.default_rng(self.seed).integers(
            0, 1 << 32, shape, np.uint32
        )
        half_keys = np.zeros((len(sizes), 2 * self.halves), np.int64)
        for index, half_permutations in enumerate(permutations):
            half_key = np.full(len(starts), index, np.uint64)
            for multiplier, offset in half_permutations:
                permuted = shingles32 * (multiplier | np.uint32(1))
                permuted += offset
                half_key = splitmix64(half_key) + np.minimum.reduceat(permuted, starts)
            half_keys[sizes > 0, index] = half_key.view(np.int64)
        sets = np.split(shingles, starts_of(sizes)[1:])
        fields = {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(members, digest_size=16).digest() for members in sets
            ],
            "left": matrix_to_list_array(half_keys[:, : self.halves]),
            "right": matrix_to_list_array(half_keys[:, self.halves :]),
        }
        return pa.record_batch(fields).to_struct_array()

    def link(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges ``src, dst`` for ``component, text`` rows, by exact Jaccard match.

        Rows in the same component are already connected, and are not compared with each other.
        """
        shingles, sizes = self.shingle_sets(tile["text"].combine_chunks())
        component_ids, components = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = component_ids[
            _find_component_roots(
                shingles, sizes, components, Fraction(str(self.threshold))
            )
        ]
        return pa.table({"src": component_ids, "dst": roots}).filter(
            component_ids != roots
        )


def _find_component_roots(
    shingles: np.ndarray, sizes: np.ndarray, components: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the lowest component index reachable from each component.

    The traversal compares each visited row with all unvisited rows, so a cluster of near duplicates
    is resolved in a few steps. Rows with too few shared shingles to match are pruned up front.
    """
    numerator, denominator = threshold.limit_denominator().as_integer_ratio()
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    sets = np.split(shingle_ids, starts_of(sizes)[1:])
    is_shared = doc_freqs[shingle_ids] > 1
    unvisited = (sizes > 0) & (
        denominator * run_sums(is_shared, sizes) >= numerator * sizes
    )
    shingle_ids = shingle_ids[is_shared]
    rows = run_ids(sizes)[is_shared]
    roots = np.arange(components.max() + 1)
    for root in np.unique(components[unvisited]):
        matches = np.flatnonzero(unvisited & (components == root))
        stack = []
        while len(matches) or stack:
            if len(matches):
                roots[components[matches]] = root
                stack.extend(np.flatnonzero(unvisited & (roots[components] == root)))
                unvisited &= roots[components] != root
                shingle_ids = shingle_ids[unvisited[rows]]
                rows = rows[unvisited[rows]]
            if not len(rows):
                return roots
            row = stack.pop()
            in_row = np.zeros(len(doc_freqs), bool)
            in_row[sets[row]] = True
            overlap = np.bincount(rows[in_row[shingle_ids]], minlength=len(sizes))
            matches = np.flatnonzero(
                denominator * overlap >= numerator * (sizes + sizes[row] - overlap)
            )
    return roots
