"""Word tokenization and character counts for a batch of texts. Null texts are treated as empty."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from parcelclock.llm.batches import (
    make_sliced_udf,
    flatten_bytes,
    run_offsets,
    positions_in_runs,
    run_ids,
    run_sums,
    splitmix64,
    starts_of,
    count_sorted_values,
)

CHARACTER_KINDS = (
    "upper",
    "lower",
    "digit",
    "newline",
    "space",
    "shout",
    "punctuation",
    "symbol",
)

# Unicode classifies these as punctuation, but they are not used that way in prose.
_MARKUP_SYMBOLS = "#%&*/@\\_"


class TokenizedTexts:
    """The words of ``texts`` in order, dictionary-encoded as ``codes`` into ``vocabulary``.

    ``counts`` holds the word count of each text, and ``rows`` holds the text index of each word.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.rows = run_ids(self.counts)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return positions_in_runs(self.counts)

    def count_where(self, vocab_mask: pa.BooleanArray) -> np.ndarray:
        """Count the words in each text whose vocabulary entry is true in ``vocab_mask``."""
        return run_sums(
            vocab_mask.to_numpy(zero_copy_only=False)[self.codes], self.counts
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, codes and term frequencies of each text's distinct words."""
        keys, frequencies = count_sorted_values(np.sort(self.rows << 32 | self.codes))
        return keys >> 32, keys & 0xFFFFFFFF, frequencies

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``max_n``, yield the 64-bit hash of the n-gram ending at each word.

        N-grams near the start of a text are truncated to the available words.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        unigram_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]
        first_word_indices = starts_of(self.counts)[self.counts > 0]
        hashes = unigram_hashes
        yield hashes
        for _ in range(1, max_n):
            prefix_hashes = splitmix64(np.roll(hashes, 1))
            prefix_hashes[first_word_indices] = 0
            hashes = prefix_hashes + unigram_hashes
            yield hashes


def word_count(text: Column | str) -> Column:
    """Count the whitespace-separated words in a text column."""
    return make_sliced_udf(_count_words, "long")(text)


def count_character_kinds(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text character counts for each category in ``CHARACTER_KINDS``."""
    decoded_texts = [text.decode(errors="replace") for text in _as_bytes(texts)]
    code_points = np.frombuffer("".join(decoded_texts).encode("utf-32-le"), np.int32)
    kind_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(kind_lookup)
    kind_lookup[distinct_code_points] = [
        CHARACTER_KINDS.index(_classify_character(chr(cp)))
        for cp in distinct_code_points
    ]
    num_kinds = len(CHARACTER_KINDS)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * num_kinds, list(map(len, decoded_texts)))
        + kind_lookup[code_points]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    return dict(zip(CHARACTER_KINDS, counts.T, strict=True))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category == "Lu" else "lower"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "newline" if character == "\n" else "space"
    if character in "!?":
        return "shout"
    return (
        "punctuation"
        if category[0] == "P" and character not in _MARKUP_SYMBOLS
        else "symbol"
    )


def _count_words(texts: pa.Array) -> pa.Array:
    data, sizes = flatten_bytes(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_whitespace = np.roll(is_whitespace, 1)
    follows_whitespace[starts_of(sizes)[sizes > 0]] = True
    word_starts = np.flatnonzero(follows_whitespace & ~is_whitespace)
    return pa.array(np.diff(np.searchsorted(word_starts, run_offsets(sizes))))
