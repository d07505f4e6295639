"""SentencePiece encoding and decoding of whole documents.

Each task pre-tokenizes its texts into space-prefixed words, segments only the distinct words in
sorted order, and reassembles the documents from the results. There is no shuffle, so frequent
words or texts cannot become hot keys.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.errors import InputError, SettingsError
from parcelclock.llm.batches import (
    to_binary_array,
    to_list_array,
    make_batched_udf,
    make_sliced_udf,
    flatten_bytes,
    run_offsets,
    release_memory,
    run_sums,
    iter_slices,
    starts_of,
)
from parcelclock.llm.pieces import Segmenter, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ENCODED_TYPE = "struct<ids: array<int>, round_trip: boolean>"

# Larger batches deduplicate more words and prefixes during segmentation, but need more
# worker memory.
_SEARCH_BATCH_BYTES = 6 << 20


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model from any path that Spark can read.

    Defaults to ``DEFAULT_MODEL`` in the local directory set by ``TOKENIZER_DIR``. In both cases
    the vocabulary is serialized with the tasks, so executors do not need a copy of the file.
    """
    if path:
        return Vocabulary.parse(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SettingsError(
            f"give the path of a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    with open(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
    ) as model_file:
        return Vocabulary.parse(model_file.read())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text. The ids match the SentencePiece
    library, except that a literal ``▁`` is encoded with byte fallback, since it would otherwise
    decode to a space. Ties between unigram paths are broken in favour of the shorter last piece.

    Texts and words are never truncated. An empty text has no tokens; a null text has null ids and
    a token count of 0. Rows are encoded independently. Other columns pass through unless they
    share a name with an output column. Empty input returns no rows.
    """

    def encode_and_verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        piece_bytes = pa.array(vocabulary.spellings)
        for batch in batches:
            for chunk in iter_slices(batch, _SEARCH_BATCH_BYTES):
                for texts, ids in _encode_texts(segmenter, chunk):
                    round_trip = pc.equal(
                        _decode_ids(piece_bytes, ids), texts
                    ).fill_null(True)
                    yield pa.StructArray.from_arrays(
                        [ids, round_trip], ["ids", "round_trip"]
                    )
                release_memory()

    encoded = make_batched_udf(encode_and_verify, _ENCODED_TYPE)("text")
    return docs.withColumns(
        {
            "token_ids": encoded["ids"],
            "n_tokens": F.coalesce(F.array_size(encoded["ids"]), F.lit(0)).cast("long"),
            "round_trip": encoded["round_trip"],
        }
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    A null array decodes to null. Control pieces and null elements are skipped, and invalid UTF-8
    is replaced with U+FFFD. An id outside the vocabulary raises an error.
    """
    piece_bytes = pa.array(vocabulary.spellings)
    decode_udf = make_sliced_udf(lambda ids: _decode_ids(piece_bytes, ids), "string")
    return df.withColumn("text", decode_udf("token_ids"))


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words with their leading spaces. Return the words and the count per text.

    A space is prepended to each text so that its first word is segmented like any other.
    """
    data, sizes = flatten_bytes(texts)
    data = np.insert(data, starts_of(sizes)[sizes > 0], ord(" "))
    sizes = sizes + (sizes > 0)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= data[:-1] != ord(" ")
    is_word_start[starts_of(sizes)[sizes > 0]] = True
    word_starts = np.flatnonzero(is_word_start)
    words = to_binary_array(
        data, np.diff(word_starts, append=len(data))
    ).dictionary_encode()
    return words, np.diff(np.searchsorted(word_starts, run_offsets(sizes)))


def _encode_texts(
    segmenter: Segmenter, texts: pa.Array
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield small slices of ``texts`` with their ids. Only segmentation runs on the full batch."""
    chunks = [(chunk, *_pretokenize(chunk)) for chunk in iter_slices(texts)]
    distinct_words = pa.concat_arrays(
        [words.dictionary for _, words, _ in chunks]
    ).dictionary_encode()
    sort_order = pc.sort_indices(distinct_words.dictionary).to_numpy()
    sorted_words = distinct_words.dictionary.take(sort_order)
    ids, token_counts = segmenter.segment(
        word.as_py().decode(errors="replace") for word in sorted_words
    )
    ids_by_rank = to_list_array(ids, token_counts)
    ranks = np.argsort(sort_order)[distinct_words.indices.to_numpy()]
    for chunk, words, word_counts in chunks:
        chunk_ranks = ranks[words.indices.to_numpy()]
        ranks = ranks[len(words.dictionary) :]
        offsets = pa.array(
            run_offsets(run_sums(token_counts[chunk_ranks], word_counts)), pa.int32()
        )
        tokens = ids_by_rank.take(chunk_ranks).flatten()
        yield chunk, pa.ListArray.from_arrays(offsets, tokens, mask=chunk.is_null())


def _decode_ids(piece_bytes: pa.Array, ids: pa.ListArray) -> pa.Array:
    try:
        data, lengths = flatten_bytes(piece_bytes.take(ids.flatten()))
    except pa.ArrowIndexError as error:
        raise InputError(
            f"a token id is not among the model's {len(piece_bytes)}"
        ) from error
    token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    raw_texts = to_binary_array(data, run_sums(lengths, token_counts)).to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )
