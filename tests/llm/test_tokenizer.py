"""Test Viterbi segmentation against exhaustive search, and encoding against SentencePiece."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from parcelclock.errors import SettingsError
from parcelclock.llm.pieces import Segmenter, Vocabulary
from parcelclock.llm.tokenizer import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    decode,
    encode,
    load_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows

# Serialized protobuf fields that override a model file's settings when appended to it.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_SPACES_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)


def random_words(rng, count, max_length):
    return [
        "".join(rng.choices("abc", k=rng.randint(1, max_length))) for _ in range(count)
    ]


def segment_words(scores, words, merges):
    pieces = list(scores)
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    flat_ids, sizes = Segmenter(Vocabulary(ids, scores, [], [], merges)).segment(words)
    id_iter = iter(flat_ids)
    return [[pieces[next(id_iter)] for _ in range(size)] for size in sizes]


def best_unigram_score(word, scores):
    splits = [end for end in range(1, len(word) + 1) if word[:end] in scores]
    return max(
        (scores[word[:end]] + best_unigram_score(word[end:], scores) for end in splits),
        default=0,
    )


def reference_bpe_merge(word, scores):
    symbols = list(word)
    while candidates := [
        (-scores[pair], i)
        for i in range(len(symbols) - 1)
        if (pair := symbols[i] + symbols[i + 1]) in scores
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(10))
def test_segmentation_matches_reference_with_tied_scores(seed):
    rng = random.Random(seed)
    scores = {
        piece: -rng.randint(1, 6) for piece in [*"abc", *random_words(rng, 40, 4)]
    }
    words = sorted(random_words(rng, 300, 10))
    for word, pieces in zip(
        words, segment_words(scores, words, merges=False), strict=True
    ):
        assert "".join(pieces) == word
        assert sum(scores[piece] for piece in pieces) == best_unigram_score(
            word, scores
        )
    assert segment_words(scores, words, merges=True) == [
        reference_bpe_merge(word, scores) for word in words
    ]


def test_each_shared_prefix_is_scored_once(monkeypatch):
    scored_prefixes = []
    original_extend = Segmenter._extend

    def spy_extend(self, word, forward, last):
        scored_prefixes.extend(word[:end] for end in range(len(forward), len(word) + 1))
        original_extend(self, word, forward, last)

    monkeypatch.setattr(Segmenter, "_extend", spy_extend)
    segment_words(dict.fromkeys("abc", -1), ["ab", "abca", "abcb", "ac"], merges=False)
    assert scored_prefixes == ["a", "ab", "abc", "abca", "abcb", "ac"]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_file):
    rng = random.Random(0)
    fragments = [*" \n\ra=*7梦𠀀é", "  ", "the", "ing", "<s>", ");"]
    texts = [
        "".join(rng.choice(fragments) * rng.choice([1, 1, 2, 19]) for _ in range(30))
        for _ in range(300)
    ]
    rows = [*EDGE_CASE_ROWS, (99, "unbroken" * 20_000), *enumerate(texts, 100)]
    vocabulary = load_vocabulary(spark, str(model_file))
    encoded_df = encode(with_conflicting_columns(documents(spark, rows)), vocabulary)
    decoded_rows = decode(encoded_df.drop("text"), vocabulary).collect()
    assert_same_rows([(row.doc_id, row.text) for row in decoded_rows], rows)
    reference_tokenizer = SentencePieceProcessor(str(model_file))
    for row in decoded_rows:
        assert row.token_ids == (
            None if row.text is None else reference_tokenizer.encode(row.text)
        )
        assert (row.n_tokens, row.round_trip, row.ids) == (
            len(row.token_ids or []),
            True,
            "extra",
        )


def test_literal_word_boundary_marker_round_trips(spark):
    [row] = encode(documents(spark, [(1, "▁a ▁ b▁")]), load_vocabulary(spark)).collect()
    assert row.round_trip


def test_decode_handles_special_and_invalid_token_ids(spark):
    vocabulary = load_vocabulary(spark)
    ids = [1, vocabulary.ids[" the"], None, vocabulary.byte_ids[0xFF], 2]
    df = spark.createDataFrame([(ids,)], "token_ids array<int>")
    assert decode(df, vocabulary).first().text == "the�"
    with pytest.raises(PythonException, match="not among the model's 32000"):
        decode(spark.createDataFrame([([32_000],)], df.schema), vocabulary).collect()


def test_parse_detects_model_type_and_rejects_unsupported_settings(model_file):
    model = model_file.read_bytes()
    assert Vocabulary.parse(model).merges
    assert not Vocabulary.parse(model + UNIGRAM_MODEL_PROTO).merges
    with pytest.raises(SettingsError):
        Vocabulary.parse(model + REMOVE_EXTRA_SPACES_PROTO)
