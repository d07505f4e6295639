"""SentencePiece vocabulary parsing and Viterbi segmentation of sorted words.

Sorted words are the leaves of a trie in depth-first order. The search keeps the forward scores
along the path to the current word and backtracks only to the prefix it shares with the next word,
so each prefix is scored once regardless of how many words share it.

A unigram model selects the highest-scoring path. In a BPE model, two pieces may be adjacent only if
running the merges on their concatenation reproduces the same two pieces. This leaves exactly one
valid path through each word, which is its BPE tokenization (Berglund and van der Merwe, 2023).
"""

import math
import sys
from array import array
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from parcelclock.errors import SettingsError

SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
_MAX_CACHED_PAIRS = 340_000
_NEG_INF = -math.inf


@dataclass(frozen=True)
class Vocabulary:
    """A model's piece ``ids`` and ``scores``, with the word boundary marker replaced by a space.

    ``spellings`` maps each id to its bytes. Out-of-vocabulary characters fall back to ``byte_ids``.
    ``merges`` is true for BPE models, where a piece's score is the priority of its merge.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Sequence[int]
    spellings: Sequence[bytes]
    merges: bool

    @classmethod
    def parse(cls, model: bytes) -> "Vocabulary":
        """Parse a serialised model. Raises ``SettingsError`` if it cannot round-trip all texts."""
        processor = SentencePieceProcessor(model_proto=model)
        ids, byte_ids, bytes_by_id = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            piece_bytes = piece.encode()
            if processor.is_byte(piece_id):
                piece_bytes = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                byte_ids[piece_bytes[0]] = piece_id
            elif processor.is_control(piece_id):
                piece_bytes = b""
            elif processor.is_unknown(piece_id):
                piece_bytes = _UNKNOWN_TEXT.encode()
            elif not processor.is_unused(piece_id):
                ids[piece] = piece_id
            bytes_by_id.append(piece_bytes)
        probe = "A  ﬁ\n "
        preserves_text = (
            processor.normalize(probe).replace(SPACE_MARK, " ") == f" {probe}"
        )
        if len(byte_ids) < 256 or not preserves_text:
            raise SettingsError(
                "the model must have byte fallback and leave texts as they are"
            )
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise SettingsError("the model's pieces must not span words")
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        return cls(
            ids,
            scores,
            [byte_ids[b] for b in range(256)],
            bytes_by_id,
            _is_bpe(processor),
        )


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The type is not exposed, but only unigram supports n-best encoding."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


class Segmenter:
    """Segments words into vocabulary pieces, caching which pairs of pieces may be adjacent."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        scores = vocabulary.scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._endings = {
            piece[i:]: _NEG_INF for piece in scores for i in range(1, len(piece))
        }
        self._endings.update(scores)
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}

    def segment(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per word. Fastest on sorted input."""
        ids, token_counts = array("i"), array("q")
        # Indexed by prefix length: the best path's score and its last piece.
        forward_scores, last_pieces = [0.0], [""]
        prev_word = ""
        for word in words:
            common_prefix_len = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                common_prefix_len += 1
            del (
                forward_scores[common_prefix_len + 1 :],
                last_pieces[common_prefix_len + 1 :],
            )
            self._extend(word, forward_scores, last_pieces)
            path = self._trace_back(last_pieces)
            ids.extend(path)
            token_counts.append(len(path))
            prev_word = word
        return np.frombuffer(ids, np.int32), np.frombuffer(token_counts, np.int64)

    def _extend(
        self, word: str, forward_scores: list[float], last_pieces: list[str]
    ) -> None:
        """Run the Viterbi forward pass over the prefixes of ``word`` that are not yet scored."""
        suffix_scores = self._endings
        pair_cache = self._neighbours
        is_unigram = not self._vocabulary.merges
        for end in range(len(forward_scores), len(word) + 1):
            start = end - 1
            piece = word[start]
            score = max(suffix_scores.get(piece, _NEG_INF), self._unknown_score)
            best_score, best_piece = _NEG_INF, piece
            while score is not None:
                if forward_scores[start] + score > best_score:
                    allowed = is_unigram or pair_cache.get((last_pieces[start], piece))
                    if allowed or (
                        allowed is None and self._may_follow(last_pieces[start], piece)
                    ):
                        best_score = forward_scores[start] + score
                        best_piece = piece
                start -= 1
                piece = word[start:end]
                score = suffix_scores.get(piece) if start >= 0 else None
            forward_scores.append(best_score)
            last_pieces.append(best_piece)

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        ids = self._vocabulary.ids
        path = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in ids:
                path.append(ids[piece])
            else:
                path += [
                    self._vocabulary.byte_ids[byte] for byte in reversed(piece.encode())
                ]
            end -= len(piece)
        return path[::-1]

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        if len(self._neighbours) >= _MAX_CACHED_PAIRS:
            self._neighbours.clear()
        right_history = self._history(piece)
        is_reachable = right_history[-1][0] == piece
        allowed = is_reachable and (
            not prev_piece or self._stay_apart(self._history(prev_piece), right_history)
        )
        self._neighbours[sys.intern(prev_piece), sys.intern(piece)] = allowed
        return allowed

    def _stay_apart(
        self, left_history: list[tuple], right_history: list[tuple]
    ) -> bool:
        """Replay the merges of two adjacent pieces and check that none crosses their boundary.

        Ties are broken in favour of the leftmost merge.
        """
        scores, i, j = self._vocabulary.scores, 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = scores.get(tail + head, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > _NEG_INF:
                i += 1
            else:
                return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return ``(first symbol, last symbol, next merge score)`` for each BPE step of a piece."""
        if piece not in self._histories:
            scores = self._vocabulary.scores
            symbols = list(piece)
            steps = []
            while not steps or steps[-1][2] > _NEG_INF:
                merge_scores = [
                    scores.get(a + b, _NEG_INF) for a, b in pairwise(symbols)
                ] or [_NEG_INF]
                steps.append((symbols[0], symbols[-1], max(merge_scores)))
                best_index = merge_scores.index(max(merge_scores))
                symbols[best_index : best_index + 2] = [
                    "".join(symbols[best_index : best_index + 2])
                ]
            self._histories[piece] = steps
        return self._histories[piece]
