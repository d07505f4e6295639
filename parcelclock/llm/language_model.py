"""Stupid-backoff scoring (Brants et al., 2007) as a hash join of n-grams with their counts.

1. *Explode.* Each block of documents emits its n-grams of all orders with their counts.
2. *Count and join.* The n-gram lists are hash-partitioned. Each partition aggregates them into its
   part of the count table, and joins that table back to the emitted n-grams.
3. *Sum.* Each block receives the counts of its n-grams and sums the log scores per document.

No task holds more than one partition of the model, and the model is not pruned. A block emits each
n-gram once, so frequent words cause no skew. The n-grams shuffled between a block and a partition
are packed into one row, at about five bytes each. If the duplicates of a row would overflow its
block, the row is shuffled once, with a repeat count.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.functions.numbers import total
from parcelclock.llm.batches import run_sums, count_sorted_values
from parcelclock.llm.golomb import (
    COUNTS_TYPE,
    RUN_TYPE,
    FingerprintSpace,
    decode_counts,
    decode_runs,
    encode_counts,
)
from parcelclock.llm.tables import select_texts
from parcelclock.llm.words import TokenizedTexts, word_count
from parcelclock.runtime import choose_task_count

BLOCK_WORDS = 1_000_000

# N-grams are keyed by fingerprint. About one in 2 ** _EXTRA_HASH_BITS collides and shares a count.
_EXTRA_HASH_BITS = 25
_UNSEEN_COUNT = 0.5
_NO_BLOCK = -1
_MAX_TASK_WAVES = 4
_REPEATS_PER_PIECE = 100_000

_NGRAMS_SCHEMA = f"block int, partition int, ngrams {RUN_TYPE}, counts {COUNTS_TYPE}"
_SCORES_SCHEMA = "doc_id long, n_words long, n_backoffs long, n_unseen long, log_score double, repeats long"


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    penalty: float = 0.4,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id, n_words, n_backoffs, n_unseen, log_score, perplexity`` per row of ``docs``.

    A word's score is the relative frequency of the longest known n-gram that ends with it (up to
    ``order`` words, ASCII-lowercased), multiplied by ``penalty`` for each backoff step. An unseen
    word counts as half an occurrence. ``log_score`` is the sum of the natural logarithms, and
    ``perplexity`` is ``exp(-log_score / n_words)``.

    Counts come from the whole of ``corpus``. If it is omitted, scoring is leave-one-out: each row
    uses the counts of all *other* rows of ``docs``. A row never contributes to its own score, but
    duplicate texts and repeated rows do.

    Texts are never truncated. A text that is null or has no words gets a log score of 0 and a null
    perplexity. Ids are passed through and may be null or duplicated. Other columns are ignored, and
    an empty input returns no rows.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise SettingsError(
            "the order must be 1 or more, and the penalty must lie in (0, 1]"
        )
    doc_blocks = _Blocks.of(docs, block_words)
    corpus_blocks = doc_blocks if corpus is None else _Blocks.of(corpus, block_words)
    max_ngrams = order * max(doc_blocks.words, corpus_blocks.words)
    space = FingerprintSpace.holding(
        max_ngrams, _EXTRA_HASH_BITS, max(doc_blocks.count, corpus_blocks.count)
    )
    model = _ModelParams(
        space, order, penalty, corpus_blocks.words, leave_out=corpus is None
    )

    ngrams = doc_blocks.groups.applyInArrow(
        lambda block: model.explode(block, scored=True), _NGRAMS_SCHEMA
    )
    if corpus is not None:
        ngrams = ngrams.union(
            corpus_blocks.groups.applyInArrow(
                lambda block: model.explode(block, scored=False), _NGRAMS_SCHEMA
            )
        )
    joined = _group_round_robin(ngrams, "partition", space.owners).applyInArrow(
        _count_and_join, f"block int, partition int, elsewhere {COUNTS_TYPE}"
    )
    scores = doc_blocks.groups.cogroup(
        _group_round_robin(joined, "block", doc_blocks.count)
    ).applyInArrow(
        lambda block, counts: model.sum_scores(block, counts), _SCORES_SCHEMA
    )
    scores = (
        _explode_repeats(scores) if doc_blocks.collapsed else scores.drop("repeats")
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


@dataclass(frozen=True)
class _Blocks:
    """Documents partitioned into ``count`` groups by content hash, so reruns are deterministic.

    ``repeats`` is the number of extra copies of a row, which is 0 unless rows were ``collapsed``.
    """

    groups: GroupedData
    count: int
    words: int
    collapsed: bool

    @classmethod
    def of(cls, docs: DataFrame, block_words: int) -> "_Blocks":
        texts = select_texts(docs)
        row_hash = F.xxhash64("doc_id", "text")
        overflows_block = (F.col("rows") > 1) & (
            F.col("rows") + F.col("words") > block_words
        )
        num_rows, num_words, collapsed = (
            texts.select(row_hash.alias("lot"), word_count("text").alias("words"))
            .groupBy("lot")
            .agg(F.count("*").alias("rows"), F.sum("words").alias("words"))
            .agg(total("rows"), total("words"), F.count_if(overflows_block) > 0)
            .first()
        )
        if collapsed:
            texts = texts.groupBy("doc_id", "text").agg(
                (F.count("*") - 1).alias("repeats")
            )
        else:
            texts = texts.withColumn("repeats", F.lit(0).cast("long"))
        num_blocks = max(
            choose_task_count(docs.sparkSession),
            math.ceil((num_words + num_rows) / block_words),
        )
        assigned = texts.withColumn(
            "block", F.pmod(row_hash, F.lit(num_blocks)).cast("int")
        )
        return cls(
            _group_round_robin(assigned, "block", num_blocks),
            num_blocks,
            num_words,
            collapsed,
        )


def _explode_repeats(rows: DataFrame) -> DataFrame:
    """Expand each row into ``repeats + 1`` copies, in chunks that are spread across tasks."""
    chunk_starts = F.sequence(F.lit(0), "repeats", F.lit(_REPEATS_PER_PIECE))
    copy_indices = F.sequence(
        "first", F.least("repeats", F.col("first") + _REPEATS_PER_PIECE - 1)
    )
    return (
        rows.withColumn("first", F.explode(chunk_starts))
        .repartition(choose_task_count(rows.sparkSession), "first", *rows.columns)
        .withColumn("copy", F.explode(copy_indices))
        .drop("repeats", "first", "copy")
    )


def _group_round_robin(rows: DataFrame, group_col: str, count: int) -> GroupedData:
    """Assign ``count`` groups to tasks round-robin. The session, not the corpus, caps the tasks."""
    num_tasks = min(count, _MAX_TASK_WAVES * choose_task_count(rows.sparkSession))
    return rows.repartitionById(num_tasks, group_col).groupBy(group_col)


def _count_and_join(lists: pa.Table) -> pa.Table:
    """Build one partition of the count table, and return the n-gram counts for each block.

    A block already has its local counts, so it is sent only the external ones, which are mostly 0.
    """
    ngrams, sizes = decode_runs(lists["ngrams"].combine_chunks())
    counts = decode_counts(lists["counts"].combine_chunks())
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    count_table = np.bincount(ngram_ids, weights=counts).astype(np.int64)
    external_counts = encode_counts(count_table[ngram_ids] - counts, sizes)
    responses = lists.select(["block", "partition"]).append_column(
        "elsewhere", external_counts
    )
    return responses.filter(pc.not_equal(responses["block"], _NO_BLOCK))


@dataclass(frozen=True)
class _ModelParams:
    """The model parameters that a task needs in addition to the n-gram counts."""

    space: FingerprintSpace
    order: int
    penalty: float
    total_words: int
    leave_out: bool

    def explode(self, block: pa.Table, scored: bool) -> pa.Table:
        """Return a block's distinct n-grams and their partial counts, as one row per partition.

        Counts from the ``repeats`` of its rows are emitted separately, under ``_NO_BLOCK``.
        """
        words, fingerprints, is_complete = self._ngrams(block)
        ngrams, counts = count_sorted_values(np.sort(fingerprints[is_complete]))
        block_id = block["block"][0].as_py() if scored else _NO_BLOCK
        is_counted = self.leave_out or not scored
        tables = [self._by_partition(block_id, ngrams, counts * is_counted)]
        repeats = np.broadcast_to(
            block["repeats"].to_numpy()[words.rows], is_complete.shape
        )
        is_repeated = is_complete & (repeats > 0)
        if is_counted and is_repeated.any():
            ngrams, ngram_ids = np.unique(
                fingerprints[is_repeated], return_inverse=True
            )
            counts = np.bincount(ngram_ids, weights=repeats[is_repeated]).astype(
                np.int64
            )
            tables.append(self._by_partition(_NO_BLOCK, ngrams, counts))
        return pa.concat_tables(tables)

    def sum_scores(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block's documents, given the counts of its n-grams outside the block."""
        words, fingerprints, is_complete = self._ngrams(block)
        rows = np.broadcast_to(words.rows, is_complete.shape)[is_complete]
        counts = np.zeros(is_complete.shape, np.int64)
        counts[is_complete] = self._look_up(fingerprints[is_complete], rows, responses)

        # An n-gram is never more frequent than its suffix, so the matched orders are contiguous.
        matched_order = (counts > 0).sum(axis=0)
        positions = np.arange(len(words.rows))
        corpus_words = np.maximum(self.total_words - self.leave_out * words.counts, 1)[
            words.rows
        ]
        ngram_counts = np.where(
            matched_order > 0, counts[matched_order - 1, positions], _UNSEEN_COUNT
        )
        context_counts = np.where(
            matched_order > 1,
            counts[np.maximum(matched_order - 2, 0), positions - 1],
            corpus_words,
        )
        backoffs = is_complete.sum(axis=0) - np.maximum(matched_order, 1)
        log_scores = np.log(ngram_counts / context_counts) + backoffs * math.log(
            self.penalty
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_backoffs": run_sums(backoffs, words.counts),
                "n_unseen": run_sums(matched_order == 0, words.counts),
                "log_score": np.bincount(words.rows, log_scores, len(block)).astype(
                    float
                ),
                "repeats": block["repeats"],
            }
        )

    def _by_partition(
        self, block: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        partitions, sizes, runs = self.space.encode(ngrams)
        return pa.table(
            {
                "block": np.full(len(partitions), block, np.int32),
                "partition": partitions.astype(np.int32),
                "ngrams": runs,
                "counts": encode_counts(counts, sizes),
            }
        )

    def _ngrams(self, block: pa.Table) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the words, the fingerprints by order and position, and a mask of complete n-grams."""
        words = TokenizedTexts(pc.ascii_lower(block["text"].combine_chunks()))
        hashes = np.stack(list(words.ngram_hashes(self.order)))
        is_complete = words.places() >= np.arange(self.order)[:, None]
        return words, self.space.fingerprints(hashes), is_complete

    def _look_up(
        self, ngrams: np.ndarray, rows: np.ndarray, responses: pa.Table
    ) -> np.ndarray:
        """Return each n-gram's corpus count, excluding its document in ``rows`` if ``leave_out``."""
        if not len(ngrams):
            return ngrams
        _, ngram_ids, block_counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        external_counts = decode_counts(
            responses.sort_by("partition")["elsewhere"].combine_chunks()
        )
        if not self.leave_out:
            return external_counts[ngram_ids]
        _, doc_ngram_ids, doc_counts = np.unique(
            rows << 32 | ngram_ids, return_inverse=True, return_counts=True
        )
        return (external_counts + block_counts)[ngram_ids] - doc_counts[doc_ngram_ids]
