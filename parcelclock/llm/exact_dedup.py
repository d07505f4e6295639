"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders et al., 2013).

1. Each partition sorts short fingerprints of its texts, splits them by range and sends each range,
   Golomb-coded, to the reducer that owns it. Fingerprints are deduplicated before they are sent.
2. Each reducer responds with a bitmap of the fingerprints that another partition also sent.
3. Only the flagged rows, and those repeated within their partition, are *candidates*. Their texts
   are shuffled and compared byte by byte, so a fingerprint collision never merges distinct texts.

Candidates are selected by a join on ``doc_id``. The join shuffles no other text if the candidates
are few enough to be broadcast, or at any size if the table is bucketed by ``doc_id``.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.llm.batches import (
    to_list_array,
    run_sums,
    starts_of,
    count_sorted_values,
)
from parcelclock.llm.golomb import (
    BITMAP_TYPE,
    RUN_TYPE,
    FingerprintSpace,
    decode_runs,
    encode_bitmaps,
)
from parcelclock.llm.tables import materialise_for_join, select_texts
from parcelclock.runtime import materialize, choose_task_count, save_with_metrics

# About one unique text in 2 ** EXTRA_HASH_BITS is a false positive and is shuffled unnecessarily.
EXTRA_HASH_BITS = 16
_FINGERPRINTS_PER_REDUCER = 2_000_000
_BATCHES_PER_MAPPER = 200

Normaliser = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Normaliser | None = None,
    spare_bits: int = EXTRA_HASH_BITS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Texts of any length are duplicates if they are identical, after applying ``normalise`` if given.
    A null text is treated as empty. Exactly one row per duplicate group is ``kept``, even if whole
    rows are repeated: one with the largest ``doc_id``, with null ids ranked lowest. Other columns
    are ignored, and an empty input returns no rows.
    """
    texts = select_texts(docs).withColumn("text", _dedup_key(F.col("text"), normalise))
    digest = F.sha2("text", 256).alias("text_sha256")
    digests, metrics = save_with_metrics(
        materialize, texts.select("doc_id", digest), size=F.count("*")
    )
    candidates = _find_duplicate_candidates(
        digests, F.col("text_sha256"), metrics["size"], spare_bits
    )
    unique = _exclude_candidates(digests, candidates).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    # Pre-aggregate each duplicate group by sender, so only the partial aggregates are combined.
    partial_groups = materialize(
        _select_candidates(texts, candidates)
        .groupBy("text", "sender")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id")), asc=False)["doc_id"].alias(
                "ids"
            )
        )
        .select("*", digest, F.col("ids")[0].alias("top"), F.size("ids").alias("size"))
    )
    text_window = Window.partitionBy("text")
    groups = partial_groups.select(
        F.struct("top", "sender", "text_sha256").alias("piece"),
        F.max(F.struct("top", "sender", "text_sha256"))
        .over(text_window)
        .alias("winner"),
        F.sum("size").over(text_window).alias("group_size"),
    )
    verified = (
        partial_groups.select(
            F.struct("top", "sender", "text_sha256").alias("piece"), "ids"
        )
        .join(groups, "piece")
        .select(
            "piece",
            "winner",
            "group_size",
            F.posexplode("ids").alias("place", "doc_id"),
        )
        .select(
            "doc_id",
            F.col("winner.top").alias("keep_id"),
            "group_size",
            ((F.col("piece") == F.col("winner")) & (F.col("place") == 0)).alias("kept"),
            "piece.text_sha256",
        )
    )
    return verified.unionByName(unique)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Normaliser | None = None,
    spare_bits: int = EXTRA_HASH_BITS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    texts = select_texts(docs)
    dedup_key = _dedup_key(F.col("text"), normalise)
    candidates = _find_duplicate_candidates(texts, dedup_key, texts.count(), spare_bits)
    deduplicated = (
        _select_candidates(
            docs.select("doc_id", F.struct("*").alias("row")), candidates
        )
        .groupBy(_dedup_key(F.col("row.text"), normalise))
        .agg(F.max_by("row", F.struct("doc_id")).alias("row"))
    )
    return _exclude_candidates(docs, candidates).union(deduplicated.select("row.*"))


def _dedup_key(text: Column, normalise: Normaliser | None) -> Column:
    return F.coalesce(normalise(text) if normalise else text, F.lit(""))


def _select_candidates(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate rows of ``df`` with their ``sender``. Null ids are always candidates."""
    joined = df.join(candidates, df["doc_id"] == candidates["key"], "left")
    return joined.filter(F.col("key").eqNullSafe(F.col("doc_id")))


def _exclude_candidates(df: DataFrame, candidates: DataFrame) -> DataFrame:
    unmatched = df.join(candidates, df["doc_id"] == candidates["key"], "left_anti")
    return unmatched.filter(F.col("doc_id").isNotNull())


def _find_duplicate_candidates(
    df: DataFrame, content: Column, num_rows: int, spare_bits: int
) -> DataFrame:
    """Return the id (as ``key``) and ``sender`` of each row whose ``content`` may be duplicated."""
    num_reducers = max(
        choose_task_count(df.sparkSession), -(-num_rows // _FINGERPRINTS_PER_REDUCER)
    )
    space = FingerprintSpace.holding(num_rows, spare_bits, num_reducers)
    key = F.coalesce(
        F.col("doc_id").cast("long"), F.lit(-1)
    )  # At worst one false positive.
    hashes = df.select(key.alias("key"), F.xxhash64(content).alias("hash"))
    # Materialise so that the bitmaps stay aligned with their key lists even if tasks are retried.
    messages = materialize(
        hashes.mapInArrow(
            partial(_encode_fingerprint_messages, space),
            f"sender long, owner long, run {RUN_TYPE}, keys array<long>, repeats array<long>",
        )
    )
    bitmaps = (
        messages.select("sender", "owner", "run")
        .groupBy("owner")
        .applyInArrow(
            _build_collision_bitmaps, f"sender long, owner long, bitmap {BITMAP_TYPE}"
        )
    )
    bitmap = F.col("bitmap")
    flagged_keys = F.filter(
        "keys", lambda _, i: F.getbit(bitmap[F.shiftright(i, 3)], i % 8) == 1
    )
    keys_with_bitmaps = messages.select("sender", "owner", "keys").join(
        bitmaps, ["sender", "owner"]
    )
    candidates = keys_with_bitmaps.select(
        "sender", F.explode(flagged_keys).alias("key")
    ).union(messages.select("sender", F.explode("repeats")))
    return materialise_for_join(
        candidates.groupBy("key").agg(F.min("sender").alias("sender"))
    )


def _encode_fingerprint_messages(
    space: FingerprintSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one message per sender and reducer. ``keys`` and ``repeats`` are not sent to it."""
    sender_ids = count(TaskContext.get().partitionId() << 24)
    while chunk := list(islice(batches, _BATCHES_PER_MAPPER)):
        table = pa.Table.from_batches(chunk)
        fingerprints = space.fingerprints(table["hash"].to_numpy())
        order = np.argsort(fingerprints)
        keys = table["key"].to_numpy()[order]
        distinct, counts = count_sorted_values(fingerprints[order])
        owners, sizes, runs = space.encode(distinct)
        is_repeated = counts > 1
        repeats = to_list_array(
            keys[np.repeat(is_repeated, counts)], run_sums(counts * is_repeated, sizes)
        )
        yield pa.record_batch(
            {
                "sender": np.full(len(owners), next(sender_ids)),
                "owner": owners,
                "run": runs,
                "keys": to_list_array(keys[starts_of(counts)], sizes),
                "repeats": repeats,
            }
        )


def _build_collision_bitmaps(messages: pa.Table) -> pa.Table:
    """Return a bitmap for each message that shares a fingerprint with another message."""
    fingerprints, sizes = decode_runs(messages["run"].combine_chunks())
    _, inverse, sender_counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    is_shared = sender_counts[inverse] > 1
    responses = messages.drop_columns("run").append_column(
        "bitmap", encode_bitmaps(is_shared, sizes)
    )
    return responses.filter(run_sums(is_shared, sizes) > 0)
