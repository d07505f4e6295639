"""Fuzzy matching by edit distance, with exact results and no cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a query
within that distance equals the reference outside some pair of segments. Both sides are keyed by a
hash of what remains after masking such a pair, and an equi-join on these signatures finds every
match. Strings of up to ``NUM_SEGMENTS`` characters have one character per segment, so they yield no
false-positive candidates, even when thousands share a prefix. Longer strings get longer segments
rather than more signatures.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.runtime import materialize

NUM_SEGMENTS = 16


def find_nearest_texts(
    queries: DataFrame, references: DataFrame, column: str
) -> DataFrame:
    """Find the nearest reference strings for each query, up to an edit distance of two.

    Both inputs must hold distinct strings in ``column`` and have none in common. The result has the
    minimum ``distance``, the number of ``candidates`` at that distance and the first in sort order
    as ``suggestion``. Distance two yields far more matches, so it is searched only for queries with
    no match at distance one.
    """
    one_edit_matches = materialize(
        _match_at_distance(queries, references, column, distance=1)
    )
    unmatched = materialize(
        queries.select(column).join(one_edit_matches, column, "left_anti")
    )
    return one_edit_matches.unionByName(
        _match_at_distance(unmatched, references, column, distance=2)
    )


def _match_at_distance(
    queries: DataFrame, references: DataFrame, column: str, distance: int
) -> DataFrame:
    # Each length delta is query minus reference length: (in the first masked segment, in total).
    offsets = range(-distance, distance + 1)
    length_deltas = [
        (a, a + b) for a in offsets for b in offsets if abs(a) + abs(b) <= distance
    ]
    if distance == 1:
        length_deltas = [(0, delta) for delta in offsets]
    query_signatures = _build_signatures(
        queries.select(column), column, distance, length_deltas
    )
    reference_signatures = _build_signatures(
        references.select(F.col(column).alias("_known")), "_known", distance, [(0, 0)]
    )
    return (
        query_signatures.join(reference_signatures, "_signature")
        .select(column, "_known")
        .distinct()
        .filter(F.levenshtein(column, "_known", distance) == distance)
        .groupBy(column)
        .agg(
            F.min("_known").alias("suggestion"),
            F.lit(distance).alias("distance"),
            F.count("*").alias("candidates"),
        )
    )


def _build_signatures(
    texts: DataFrame, column: str, distance: int, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash the unmasked text for each assumed length delta and combination of masked segments."""
    text = F.col(column)
    shift = F.col("_growth")[0]
    reference_length = F.col("_length")
    segment_count = F.greatest(
        F.least(reference_length, F.lit(NUM_SEGMENTS)), F.lit(distance)
    )
    mask_ids = [
        mask[0] * NUM_SEGMENTS + mask[-1]
        for mask in combinations(range(NUM_SEGMENTS), distance)
    ]
    first_masked = (F.col("_mask") / NUM_SEGMENTS).cast("int")
    last_masked = F.col("_mask") % NUM_SEGMENTS

    def segment_start(segment: Column) -> Column:
        return (segment.cast("bigint") * reference_length / segment_count).cast("int")

    signature = F.xxhash64(
        reference_length,
        "_mask",
        F.left(text, segment_start(first_masked)),
        F.substr(
            text,
            segment_start(first_masked + 1) + shift + 1,
            segment_start(last_masked) - segment_start(first_masked + 1),
        ),
        F.right(text, reference_length - segment_start(last_masked + 1)),
    )
    return (
        texts.withColumn(
            "_growth", F.explode(F.lit([list(delta) for delta in length_deltas]))
        )
        .withColumn("_length", F.length(text) - F.col("_growth")[1])
        .withColumn("_mask", F.explode(F.lit(mask_ids)))
        .filter((reference_length >= 0) & (last_masked < segment_count))
        .select(text, signature.alias("_signature"))
    )
