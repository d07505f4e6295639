"""Near-duplicate detection with tensored MinHash LSH (Andoni and Indyk, 2006; Christiani, 2019).

Each distinct shingle set gets two small collections of half keys, and each left/right pair is the
key for one hash table. By default, 72 minhashes therefore cover 144 tables, where independent
bands would need 864.

Buckets with the same minimum document id, their *leader*, form a *candidate group*. Each group is
sent to one task, which compares the full shingle sets and returns only enough edges to connect the
matches; candidate pairs are never materialised. A group too large for one task is first verified
chunk by chunk, which is enough to merge a large cluster of near duplicates. Documents outside the
group's largest component are then compared with all its chunks, so no candidate is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.llm.batches import make_sliced_udf
from parcelclock.llm.minhash import SKETCH_TYPE, SimilarityConfig
from parcelclock.llm.tables import materialise_for_join, select_texts
from parcelclock.operators.graph import connected_components
from parcelclock.operators.joins import look_up
from parcelclock.runtime import materialize, choose_task_count, save_with_metrics

# Approximate shingles per chunk. A fixed cost per document also bounds the documents per chunk.
MAX_CHUNK_COST = 250_000
_COST_PER_DOCUMENT = 250
_KEYS_PER_TASK = 2_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    piece_load: int = MAX_CHUNK_COST,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, kept`` per input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. Texts are never truncated, and the similarity threshold is inclusive. Texts
    that are null or have no words match nothing. Rows with a null id also match nothing and are
    kept with a null component. Rows with the same id are treated as one document, which matches if
    any of its rows does. Other columns are ignored, and empty input produces no rows.
    """
    texts = select_texts(docs)
    sketch = make_sliced_udf(similarity.sketch, SKETCH_TYPE)("text").alias("sketch")
    sketches = materialize(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
    has_id = F.col("doc_id").isNotNull()
    distinct_sketches, metrics = save_with_metrics(
        materialize,
        sketches.filter(has_id & (F.col("n_shingles") > 0))
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "left", "right")).alias("first"))
        .select("digest", "first.*"),
        keys=F.count("*") * similarity.halves**2,
    )
    members = _build_candidate_groups(distinct_sketches, metrics["keys"])
    components = _find_connected_components(texts, members, similarity, piece_load)
    digest_components = distinct_sketches.join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")
    )
    component_id = F.when(has_id, F.coalesce("component", "doc_id"))
    return look_up(
        sketches.drop("left", "right"), digest_components, ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicates = find_near_duplicates(docs, similarity).filter(~F.col("kept"))
    duplicate_ids = materialise_for_join(duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_candidate_groups(sketches: DataFrame, key_count: int) -> DataFrame:
    """Return ``leader, doc_id, load`` for each document that shares an LSH bucket with another."""
    cost = (F.col("n_shingles") + _COST_PER_DOCUMENT).alias("load")
    num_partitions = max(
        choose_task_count(sketches.sparkSession), key_count // _KEYS_PER_TASK
    )
    bucket_keys = (
        sketches.repartition(num_partitions, "doc_id")
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select(F.xxhash64("left", "right").alias("key"), "doc_id", cost)
    )
    buckets = bucket_keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    return materialize(bucket_keys.join(shared_buckets, "key").drop("key").distinct())


def _find_connected_components(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig, piece_load: int
) -> DataFrame:
    """Return ``doc_id, component`` for each member of a candidate group."""
    texts = _join_member_texts(texts, members)

    def merge_components(components: DataFrame, assignments: DataFrame) -> DataFrame:
        assignments = materialise_for_join(
            assignments.withColumn("tile", F.explode("tiles")).drop("tiles")
        )
        tiles = (
            texts.join(assignments, "doc_id").drop("doc_id").groupBy("leader", "tile")
        )
        edges = tiles.applyInArrow(
            lambda tile: similarity.link(tile), "src long, dst long"
        )
        roots = connected_components(edges).withColumnRenamed("node", "component")
        with_roots = look_up(components, roots, ["component"])
        return with_roots.select(
            "doc_id", F.coalesce("root", "component").alias("component")
        )

    chunk_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("load") / piece_load).alias("pieces")
    )
    oversized_groups, metrics = save_with_metrics(
        materialize, chunk_counts.filter(F.col("pieces") > 1), size=F.count("*")
    )
    singletons = texts.select("doc_id", F.col("doc_id").alias("component")).distinct()
    components = merge_components(
        singletons, _assign_tiles_by_chunk(members, oversized_groups)
    )
    if not metrics["size"]:
        return components
    components = materialize(components)
    oversized_members = materialize(
        members.join(oversized_groups, "leader", "left_semi").join(components, "doc_id")
    )
    return merge_components(
        components, _assign_cross_chunk_tiles(oversized_members, piece_load)
    )


def _join_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members' rows, deduplicated because repeats would all land in the same tile."""
    member_ids = materialise_for_join(members.select("doc_id").distinct())
    texts, metrics = save_with_metrics(
        materialize, texts.join(member_ids, "doc_id", "left_semi"), size=F.count("*")
    )
    return (
        materialize(texts.distinct()) if metrics["size"] > member_ids.count() else texts
    )


def _hash_to_chunk(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_chunks)


def _assign_tiles_by_chunk(
    members: DataFrame, oversized_groups: DataFrame
) -> DataFrame:
    """Assign each member to one of its group's ``tiles``, and replicate the leader to all tiles."""
    num_chunks = F.coalesce("pieces", F.lit(1))
    leader_tiles = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), num_chunks - 1)
    )
    return members.join(oversized_groups, "leader", "left").select(
        "leader",
        "doc_id",
        F.col("doc_id").alias("component"),
        leader_tiles.otherwise(F.array(_hash_to_chunk(num_chunks))).alias("tiles"),
    )


def _assign_cross_chunk_tiles(members: DataFrame, piece_load: int) -> DataFrame:
    """Assign ``tiles`` that pair each chunk outside the largest component with all other chunks."""
    layouts = (
        members.groupBy("leader", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("core"),
            F.ceil(F.max("load") / piece_load).alias("core_pieces"),
            F.ceil((F.sum("load") - F.max("load")) / piece_load).alias("stray_pieces"),
        )
    )
    non_core_chunks = F.col("stray_pieces")
    core_chunks = F.col("core_pieces")
    is_non_core = F.col("component") != F.col("core")
    chunk_id = F.when(is_non_core, _hash_to_chunk(non_core_chunks)).otherwise(
        non_core_chunks + _hash_to_chunk(core_chunks)
    )
    paired_chunk_ids = F.sequence(
        F.lit(0),
        F.when(is_non_core, non_core_chunks + core_chunks).otherwise(non_core_chunks)
        - 1,
    )
    tiles = F.transform(
        F.array_remove(paired_chunk_ids, chunk_id),
        lambda other_id: F.least(chunk_id, other_id) * (non_core_chunks + core_chunks)
        + F.greatest(chunk_id, other_id),
    )
    unresolved_members = members.join(
        materialize(layouts.filter(non_core_chunks > 0)), "leader"
    )
    return unresolved_members.select(
        "leader", "doc_id", "component", tiles.alias("tiles")
    )
