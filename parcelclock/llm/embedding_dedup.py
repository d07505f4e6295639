"""Near-duplicate detection for embeddings: a cosine similarity self-join by dual-tree traversal.

The upper levels of the tree are DataFrames. A node with more than ``cell_size`` vectors is
partitioned among a few centres. Each centre gets one child for the vectors within half the node's
radius and another for those outside it. Node pairs are expanded by joins, then pruned or marked as
fully linked using their covering radii, so large duplicate clusters need no pairwise comparison.
Each remaining pair of cells (a *tile*) goes to a task, which continues the traversal on in-memory
cover trees.

The result is exact. Pruning depends on the data: vectors with the same label that are spread evenly
over many dimensions must all be compared, in which case the cells only distribute that work.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.functions.evaluation import pushdown_barrier
from parcelclock.llm.batches import to_matrix
from parcelclock.llm.cover_tree import (
    MARGIN,
    CoverTree,
    chord_distance,
    find_linked_node_pairs,
)
from parcelclock.operators.columns import require_columns
from parcelclock.operators.graph import connected_components
from parcelclock.operators.joins import look_up, semi_join, skew_safe_join
from parcelclock.operators.ordering import top_n_per_group
from parcelclock.runtime import materialize, save_with_metrics

CELL_SIZE = 4096
_MAX_CENTRES = 16
_MAX_EXPONENT = 1023


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``,
    they have the same dimension, and they match on the ``within`` column, if given. ``n_links``
    counts a vector's direct links. ``component_id`` is the smallest ``vec_id`` in its connected
    component, and ``kept`` is true for the vector with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are rows with a null ``within`` value or id; a null id also gives a null component.
    Rows with the same id are deduplicated to the greatest valid vector and all receive its result.
    Other columns are ignored, and empty input returns no rows.
    """
    tiles, bulk_links = _build_candidate_tiles(
        vectors, threshold, within, cell_size, whole_nodes=True
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _count_links(tile, threshold),
        "vec_id long, n_links long, root long",
    )
    link_counts = materialize(reduce(DataFrame.unionByName, bulk_links, tile_links))
    edges = link_counts.select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))
    components = connected_components(edges.filter(F.col("src") != F.col("dst")))
    totals = (
        link_counts.drop("root")
        .unionByName(
            components.withColumnRenamed("node", "vec_id"), allowMissingColumns=True
        )
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    component_id = F.coalesce("root", "vec_id")
    return look_up(
        vectors.select(F.col("vec_id").cast("long")), totals, ["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return one ``low_id, high_id, cosine`` row per link counted by ``find_embedding_duplicates``.

    Every pair within a duplicate cluster is listed, so this suits data without large clusters.
    """
    tiles, _ = _build_candidate_tiles(
        vectors, threshold, within, cell_size, whole_nodes=False
    )
    return tiles.applyInArrow(
        _make_pair_lister(threshold), "low_id long, high_id long, cosine double"
    )


def _build_candidate_tiles(
    vectors: DataFrame,
    threshold: float,
    within: str | None,
    cell_size: int,
    *,
    whole_nodes: bool,
) -> tuple[GroupedData, list[DataFrame]]:
    """Return vectors grouped by candidate cell pair, and link counts of fully linked node pairs."""
    if not -1 <= threshold <= 1 - MARGIN or cell_size < 1:
        raise SettingsError(
            "the threshold must be a cosine below 1, and a cell must hold a vector"
        )
    points = materialize(_prepare_points(vectors, within))
    nodes = points.groupBy("node").agg(
        F.count("*").alias("size"), F.lit(2.0).alias("radius")
    )
    nodes, metrics = save_with_metrics(materialize, nodes, largest=F.max("size"))
    pairs = nodes.select(F.col("node").alias("left"), F.col("node").alias("right"))
    bulk_links = []
    while (metrics["largest"] or 0) > cell_size:
        points, nodes = _divide(points, nodes, cell_size)
        pairs = materialize(
            _candidate_child_pairs(pairs, nodes, float(chord_distance(threshold)))
        )
        if whole_nodes:
            bulk_links.append(_expand_fully_linked_pairs(points, pairs.filter("whole")))
            pairs = pairs.filter(~F.col("whole"))
        pairs = pairs.select(
            F.col("a.node").alias("left"), F.col("b.node").alias("right")
        )
        candidate_nodes = semi_join(nodes, _explode_pair_nodes(pairs), ["node"])
        nodes, metrics = save_with_metrics(
            materialize, candidate_nodes, largest=F.max("size")
        )
    tile_points = _explode_pair_nodes(pairs).join(
        points.select("node", "vec_id", "vector"), "node"
    )
    return tile_points.groupBy("left", "right"), bulk_links


def _prepare_points(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return ``node, vec_id, vector, norm`` rows, with one root node per label and dimension.

    Vectors are scaled by a power of two, which preserves cosines and avoids overflow or underflow
    when squaring.
    """
    require_columns(
        vectors, ["vec_id", "embedding", *filter(None, [within])], "the embeddings"
    )
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
        (F.col(within) if within else F.lit("")).cast("string").alias("label"),
    )
    max_abs = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    point = F.struct(
        F.concat_ws(":", F.hex("label"), F.size("vector")).alias("node"),
        "vector",
        F.pow(2.0, F.least(F.floor(F.log2(max_abs)), F.lit(_MAX_EXPONENT))).alias(
            "scale"
        ),
    )
    scaled = F.transform("point.vector", lambda x: x / F.col("point.scale"))
    return (
        typed_vectors.dropna()
        .filter(is_finite & (max_abs > 0))
        .groupBy("vec_id")
        .agg(F.max(point).alias("point"))
        .select(
            "point.node",
            "vec_id",
            scaled.alias("vector"),
            _l2_norm(scaled).alias("norm"),
        )
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _divide(
    points: DataFrame, nodes: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``nodes`` by one level, returning the reassigned points and the child nodes.

    A node that already fits in a cell gets a single child.
    """
    is_oversized = F.col("size") > cell_size
    points = points.select("node", "vec_id", "vector", "norm")
    sampled = top_n_per_group(
        points, ["node"], [F.xxhash64("node", "vec_id"), "vec_id"], _MAX_CENTRES
    )
    unit_vector = F.transform("vector", lambda x: x / F.col("norm")).alias("unit")
    parents = materialize(
        sampled.join(nodes.select("node", "size", "radius"), "node")
        .filter(
            F.col("place")
            <= F.when(is_oversized, 2 * F.col("size") / cell_size).otherwise(1)
        )
        .groupBy("node", "size", "radius")
        .agg(
            F.sort_array(F.collect_list(F.struct("vec_id", unit_vector))).alias(
                "centres"
            )
        )
    )

    def score_centre(centre: Column, index: Column) -> Column:
        """Build a sort key by distance, breaking ties by hash so identical vectors still split."""
        diffs = F.zip_with("vector", centre["unit"], lambda x, c: x / F.col("norm") - c)
        tiebreak = F.xxhash64("node", "vec_id", index)
        return F.struct(
            _l2_norm(diffs).alias("distance"),
            tiebreak.alias("lot"),
            index.alias("place"),
        )

    # Assign each centre to its outer child, so an otherwise empty ball does not become a cell.
    is_centre = F.col("centres")[F.col("place")]["vec_id"] == F.col("vec_id")
    is_outer = is_oversized & (is_centre | (F.col("distance") > F.col("radius") / 2))
    child_id = F.concat_ws("/", "node", 2 * F.col("place") + is_outer.cast("int"))
    points = materialize(
        points.join(parents, "node")
        .withColumn(
            "nearest",
            pushdown_barrier(F.array_min(F.transform("centres", score_centre))),
        )
        .select("*", "nearest.distance", "nearest.place")
        .withColumns({"parent": F.col("node"), "node": child_id})
        .select(*points.columns, "parent", "place", "distance")
    )
    children = points.groupBy("parent", "place", "node").agg(
        F.count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.min("vec_id").alias("first"),
    )
    with_centres = children.join(
        parents.select(F.col("node").alias("parent"), "centres"), "parent"
    )
    centre = F.col("centres")[F.col("place")]["unit"]
    return points, materialize(
        with_centres.withColumn("centre", centre).drop("centres", "place")
    )


def _candidate_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: float
) -> DataFrame:
    """Return child pairs ``a, b`` that may contain a link; ``whole`` flags fully linked pairs."""
    for side, name in (("left", "a"), ("right", "b")):
        child = F.struct("node", "size", "first", "radius", "centre").alias(name)
        pairs = pairs.join(children.select(F.col("parent").alias(side), child), side)
    diffs = F.zip_with("a.centre", "b.centre", lambda x, y: x - y)
    distance = F.col("distance")
    radii = F.col("a.radius") + F.col("b.radius") + MARGIN
    return (
        pairs.filter(
            (F.col("left") != F.col("right")) | (F.col("a.node") <= F.col("b.node"))
        )
        .withColumn("distance", pushdown_barrier(_l2_norm(diffs)))
        .filter(distance - radii <= max_distance)
        .select(
            *(F.col(name).dropFields("radius", "centre").alias(name) for name in "ab"),
            (distance + radii <= max_distance).alias("whole"),
        )
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("left", "right")))
    )


def _expand_fully_linked_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand fully linked node pairs into ``vec_id, n_links, root`` rows."""
    is_self_pair = F.col("a.node") == F.col("b.node")
    symmetric_pairs = pairs.select("a", "b").union(
        pairs.filter(~is_self_pair).select("b", "a")
    )
    link_counts = symmetric_pairs.groupBy(
        F.col("a.node").alias("node"), F.col("a.first").alias("root")
    ).agg(F.sum(F.col("b.size") - is_self_pair.cast("int")).alias("n_links"))
    members = skew_safe_join(points.select("node", "vec_id"), link_counts, ["node"])
    cross_node_edges = pairs.select("a.first", F.lit(0), "b.first")
    return members.select("vec_id", "n_links", "root").union(cross_node_edges)


def _build_cell_trees(tile: pa.Table) -> list[tuple[np.ndarray, CoverTree]]:
    """Return the vector ids and cover tree for each of a tile's one or two cells."""
    is_left = pc.equal(tile["node"], tile["left"])
    cells = [
        tile.filter(mask).sort_by("vec_id") for mask in (is_left, pc.invert(is_left))
    ]
    return [
        (c["vec_id"].to_numpy(), CoverTree(to_matrix(c["vector"])))
        for c in cells
        if len(c)
    ]


def _count_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and component ``root`` within a tile."""
    cells = _build_cell_trees(tile)
    (_, left), (right_ids, right) = cells[0], cells[-1]
    ids = np.concatenate([cell_ids for cell_ids, _ in cells])
    right_offset = len(ids) - len(right_ids)
    roots = np.arange(len(ids))
    left_counts = np.zeros_like(left.size)
    right_counts = np.zeros_like(right.size)
    for a, b, _ in find_linked_node_pairs(left, right, threshold):
        np.add.at(left_counts, a, right.size[b])
        np.add.at(right_counts, b, left.size[a])
        _union_sets(roots, left.centres(a), right.centres(b) + right_offset)
    n_links = np.zeros(len(ids), np.int64)
    for tree, counts, offset in (
        (left, left_counts, 0),
        (right, right_counts, right_offset),
    ):
        nodes = np.flatnonzero(counts)
        members, node_idx = tree.members(nodes)
        np.add.at(n_links, members + offset, counts[nodes][node_idx])
        _union_sets(roots, members + offset, tree.centres(nodes)[node_idx] + offset)
    if left is right:
        n_links = (
            n_links // 2 - 1
        )  # A self-join counts links twice and includes self-matches.
    return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each ``a, b`` pair in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _make_pair_lister(threshold: float) -> Callable:
    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _build_cell_trees(pa.Table.from_batches(batches))
        (left_ids, left), (right_ids, right) = cells[0], cells[-1]
        for a, b, cosines in find_linked_node_pairs(
            left, right, threshold, whole_nodes=False
        ):
            i = left_ids[left.centres(a)]
            j = right_ids[right.centres(b)]
            pairs = {
                "low_id": np.minimum(i, j),
                "high_id": np.maximum(i, j),
                "cosine": cosines,
            }
            yield pa.record_batch(pairs).filter((i < j) | (left is not right))

    return list_pairs
