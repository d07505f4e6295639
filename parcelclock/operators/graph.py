"""Iterative graph algorithms implemented as joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates the lineage and lets the job
survive executor loss. Only an iteration's aggregate metrics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.operators.joins import look_up, skew_safe_join
from parcelclock.runtime import checkpoint, materialize, save_with_metrics

BROADCAST_BYTES = 32 << 20
_BYTES_PER_NODE = 64


class Graph:
    """A weighted directed graph built from distinct ``src, dst`` string pairs with a ``weight``.

    ``nodes`` has one row per ``node`` with its total ``out_weight`` and ``in_weight``.
    """

    def __init__(self, edges: DataFrame):
        self.edges = checkpoint(edges.select("src", "dst", "weight"))
        endpoints = self.edges.unpivot("weight", ["src", "dst"], "end", "node")
        weight_sums = [
            F.sum(F.when(F.col("end") == endpoint, F.col("weight")).otherwise(0)).alias(
                name
            )
            for endpoint, name in (("src", "out_weight"), ("dst", "in_weight"))
        ]
        self.nodes, metrics = save_with_metrics(
            checkpoint,
            endpoints.groupBy("node").agg(*weight_sums),
            size=F.count("*"),
            bytes=F.sum(F.octet_length("node") + _BYTES_PER_NODE),
        )
        self.size = metrics["size"]
        self._nodes_fit = (metrics["bytes"] or 0) <= BROADCAST_BYTES

    def send(self, node_values: DataFrame) -> DataFrame:
        """Return a ``src, node, value`` message per edge: the source's ``value`` times the weight.

        If the measured node size is within the broadcast limit, the values are broadcast to avoid
        shuffling the edges. Otherwise both are shuffled, and the edges of a high-degree node are
        split across tasks.
        """
        src_values = node_values.select(F.col("node").alias("src"), "value")
        src_values = F.broadcast(src_values) if self._nodes_fit else src_values
        return skew_safe_join(self.edges, src_values, ["src"]).select(
            "src",
            F.col("dst").alias("node"),
            (F.col("value") * F.col("weight")).alias("value"),
        )

    def gather(self, state: DataFrame) -> DataFrame:
        """Add the sum of incoming messages as ``received`` to ``state`` (one row per node)."""
        messages = self.send(state).select("node", F.col("value").alias("received"))
        state_aggregates = [
            F.max(name).alias(name) for name in state.columns if name != "node"
        ]
        return (
            state.withColumn("received", F.lit(0.0))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(*state_aggregates, F.sum("received").alias("received"))
        )


def page_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return the nodes with their weighted PageRank as ``score``.

    Scores sum to 1, so the mass not received over edges is exactly the dangling-node and teleport
    mass. It can therefore be redistributed uniformly without an extra pass.
    """
    num_nodes = max(graph.size, 1)
    ranks = graph.nodes.withColumn("score", F.lit(1 / num_nodes))
    for _ in range(iterations):
        contributions = ranks.withColumn(
            "value", F.try_divide("score", "out_weight")
        ).drop("score")
        state, metrics = save_with_metrics(
            checkpoint, graph.gather(contributions), arrived=F.sum("received")
        )
        base_score = (1 - damping * (metrics["arrived"] or 0)) / num_nodes
        score = base_score + damping * F.col("received")
        ranks = state.select(*graph.nodes.columns, score.alias("score"))
    return ranks


def find_max_product_paths(graph: Graph, sources: DataFrame) -> DataFrame:
    """Find the path with the maximum product of weights to each node reachable from ``sources``.

    Weights must lie in (0, 1]. The result has ``node, value, previous``; ``previous`` is null for
    sources. Only nodes that improved in the last iteration send messages, and a tie never replaces
    an existing path, so following ``previous`` always leads back to a source.
    """
    state = sources.select(
        "node",
        F.lit(1.0).alias("value"),
        F.lit(False).alias("sent"),
        F.lit(None).alias("src"),
    )
    improved = True
    while improved:
        candidates = graph.send(state.filter(~F.col("sent"))).withColumn(
            "sent", F.lit(False)
        )
        best_paths = (
            candidates.unionByName(state.withColumn("sent", F.lit(True)))
            .groupBy("node")
            .agg(F.max(F.struct("value", "sent", "src")).alias("best"))
            .select("node", "best.*")
        )
        state, metrics = save_with_metrics(
            checkpoint, best_paths, improved=F.count_if(~F.col("sent"))
        )
        improved = metrics["improved"] > 0
    return state.select("node", "value", F.col("src").alias("previous"))


def solve_ridge(
    graph: Graph, targets: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve ``(out_weight + penalty) x + sum(weight * x of the neighbours) = target`` for ``x``.

    The graph must be symmetric. Uses the conjugate gradient method with a diagonal (Jacobi)
    preconditioner, in the variant of Chronopoulos and Gear (1989) that needs one pass per iteration.
    The matrix is diagonally dominant by ``penalty``, so the maximum absolute residual divided by
    ``penalty`` bounds the error of every ``x``. Iteration stops once that is within ``tolerance``.
    """
    x = F.col("x")
    residual = F.col("residual")
    preconditioned_residual = F.col("value")
    matvec_product = residual + F.col("received")
    state = graph.nodes.join(targets, "node").select(
        "node",
        (F.col("out_weight") + penalty).alias("diagonal"),
        F.col("target").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("x", "direction", "direction_product")),
    )
    prev_norm = alpha = None
    while True:
        state, metrics = save_with_metrics(
            checkpoint,
            graph.gather(state.withColumn("value", residual / F.col("diagonal"))),
            norm=F.sum(residual * preconditioned_residual),
            curvature=F.sum(matvec_product * preconditioned_residual),
            worst=F.max(F.abs(residual)),
        )
        if (metrics["worst"] or 0) <= tolerance * penalty:
            return state.select("node", x)
        norm = metrics["norm"]
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0.0))
        prev_norm = norm
        direction = preconditioned_residual + beta * F.col("direction")
        direction_product = matvec_product + beta * F.col("direction_product")
        state = state.select(
            "node",
            "diagonal",
            (residual - alpha * direction_product).alias("residual"),
            (x + alpha * direction).alias("x"),
            direction.alias("direction"),
            direction_product.alias("direction_product"),
        )


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the minimum node of its connected component as ``root``.

    ``links`` holds ``src, dst`` edges without self-loops. Components are computed separately for
    each ``scope`` group. Alternates the large-star and small-star steps of Kiveris et al. (2014), so
    the number of iterations grows only logarithmically with path length, and no component is ever
    collected into a single task.
    """
    endpoints = [
        F.greatest("src", "dst").alias("node"),
        F.least("src", "dst").alias("root"),
    ]
    edges = links.select(*scope, *endpoints).distinct()
    prev_metrics = None
    while True:
        checksum = F.bit_xor(F.xxhash64(*edges.columns))
        edges, metrics = save_with_metrics(
            materialize, edges, links=F.count("*"), checksum=checksum
        )
        if metrics == prev_metrics:
            roots = edges.select(*scope, F.col("root").alias("node"), "root").distinct()
            return edges.unionByName(roots)
        edges = _small_star(_large_star(edges, scope), scope)
        prev_metrics = metrics


def _min_neighbours(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    return links.groupBy(*scope, "node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links, scope).withColumnRenamed("node", "root")
    joined = look_up(links, min_neighbours, [*scope, "root"])
    return joined.select(*scope, "node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = look_up(links, _min_neighbours(links, scope), [*scope, "node"])
    return joined.select(
        *scope, node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
