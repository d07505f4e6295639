"""Test graph jobs against dense, single-machine reference implementations."""

from collections import Counter

import numpy as np
import pytest

from parcelclock.network import jobs
from parcelclock.operators import graph
from tests.support import assert_same_rows, sql_rows

INTERCITY_LEGS_SQL = "FROM current_perf WHERE origin_city <> dest_city"


def test_delay_clusters_match_disjoint_set_union(spark, data_dir):
    query = f"SELECT date_trunc('week', day)::DATE, origin_city, dest_city {INTERCITY_LEGS_SQL} AND gap_pct < -30"
    clusters = {}
    for week, a, b in sql_rows(data_dir, query):
        merged = clusters.get((week, a), {a}) | clusters.get((week, b), {b})
        clusters |= {(week, city): merged for city in merged}
    expected = [(*key, min(cities), len(cities)) for key, cities in clusters.items()]
    assert_same_rows(jobs.delay_clusters(spark, data_dir), expected)


def test_long_chain_is_single_connected_component(spark):
    edges_df = spark.createDataFrame(
        [(n, n + 1) for n in range(300)], "src int, dst int"
    )
    assert_same_rows(graph.connected_components(edges_df), [(n, 0) for n in range(301)])


def test_delay_rank_matches_pagerank_power_iteration(spark, data_dir):
    query = f"SELECT dest_city, origin_city, impact_qty {INTERCITY_LEGS_SQL} AND impact_qty > 0"
    edges = sql_rows(data_dir, query)
    cities = sorted({city for edge in edges for city in edge[:2]})
    n_cities = len(cities)
    weights = np.zeros((n_cities, n_cities), dtype=int)
    for src, dst, weight in edges:
        weights[cities.index(src), cities.index(dst)] += weight
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(n_cities, 1 / n_cities)
            for row in weights
        ]
    )
    scores = np.full(n_cities, 1 / n_cities)
    for _ in range(20):
        scores = 0.15 / n_cities + 0.85 * scores @ transitions
    expected = zip(cities, weights.sum(axis=0).tolist(), scores.tolist(), strict=True)
    assert_same_rows(jobs.city_delay_rank(spark, data_dir), expected, tolerance=1e-12)


def test_most_reliable_relay_matches_bellman_ford(spark, data_dir):
    rows = sql_rows(
        data_dir,
        f"""SELECT origin_city, dest_city, avg(attainment_pct) / 100, count(*) {INTERCITY_LEGS_SQL}
            AND attainment_pct > 0 AND attainment_pct <= 100 GROUP BY ALL""",
    )
    edge_weights = {(a, b): reliability for a, b, reliability, _ in rows}
    traffic = sum((Counter({a: days}) for a, _, _, days in rows), Counter())
    source = min(traffic, key=lambda city: (-traffic[city], city))
    best = {source: 1.0}
    for _ in traffic:
        for (a, b), reliability in edge_weights.items():
            if a in best:
                best[b] = max(best.get(b, 0), best[a] * reliability)

    result = jobs.most_reliable_relay(spark, data_dir).collect()
    expected = [
        (c, source, best[c], edge_weights.get((source, c))) for c in best if c != source
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for city, _, path_reliability, _, predecessor in result:
        assert best[predecessor] * edge_weights[predecessor, city] == pytest.approx(
            path_reliability
        )


def test_predecessors_lead_to_source_despite_unit_weight_cycles(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 0)
    edges = [(a, b, 1.0) for a, b in ["ax", "xy", "yz", "zx", "za", "qa"]]
    cyclic_graph = graph.Graph(
        spark.createDataFrame(edges, "src string, dst string, weight double")
    )
    paths_df = graph.find_max_product_paths(
        cyclic_graph, spark.createDataFrame([("a",)], "node string")
    )
    assert_same_rows(
        paths_df, [("a", 1.0, None), ("x", 1.0, "a"), ("y", 1.0, "x"), ("z", 1.0, "y")]
    )


def test_city_effects_match_closed_form_ridge_regression(spark, data_dir):
    pairs = sql_rows(
        data_dir,
        """SELECT origin_city, dest_city, avg(attainment_pct) FROM current_perf
           WHERE origin_city NOT NULL AND dest_city NOT NULL AND attainment_pct BETWEEN 0 AND 100
           GROUP BY ALL""",
    )
    endpoints = [
        {("origin", origin), ("destination", dest)} for origin, dest, _ in pairs
    ]
    nodes = sorted(set().union(*endpoints))
    design = np.array(
        [[node in pair for node in nodes] for pair in endpoints], dtype=int
    )
    rates = np.array([rate for *_, rate in pairs])
    normal_matrix = design.T @ design + 5 * np.eye(len(nodes))
    adjusted_rates = rates.mean() + np.linalg.solve(
        normal_matrix, design.T @ (rates - rates.mean())
    )
    node_stats = zip(
        nodes, design.sum(axis=0).tolist(), adjusted_rates.tolist(), strict=True
    )
    expected = [(*node, count, rate) for node, count, rate in node_stats]
    assert_same_rows(jobs.origin_destination_effects(spark, data_dir), expected)
