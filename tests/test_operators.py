"""Test distributed operators against naive single-machine reference implementations."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from parcelclock.operators import hot_keys
from parcelclock.operators.fill import forward_fill
from parcelclock.operators.fuzzy import find_nearest_texts
from parcelclock.operators.ordering import (
    sort_with_position,
    add_row_numbers,
    add_running_totals,
    with_previous_row,
)
from parcelclock.plans.jobs import mistyped_route_suggestions
from tests.support import assert_same_rows, override_spark_conf, sql_rows


@pytest.fixture
def many_slices(spark):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def grouped_rows():
    """Return sorted ``(group, position, value)`` tuples, skewed towards one group."""
    rng = random.Random(3)
    groups = sorted(rng.choice("aaaaaaabcd") for _ in range(500))
    return [
        (group, position, rng.randint(-5, 20)) for position, group in enumerate(groups)
    ]


@pytest.fixture
def grouped(spark, grouped_rows, many_slices):
    return spark.createDataFrame(
        grouped_rows, "g string, position long, value long"
    ).repartition(5)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_closest_match(text: str, known_texts) -> tuple:
    distances = {other: edit_distance(text, other) for other in known_texts}
    min_distance = min(distances.values())
    candidates = [
        other for other, distance in distances.items() if distance == min_distance
    ]
    return (
        (min(candidates), min_distance, len(candidates))
        if min_distance <= 2
        else (None, None, 0)
    )


@pytest.mark.parametrize(
    ("block_rows", "reach"), [(4, 300), (1000, 300), (1 << 14, 2**62 - 1)]
)
def test_forward_fill_matches_sequential_scan(spark, block_rows, reach):
    rng = random.Random(4)
    rows, expected, last_values = [], [], {}
    for position in sorted(rng.sample(range(-reach, reach), 400)):
        group = rng.choice(["a", "a", "b", None])
        sparse_value = rng.choice(["x", "", "y"]) if rng.random() < 0.03 else None
        values = (sparse_value, rng.choice([None, position]))
        pairs = zip(last_values.get(group, (None, None)), values, strict=True)
        last_values[group] = [old if new is None else new for old, new in pairs]
        rows.append((group, position, *values))
        expected.append((group, position, *last_values[group]))
    df = spark.createDataFrame(
        rows, "g string, at long, rare string, often long"
    ).repartition(7)
    filled_df = forward_fill(
        df, ["rare", "often"], "at", within=["g"], block_rows=block_rows
    )
    assert_same_rows(filled_df, expected)


def test_row_numbers_continue_across_partitions(grouped, grouped_rows):
    sorted_df = sort_with_position(grouped, ["g", "position"])
    assert sorted_df.rdd.getNumPartitions() > 4
    assert_same_rows(
        add_row_numbers(sorted_df, "n"), [(*row, row[1] + 1) for row in grouped_rows]
    )
    groups = groupby(grouped_rows, lambda row: row[0])
    expected = [(*row, n) for _, rows in groups for n, row in enumerate(rows, start=1)]
    assert_same_rows(add_row_numbers(sorted_df, "n", within=["g"]), expected)


def test_running_totals_continue_across_partitions(grouped, grouped_rows):
    result_df = add_running_totals(
        sort_with_position(grouped, ["position"]), {"so_far": F.col("value")}
    )
    sums = accumulate(row[2] for row in grouped_rows)
    assert_same_rows(
        result_df, [(*row, s) for row, s in zip(grouped_rows, sums, strict=True)]
    )


@pytest.mark.parametrize("hot", [False, True])
def test_pairs_each_row_with_previous_row_in_group(grouped, grouped_rows, hot):
    result_df = with_previous_row(grouped, ["g"], "position", hot=hot).select(
        "position", "previous.*"
    )
    expected = [
        (curr[1], *prev[1:])
        for prev, curr in pairwise(grouped_rows)
        if prev[0] == curr[0]
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("piece_rows", [hot_keys.PIECE_ROWS, 1])
def test_salted_join_preserves_duplicates_and_matches_null_keys(
    spark, monkeypatch, piece_rows
):
    monkeypatch.setattr(hot_keys, "PIECE_ROWS", piece_rows)
    left_rows = [("a", 1), ("a", 2), (None, 3), ("b", 4), ("b", 4)]
    right_rows = [("a", 5), ("a", 5), (None, 6), (None, 8), ("", 7)]
    left_df = spark.createDataFrame(left_rows, "k string, x int")
    right_df = spark.createDataFrame(right_rows, "k string, y int")
    skewed_keys = hot_keys.find_hot_keys(left_df, right_df, ["k"])
    assert (skewed_keys is not None) == (piece_rows == 1)
    expected = [("a", 1, 5), ("a", 2, 5), ("b", 4, None)] * 2 + [
        (None, 3, 6),
        (None, 3, 8),
    ]
    assert_same_rows(
        hot_keys.salted_left_join(left_df, right_df, ["k"], skewed_keys), expected
    )


def test_detects_hot_keys(spark):
    uniform_df = spark.range(10 * hot_keys.PIECE_ROWS)
    assert not hot_keys.has_hot_key(uniform_df, ["id"])
    skewed_df = uniform_df.select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"))
    assert hot_keys.has_hot_key(skewed_df, ["id"])


@pytest.mark.parametrize("lengths", [range(0, 6), range(14, 20), range(60, 64)])
def test_nearest_texts_match_brute_force_search(spark, lengths):
    rng = random.Random(5)
    alphabet = "a 𠮷市"

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "x", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(15)
    ]
    known = {*base_texts, *map(add_typos, base_texts)}
    queries = {add_typos(text) for text in base_texts * 12} - known
    dfs = [
        spark.createDataFrame([(t,) for t in texts], "t string")
        for texts in (queries, known)
    ]
    expected = [
        (text, *closest)
        for text in queries
        if (closest := find_closest_match(text, known))[2]
    ]
    assert_same_rows(find_nearest_texts(*dfs, "t"), expected)


def test_route_suggestions_match_brute_force_search(spark, data_dir):
    route_rows = sql_rows(
        data_dir, "SELECT route FROM all_perf UNION SELECT route FROM all_routes"
    )
    known = {route for (route,) in route_rows} - {None}
    query = "SELECT route, count(*) FROM plan WHERE route NOT NULL GROUP BY 1"
    plan_counts = sql_rows(data_dir, query)
    expected = [
        (route, n, *find_closest_match(route, known))
        for route, n in plan_counts
        if route not in known
    ]
    assert_same_rows(mistyped_route_suggestions(spark, data_dir), expected)
