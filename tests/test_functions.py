"""Test column expressions against pure-Python reference implementations."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from parcelclock.functions.dates import parse_date
from parcelclock.functions.numbers import (
    format_percent,
    parse_count,
    parse_number,
    parse_percent_or_zero,
)
from parcelclock.functions.paths import sanitize_path, unique_filename
from parcelclock.functions.stages import named_stage
from tests import brute_force
from tests.support import override_spark_conf


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    def apply_to_values(column_fn, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    with override_spark_conf(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_to_values


def test_parse_date_accepts_all_supported_formats(evaluate):
    texts = [
        "2024-1-5",
        " 2024/01/05 8:30",
        "2024.1.05T23:59",
        "20240105",
        "1/5/2024 \n",
    ]
    assert set(evaluate(parse_date, texts)) == {date(2024, 1, 5)}


def test_parse_date_matches_reference_on_malformed_input(evaluate):
    # The malformed inputs are synthetic.
    rng = random.Random(1)
    texts = [
        None,
        "",
        "0999-01-01",
        "1000-1-1",
        "9999.12.31",
        "1582-10-10",
        "２０２４-1-5",
    ]
    for text in [
        "2024-02-29",
        "2023/2/28 1",
        "20241231",
        "12/31/2024",
        "2024.1.1T",
    ] * 400:
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos] + rng.choice("0139-/. T\n\t+") + text[pos + rng.randrange(3) :]
        )
    assert evaluate(parse_date, texts) == [
        brute_force.read_date(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("reader", "dtype"), [(parse_number, "double"), (parse_count, "bigint")]
)
def test_numeric_parsers_match_reference(evaluate, reader, dtype):
    texts = [
        "12",
        " +12.0 ",
        "12.",
        ".5",
        "-1.2E1",
        "1e999",
        "3%",
        "1,200",
        "--",
        ".",
        "1d",
        "0x1",
    ]
    texts += ["Infinity", "NaN", "１２", "12\n", "\t12", "1 2", "", None]
    assert evaluate(reader, texts) == [
        brute_force.parse_value(text, dtype) for text in texts
    ]


def test_large_counts_are_exact_or_null(evaluate):
    texts = ["9007199254740993", "99999999999999999999", "1e30"]
    assert evaluate(parse_count, texts) == [9007199254740993, None, None]


def test_format_percent_matches_python_rounding(evaluate):
    rng = random.Random(2)
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -0.001,
        5e-324,
        1e13 + 0.125,
        2.0**52,
    ]
    ties = [thousandths / 1000 for thousandths in range(-20_005, 20_005, 5)]
    values += [
        *ties,
        *(math.nextafter(tie, toward) for tie in ties for toward in (-99, 99)),
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 13) for _ in range(10_000)]
    assert evaluate(format_percent, values, "double") == list(
        map(brute_force.percent, values)
    )


def test_parse_percent_or_zero(evaluate):
    assert evaluate(parse_percent_or_zero, [" 3.12%", "-1.50%", " nan%", None]) == [
        3.12,
        -1.5,
        0,
        0,
    ]


def test_named_stage_resolves_multiple_matches_by_precedence(evaluate):
    texts = ["路由、出港", "出港、路由", "运输,交件", "派签/进港", "出 港", None]
    expected = ["hub_out", "hub_out", "handover", "hub_in", None, None]
    assert evaluate(named_stage, texts) == expected


def test_filenames_are_unique_and_safe(evaluate):
    texts = [
        None,
        "",
        "unknown",
        "a",
        "A",
        "a/b",
        "a-b",
        "..",
        "_x",
        "\0",
        "市" * 300,
        "市" * 301,
    ]
    filenames = evaluate(unique_filename, texts)
    assert len({name.lower() for name in filenames}) == len(texts)
    assert all(
        len(n.encode()) < 200 and n[0] not in "._" and not {*n} & {*"/\0"}
        for n in filenames
    )


def test_sanitize_path_preserves_safe_segments(evaluate):
    safe_path, traversal_path = evaluate(
        sanitize_path, ["台 1/day/线路+1%.csv", "../day/a.csv"]
    )
    assert safe_path == "台 1/day/线路+1%.csv"
    assert traversal_path.endswith("/day/a.csv") and ".." not in traversal_path
