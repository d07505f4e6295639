"""Test secret spans against Python regexes, and randomness detection against known tokens.

All keys and passwords in this module are fake test data.
"""

import random
import re

from pyspark.sql import functions as F

from parcelclock.llm.randomness import ALPHABETS, benjamini_hochberg
from parcelclock.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
PATTERNS = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
    ),
    *("AKIA", "EXAMPLE0", "0123abcd", "abc", "xyzzy1", " ", "\n", "𠀀", "é", "token="),
]
WORDS = "user account value request handler config index build report parse total table".split()


def reference_secret_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def flagged_fraction(spark, tokens):
    result = find_secrets(
        documents(spark, [(len(t), f"see 𠀀 {t}.") for t in tokens])
    ).collect()
    flagged = [
        (row.doc_id, span)
        for row in result
        for span in row.spans
        if span.kind == "random"
    ]
    assert all((span.start, span.end) == (6, 6 + length) for length, span in flagged)
    return len(flagged) / len(tokens)


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(FRAGMENTS) * rng.choice([1, 1, 3]) for _ in range(60))
        for _ in range(300)
    ]
    many_secrets_text = "".join(f"token={n:06d} 𠀀\n" for n in range(20_000))
    texts += [
        "token=token = abcdefg",
        f"{LONG_TEXT} secret: '{'ab' * 12}'",
        many_secrets_text,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    result = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    spans = [
        (row.doc_id, [s[:3] for s in row.spans if s.kind != "random"]) for row in result
    ]
    assert_same_rows(
        spans, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, doc_spans in spans for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    rows = [(1, "𠀀 password = 'abcde' Token:abcdef")]
    [result] = find_secrets(documents(spark, rows)).collect()
    assert [span[:3] for span in result.spans] == [("assign", 21, 33)]


def test_random_token_recall_increases_with_length(spark):
    rng = random.Random(1)
    alphabets = [*ALPHABETS.values(), ALPHABETS["base62"] + "-_"] * 40
    short_recall, long_recall = (
        flagged_fraction(spark, ["".join(rng.choices(a, k=length)) for a in alphabets])
        for length in (20, 40)
    )
    assert 0.7 < short_recall < long_recall
    assert long_recall > 0.97


def test_identifiers_paths_and_sequences_have_low_false_positive_rate(spark):
    rng = random.Random(2)
    tokens = [
        separator.join(map(case_fn, rng.sample(WORDS, rng.randint(4, 7)))) + suffix
        for separator in ("", "_", "-", "/")
        for case_fn in (str.lower, str.title, str.upper)
        for suffix in ("", "2", "2024") * 10
    ]
    assert flagged_fraction(spark, tokens) < 0.03
    sequences = [
        *ALPHABETS.values(),
        "0123456789abcdef" * 2,
        "a" * 30,
        "A9" * 15,
        "-" * 40,
        "7" * 25,
    ]
    assert flagged_fraction(spark, sequences) == 0


def test_benjamini_hochberg_keeps_all_up_to_largest_passing_p_value(spark):
    p_value_lists = [[0.04], [0.04, 0.9], [0.03, 0.9, 0.02, 0.035], []]
    tests_df = spark.createDataFrame(
        [([(p,) for p in p_values],) for p_values in p_value_lists],
        "tests array<struct<p_value: double>>",
    )
    discoveries = tests_df.select(
        benjamini_hochberg(F.col("tests"), 0.05)["p_value"]
    ).collect()
    assert [row[0] for row in discoveries] == [[0.04], [], [0.02, 0.03, 0.035], []]
