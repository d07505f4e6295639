"""Detect secrets in text with regex rules and randomness tests, using only Spark built-ins.

Each row is scanned independently, so there is no shuffle and no risk of key skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.functions.evaluation import pushdown_barrier
from parcelclock.llm.arrays import let, prefix_sums
from parcelclock.llm.randomness import benjamini_hochberg, randomness_p_value
from parcelclock.llm.tables import select_texts


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for one ``kind`` of secret.

    A full match of ``pattern`` is reported if its capture ``group`` has at least ``shortest``
    characters. Matches are found left to right and do not overlap, so a match that is too short
    still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    false_discovery_rate: float = 0.05,
    min_token_length: int = 20,
) -> DataFrame:
    """Return ``doc_id`` and its secret ``spans`` (``kind, start, end, p_value``) per input row.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by the
    order of ``rules``; spans of different kinds may overlap. The ``random`` kind sorts last and
    marks tokens of at least ``min_token_length`` base64 characters that test as random, with
    ``false_discovery_rate`` controlled per document. Only this kind has a p-value.

    Texts are never truncated, and null or empty texts have no spans. Ids are passed through and may
    be null or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    if min_token_length < 2 or not 0 <= false_discovery_rate <= 1:
        raise SettingsError(
            "a token has two characters or more, and a rate lies in [0, 1]"
        )
    text = F.coalesce("text", F.lit(""))
    tests = F.transform(
        _find_matches(
            text, Rule(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_token_length},}}")
        ),
        lambda m: F.struct(
            randomness_p_value(m["value"]).alias("p_value"), m.alias("found")
        ),
    )
    random_spans = F.transform(
        benjamini_hochberg(tests, false_discovery_rate),
        lambda test: _ranked_span(
            test["found"], RANDOM_KIND, len(rules), test["p_value"]
        ),
    )
    rule_spans = [_spans_by_rule(text, rule, rank) for rank, rule in enumerate(rules)]
    spans = F.sort_array(F.concat(*rule_spans, random_spans))["span"]
    return select_texts(docs).select("doc_id", pushdown_barrier(spans).alias("spans"))


def _spans_by_rule(text: Column, rule: Rule, rank: int) -> Column:
    valid_matches = F.filter(
        _find_matches(text, rule), lambda m: F.length(m["value"]) >= rule.shortest
    )
    null_p_value = F.lit(None).cast("double")
    return F.transform(
        valid_matches, lambda match: _ranked_span(match, rule.kind, rank, null_p_value)
    )


def _ranked_span(match: Column, kind: str, rank: int, p_value: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    span = F.struct(F.lit(kind).alias("kind"), start, end, p_value.alias("p_value"))
    return F.struct(start, F.lit(rank).alias("rank"), span.alias("span"))


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return ``start, end`` of each full match and the ``value`` of the rule's capture group.

    Spark does not return match offsets, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them.
    """
    pattern = F.lit(rule.pattern)

    def add_offsets(matches: Column) -> Column:
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        segment_lengths = F.zip_with(
            F.split(text, rule.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)),
        )
        with_offsets = F.zip_with(
            F.zip_with(
                matches,
                values,
                lambda m, v: F.struct(m.alias("whole"), v.alias("value")),
            ),
            F.slice(prefix_sums(segment_lengths), 1, F.size(matches)),
            lambda match, end: F.struct(
                match["value"].alias("value"),
                (end - F.length(match["whole"])).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), add_offsets)
