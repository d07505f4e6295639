"""Statistical tests that distinguish random tokens from words and names, using Spark built-ins.

A token's encoding is inferred as the smallest alphabet containing all its symbols. The token is
compared with uniform draws from that alphabet using chi-squared tests on symbols and character
classes, a runs test, and a serial correlation test.

Passing these tests is weak evidence for a short token, so the null hypothesis is reversed: it
states that the token is *ordinary* text, whose test statistic grows with every character. The
longer a random-looking token is, the smaller its p-value. The false discovery rate is then
controlled on these p-values.
"""

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelclock.llm.arrays import let, total

# The alphabets of common encodings, smallest first. URL-safe base64 is treated as base64.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
}

# The character classes whose frequencies best separate words and names from random tokens.
_CHAR_CLASSES = (
    digits,
    "aeiouAEIOU",
    "bcdfghjklmnpqrstvwxyz",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "+/",
)

# Assumed minimum increase in the test statistic per character of ordinary text. Most text adds more.
NON_RANDOM_EFFECT_SIZE = 0.8


def randomness_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of the same length looks as random as ``token``."""

    def compute_p_value(symbols: Column, alphabet: Column) -> Column:
        class_statistic, num_classes = _class_chi_squared(symbols, alphabet)
        values = F.transform(
            F.split(symbols, ""), lambda symbol: F.position(symbol, alphabet) - 1
        )
        standardised = let(F.length(alphabet), lambda size: _standardise(values, size))
        statistic = (
            class_statistic
            + F.greatest(_uniformity_z(symbols, alphabet), F.lit(0.0)) ** 2
            + let(standardised, lambda v: _runs_z(v) ** 2 + _serial_z(v) ** 2)
        )
        # The square root of a noncentral chi-squared is approximately normal with unit variance.
        degrees_of_freedom = num_classes + 1.5
        expected = F.sqrt(
            NON_RANDOM_EFFECT_SIZE * F.length(symbols) + degrees_of_freedom - 1
        )
        return let(F.sqrt(statistic) - expected, _normal_cdf)

    return let(
        F.translate(token, "-_", "+/"),
        lambda symbols: let(
            _detect_alphabet(symbols),
            lambda alphabet: compute_p_value(symbols, alphabet),
        ),
    )


def benjamini_hochberg(tests: Column, false_discovery_rate: float) -> Column:
    """Return the ``tests`` that are significant under the Benjamini-Hochberg procedure.

    ``tests`` is an array of structs whose first field is ``p_value``.
    """

    def select_significant(sorted_tests: Column) -> Column:
        def rank_if_below_threshold(test: Column, i: Column) -> Column:
            return F.when(
                test["p_value"] * F.size(sorted_tests)
                <= false_discovery_rate * (i + 1),
                i + 1,
            )

        cutoff_rank = F.array_max(F.transform(sorted_tests, rank_if_below_threshold))
        return F.slice(sorted_tests, 1, F.coalesce(cutoff_rank, F.lit(0)))

    return let(F.sort_array(tests), select_significant)


def _detect_alphabet(symbols: Column) -> Column:
    return F.coalesce(
        *(F.when(~symbols.rlike(f"[^{a}]"), a) for a in ALPHABETS.values())
    )


def _class_chi_squared(symbols: Column, alphabet: Column) -> tuple[Column, Column]:
    """Return the character-class chi-squared statistic and the number of classes in the alphabet."""

    def count_in_class(text: Column, char_class: str) -> Column:
        return F.length(text) - F.length(F.translate(text, char_class, ""))

    def chi_squared_term(char_class: str) -> Column:
        expected = (
            count_in_class(alphabet, char_class)
            / F.length(alphabet)
            * F.length(symbols)
        )
        observed = count_in_class(symbols, char_class)
        return let(
            expected, lambda e: F.when(e > 0, (observed - e) ** 2 / e).otherwise(0.0)
        )

    num_classes = reduce(
        add,
        (
            F.signum(count_in_class(alphabet, char_class))
            for char_class in _CHAR_CLASSES
        ),
    )
    return reduce(add, map(chi_squared_term, _CHAR_CLASSES)), num_classes


def _uniformity_z(symbols: Column, alphabet: Column) -> Column:
    """Return the symbol-frequency chi-squared as a z-score, via the Wilson-Hilferty transform."""
    alphabet_size = F.length(alphabet)

    def chi_squared(length: Column) -> Column:
        squared_counts = F.transform(
            F.split(alphabet, ""),
            lambda symbol: (length - F.octet_length(F.replace(symbols, symbol))) ** 2,
        )
        return total(squared_counts) * alphabet_size / length - length

    cube_root = F.cbrt(let(F.length(symbols), chi_squared) / (alphabet_size - 1))
    variance = 2 / (9 * (alphabet_size - 1))
    return (cube_root - 1 + variance) / F.sqrt(variance)


def _standardise(values: Column, size: Column) -> Column:
    """Standardise uniform integer draws from ``[0, size)`` to zero mean and unit variance."""
    return F.transform(
        values, lambda value: (value - (size - 1) / 2) / F.sqrt((size**2 - 1) / 12)
    )


def _runs_z(values: Column) -> Column:
    """Return the z-score for runs about the median. Each step ends a run with probability 0.5."""
    return _serial_z(F.transform(values, lambda value: F.signum(value)))


def _serial_z(values: Column) -> Column:
    products = F.transform(
        values, lambda value, i: value * F.nvl(F.get(values, i - 1), F.lit(0.0))
    )
    return total(products) / F.sqrt(F.size(values) - 1)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with the logistic formula of Bowling et al. (2009)."""
    return 1 / (1 + F.exp(-0.07056 * z**3 - 1.5976 * z))
