"""Parse numbers from strings and format them as percentages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"

# Java formats two decimals several times faster with a grouped currency pattern than with any
# other, so numbers are formatted as dollars and then adjusted with string replacements.
_DOLLAR_PATTERN = "¤#,##0.00'%';-#,##0.00'%'"
_FORMAT_REPLACEMENTS = {"$": " ", ",": "", "∞": "inf"}


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation.

    Returns null for anything else, such as '3%' or '1,200'.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def is_invalid_number(text: Column) -> Column:
    """Return whether ``text`` is non-null but cannot be parsed by ``parse_number``."""
    return text.isNotNull() & parse_number(text).isNull()


def parse_count(text: Column) -> Column:
    """Parse ``text`` as an integer, or return null: '12.0' becomes 12 and '12.5' becomes null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN) & (number == F.rint(number)),
        number.try_cast("bigint"),
    )


def total(quantity: Column | str) -> Column:
    """Aggregate function: sum ``quantity``, returning 0 instead of null if all values are null."""
    return F.coalesce(F.sum(quantity), F.lit(0))


def format_percent(points: Column) -> Column:
    """Format percentage points for the reports, e.g. ' 12.50%', '-0.00%', ' inf%' or ' nan%'.

    The exact binary value is rounded half to even, so 3.125 and 2.675 give ' 3.12%' and ' 2.67%'.
    ``format_number`` is the only Spark function that does this; the others round the decimal
    string representation.
    """
    formatted = F.call_function("format_number", points, F.lit(_DOLLAR_PATTERN))
    for old, new in _FORMAT_REPLACEMENTS.items():
        formatted = F.replace(formatted, F.lit(old), F.lit(new))
    return F.when(F.isnull(points) | F.isnan(points), " nan%").otherwise(formatted)


def parse_percent_or_zero(text: Column) -> Column:
    """Parse a formatted percentage, returning 0 if it contains no decimal number."""
    return F.when(
        text.contains("."), F.substring_index(text, "%", 1).cast("double")
    ).otherwise(0.0)
