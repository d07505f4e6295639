"""Parse the date formats used in the exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the supported formats, with optional leading spaces and an optional trailing time. Exactly
# one capture group each for year (1, 9), month (3, 5, 7) and day (4, 6, 8) participates in a match.
# The last alternative is a catch-all for any other text, which then parses to null.
_DATE_PATTERN = (
    r"(?s)^ *(?:"
    r"([1-9]\d{3})(?:([-/.])(\d\d?)\2(\d\d?)|(\d\d)(\d\d))"
    r"|(\d\d?)/(\d\d?)/([1-9]\d{3})"
    r")(?:[ T].*)?\z|^.*"
)
_ISO_REPLACEMENT = "$1$9-$3$5$7-$4$6$8"

# Fast path: the most common format can be cast directly, which is cheaper than normalizing it.
_ISO_DATE_PATTERN = r"^[1-9]\d{3}-\d\d?-\d\d?(?:[ T]|\z)"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, ignoring any trailing time. Return null if parsing fails.

    Accepts valid calendar dates in the years 1000 to 9999, formatted as ``yyyy-M-d``, ``yyyy/M/d``,
    ``yyyy.M.d``, ``yyyyMMdd`` or ``M/d/yyyy``.
    """
    normalized = F.regexp_replace(text, _DATE_PATTERN, _ISO_REPLACEMENT)
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .otherwise(normalized)
        .try_cast("date")
    )


def is_invalid_date(text: Column) -> Column:
    """Return whether ``text`` is non-null but cannot be parsed by ``parse_date``."""
    return text.isNotNull() & parse_date(text).isNull()


def detect_date_format(text: Column) -> Column:
    """Return the date format of ``text``, 'missing' if it is null or 'unreadable' if invalid."""
    return (
        F.when(text.isNull(), "missing")
        .when(parse_date(text).isNull(), "unreadable")
        .when(text.rlike(r"^ *\d{4}-"), "yyyy-M-d")
        .when(text.rlike(r"^ *\d{4}/"), "yyyy/M/d")
        .when(text.rlike(r"^ *\d{4}\."), "yyyy.M.d")
        .when(text.rlike(r"^ *\d{8}"), "yyyyMMdd")
        .otherwise("M/d/yyyy")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def explode_periods(date_col: str, *grains: str) -> Column:
    """Generate one ``grain, period_start`` row per given grain ('day', 'week' or 'month')."""
    period_starts = {
        "day": F.col(date_col),
        "week": week_start(date_col),
        "month": month_start(date_col),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
