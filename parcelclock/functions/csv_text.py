"""Split CSV text into records and fields.

Spark's CSV source matches columns across files by position, cannot skip a title record and does
not number records. Exports need header-based matching, title skipping and record numbers, so they
are parsed with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = "\ufeff"

# A quote opens a quoted field only at the start of the field. All quantifiers are possessive, which
# keeps matching linear and avoids stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)'


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any byte order mark. Return null for invalid UTF-8."""
    text = content.cast("string")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.try_validate_utf8(without_bom)


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def has_unclosed_quote(records: Column) -> Column:
    """Return whether the last record in ``records`` has an unclosed quote."""
    return ~F.try_element_at(records, F.lit(-1)).rlike(_COMPLETE_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def null_if_token(field: Column) -> Column:
    """Return the field's text, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def _unquote(field: Column) -> Column:
    """Unquote a field, skipping the regex in the common case where it has no embedded quotes."""
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(~inner_text.contains('"'), inner_text)
        .otherwise(
            F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
        )
    )
