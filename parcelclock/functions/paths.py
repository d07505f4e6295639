"""Sanitize data values for use as file names, preventing path traversal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File system restrictions: reserved characters and the maximum file name length.
_RESERVED_CHARS_PATTERN = r'[\x00-\x1f\x7f/\\:*?"<>|]'
_MAX_NAME_BYTES = 255

_HIDDEN_PREFIX_PATTERN = "^[._]"
_DOT_SEGMENT_PATTERN = r"^\.\.?\z"
_EXTENSION_PATTERN = r"\.\w{1,8}\z"
_MAX_SLUG_LENGTH = 40


def unique_filename(text: Column) -> Column:
    """Build a readable file name for any string or null, unique even when case is ignored."""
    slug = F.regexp_replace(
        text, f"{_RESERVED_CHARS_PATTERN}|{_HIDDEN_PREFIX_PATTERN}", "-"
    ).substr(1, _MAX_SLUG_LENGTH)
    digest = F.substring(F.sha2(text, 256), 1, 24)
    return F.coalesce(F.concat(slug, F.lit("~"), digest), F.lit("unknown"))


def sanitize_path(path: Column) -> Column:
    """Return a safe relative path, leaving valid segments unchanged.

    A segment that is not a valid file name, such as '..', is replaced with its ``unique_filename``
    followed by its original extension.
    """

    def sanitize_segment(segment: Column) -> Column:
        has_valid_length = F.octet_length(segment).between(1, _MAX_NAME_BYTES)
        is_valid = has_valid_length & ~segment.rlike(
            f"{_RESERVED_CHARS_PATTERN}|{_DOT_SEGMENT_PATTERN}"
        )
        replacement = F.concat(
            unique_filename(segment), F.regexp_extract(segment, _EXTENSION_PATTERN, 0)
        )
        return F.when(is_valid, segment).otherwise(replacement)

    return F.array_join(F.transform(F.split(path, "/"), sanitize_segment), "/")
