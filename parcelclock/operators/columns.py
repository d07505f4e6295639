"""Column validation and aliasing helpers. None of them triggers a Spark job."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.errors import InputError
from parcelclock.layout import Field


def require_columns(rows: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise an ``InputError`` listing every required column missing from ``rows``."""
    present = set(rows.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{table_name} lacks the columns {', '.join(missing)}")


def alias_to_headers(fields: Sequence[Field]) -> list[Column]:
    """Return the columns of ``fields``, in order, aliased to their file headers."""
    return [F.col(field.name).alias(field.header) for field in fields]
