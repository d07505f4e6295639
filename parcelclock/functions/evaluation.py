"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the result of ``expr``.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It does not do this for the output of a generator.
    """
    return F.explode(F.array(expr))
