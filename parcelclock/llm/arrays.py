"""Array expressions that Spark lacks, composed from its built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside lambdas, Spark otherwise re-evaluates an expression at every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Arrays cannot be appended to in place, so this uses a Hillis-Steele scan (1986), which doubles
    the stride on each pass and stays fast for long arrays.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(items))))
        return F.aggregate(exponents, items.cast("array<int>"), scan_step)

    return let(values, scan)
