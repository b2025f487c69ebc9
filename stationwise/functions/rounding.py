"""Rounding half up on the exact decimal value of doubles.

Spark rounds the double 1.005 to 1.01 while its decimal value is 1.00499...;
readings are decimal text, so values are cast to DECIMAL first (Spark uses the
shortest decimal form of a double) and rounded there, then cast back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,18)"


def as_decimal(c: Column) -> Column:
    return c.try_cast(_DEC)


def _or_double(exact: Column, c: Column, double: Column) -> Column:
    """``exact`` if all values of ``c`` and the result fit a decimal; else ``double``.

    Only values from 1e20 on do not fit, and a double has no decimals to round there.
    """
    return F.coalesce(F.when(F.count(as_decimal(c)) == F.count(c), exact.cast("double")), double)


def round_exact(c: Column, places: int) -> Column:
    """Scalar: ``c`` rounded half up to ``places`` decimals."""
    return F.coalesce(F.round(as_decimal(c), places).cast("double"), c.cast("double"))


def mean_exact(c: Column, places: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up; NULL without values.

    The quotient is formed from an exact decimal sum and a count, so it keeps
    about 16 decimals before the final rounding.
    """
    v = as_decimal(c)
    exact = F.round(F.try_divide(F.try_sum(v), F.count(v).cast("decimal(20,0)")), places)
    return _or_double(exact, c, F.avg(c))


def sum_exact(c: Column, places: int) -> Column:
    """Aggregate: sum rounded half up to ``places`` decimals."""
    return _or_double(F.round(F.try_sum(as_decimal(c)), places), c, F.sum(c))


def range_exact(c: Column, places: int) -> Column:
    """Aggregate: largest minus smallest value, rounded half up; NULL without values."""
    v = as_decimal(c)
    return _or_double(F.round(F.try_subtract(F.max(v), F.min(v)), places), c, F.max(c) - F.min(c))
