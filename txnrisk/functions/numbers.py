"""Helpers for missing and non-finite numeric values.

Spark orders NaN above every number, so ``NaN > 0.5`` is true. The library therefore converts NaN
to null on ingestion.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return nanvl(value, expr("double(NULL)"))


def is_finite(value: Column) -> Column:
    """Check whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def finite_sum(value: Column) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor))


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places using half-even rounding."""
    return rint(value * 100) / 100
