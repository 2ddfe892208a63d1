"""Helpers for array expressions that must scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, size, transform, when

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum or maximum.

    Appending to an array copies it, so this doubles the stride on each pass instead
    (a Hillis-Steele scan).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def run_scan(initial: Column) -> Column:
        strides = F.filter(expr(_POWERS_OF_TWO), lambda stride: stride < size(initial))
        return when(size(initial) < 2, initial).otherwise(
            aggregate(strides, initial, scan_step)
        )

    return bind(values, run_scan)
