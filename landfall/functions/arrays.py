"""Cumulative aggregations over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the array's size plus one."""
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log(n) passes. Zero must be the identity element of ``merge``."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc, lambda x, i: merge(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    return evaluate_once(
        values, lambda array: F.aggregate(_powers_of_two(array), array, scan_step)
    )
