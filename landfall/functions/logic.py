"""Helpers for combining conditions, building bit masks and computing sums that default to zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. Conditions must not be null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only bit ``bit_index mod 64`` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values across rows matching ``where``, returning 0 if there are none."""
    values = F.col(values) if isinstance(values, str) else values
    return F.coalesce(
        F.sum(values if where is None else F.when(where, values)), F.lit(0)
    )


def verdict(blocking_count: Column) -> Column:
    """Return ``GO`` if the number of blocking findings is zero, otherwise ``NO-GO``."""
    return F.when(blocking_count == 0, "GO").otherwise("NO-GO")
