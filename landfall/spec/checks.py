"""Validation checks that business rules apply to a single conformed value.

Checks evaluate only non-null values. Null handling is configured separately through
``null_fails``, so that three-valued logic cannot hide a violation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.logic import any_of
from landfall.functions.text import is_full_match


@dataclass(frozen=True)
class Check:
    null_fails: bool = field(default=False, kw_only=True)

    def fails(self, value: Column, run_date: date) -> Column:
        """Return a row-level condition that is true where a non-null value violates the rule."""
        return F.lit(False)


@dataclass(frozen=True)
class Required(Check):
    """Checks that the value is not null."""

    null_fails: bool = field(default=True, init=False)


@dataclass(frozen=True)
class Pattern(Check):
    """Checks that the entire string matches a Java regular expression."""

    regex: str

    def fails(self, value: Column, run_date: date) -> Column:
        return ~is_full_match(value, self.regex)


@dataclass(frozen=True)
class CodeSet(Check):
    """Checks that the value is one of the allowed codes. For a long list, use a ``Reference`` to a lookup table."""

    codes: tuple[str, ...]

    def fails(self, value: Column, run_date: date) -> Column:
        return ~value.isin(*self.codes)


@dataclass(frozen=True)
class Range(Check):
    """Checks that the number is within inclusive bounds. ``min_strict`` makes the lower bound exclusive."""

    minimum: float | None = None
    maximum: float | None = None
    min_strict: bool = False

    def fails(self, value: Column, run_date: date) -> Column:
        violations = []
        if self.minimum is not None:
            violations.append(
                value <= self.minimum if self.min_strict else value < self.minimum
            )
        if self.maximum is not None:
            violations.append(value > self.maximum)
        return any_of(violations)


@dataclass(frozen=True)
class NotFuture(Check):
    """Checks that the date is on or before the run date."""

    def fails(self, value: Column, run_date: date) -> Column:
        return value > F.lit(run_date)


@dataclass(frozen=True)
class Reference(Check):
    """Checks that a foreign key exists in ``parent``: an entity or another key table passed to validation."""

    parent: str


@dataclass(frozen=True)
class Predicate(Check):
    """Checks that a custom column expression is true for the value."""

    holds: Callable[[Column], Column]

    def fails(self, value: Column, run_date: date) -> Column:
        return ~self.holds(value).eqNullSafe(True)
