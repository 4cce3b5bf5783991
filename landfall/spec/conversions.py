"""Conversions from staged string fields to typed target values.

All methods expect trimmed input, with blanks already replaced by null.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.dates import parse_date
from landfall.functions.numbers import parse_number, truncate_to_long

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("y", "yes", "1", "true")
FALSE_VALUES = ("n", "no", "0", "false")


class Conversion(ABC):
    """Base class for conversions. Subclass it to conform a field with a custom column expression."""

    @abstractmethod
    def apply(self, text: Column) -> Column:
        """Convert the text to its target value."""

    def loss(self, text: Column) -> Column | None:
        """Classify the data loss for non-blank text, or return ``None`` if the conversion is lossless.

        The column holds ``nulled``, ``defaulted`` or ``truncated``, and null where the value is preserved.
        """
        return None

    def recognizes(self, text: Column) -> Column | None:
        """Return whether the text is a known code, or ``None`` if the conversion has no code set."""
        return None


class Text(Conversion):
    """Passes the text through unchanged."""

    def apply(self, text: Column) -> Column:
        return text


class Lower(Conversion):
    """Converts the text to lowercase."""

    def apply(self, text: Column) -> Column:
        return F.lower(text)


@dataclass(frozen=True)
class Upper(Conversion):
    """Converts the text to uppercase. ``codes`` optionally lists the recognized output values."""

    codes: tuple[str, ...] = ()

    def apply(self, text: Column) -> Column:
        return F.upper(text)

    def recognizes(self, text: Column) -> Column | None:
        return F.upper(text).isin(*self.codes) if self.codes else None


@dataclass(frozen=True)
class Code(Conversion):
    """Maps the text to its canonical code with a case-insensitive lookup.

    ``spellings`` maps each canonical code to its aliases. Unmapped text passes
    through if ``keep_unknown`` is set and otherwise becomes null.
    """

    spellings: Mapping[str, tuple[str, ...]]
    keep_unknown: bool = False

    def _standard(self, text: Column) -> Column:
        lookup = {
            alias.lower(): code
            for code, aliases in self.spellings.items()
            for alias in (code, *aliases)
        }
        return F.try_element_at(
            F.create_map(*(F.lit(item) for pair in lookup.items() for item in pair)),
            F.lower(text),
        )

    def apply(self, text: Column) -> Column:
        return (
            F.coalesce(self._standard(text), text)
            if self.keep_unknown
            else self._standard(text)
        )

    def loss(self, text: Column) -> Column | None:
        return (
            None
            if self.keep_unknown
            else F.when(self._standard(text).isNull(), "nulled")
        )

    def recognizes(self, text: Column) -> Column:
        return self._standard(text).isNotNull()


class Flag(Conversion):
    """Converts ``TRUE_VALUES`` (case-insensitive) to 1 and anything else, including blanks, to 0."""

    def apply(self, text: Column) -> Column:
        return F.when(F.lower(text).isin(*TRUE_VALUES), 1).otherwise(0)

    def loss(self, text: Column) -> Column:
        return F.when(~self.recognizes(text), "defaulted")

    def recognizes(self, text: Column) -> Column:
        return F.lower(text).isin(*TRUE_VALUES, *FALSE_VALUES)


@dataclass(frozen=True)
class Number(Conversion):
    """Parses a double. Blank or non-numeric text becomes ``default``, or null if no default is set."""

    default: float | None = None

    def apply(self, text: Column) -> Column:
        number = parse_number(text)
        return (
            number if self.default is None else F.coalesce(number, F.lit(self.default))
        )

    def loss(self, text: Column) -> Column:
        return F.when(
            parse_number(text).isNull(),
            "nulled" if self.default is None else "defaulted",
        )


class Integer(Conversion):
    """Parses a number and truncates it toward zero to a 64-bit integer. Invalid values become null."""

    def apply(self, text: Column) -> Column:
        return truncate_to_long(parse_number(text))

    def loss(self, text: Column) -> Column:
        number = parse_number(text)
        return F.when(truncate_to_long(number).isNull(), "nulled").when(
            F.rint(number) != number, "truncated"
        )


class Date(Conversion):
    """Parses a date in any supported format. Invalid values become null."""

    def apply(self, text: Column) -> Column:
        return parse_date(text)

    def loss(self, text: Column) -> Column:
        return F.when(parse_date(text).isNull(), "nulled")
