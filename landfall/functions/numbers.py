"""Number parsing, rounding and formatting."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from landfall.functions.text import is_full_match

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
NUMBER_PATTERN = (
    rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
)

MAX_INTEGER_DIGITS = 26
_LIMB_BASE = 2**40
_NUMBER_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def parse_number(text: Column) -> Column:
    """Parse trimmed text in decimal or scientific notation as a finite double, or return null.

    The pattern rejects values that a cast alone would accept, such as ``7d``, ``0x1p3`` and ``NaN``.
    """
    number = F.when(
        is_full_match(text, NUMBER_PATTERN), F.replace(text, F.lit("_"))
    ).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def truncate_to_long(number: Column) -> Column:
    """Truncate a double to a signed 64-bit integer, returning null on overflow."""
    # Inside a ``when`` branch, Spark would evaluate the parsing expression four more times.
    upper_bound = F.lit(2.0**63)
    return F.nullif(F.least(number, upper_bound), upper_bound).try_cast("long")


def round_exact(number: Column, places: int = 2) -> Column:
    """Round a double's exact binary value to a decimal of up to three places, using half-even rounding.

    Spark's ``round`` and ``bround`` use the string representation instead, which shifts about 1% of amounts by a
    cent: the double 2.675 is actually just below the midpoint. Returns null for a number that is not finite or
    has more than 26 integer digits. ``number`` is referenced many times, so pass a plain column.
    """
    scale = 10**places
    number = F.when(F.abs(number) < float(10**MAX_INTEGER_DIGITS), number)
    # Every step is exact in double precision: multiples of 2**40 are split off, and the remainder is
    # scaled as separate high and low parts, each with few enough bits to avoid precision loss.
    quotient = F.rint(number / _LIMB_BASE)
    remainder = number - quotient * _LIMB_BASE
    high_part = remainder.cast("float").cast("double")
    midpoint = F.floor(remainder * scale) + 0.5
    midpoint_offset = (high_part * scale - midpoint) + (remainder - high_part) * scale
    rounded_units = F.rint(midpoint + F.signum(midpoint_offset) / 4)

    def to_integer_decimal(value: Column) -> Column:
        return value.cast("long").cast(DecimalType(19, 0))

    rounded = to_integer_decimal(quotient) * F.lit(
        Decimal(_LIMB_BASE)
    ) + to_integer_decimal(rounded_units) * F.lit(Decimal(1).scaleb(-places))
    return rounded.cast(DecimalType(MAX_INTEGER_DIGITS + places, places))


def double_text(number: Column) -> Column:
    """Format a finite double with the fewest digits that round-trip, such as ``-75.0`` or ``12000000.5``.

    Magnitudes of at least 1e16 or below 1e-4 use scientific notation: ``-1e+16``, ``2.5e-05``.
    """
    # Java 17 sometimes emits an extra digit. Jackson, bundled with Spark, does not, but always emits at least two.
    formatted = F.java_method(
        F.lit(_NUMBER_FORMATTER_CLASS),
        F.lit("toString"),
        F.coalesce(number, F.lit(0.0)),
        F.lit(True),
    )
    one_digit = F.format_string("%.0e", number)
    fixed_point = F.regexp_replace(
        formatted.try_cast(DecimalType(38, 21)).cast("string"), r"(?<=[0-9])0+\z", ""
    )
    mantissa = F.regexp_replace(formatted, r"(\.0)?E.*", "")
    exponent = F.substring_index(formatted, "E", -1).try_cast("int")
    magnitude = F.abs(number)
    return (
        F.when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), formatted)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .when(one_digit.try_cast("double") == number, one_digit)
        .when(number.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )
