"""Text cleaning and profiling expressions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separators U+001C to U+001F. U+3000 is the highest code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _trim(text: Column) -> Column:
    """Trim whitespace. Larger character sets are slower, so ASCII text uses only the ASCII subset."""
    return F.btrim(
        text,
        F.when(F.octet_length(text) == F.length(text), _ASCII_WHITE_SPACE).otherwise(
            WHITE_SPACE
        ),
    )


def clean_text(text: Column) -> Column:
    """Trim leading and trailing whitespace and convert blank strings to null."""
    return F.nullif(_trim(text), F.lit(""))


def clean_sparingly(text: Column) -> Column:
    """Like ``clean_text``, but skip trimming if the text starts and ends with visible ASCII characters.

    This is faster, but the generated code is too large to compile when applied to many columns.
    """
    text = text.cast("string")
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.nullif(F.when(is_trimmed, text).otherwise(_trim(text)), F.lit(""))


def is_filled(text: Column) -> Column:
    """Return whether text is neither null nor blank. Skips trimming if it starts with a visible ASCII character."""
    text = text.cast("string")
    return text.isNotNull() & (text.between("!", "~") | (_trim(text) != ""))


@cache
def cleaned(name: str) -> Column:
    """Apply ``clean_text`` to the named column."""
    return clean_text(column(name))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether a regular expression matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def digits_only(text: Column) -> Column:
    """Remove all characters other than 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def text_shape(text: Column) -> Column:
    """Return a format mask: 9 per digit, and A, a or x per run of uppercase, lowercase or non-ASCII characters."""
    for pattern, symbol in (
        ("[A-Z]+", "A"),
        ("[a-z]+", "a"),
        (r"[^\x00-\x7f]++", "x"),
        ("[0-8]", "9"),
    ):
        text = F.regexp_replace(text, pattern, symbol)
    return text


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
