"""Mixed-format date parsing and UTC timestamp truncation, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import is_full_match

# Accepted date formats. Year-last dates are month-first with slashes and day-first with dashes.
DATE_FORMATS = ("Y-M-D", "Y/M/D", "M/D/Y", "D-M-Y")

_DATE_PART_PATTERNS = {
    "Y": "((?!0000)[0-9]{4})",
    "M": "([0-9]{1,2})",
    "D": "([0-9]{1,2})",
}
_FORMAT_PATTERNS = {
    fmt: fmt.translate(str.maketrans(_DATE_PART_PATTERNS)) for fmt in DATE_FORMATS
}

# A regex match is cheaper than a replacement, and only year-last formats need their parts reordered.
_YEAR_LAST_FORMATS = [fmt for fmt in DATE_FORMATS if fmt.endswith("Y")]
_YEAR_FIRST_PATTERN = "|".join(
    _FORMAT_PATTERNS[fmt] for fmt in DATE_FORMATS if fmt not in _YEAR_LAST_FORMATS
)
_YEAR_LAST_PATTERN = "|".join(_FORMAT_PATTERNS[fmt] for fmt in _YEAR_LAST_FORMATS)
# Capture groups of the unmatched format are empty, so each ISO date part is the concatenation of all its groups.
_CAPTURE_GROUPS = list(
    enumerate(filter(str.isalpha, "".join(_YEAR_LAST_FORMATS)), start=1)
)
_ISO_REPLACEMENT = "-".join(
    "".join(f"${index}" for index, part in _CAPTURE_GROUPS if part == iso_part)
    for iso_part in "YMD"
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse trimmed text as a date in one of ``DATE_FORMATS``, returning null if it is invalid."""
    iso = F.when(
        is_full_match(text, _YEAR_FIRST_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")),
    )
    return iso.when(
        is_full_match(text, _YEAR_LAST_PATTERN),
        F.regexp_replace(text, _YEAR_LAST_PATTERN, _ISO_REPLACEMENT),
    ).try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Return the ``DATE_FORMATS`` entry that matches trimmed text, or null. Does not check that the date exists."""
    return F.coalesce(
        *(
            F.when(is_full_match(text, pattern), fmt)
            for fmt, pattern in _FORMAT_PATTERNS.items()
        )
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
