"""Tests that compare the column expressions with Python's built-in string, number and date handling."""

from __future__ import annotations

import math
import random
import struct
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landfall.functions.dates import parse_date
from landfall.functions.numbers import (
    double_text,
    parse_number,
    round_exact,
    truncate_to_long,
)
from landfall.functions.text import (
    WHITE_SPACE,
    clean_sparingly,
    clean_text,
    is_filled,
    text_shape,
)
from landfall.sources.tables import local_table


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = local_table(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        value
        for _, value in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def random_texts(tokens: list[str], count: int, max_tokens: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def random_doubles(count: int) -> list[float]:
    rng = random.Random(2)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(count)]
    doubles += [
        float(
            f"{rng.randint(-(10 ** rng.randint(1, 17)), 10**9)}e{rng.randint(-9, 12)}"
        )
        for _ in range(count)
    ]
    return [number for number in doubles if math.isfinite(number)]


def test_clean_text_and_is_filled_match_python_strip(spark):
    texts = random_texts([*WHITE_SPACE, *"a!~\x7f\x00é😀​﻿" * 3], 5_000, 5)
    assert evaluate(spark, clean_text, [*texts, None]) == [
        *(text.strip() or None for text in texts),
        None,
    ]
    assert evaluate(spark, is_filled, [*texts, None]) == [
        *(bool(text.strip()) for text in texts),
        False,
    ]


def test_clean_sparingly_matches_python_strip(spark):
    texts = random_texts([*WHITE_SPACE, *"a!~\x7f\x00é😀" * 6], 5_000, 5)
    assert evaluate(spark, clean_sparingly, [*texts, None]) == [
        *(text.strip() or None for text in texts),
        None,
    ]


def test_parse_number_matches_python_float(spark):
    def parse_with_python(text):
        try:
            return number if math.isfinite(number := float(text)) else None
        except ValueError:
            return None

    texts = random_texts(
        [*"0119._eE+-", "400", "d", "f", ",", "0x", "nan", "inf"], 20_000, 6
    )
    assert evaluate(spark, parse_number, texts) == [
        parse_with_python(text) for text in texts
    ]


def test_parse_number_rejects_non_ascii_digits_whitespace_and_overflow(spark):
    assert (
        evaluate(spark, parse_number, ["١٢", "1\n", "1 2", "9" * 50_000]) == [None] * 4
    )


def test_truncate_to_long_returns_null_on_overflow(spark):
    numbers = [
        2.7,
        -0.4,
        -2.7,
        2.0**63,
        -(2.0**63),
        2.0**63 - 1024,
        -(2.0**63) - 2048,
        1e30,
        None,
    ]
    expected = [2, 0, -2, None, -(2**63), 2**63 - 1024, None, None, None]
    assert evaluate(spark, truncate_to_long, numbers, "double") == expected


@pytest.mark.parametrize("places", [1, 2])
def test_round_exact_uses_exact_binary_value(spark, places):
    rng = random.Random(3)
    ties = [
        (rng.randint(-(10 ** rng.randint(1, 16)), 10**6) + 0.5) / 10**places
        for _ in range(4_000)
    ]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (math.inf, -math.inf)
    ]
    edge_cases = [2.675, 0.125, 0.025, 6.25, 1e23, 1e26, math.nextafter(1e26, 0)]
    numbers = edge_cases + ties + near_ties + random_doubles(4_000)
    expected = [
        Decimal(f"{number:.{places}f}") if abs(number) < 10**26 else None
        for number in numbers
    ]
    assert (
        evaluate(spark, lambda number: round_exact(number, places), numbers, "double")
        == expected
    )


def test_round_exact_returns_null_for_non_finite_values(spark):
    assert (
        evaluate(spark, round_exact, [math.inf, -math.inf, math.nan, None], "double")
        == [None] * 4
    )


def test_double_text_matches_python_repr(spark):
    rng = random.Random(4)
    literals = [
        float(f"{rng.randint(-(10 ** rng.randint(1, 15)), 999)}e{rng.randint(-25, 25)}")
        for _ in range(10_000)
    ]
    computed = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 15) for _ in range(10_000)]
    numbers = [
        0.0,
        -0.0,
        -75.0,
        -12000000.5,
        1e7,
        1e16,
        -2.5e-05,
        1e-4,
        2e23,
        1e23,
        5e-324,
        1e308,
        *literals,
        *computed,
    ]
    assert evaluate(spark, double_text, [*numbers, None], "double") == [
        *map(repr, numbers),
        None,
    ]


def test_double_text_uses_shortest_representation(spark):
    rng = random.Random(6)
    large = [rng.uniform(-1, 1) * 10 ** rng.randint(16, 22) for _ in range(5_000)]
    numbers = [
        -6.479775260109843e18,
        *(2.0**power for power in range(-1074, 1024)),
        *large,
        *random_doubles(5_000),
    ]
    assert evaluate(spark, double_text, numbers, "double") == list(map(repr, numbers))


def test_parse_date_matches_python_strptime(spark):
    def parse_with_python(text):
        for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d-%m-%Y"):
            with suppress(ValueError):
                return datetime.strptime(text, date_format).date()

    rng = random.Random(5)
    parts = "0 00 1 02 4 12 13 29 30 31 32 19 003 0000 0001 1582 1900 2000 2024 9999 12019 +2019".split()
    texts = [rng.choice("-/").join(rng.choices(parts, k=3)) for _ in range(10_000)]
    assert evaluate(spark, parse_date, texts) == [
        parse_with_python(text) for text in texts
    ]


def test_parse_date_is_month_first_with_slashes_and_day_first_with_dashes(spark):
    texts = ["3/4/2019", "03-04-2019", "2019-03-04 10:00", "2019-03/04", "2019- 3-04"]
    assert evaluate(spark, parse_date, texts) == [
        date(2019, 3, 4),
        date(2019, 4, 3),
        None,
        None,
        None,
    ]


def test_text_shape_masks_characters_by_class(spark):
    texts = ["CU0012", "Pet Care", "España", "😀é-x", "é" * 50_000]
    assert evaluate(spark, text_shape, texts) == ["A9999", "Aa Aa", "Aaxa", "x-a", "x"]
