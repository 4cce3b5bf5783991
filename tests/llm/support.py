"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.tables import local_table

# Column names used internally by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "count row id kept score draw host path hits rule verdict words start length offset sequence_id secrets candidate "
    "origin requests digest n_words n_shingles votes declared coverage toxic listed given_id _word _salt _slot"
).split()
# Null, empty, whitespace-only and non-alphabetic text, plus a null ID.
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c"),
    (9_004, "\x00 12 !"),
    (None, "no id"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding all ``CONFLICTING_COLUMNS``."""
    schema = "doc_id long, text string, lang string, source string"
    df = local_table(spark, [(*row, None, None)[:4] for row in rows], schema)
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(rng, count, alphabet))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def uses_python(plans: Iterable[str]) -> bool:
    return any(re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans)
