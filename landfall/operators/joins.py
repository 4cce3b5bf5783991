"""Skew-resistant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import any_of, bit_mask
from landfall.functions.text import column
from landfall.operators.frames import estimate_size_bytes
from landfall.sources.scratch import materialize

# A bitmap of this many 64-bit words takes 16 MB, so it is always safe to broadcast.
BITMAP_WORDS = 1 << 21
_CROWDING_KEYS = 2 * BITMAP_WORDS
ROWS_PER_SALT = 10_000
_SAMPLES_PER_SALT = 50
_SALTS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join that handles key skew in ``rows``.

    The lookup is broadcast only if it is within the session's ``spark.sql.autoBroadcastJoinThreshold``.
    If its sources exceed the threshold, it is materialized to measure its actual size. If it is still too
    large, both sides are shuffled and the hot keys are salted.

    Finding hot keys requires a scan of ``rows``. If that is expensive, pass a table with a similar key
    distribution, such as the source table, as ``census``. It affects only partition balance, never the result.
    """
    return stored_lookup_join(
        rows, lookup if fits_broadcast(lookup) else materialize(lookup), on, how, census
    )


def stored_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup_join``, for a lookup whose size is known because it is read directly from files."""
    keys = _as_list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(
        rows, lookup, find_hot_keys(rows if census is None else census, keys), how
    )


def join_with_key_counts(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    count_col: str,
    how: str = "inner",
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``stored_lookup_join``, but read per-key row counts from the lookup's ``count_col`` instead of sampling."""
    keys = _as_list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    num_salts = F.ceil(F.max(count_col) / ROWS_PER_SALT).alias("_salts")
    if not (hot_keys := lookup.filter(F.col(count_col) > ROWS_PER_SALT)).count():
        return rows.join(lookup, keys, how)
    return salted_join(
        rows,
        lookup,
        _top_hot_keys(hot_keys.groupBy(*keys).agg(num_salts)),
        how,
        id_cols,
    )


def with_group_totals(
    rows: DataFrame,
    by: str | Sequence[str],
    count_col: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add the group size as ``count_col`` and the ``aggregates`` to each row, keeping groups that satisfy ``having``.

    A window would put each whole group in one task. This aggregates and joins back instead, so ``rows`` is read twice.
    Rows with a null key are dropped.
    """
    groups = rows.groupBy(*_as_list(by)).agg(F.count("*").alias(count_col), *aggregates)
    return join_with_key_counts(
        rows,
        materialize(groups if having is None else groups.filter(having)),
        by,
        count_col,
    )


def sparse_join(
    rows: DataFrame, lookups: Sequence[DataFrame], id_cols: Sequence[str]
) -> DataFrame:
    """Left-join materialized lookups that match few rows.

    The first two columns of each lookup must be its join key and the approximate row count for that key.
    If a lookup is too large to broadcast, its keys are hashed into a bitmap filter of bounded size. Only rows that
    pass at least one filter are shuffled, salted by ``id_cols``.
    """
    large_lookups, is_candidate = [], F.lit(False)
    for lookup in lookups:
        key, count_col = lookup.columns[:2]
        if fits_broadcast(lookup):
            rows = rows.join(F.broadcast(lookup), key, "left")
        else:
            rows = flag_bitmap_matches(rows, lookup, F.xxhash64(key), count_col)
            large_lookups, is_candidate = [
                *large_lookups,
                lookup,
            ], is_candidate | F.col(count_col)
    if not large_lookups:
        return rows
    flag_cols = [lookup.columns[1] for lookup in large_lookups]
    candidates, unmatched = (
        rows.filter(condition).drop(*flag_cols)
        for condition in (is_candidate, ~is_candidate)
    )
    for lookup in large_lookups:
        candidates = join_with_key_counts(
            candidates, lookup, *lookup.columns[:2], "left", id_cols
        )
    return candidates.unionByName(unmatched, allowMissingColumns=True)


def split_by_candidate_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling it, into possible key matches with ``listed`` and definite non-matches."""
    cast_keys = listed.select(
        *(column(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
    )
    flagged = flag_bitmap_matches(
        rows, cast_keys, F.xxhash64(*map(column, keys)), "_suspect"
    )
    return flagged.filter("_suspect").drop("_suspect"), flagged.filter(
        "NOT _suspect"
    ).drop("_suspect")


def prune_keys(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``listed``, reduced to the keys present in ``rows`` if it would otherwise saturate a bitmap filter.

    Both inputs should be materialized.
    """
    if listed.count() <= _CROWDING_KEYS:
        return listed
    candidates, _ = split_by_candidate_keys(rows.select(*keys), listed, keys)
    return materialize(shuffle_filter_join(candidates, listed, keys, "left_semi"))


def shuffle_filter_join(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join as a sort-merge join.

    Keys compress so well that Spark would otherwise broadcast millions of them.
    """
    return rows.join(listed.select(*keys).hint("merge"), list(keys), how).select(
        *map(column, rows.columns)
    )


def with_keys(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``listed`` table, shuffling few of the non-matching rows."""
    if not fits_broadcast(rows):
        listed = prune_keys(rows, listed, keys)
        rows, _ = split_by_candidate_keys(rows, listed, keys)
    return shuffle_filter_join(rows, listed, keys, "left_semi")


def without_keys(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``listed``, shuffling few of the non-matching rows. Both inputs should be materialized."""
    if fits_broadcast(rows):
        return shuffle_filter_join(rows, listed, keys, "left_anti")
    listed = prune_keys(rows, listed, keys)
    candidates, unmatched = split_by_candidate_keys(rows, listed, keys)
    return unmatched.unionByName(
        shuffle_filter_join(candidates, listed, keys, "left_anti")
    )


def flag_bitmap_matches(
    rows: DataFrame, listed: DataFrame, number: Column, flag: str
) -> DataFrame:
    """Add a ``flag`` column that is false only if the row's 64-bit ``number`` does not occur in ``listed``.

    The values are mapped into a broadcast bitmap of at most ``BITMAP_WORDS`` words, so ``rows`` is never shuffled.
    False positives are possible.
    """
    word = F.pmod(F.shiftright(number, 6), F.lit(BITMAP_WORDS)).cast("long")
    mask = bit_mask(number)
    bitmap = listed.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    return joined.withColumn(
        flag, F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    ).drop(*bitmap.columns)


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the files behind a table are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Find frequent keys by sampling, and return each with its number of salt buckets in ``_salts``."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    num_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts")
    return _top_hot_keys(
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_salts)
    )


def _top_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the keys with the highest ``_salts``.

    A key outside the ``n`` most frequent accounts for less than ``1 / n`` of the rows, so a few keys per
    shuffle partition are enough, regardless of table size.
    """
    limit = _SALTS_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_keys = keys.filter(F.col("_salts") > 1).orderBy(F.desc("_salts")).limit(limit)
    return materialize(top_keys.withColumn("_salts", F.least("_salts", F.lit(limit))))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot: DataFrame,
    how: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts each key in ``hot`` and replicates its lookup rows to every salt bucket.

    The salt is a hash of ``id_cols`` (by default, all non-map columns), so it is deterministic across task retries.
    Rows with a null key never match, so they are spread across all partitions.
    """
    keys = hot.drop("_salts").columns
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(
        *map(
            column,
            id_cols or [name for name, dtype in rows.dtypes if "map<" not in dtype],
        )
    )
    salt = F.when(any_of(column(key).isNull() for key in keys), row_hash).otherwise(
        F.pmod(row_hash, num_salts)
    )
    salted = rows.join(F.broadcast(hot), keys, "left").withColumn("_salt", salt)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
