"""Tests for the generic operators against brute-force results, with hot keys and multiple partitions."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from landfall.operators import joins
from landfall.operators.components import connected_components
from landfall.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    sparse_join,
    with_group_totals,
)
from landfall.operators.neighbours import (
    find_dictionary_matches,
    find_pairs_within_one_edit,
)
from landfall.operators.numbering import number_rows
from landfall.operators.quantiles import exact_quantiles
from landfall.sources.tables import local_table
from tests.support import (
    assert_rows_equal,
    clusters_of,
    edit_distance,
    measured_work,
    physical_plan,
)


def test_row_numbers_are_consecutive_across_partitions(shuffling_spark):
    df = shuffling_spark.range(5_000).select("id", (F.col("id") % 3 == 0).alias("hot"))
    sorted_ids = sorted(range(5_000), key=lambda row_id: (row_id % 3 == 0, -row_id))
    numbered = number_rows(df, ["hot", -F.col("id")], "number", start=10)
    assert_rows_equal(numbered.select("number", "id"), enumerate(sorted_ids, start=10))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    keys = [*["hot"] * 300, *["hot orphan"] * 100, *[None] * 50, *map(str, range(50))]
    df = local_table(shuffling_spark, enumerate(keys), "id int, key string")
    lookup = local_table(
        shuffling_spark,
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)],
        "key string, value int",
    )
    hot_keys = find_hot_keys(df, ["key"], rows_per_salt=10)
    assert {key for key, _ in hot_keys.collect()} == {"hot", "hot orphan", None}
    assert_rows_equal(
        salted_join(df, lookup, hot_keys, how), df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot", [0, None])
def test_salting_distributes_hot_key_across_partitions(shuffling_spark, hot):
    df = shuffling_spark.range(200_000).withColumn(
        "key", F.when(F.col("id") < 190_000, hot).otherwise(F.col("id"))
    )
    joined = lookup_join(df, shuffling_spark.range(100).toDF("key"), "key")
    assert "Broadcast" not in physical_plan(joined).split("SortMergeJoin")[0]
    assert (
        max(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100_000
    )


def test_group_totals_are_added_to_every_row_without_partition_skew(shuffling_spark):
    key = F.when(F.col("id") < 190_000, -1).otherwise(F.col("id") % 9_000)
    df = shuffling_spark.range(200_000).withColumn("key", key)
    with_totals = with_group_totals(
        df, "key", "size", F.min("id").alias("first"), having=F.col("size") > 1
    )
    expected = [(2, 2_000, 190_000), (190_000, 190_000, 0)]
    assert_rows_equal(
        with_totals.groupBy("size").agg(F.count("*"), F.min("first")), expected
    )
    assert (
        max(
            size
            for _, size in with_totals.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100_000
    )


def test_sparse_join_matches_chained_left_joins(shuffling_spark):
    df = shuffling_spark.range(2_000).selectExpr(
        "id", "nullif(id % 50, 3) AS a", "string(id % 70) AS b"
    )
    lookups = [
        df.filter(f"{key} IN (1, 3, 8)").groupBy(key).count().toDF(key, f"with_{key}")
        for key in "ab"
    ]
    expected = df.join(lookups[0], "a", "left").join(lookups[1], "b", "left")
    assert_rows_equal(
        sparse_join(df, lookups, ["id"]).select(*expected.columns), expected
    )


def test_small_lookup_is_broadcast(spark):
    joined = lookup_join(spark.range(10**9), spark.range(10), "id")
    assert "BroadcastHashJoin" in physical_plan(joined)


def test_quantiles_are_exact_when_group_spans_partitions(shuffling_spark):
    rng = random.Random(1)
    group_sizes = {"hot": 3_000, "one": 1, "two": 2, None: 7, "small": 40}
    values = {
        group: sorted(float(rng.randint(-500, 500)) for _ in range(size))
        for group, size in group_sizes.items()
    }
    counts = [
        (group, *entry)
        for group, numbers in values.items()
        for entry in Counter(numbers).items()
    ]
    df = local_table(shuffling_spark, counts, "name string, value double, records long")
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (
            group,
            len(numbers),
            *(
                numbers[math.ceil(quantile * len(numbers)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for group, numbers in values.items()
    ]
    assert_rows_equal(exact_quantiles(df, ["name"], quantiles), expected)


def _texts(spark, seed: int, count: int):
    rng = random.Random(seed)
    texts = sorted(
        {
            (rng.choice("xy"), "".join(rng.choices("ab😀", k=rng.randint(1, 6))))
            for _ in range(count)
        }
    )
    return texts, local_table(spark, texts, "scope string, text string")


def _pairs_within_distance(pairs, max_distance: int) -> list[tuple]:
    scored_pairs = (
        (scope_a, a, b, edit_distance(a, b))
        for (scope_a, a), (scope_b, b) in pairs
        if scope_a == scope_b
    )
    return [pair for pair in scored_pairs if pair[-1] <= max_distance]


def test_one_edit_pairs_within_one_table(spark):
    texts, df = _texts(spark, 1, 300)
    assert_rows_equal(
        find_pairs_within_one_edit(df),
        _pairs_within_distance(combinations(texts, 2), 1),
    )


def test_one_edit_pairs_between_two_tables(spark):
    (left, left_df), (right, right_df) = _texts(spark, 2, 150), _texts(spark, 3, 150)
    assert_rows_equal(
        find_pairs_within_one_edit(left_df, right_df),
        _pairs_within_distance(product(left, right), 1),
    )


def test_long_strings_are_compared_without_truncation(spark):
    texts = [("x", "a" * 1_500 + suffix) for suffix in ("b", "c", "dd")]
    assert (
        find_pairs_within_one_edit(
            local_table(spark, texts, "scope string, text string")
        ).count()
        == 1
    )


def test_dictionary_matches_within_two_edits(spark):
    (texts, df), (words, dictionary) = _texts(spark, 4, 150), _texts(spark, 5, 20)
    assert_rows_equal(
        find_dictionary_matches(df, dictionary, 2),
        _pairs_within_distance(product(texts, words), 2),
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    edges += [(rng.randint(700, 760), rng.randint(700, 760)) for _ in range(40)]
    labels = connected_components(local_table(spark, edges, "a int, b int"))
    assert_rows_equal(
        labels,
        [
            (node, min(nodes))
            for nodes in clusters_of(edges)
            if len(nodes) > 1
            for node in nodes
        ],
    )


def test_small_to_large_fuzzy_join_does_not_shuffle_all_variants(spark):
    reference_df = spark.range(3_000).selectExpr(
        "'x' AS scope", "md5(string(id)) AS text"
    )
    typos_df = spark.range(5).selectExpr(
        "'x' AS scope", "substr(md5(string(id)), 2) AS text"
    )
    with measured_work(spark) as metrics:
        assert find_pairs_within_one_edit(typos_df, reference_df).count() == 5
    assert 0 < metrics["shuffled"] < 10_000


@pytest.mark.parametrize("crowding_keys", [0, 1_000])
def test_key_filters_match_joins_regardless_of_bitmap_saturation(
    shuffling_spark, monkeypatch, crowding_keys
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 4)
    monkeypatch.setattr(joins, "_CROWDING_KEYS", crowding_keys)
    df = shuffling_spark.range(600).selectExpr("id", "nullif(id % 300, 8) AS key")
    keys_df = shuffling_spark.range(0, 900, 4).selectExpr(
        "int(nullif(id % 500, 12)) AS key"
    )
    for key_filter, how in (
        (joins.with_keys, "left_semi"),
        (joins.without_keys, "left_anti"),
    ):
        assert_rows_equal(
            key_filter(df, keys_df, ["key"]),
            df.join(keys_df, "key", how).select(*df.columns),
        )
