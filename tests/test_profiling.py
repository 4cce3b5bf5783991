"""Tests that approximate profiles stay within their error bounds and candidate key discovery matches brute force."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timezone
from itertools import combinations, permutations

import pytest

from landfall.operators.frames import repartition_if_small
from landfall.profiling import keys, queries
from landfall.profiling.columns import compute_completeness, find_incomplete_columns
from landfall.profiling.relations import find_functional_dependencies
from landfall.profiling.sketches import find_heavy_hitters
from landfall.retail import PRODUCTS, RETAIL
from landfall.sources.tables import local_table
from tests.support import assert_rows_equal, measured_work, staged


@pytest.fixture(params=["larger_sample", "awkward", "empty"])
def sketched(request):
    """Provide a dataset with enough distinct values to make sketches approximate, plus two edge-case datasets."""
    return request.getfixturevalue(request.param)


def test_approximate_distinct_counts(sketched):
    daily_values = defaultdict(lambda: defaultdict(list))
    for cell in sketched.rows("staged_cells"):
        day = cell["_loaded_at"].astimezone(timezone.utc).date()
        daily_values[cell["entity"], cell["field"]][day] += (
            [cell["value"]] if cell["value"] else []
        )
    rows = sketched.run(queries.profile_approx_distinct).collect()
    assert len(rows) == sum(map(len, daily_values.values()))
    for row in rows:
        values = daily_values[row.entity, row.column_name]
        cumulative_values = set().union(
            *(day_values for day, day_values in values.items() if day <= row.load_date)
        )
        assert row.populated == len(values[row.load_date])
        assert row.day_distinct == pytest.approx(
            len(set(values[row.load_date])), rel=0.05
        )
        assert row.running_distinct == pytest.approx(len(cumulative_values), rel=0.05)


def test_heavy_hitters(sketched):
    frequencies = sketched.rows("value_frequencies")
    counts = {
        (row["entity"], row["column_name"], row["value"]): row["records"]
        for row in frequencies
    }
    populated = Counter()
    for key, count in counts.items():
        populated[key[:2]] += count
    heavy_hitters = {
        tuple(row[:3]): row
        for row in sketched.run(queries.profile_heavy_hitters).collect()
    }
    assert set(heavy_hitters) >= {
        key for key, count in counts.items() if count >= 0.01 * populated[key[:2]]
    }
    for key, row in heavy_hitters.items():
        assert row.populated == populated[key[:2]]
        assert (
            counts[key]
            >= 0.005 * row.populated
            >= abs(row.estimated_count - counts[key])
        )


def test_populated_count_includes_files_without_heavy_hitters(spark, warehouse):
    key_expr = "CASE WHEN id < 1000 THEN 'WARM' WHEN id < 6000 THEN 'HOT' ELSE md5(string(id)) END AS product_id"
    warehouse.write(
        "products", spark.range(0, 400_000, numPartitions=4).selectExpr(key_expr)
    )
    products = spark.read.schema(PRODUCTS.staging_schema).parquet(
        warehouse.path("products")
    )
    assert repartition_if_small(products) is products
    assert_rows_equal(
        find_heavy_hitters(products, PRODUCTS).select("field_value", "populated"),
        [("HOT", 400_000)],
    )


def test_approximate_quantiles(sketched):
    categories = {
        row["product_id"]: row["category"] for row in sketched.rows("dim_products")
    }
    values = defaultdict(list)
    for order in sketched.rows("fact_orders"):
        for measure in queries.ORDER_MEASURES:
            if order[measure] is not None:
                values[categories.get(order["product_id"]), measure].append(
                    float(order[measure])
                )
    rows = sketched.run(queries.profile_approx_quantiles).collect()
    assert len(rows) == len(values) * len(queries.PERCENTILES)
    for row in rows:
        sorted_values = sorted(values[row.category, row.measure])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        tolerance = 0.001 * len(sorted_values) + 1
        assert row.value_count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percentile * len(sorted_values) / 100
            <= max_rank + tolerance
        )


def brute_force_candidate_keys(rows: list[dict], columns: list[str]) -> list[tuple]:
    candidate_keys = {}
    for size in range(1, len(columns) + 1):
        for names in combinations(sorted(columns), size):
            if rows and not any(set(key) <= set(names) for key in candidate_keys):
                distinct_count = len(
                    {tuple(row[name] for name in names) for row in rows}
                )
                if distinct_count * 100 >= len(rows) * 99:
                    candidate_keys[names] = distinct_count
    return [
        (",".join(names), len(names), distinct_count, len(rows))
        for names, distinct_count in candidate_keys.items()
    ]


def test_minimal_keys(dataset):
    expected = [
        (entity.name, *key)
        for entity in RETAIL.entities
        for key in brute_force_candidate_keys(
            dataset.rows(entity.target_table), entity.field_names
        )
    ]
    assert_rows_equal(dataset.run(queries.profile_minimal_keys), expected)


def test_key_discovery_is_exact_despite_inaccurate_estimates(spark, monkeypatch):
    rng = random.Random(1)
    cardinalities = {"a": 3, "b": 10, "c": 40, "d": 200, "e": 1}
    rows = [
        {name: rng.choice([None, *range(size)]) for name, size in cardinalities.items()}
        for _ in range(200)
    ]
    df = local_table(
        spark,
        [row.values() for row in rows],
        ", ".join(f"{name} int" for name in cardinalities),
    )
    monkeypatch.setattr(keys, "_ESTIMATE_ROWS", 1)
    monkeypatch.setattr(
        keys,
        "_estimate_repeats",
        lambda rows, sets, _: {cols: rng.choice([0, 0.9]) for cols in sets},
    )
    assert_rows_equal(
        keys.minimal_keys(df, list(cardinalities)),
        brute_force_candidate_keys(rows, list(cardinalities)),
    )


def test_key_discovery_handles_wide_table(spark):
    flags = (f"id % 2 AS flag_{i}" for i in range(68))
    df = spark.range(300).selectExpr("id", *flags, "-id AS mirrored")
    assert_rows_equal(
        keys.minimal_keys(df, df.columns),
        [("id", 1, 300, 300), ("mirrored", 1, 300, 300)],
    )


def test_any_blank_reports_missing_values_hidden_by_rounding(spark):
    products = staged(spark, PRODUCTS, [{"product_id": "P"}] * 2_500 + [{}])
    profile = compute_completeness({PRODUCTS: products}).filter(
        "column_name = 'product_id'"
    )
    assert (
        find_incomplete_columns(profile).count(),
        find_incomplete_columns(profile, any_blank=True).count(),
    ) == (0, 1)


def test_key_discovery_shuffles_only_potential_duplicates(spark):
    df = spark.range(1_200_000).selectExpr(
        "id % 1199000 AS near", "id % 1000 AS low", "id div 1000 AS high"
    )
    with measured_work(spark) as metrics:
        actual = keys.minimal_keys(df, df.columns)
    assert_rows_equal(
        actual,
        [("near", 1, 1_199_000, 1_200_000), ("high,low", 2, 1_200_000, 1_200_000)],
    )
    assert 0 < metrics["shuffled"] < 120_000


def test_functional_dependencies_shuffle_records_once_per_field_not_per_pair(spark):
    cardinalities = dict(
        zip(PRODUCTS.field_names, [19_000, 1_009, 1_013, 1_019, 1_021, 1_031, 3])
    )
    records = [
        {
            name: str(n % size) if (n - size) % 97 else " "
            for name, size in cardinalities.items()
        }
        for n in range(20_000)
    ]
    expected = []
    for a, b in permutations(cardinalities, 2):
        groups = defaultdict(Counter)
        for record in (
            record for record in records if " " not in (record[a], record[b])
        ):
            groups[record[a]][record[b]] += 1
        violations = [group.total() - max(group.values()) for group in groups.values()]
        row_count = sum(group.total() for group in groups.values())
        expected.append(
            (
                PRODUCTS.name,
                a,
                b,
                row_count,
                len(groups),
                sum(map(bool, violations)),
                sum(violations),
                not any(violations),
            )
        )
    with measured_work(spark) as metrics:
        assert_rows_equal(
            find_functional_dependencies(staged(spark, PRODUCTS, records), PRODUCTS),
            expected,
        )
    assert 0 < metrics.total() < 12 * len(records)
