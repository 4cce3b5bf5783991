"""Tests that the models outperform their baselines on held-out rows and handle empty training data."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from landfall.learning import queries
from landfall.learning.anomalies import AnomalyFeature, rank_anomalies
from landfall.learning.classifier import predict_labels
from landfall.learning.rule_mining import shape_regex
from landfall.retail import CUTOVER_RUN, REHEARSAL_CUTOFF, SEGMENTS, read_staging
from landfall.sources.tables import local_table
from landfall.validation.catalog import apply_catalog
from tests.support import assert_rows_equal


def trains_routing(ticket: dict) -> bool:
    return bool(
        ticket["owner"]
        and ticket["date_raised"]
        and ticket["date_raised"] < REHEARSAL_CUTOFF.date()
    )


def trains_segments(customer: dict) -> bool:
    signup = customer["signup_date"]
    return bool(
        customer["segment"] in SEGMENTS
        and signup
        and signup < queries.SEGMENT_TRAINING_END
    )


def test_routing_outperforms_per_rule_majority_baseline(larger_sample):
    tickets = larger_sample.rows("tickets")
    owner_counts = defaultdict(Counter)
    for ticket in filter(trains_routing, tickets):
        for rule_id in {ticket["rule_id"], None}:
            owner_counts[rule_id][ticket["owner"]] += 1
    held_out = [
        ticket for ticket in tickets if ticket["owner"] and not trains_routing(ticket)
    ]
    baseline = mean(
        t["owner"]
        == (owner_counts[t["rule_id"]] or owner_counts[None]).most_common(1)[0][0]
        for t in held_out
    )
    predicted = dict(
        larger_sample.run(queries.defect_owner_routing)
        .select("defect_id", "predicted_owner")
        .collect()
    )
    assert (
        mean(predicted[ticket["defect_id"]] == ticket["owner"] for ticket in held_out)
        >= baseline + 0.10
    )


def test_segment_prediction_outperforms_majority_baseline(larger_sample):
    training_rows = filter(trains_segments, larger_sample.rows("dim_customers"))
    majority_segment = Counter(
        customer["segment"] for customer in training_rows
    ).most_common(1)[0][0]
    rows = [
        row
        for row in larger_sample.run(queries.customer_segment_fill).collect()
        if row.actual_segment
    ]
    correct_confidences = [
        row.confidence for row in rows if row.predicted_segment == row.actual_segment
    ]
    assert (
        len(correct_confidences) / len(rows)
        >= mean(row.actual_segment == majority_segment for row in rows) + 0.15
    )
    assert mean(correct_confidences) > mean(row.confidence for row in rows)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize(
    "job, table, key, trains",
    [
        (queries.defect_owner_routing, "tickets", "defect_id", trains_routing),
        (
            queries.customer_segment_fill,
            "dim_customers",
            "customer_id",
            trains_segments,
        ),
    ],
)
def test_every_non_training_row_gets_a_prediction(
    request, data, job, table, key, trains
):
    dataset = request.getfixturevalue(data)
    rows = dataset.run(job).collect()
    assert sorted(row[0] for row in rows) == sorted(
        row[key] for row in dataset.rows(table) if not trains(row)
    )
    assert all(row[1] and 0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    "training, prediction", [(True, ("only", 1.0)), (None, (None, None))]
)
def test_classifier_handles_single_class_or_empty_training_set(
    spark, training, prediction
):
    rows = [(1, ["a"], "only", training), (2, [], "held out", False)]
    examples = local_table(
        spark, rows, "id int, tokens array<string>, label string, training boolean"
    )
    assert_rows_equal(
        predict_labels(examples, "id").filter("id = 2"), [(2, *prediction, "held out")]
    )


def test_classifier_handles_high_cardinality_labels(spark):
    columns = (
        "array('common', string(id % 2500)) AS tokens",
        "string(id % 2500) AS label",
        "id < 7500 AS training",
    )
    predictions = predict_labels(spark.range(10_000).selectExpr("id", *columns), "id")
    assert predictions.filter("predicted = actual").count() == 2_500


def test_classifier_predicts_minority_class_despite_common_tokens(spark):
    common_tokens = "'the', 'order', 'is', 'wrong', 'again'"
    label = "if(id % 1000 = 0, 'small', 'large')"
    columns = (
        f"array({common_tokens}, {label}) AS tokens",
        f"{label} AS label",
        "id < 100000 AS training",
    )
    predictions = predict_labels(spark.range(110_000).selectExpr("id", *columns), "id")
    assert_rows_equal(
        predictions.groupBy("actual", "predicted").count(),
        [("small", "small", 10), ("large", "large", 9_990)],
    )


def test_contextual_anomaly_ranks_first(spark):
    rng = random.Random(1)
    rows = [
        (n, "shop" if n % 2 else "wholesale", rng.choice([1, 2] if n % 2 else [8, 9]))
        for n in range(400)
    ]
    df = local_table(
        spark,
        [*rows, (999, "shop", 9), (998, None, None)],
        "id int, kind string, size int",
    )
    ranked = rank_anomalies(
        df, "id", {"size_for_kind": AnomalyFeature(F.col("size"), among=F.col("kind"))}
    ).collect()
    assert sorted(row.review_rank for row in ranked) == list(range(1, 403))
    assert [(row.id, row.main_reason) for row in ranked if row.review_rank == 1] == [
        (999, "size_for_kind")
    ]


def test_shape_regex_matches_only_strings_with_that_shape():
    pattern = re.compile(shape_regex("+A99.ax"))
    assert (
        pattern.fullmatch("+CU07.añ")
        and not pattern.fullmatch("+CU7.añ")
        and not pattern.fullmatch("+CU07,añ")
    )


def test_suggested_rules_applied_as_catalog_match_predicted_violation_counts(
    sample, warehouse
):
    rules = warehouse.write("suggested", sample.run(queries.rule_suggestions))
    rules_by_id = {row.rule_id: row for row in rules.collect()}
    assert {row.check_type for row in rules_by_id.values()} >= {
        "required",
        "pattern",
        "code_set",
        "range",
        "reference",
    }
    assert rules_by_id["orders.customer_id.reference"].argument == "customers"
    codes = [
        (row.argument, code, code)
        for row in rules_by_id.values()
        for code in json.loads(row.codes or "[]")
    ]
    synonyms = local_table(
        sample.spark, codes, "code_set string, synonym string, canonical string"
    )
    actual = (
        apply_catalog(warehouse, read_staging(*sample), rules, synonyms, CUTOVER_RUN)
        .groupBy("rule_id")
        .count()
    )
    assert_rows_equal(
        actual,
        [
            (row.rule_id, row.violating_rows)
            for row in rules_by_id.values()
            if row.violating_rows
        ],
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_suggested_rules_meet_minimum_support(request, data):
    assert all(
        row.support >= 0.95
        for row in request.getfixturevalue(data).run(queries.rule_suggestions).collect()
    )
