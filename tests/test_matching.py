"""Tests for record matching against brute-force results and injected duplicates. All personal data is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from landfall.matching import queries
from landfall.matching.blocking import candidate_pairs
from landfall.matching.scoring import score_pairs
from landfall.operators import neighbours
from landfall.sources.tables import local_table
from tests.support import assert_rows_equal, clusters_of, edit_distance, measured_work

CONTACTS_SCHEMA = "id int, name string, email string"


def test_identity_clusters(dataset):
    malformed_keys = {row["natural_key"] for row in dataset.rows("check_pattern")}
    edges = []
    for customer in dataset.rows("dim_customers"):
        key, digits = customer["customer_id"], re.sub(
            "[^0-9]", "", customer["phone"] or ""
        )
        edges.append(
            (key, key if key in malformed_keys else ("email", customer["email"]))
        )
        if len(digits) >= 7 and len(set(digits)) > 1:
            edges.append((key, ("phone", digits)))
    id_clusters = (
        [node for node in cluster if isinstance(node, str)]
        for cluster in clusters_of(edges)
    )
    expected = [
        (key, min(customer_ids), len(customer_ids))
        for customer_ids in id_clusters
        for key in customer_ids
    ]
    assert_rows_equal(dataset.run(queries.customer_identity_clusters), expected)


def test_code_suggestions(dataset):
    cells = (
        cell
        for cell in dataset.rows("staged_cells")
        if cell["field"] in queries.CODE_FIELDS and cell["value"]
    )
    expected = []
    for (field, value), count in Counter(
        (cell["field"], cell["value"].lower()) for cell in cells
    ).items():
        spellings = (
            row for row in dataset.rows("code_spellings") if row["code_set"] == field
        )
        distance, canonical = min(
            (edit_distance(value, row["spelling"]), row["canonical"])
            for row in spellings
        )
        if distance:
            expected.append(
                (
                    field,
                    value,
                    count,
                    *((canonical, distance) if distance <= 2 else (None, None)),
                )
            )
    assert_rows_equal(dataset.run(queries.code_value_suggestions), expected)


def test_scoring_matches_fuzzy_duplicates_but_not_name_only_pairs(spark):
    rng = random.Random(1)

    def random_word() -> str:
        return "".join(rng.sample(string.ascii_lowercase, 12))

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) - 1)
        return (
            text[:pos]
            + rng.choice([text[pos], text[pos] + "#", text[pos + 1] + text[pos]])
            + text[pos + 2 :]
        )

    people = [
        (
            f"p{n}",
            random_word() if n % 3 else "common name",
            random_word(),
            random_word(),
            rng.choice("ABCD"),
        )
        for n in range(900)
    ]
    originals = people[1:180:3]
    duplicates = [
        (f"q{key}", add_typo(name), add_typo(email), random_word(), country)
        for key, name, email, _, country in originals
    ]
    duplicates += [
        (f"q{key}", name, f"##{email[2:]}", random_word(), country)
        for key, name, email, _, country in people[2:60:3]
    ]
    non_matches = [
        (f"a{key}", name, random_word(), random_word(), rng.choice("ABCD"))
        for key, name, *_ in people[2:60:3]
    ]
    schema = "id string, name string, email string, phone string, country string"
    df = local_table(spark, people + duplicates + non_matches, schema)
    scores = score_pairs(df, "id", ["name", "email", "phone"], ["country"]).collect()
    assert {(row.id_a, row.id_b) for row in scores if row.match_probability > 0.5} == {
        (k[1:], k) for k, *_ in duplicates
    }
    assert {row.email_match for row in scores} == {"close", "similar", "different"}
    assert len(scores) < len(people)


def test_oversized_block_yields_only_pairs_sharing_another_field(shuffling_spark):
    def make_pair_name(record_id: int) -> str:
        return 4 * chr(0x100 + record_id // 2)

    contacts = [
        (record_id, make_pair_name(record_id), "none@mail.example")
        for record_id in range(1_000)
    ]
    duplicates = [
        (record_id, "test account", "none@mail.example")
        for record_id in range(1_000, 1_500)
    ]
    pairs = candidate_pairs(
        local_table(shuffling_spark, contacts + duplicates, CONTACTS_SCHEMA),
        ["name", "email"],
    )
    assert_rows_equal(
        pairs,
        [
            *((n, n + 1) for n in range(0, 1_000, 2)),
            *combinations(range(1_000, 1_500), 2),
        ],
    )


def test_records_with_frequent_name_are_paired_when_emails_are_within_two_edits(
    shuffling_spark,
):
    rng = random.Random(2)
    prefixes = ["", "abcdefghij" * 3 + "klmnop", "abcdefghij" * 5]
    emails = [
        rng.choice(prefixes) + "".join(rng.choices("xyz", k=rng.randint(1, 7)))
        for _ in range(90)
    ]
    people = [
        (n, "common name" if n % 2 else "comon name", email)
        for n, email in enumerate(emails)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(people, 2)
        if edit_distance(a[2], b[2]) <= 2
    ]
    long_text = "".join(rng.choices(string.ascii_lowercase, k=5_000))
    people += [
        (100, "common name", long_text),
        (101, "common name", f"#{long_text[:-1]}"),
        (102, "common name", None),
    ]
    pairs = candidate_pairs(
        local_table(shuffling_spark, people, CONTACTS_SCHEMA), ["name", "email"]
    )
    assert_rows_equal(pairs, [*expected, (100, 101)])


def test_records_sharing_two_frequent_values_are_paired(spark):
    contacts = [
        (record_id, 3 * str(record_id % 8), 3 * str(record_id // 8 % 8))
        for record_id in range(192)
    ]
    pairs = candidate_pairs(
        local_table(spark, contacts, CONTACTS_SCHEMA), ["name", "email"], block_size=3
    )
    assert_rows_equal(
        pairs, [(a[0], b[0]) for a, b in combinations(contacts, 2) if a[1:] == b[1:]]
    )


def test_all_customer_pairs_matching_on_two_fields_are_scored(larger_sample):
    malformed_keys = {row["natural_key"] for row in larger_sample.rows("check_pattern")}
    blocks = defaultdict(list)
    for row in sorted(
        larger_sample.rows("dim_customers"), key=lambda row: row["customer_id"]
    ):
        key = row["customer_id"]
        digits = re.sub("[^0-9]", "", row["phone"] or "")
        name = (
            row["first_name"]
            and row["last_name"]
            and f"{row['first_name']} {row['last_name']}".lower()
        )
        values = [
            name,
            key not in malformed_keys and row["email"],
            len(digits) >= 7 and len(set(digits)) > 1 and digits,
        ]
        for blocking_key in combinations(filter(None, values), 2):
            blocks[blocking_key].append(key)
    expected = {pair for keys in blocks.values() for pair in combinations(keys, 2)}
    scored = {
        row[:2] for row in larger_sample.run(queries.customer_match_scores).collect()
    }
    assert len(expected) > 100 and expected <= scored


def test_customer_scores_are_probabilities_of_distinct_pairs(dataset):
    scores = dataset.run(queries.customer_match_scores).collect()
    assert all(
        row.customer_id_a < row.customer_id_b and 0 <= row.match_probability <= 1
        for row in scores
    )
    assert (
        len({row[:2] for row in scores})
        == len(scores)
        >= len(dataset.rows("email_near_matches"))
    )


def test_unmatched_typo_variants_are_not_shuffled_or_persisted(spark):
    people = spark.range(2_001).selectExpr(
        "id", "md5(string(id % 2000)) AS name", "sha1(string(id)) AS email"
    )
    with measured_work(spark) as metrics:
        assert_rows_equal(candidate_pairs(people, ["name", "email"]), [(0, 2_000)])
    assert 0 < metrics.total() < 5 * people.count()


def test_frequent_name_is_searched_once_regardless_of_typo_count(spark):
    rng, name = random.Random(3), "quick brown fox"
    emails = ["".join(rng.sample(string.ascii_lowercase, 12)) for _ in range(600)]
    typos = [
        (600 + i, name[:i] + chr(0x100 + i) + name[i + 1 :], f"##{emails[i][2:]}")
        for i in range(len(name))
    ]
    people = local_table(
        spark,
        [(n, name, email) for n, email in enumerate(emails)] + typos,
        CONTACTS_SCHEMA,
    )
    with measured_work(spark) as metrics:
        assert_rows_equal(
            candidate_pairs(people, ["name", "email"]),
            [(i, 600 + i) for i in range(len(name))],
        )
    assert 0 < metrics["shuffled"] < 200 * len(emails)


@pytest.mark.parametrize("small_scope", [0, 50, 1_000])
def test_fuzzy_self_join_is_independent_of_small_scope_threshold(
    spark, monkeypatch, small_scope
):
    rng = random.Random(4)
    prefixes = ["", "abcdefghij" * 3 + "klmnop", "abcdefghij" * 5]
    rows = [
        (
            n,
            n % 4 > 0,
            rng.choice(prefixes) + "".join(rng.choices("xy😀", k=rng.randint(0, 6))),
        )
        for n in range(120)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 2
    ]
    monkeypatch.setattr(neighbours, "_SMALL_SCOPE", small_scope)
    pairs = neighbours.fuzzy_self_join(
        local_table(spark, rows, "id int, scope boolean, text string"), 2
    )
    assert_rows_equal(
        pairs.selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)"), expected
    )
