"""Tests for Bloom filter cascade exactness and URL filtering against a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from landfall.llm.bloom_cascade import build_cascade
from landfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from landfall.sources.scratch import materialize
from landfall.sources.tables import local_table
from tests.llm.support import lower_ascii, uses_python, with_conflicting_columns
from tests.support import assert_rows_equal, recorded_plans


def tables(spark, pages, rules):
    schemas = "page_id long, url string", "host string, path string, verdict string"
    return [
        materialize(with_conflicting_columns(local_table(spark, *rows_and_schema)))
        for rows_and_schema in zip((pages, rules), schemas)
    ]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    blocked_word = "casino" if "casino" in re.split("[^a-z]", host) else None
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=(BLOCK if blocked_word else ALLOW, None)
    )
    return host, path, rule, verdict, blocked_word


def test_bloom_cascade_is_exact_within_its_universe(spark):
    universe = spark.range(60_000).selectExpr(
        "id", "string(nullif(id % 30000, 1)) AS key"
    )
    cascade = build_cascade(universe.filter("id % 100 = 0"), universe, probes=2)
    assert (
        len(cascade.levels) > 3
        and sum(level.size for level in cascade.levels) < 32 * 300
    )
    assert universe.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 100 == 0)
    ).isEmpty()


@pytest.mark.parametrize("keys_per_cascade", [20, 1_000])
def test_applies_longest_matching_rule_without_joins_or_python_udfs(
    spark, keys_per_cascade
):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "my-casino", "casinos", "É"], k=rng.randint(1, 3)
            )
        )

    def random_path() -> str:
        return "".join(rng.choices(["/", "/a", "/😀", "/A"], k=rng.randint(0, 2)))

    rules = [
        (random_host(), random_path(), rng.choice([ALLOW, BLOCK])) for _ in range(30)
    ] + [("a", "/", ALLOW), ("a", "/", BLOCK)]
    hosts = (rng.choice([random_host(), random_host().upper()]) for _ in range(600))
    urls = [
        f"http://{host}{random_path()}{rng.choice(['', '?/a', '#/a'])}"
        for host in hosts
    ]
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://b:80/",
        "x://a/?to=y://b/",
        "x://" + "b." * 20_000 + "a/" + "a" * 200_000,
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    edge_case_rules = [
        ("AB", None, "Block"),
        (None, "/", BLOCK),
        ("b", "", "maybe"),
        ("b", "", None),
    ]
    inputs = tables(spark, pages, rules + edge_case_rules)
    with recorded_plans() as plans:
        actual = apply_url_rules(*inputs, ["casino"], keys_per_cascade).collect()
    assert_rows_equal(
        actual,
        [
            (page_id, *reference_url_verdict(url, [*rules, ("ab", "", BLOCK)]))
            for page_id, url in pages
        ],
    )
    assert not uses_python(plans) and not any("Join" in plan for plan in plans)


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(*tables(spark, [], [("a", "/", BLOCK)])).isEmpty()
    assert_rows_equal(
        apply_url_rules(*tables(spark, [(1, "x://a/")], []), blocked_words=[]),
        [(1, "a", "/", None, ALLOW, None)],
    )
