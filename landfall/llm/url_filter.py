"""Filter URLs against allowlists and blocklists using only DataFrame functions and no joins.

Each URL is expanded into the lookup keys that a list entry could match. The keys of all pages form the universe of a
Bloom filter cascade, which gives exact membership tests while only scanning the pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.bloom_cascade import build_cascade
from landfall.llm.urls import extract_host, lower_ascii, extract_path
from landfall.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Host keywords that indicate gambling, pornography, drug sales, spam or advertising.
BLOCKED_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Each cascade is embedded in the query plan; this many keys take about 10 MB.
KEYS_PER_CASCADE = 2_000_000

_WORD_KEY_PREFIX = "word"
# "#" terminates both the host and the path, so it cannot appear in either.
_KEY_SEPARATOR = "#"


def _build_key(*parts: Column | str) -> Column:
    return F.concat_ws(_KEY_SEPARATOR, *map(F.lit, parts))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host").cast("string"))
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    normalized = rules.select(
        host.alias("host"), path.alias("path"), F.lower("verdict").alias("verdict")
    )
    return normalized.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _page_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys: its host words, plus a host suffix and path prefix for each distinct rule shape."""
    host, path = F.col("host"), F.col("path")
    shape = F.struct(
        "verdict",
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("length"),
    )
    shapes_json = rules.agg(F.to_json(F.collect_set(shape))).first()[0]
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<verdict: string, labels: int, length: int>>"
    )
    applicable_shapes = F.filter(shapes, lambda rule: rule.length <= F.length(path))
    rule_keys = F.transform(
        applicable_shapes,
        lambda rule: _build_key(
            rule.verdict,
            F.call_function("substring_index", host, F.lit("."), -rule.labels),
            F.left(path, rule.length),
        ),
    )
    return F.concat(
        rule_keys,
        F.transform(
            F.split(host, "[^a-z]+"), lambda word: _build_key(_WORD_KEY_PREFIX, word)
        ),
    )


def _with_matching_keys(
    pages: DataFrame, keys: Column, listed_keys: DataFrame, keys_per_cascade: int
) -> DataFrame:
    """Add ``hits``, each page's ``keys`` found in ``listed_keys``. Lists exceeding one cascade need multiple scans."""
    universe = pages.select(F.explode(keys).alias("key"))
    num_shards = math.ceil(listed_keys.count() / keys_per_cascade)
    pages = pages.withColumn("hits", F.array().cast("array<string>"))
    for shard in range(num_shards):

        def in_shard(key: Column) -> Column:
            return F.pmod(F.hash(key), F.lit(num_shards)) == shard

        cascade = build_cascade(
            listed_keys.filter(in_shard(F.col("key"))),
            universe.filter(in_shard(F.col("key"))),
        )
        hits = F.filter(keys, lambda key: in_shard(key) & cascade.contains(key))
        pages = (materialize(pages) if shard else pages).withColumn(
            "hits", F.concat("hits", hits)
        )
    return pages


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_word`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains when
    its path is a prefix of the page's path. The longest rule takes precedence; ties go to the longer host, then to
    block. The rule is reported as its host and path concatenated. A page with no matching rule is blocked if its host
    contains one of ``blocked_words`` as a whole word, and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Every row is evaluated, including
    duplicates and rows with a null id; other columns are ignored. A rule with a null path matches all paths. Rules with
    no host or an unknown verdict are ignored. Empty input returns no rows.
    """
    rules = _filter_valid_rules(rules)
    url = F.col("url").cast("string")
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    words = pages.sparkSession.range(1).select(F.explode(blocklist).alias("word"))
    listed_keys = rules.select(
        _build_key(*map(F.col, ("verdict", "host", "path"))).alias("key")
    )
    listed_keys = listed_keys.union(
        words.select(_build_key(_WORD_KEY_PREFIX, F.col("word")))
    )
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    matched = _with_matching_keys(
        parsed, _page_keys(rules), listed_keys, keys_per_cascade
    )

    def build_sort_key(hit: Column) -> Column:
        rule = F.concat(hit[1], hit[2])
        precedence = F.struct(
            F.length(rule),
            F.length(hit[1]),
            hit[0].alias("verdict"),
            rule.alias("rule"),
        )
        return F.when(hit[0] != _WORD_KEY_PREFIX, precedence)

    hits = F.transform("hits", lambda key: F.split(key, _KEY_SEPARATOR))
    blocked_word = F.array_min(
        F.transform(hits, lambda hit: F.when(hit[0] == _WORD_KEY_PREFIX, hit[1]))
    )
    with_best_rule = matched.withColumns(
        {
            "best": F.array_max(F.transform(hits, build_sort_key)),
            "blocked_word": blocked_word,
        }
    )
    fallback = F.when(F.col("blocked_word").isNull(), ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("best.verdict", fallback).alias("verdict")
    return with_best_rule.select(
        "page_id", "host", "path", "best.rule", verdict, "blocked_word"
    )
