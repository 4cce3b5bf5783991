"""Detect and redact credentials using only built-in DataFrame functions.

A trigram index selects candidate documents for each rule, and the rule's regex runs only on those. A rule with no
required trigrams, such as one matching a sequence of hex digits, runs on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.arrays import evaluate_once, prefix_scan
from landfall.llm.documents import select_texts
from landfall.llm.trigram_index import (
    build_trigram_index,
    build_trigram_query,
    with_candidates,
)
from landfall.operators.frames import repartition_if_small
from landfall.operators.joins import BITMAP_WORDS

REDACTED = "[REDACTED]"
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_FINDING_SCHEMA = "matches array<string>, groups array<string>, gaps array<string>, min_length int, rank int, kind string"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Leftmost non-overlapping matches are reported as secrets unless capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used tokens and key files.
FORMAT_RULES = (
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+-----END [A-Z ]+-----",
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def _find_rule_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's matches in the text as a struct with the fields of ``_FINDING_SCHEMA``."""
    matches, groups = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    return F.struct(
        matches,
        groups,
        F.split(text, rule.pattern),
        *map(F.lit, (rule.min_length, rank, rule.kind)),
    )


def _finding_to_spans(finding: Column) -> Column:
    """Convert one rule's finding to spans. End offsets are the cumulative sum of match and gap lengths."""
    strides = F.zip_with(
        finding.matches,
        finding.gaps,
        lambda match, gap: F.length(match) + F.length(gap),
    )
    ends = prefix_scan(strides.cast("array<bigint>"), lambda x, acc: x + acc)
    hits = F.arrays_zip(
        finding.matches.alias("match"), finding.groups.alias("group"), ends.alias("end")
    )

    def to_span(hit: Column) -> Column:
        start = (hit.end - F.length(hit.match)).alias("start")
        return F.struct(
            start,
            finding.rank.alias("rank"),
            hit.end.alias("end"),
            finding.kind.alias("kind"),
        )

    return F.transform(
        F.filter(hits, lambda hit: F.length(hit.group) >= finding.min_length), to_span
    )


def with_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    candidate_words: int = 4 * BITMAP_WORDS,
) -> DataFrame:
    """Set ``secrets`` to the spans (``kind``, ``start``, ``end``) found in ``text``, sorted by start and then rule.

    Offsets are zero-based code points, and the end is exclusive. Spans from different rules may overlap. ``index`` is
    an optional stored result of ``build_trigram_index`` for the documents. ``candidate_words`` limits the size of the
    candidate broadcast; raising it saves regex evaluations on billions of documents and never changes the result.

    Null or empty text has no spans. Every row is scanned independently and in full, including duplicates and rows with
    a null id. All other columns pass through, regardless of name. Empty input produces empty output.
    """
    index = (
        build_trigram_index(repartition_if_small(select_texts(documents)))
        if index is None
        else index
    )
    rows = documents.drop("secrets").select(
        "doc_id", F.col("text").cast("string"), F.struct("*").alias("row")
    )
    flagged = with_candidates(
        repartition_if_small(rows),
        index,
        [build_trigram_query(rule.pattern) for rule in rules],
        candidate_words,
    )
    text = F.col("text")
    findings = (
        F.when(
            F.col("candidate")[rank] & text.rlike(rule.pattern),
            _find_rule_matches(text, rule, rank),
        )
        for rank, rule in enumerate(rules)
    )
    non_null_findings = F.array_compact(
        F.array(*findings).cast(f"array<struct<{_FINDING_SCHEMA}>>")
    )
    sorted_spans = F.sort_array(
        F.flatten(F.transform(non_null_findings, _finding_to_spans))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    # Wrap in a generator so Spark does not re-evaluate the regexes in every expression that reads the spans.
    return flagged.select("row.*", F.explode(F.array(spans)).alias("secrets"))


def redact_spans(text: Column, secrets: Column, placeholder: str = REDACTED) -> Column:
    """Replace each span in ``secrets`` with a placeholder, merging overlapping spans. Null text stays null."""

    def redact(utf32_text: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32"
            )

        def redact_with_prefix(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        tail = slice_text(F.element_at(running_max_ends, -1), F.length(utf32_text) / 4)
        return F.concat(
            F.array_join(F.transform(secrets, redact_with_prefix), ""), tail
        )

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
    utf32_text = F.encode(text, "UTF-32")
    running_max_ends = prefix_scan(secrets["end"].cast("array<bigint>"), F.greatest)
    redacted = evaluate_once(
        utf32_text,
        lambda data: evaluate_once(running_max_ends, lambda ends: redact(data, ends)),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)
