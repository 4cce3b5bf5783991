"""Quality rules as a short-circuit cascade, ordered by what a sample says about each rule's cost and selectivity.

A document is kept if no rule rejects it, so the order never changes a verdict. It decides only how much work is saved:
each rule sees just the documents that all earlier rules let through.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import list_column, map_text_batches
from landfall.llm.documents import bounded_sample, select_texts
from landfall.llm.words import (
    combine,
    coverage_mask,
    is_space,
    split_words,
    text_bytes,
    in_ascii_range,
)

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 64 << 20
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

Measure = Callable[[pa.Array], np.ndarray]


def _count_bytes(
    texts: pa.Array, flag: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return np.add.reduceat(flag(data), offsets[:-1], dtype=np.int32).astype(np.int64)


def n_words(texts: pa.Array) -> np.ndarray:
    """Runs of characters other than ASCII white space."""
    return _count_bytes(texts, lambda data: np.diff(is_space(data), prepend=True)) // 2


def word_chars(texts: pa.Array) -> np.ndarray:
    """Code points in words."""
    return _count_bytes(texts, lambda data: ~is_space(data) & (data & 0xC0 != 0x80))


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Characters among ``SYMBOLS``."""
    return _count_bytes(
        texts, lambda data: np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )


def n_letters(texts: pa.Array) -> np.ndarray:
    """The letters A-Z in either case, and all non-ASCII characters."""
    return _count_bytes(
        texts, lambda data: in_ascii_range(data | 0x20, "a", "z") | (data >= 0xC0)
    )


def n_capitals(texts: pa.Array) -> np.ndarray:
    """The capitals A-Z."""
    return _count_bytes(texts, lambda data: in_ascii_range(data, "A", "Z"))


def _non_blank_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line. Only a line feed ends a line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in _non_blank_lines(texts)], np.int64
    )


def n_dup_line_words(texts: pa.Array) -> np.ndarray:
    """Words in lines that equal an earlier line."""
    counted = (Counter(lines).items() for lines in _non_blank_lines(texts))
    return np.array(
        [
            sum((n - 1) * len(line.split()) for line, n in lines if n > 1)
            for lines in counted
        ],
        np.int64,
    )


def n_echoes(texts: pa.Array) -> np.ndarray:
    """Words that equal the word before them."""
    words = split_words(texts)
    firsts = words.windows(2)
    return np.bincount(
        words.owners[firsts[words.hashes[firsts] == words.hashes[firsts + 1]]],
        minlength=len(texts),
    )


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Words in a run of ``REPEAT_WINDOW`` words that the text holds twice or more, its first occurrence included."""
    words = split_words(texts)
    firsts, hashes = words.grams(REPEAT_WINDOW)
    keys = combine(hashes, words.owners[firsts].view(np.uint64))
    order = np.argsort(keys)
    twice = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = firsts[order[np.concatenate([twice, twice + 1])]]
    return words.count_words(
        coverage_mask(len(words.starts), repeated, repeated + REPEAT_WINDOW)
    )


@dataclass(frozen=True)
class QualityRule:
    """``rejects`` takes one array for each of the ``measures`` and tells which texts fail."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


def _max_ratio_rule(
    name: str, part: Measure, whole: Measure, percent: int
) -> QualityRule:
    return QualityRule(
        name, (part, whole), lambda some, total: 100 * some > percent * total
    )


TOO_SHORT = QualityRule("too_short", (n_words,), lambda words: words < 20)
REPETITIVE = _max_ratio_rule("repetitive", n_repeat_words, n_words, 30)
# Mostly the thresholds of Rae et al., "Scaling Language Models", 2021, appendix A.1.
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    _max_ratio_rule("repeated_lines", n_dup_line_words, n_words, 30),
    _max_ratio_rule("stuttering", n_echoes, n_words, 30),
    _max_ratio_rule("symbols", n_symbols, n_words, 10),
    _max_ratio_rule("shouting", n_capitals, n_letters, 50),
    QualityRule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 100 * letters < 60 * chars,
    ),
    QualityRule(
        "word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 3 * words) | (chars > 10 * words),
    ),
)


class _CascadeState:
    """The texts of a batch that no rule has rejected yet, with what has been measured of them so far."""

    def __init__(self, texts: pa.Array):
        self.rows = np.arange(len(texts))
        self._texts = texts
        self._measured: dict[Measure, np.ndarray] = {}

    def measure(self, measure: Measure) -> np.ndarray:
        if measure not in self._measured:
            self._measured[measure] = measure(self._texts)
        return self._measured[measure]

    def apply(self, rule: QualityRule) -> np.ndarray:
        """Drop the texts that the rule rejects, and return their rows."""
        if not len(self.rows):
            return self.rows
        failed = rule.rejects(*map(self.measure, rule.measures))
        rejected = self.rows[failed]
        if len(rejected):
            self.rows, self._texts = self.rows[~failed], self._texts.filter(~failed)
            self._measured = {
                measure: values[~failed] for measure, values in self._measured.items()
            }
        return rejected


@dataclass(frozen=True)
class RuleProfile:
    """What a sample showed: CPU ``seconds`` by measure, and the number of documents by the rules that reject them."""

    seconds: Mapping[Measure, float]
    outcomes: Mapping[frozenset[QualityRule], int]


def profile_rules(sample: DataFrame, rules: Sequence[QualityRule]) -> RuleProfile:
    """Time every measure and try every rule on all of a bounded sample, on the executors."""
    measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.measures)
    )

    def trial(batch: pa.RecordBatch) -> list:
        values, seconds = {}, []
        for measure in measures:
            began = time.thread_time()
            values[measure] = measure(batch["text"])
            seconds.append((time.thread_time() - began) / len(batch))
        verdicts = [rule.rejects(*map(values.get, rule.measures)) for rule in rules]
        rows, failed = np.nonzero(np.reshape(verdicts, (len(rules), len(batch))).T)
        return [
            list_column(failed, np.searchsorted(rows, np.arange(len(batch) + 1))),
            [seconds] * len(batch),
        ]

    trials = map_text_batches(
        sample, trial, "failed array<bigint>, seconds array<double>"
    )
    spent = (F.sum(F.col("seconds")[place]) for place in range(len(measures)))
    seconds, outcomes = Counter(), Counter()
    for failed, documents, *times in (
        trials.groupBy("failed").agg(F.count("*"), *spent).collect()
    ):
        outcomes[frozenset(rules[place] for place in failed)] += documents
        seconds.update(dict(zip(measures, times)))
    return RuleProfile(seconds, outcomes)


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile, paid: Sequence[Measure] = ()
) -> list[QualityRule]:
    """The rules by rejections per second, ties in their given order.

    Each next rule is judged on the documents that the earlier ones let through, and is charged only for the measures
    that neither they nor ``paid`` have computed.
    """
    waiting, ordered, known, outcomes = list(rules), [], set(paid), profile.outcomes

    def merit(rule: QualityRule) -> float:
        cost = sum(
            profile.seconds.get(measure, 0) for measure in set(rule.measures) - known
        )
        return sum(count for failed, count in outcomes.items() if rule in failed) / (
            cost + 1e-9
        )

    while waiting:
        ordered.append(best := max(waiting, key=merit))
        waiting.remove(best)
        known.update(best.measures)
        outcomes = {
            failed: count for failed, count in outcomes.items() if best not in failed
        }
    return ordered


def apply_rule_cascade(
    documents: DataFrame, rules: Sequence[QualityRule], report: Sequence[Measure] = ()
) -> DataFrame:
    """``judge_quality`` with the rules in the given order."""

    def judge(batch: pa.RecordBatch) -> list:
        survivors = _CascadeState(batch["text"])
        reasons = np.full(len(batch), None)
        reported = list(map(survivors.measure, report))
        for rule in rules:
            reasons[survivors.apply(rule)] = rule.name
        reasons = pa.array(reasons, pa.string())
        return [batch["doc_id"], *reported, reasons.is_null(), reasons]

    figures = "".join(f"{measure.__name__} long, " for measure in report)
    return map_text_batches(
        select_texts(documents),
        judge,
        f"doc_id long, {figures}kept boolean, rejected_by string",
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """For each row: ``doc_id``, the measures to ``report`` under their names, ``kept`` and ``rejected_by``.

    The rules are ordered on ``sample_rows`` documents and applied to all, on whole texts. ``rejected_by`` names the
    first rule in that order to fail, so it may differ between runs where several fail; ``kept`` never does.

    A null text is empty, measures 0 and is too short. Every row is judged by itself, also a repeated one or one with
    a null id. Other columns are ignored, and no documents give no rows.
    """
    profile = profile_rules(
        bounded_sample(select_texts(documents), sample_rows, SAMPLE_BYTES), rules
    )
    return apply_rule_cascade(
        documents, order_rules(rules, profile, paid=report), report
    )
