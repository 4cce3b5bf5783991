"""Unsupervised probabilistic record linkage using the Fellegi-Sunter model.

Each field of a pair gets a comparison level: ``same``, ``close`` (one edit or transposition apart), ``similar`` (two
edits apart) or ``different``. Level probabilities among non-matches (u probabilities) are estimated from term
frequencies and random pairs, so a shared rare name is strong evidence and a shared placeholder is weak evidence.
Level probabilities among matches (m probabilities) are learned by expectation maximization (EM).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.matching.blocking import MAX_EDIT_DISTANCE, candidate_pairs
from landfall.operators.joins import stored_lookup_join, with_group_totals
from landfall.sources.scratch import materialize

LEVELS = ("same", "close", "similar", "different")
_SAME, _CLOSE, _SIMILAR, _DIFFERENT = range(len(LEVELS))
_INITIAL_M_PROBABILITIES = (0.65, 0.1, 0.05, 0.2)
_EM_ITERATIONS = 50
_BINS_PER_NAT = 4


@dataclass(frozen=True)
class LinkageModel:
    """Fitted parameters: the prior log odds of a match and the log m probabilities per field and comparison level."""

    prior: float
    levels: dict[str, list[float]]

    def probability(self) -> Column:
        match_weight = F.lit(self.prior) - F.col("_log_chance")
        for name, log_m_probs in self.levels.items():
            match_weight += F.coalesce(F.get(F.lit(log_m_probs), name), F.lit(0.0))
        return 1 / (1 + F.exp(-match_weight))


def _comparison_level(left: Column, right: Column) -> Column:
    """Return the comparison level of two strings as an index into ``LEVELS``, or null if either is null."""
    distance = F.levenshtein(left, right, MAX_EDIT_DISTANCE)
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    level = (
        F.when(left == right, _SAME)
        .when(distance < 0, _DIFFERENT)
        .when((distance == 1) | is_anagram, _CLOSE)
    )
    return level.when(distance <= MAX_EDIT_DISTANCE, _SIMILAR)


def _estimate_u_probabilities(
    records: DataFrame, fields: Sequence[str], record_count: int
) -> np.ndarray:
    """Estimate the u probability of each field and comparison level from random record pairs."""
    buckets = records.groupBy(F.pmod(F.xxhash64("id"), F.lit(record_count // 3 + 1)))
    pairs = buckets.agg(
        F.min(F.struct("*")).alias("a"), F.max(F.struct("*")).alias("b")
    ).filter("a.id != b.id")
    levels = F.array(
        *(_comparison_level(F.col("a")[name], F.col("b")[name]) for name in fields)
    )
    level_counts = np.zeros((len(fields), len(LEVELS)))
    level_counts[:, _DIFFERENT] = 1
    for field_idx, level, count in (
        pairs.select(F.posexplode(levels))
        .dropna()
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        level_counts[field_idx, level] += count
    return level_counts / level_counts.sum(axis=1, keepdims=True)


def _compare_pairs(
    pairs: DataFrame, records: DataFrame, fields: Sequence[str], record_count: int
) -> DataFrame:
    """Compute each pair's ``LEVELS`` index per field (null if either side is blank) and its total log u probability."""
    term_counts = with_group_totals(
        records.unpivot("id", fields, "field", "text").dropna(),
        ["field", "text"],
        "holders",
    )
    value_map = F.map_from_entries(
        F.collect_list(F.struct("field", F.struct("text", "holders")))
    )
    value_struct = F.struct(*(F.col("values")[name].alias(name) for name in fields))
    features = materialize(
        term_counts.groupBy("id")
        .agg(value_map.alias("values"))
        .select("id", value_struct.alias("values"))
    )
    joined_df = pairs
    for side in ("a", "b"):
        joined_df = stored_lookup_join(
            joined_df,
            features.toDF(f"id_{side}", f"_{side}"),
            f"id_{side}",
            "inner",
            census=pairs,
        )
    levels = {}
    log_u = F.lit(0.0)
    other_count = max(record_count - 1, 1)
    for name, u_probs in zip(
        fields, _estimate_u_probabilities(records, fields, record_count).tolist()
    ):
        a = F.col("_a")[name]
        b = F.col("_b")[name]
        level = F.col(name)
        levels[name] = _comparison_level(a["text"], b["text"])
        term_frequency_floor = F.when(
            level < _DIFFERENT, F.greatest(a["holders"], b["holders"]) / other_count
        )
        inexact_u_prob = F.greatest(F.get(F.lit(u_probs), level), term_frequency_floor)
        u_prob = F.when(level == _SAME, (a["holders"] - 1) / other_count).otherwise(
            inexact_u_prob
        )
        log_u += F.coalesce(F.log(u_prob), F.lit(0.0))
    return joined_df.withColumns(levels).select(
        "id_a", "id_b", *fields, log_u.alias("_log_chance")
    )


def _fit_model(
    comparisons: DataFrame, fields: Sequence[str], total_pairs: float
) -> LinkageModel:
    """Fit the model by EM on a histogram of comparisons, whose size depends on the field count, not the pair count."""
    binned_log_u = F.round(F.col("_log_chance") * _BINS_PER_NAT) / _BINS_PER_NAT
    histogram = np.array(
        comparisons.groupBy(*fields, binned_log_u).count().collect(), float
    ).reshape(-1, len(fields) + 2)
    one_hot_levels = (histogram[:, :-2, None] == np.arange(len(LEVELS))).astype(float)
    log_u = histogram[:, -2]
    pair_counts = histogram[:, -1]
    m_probs = np.tile(_INITIAL_M_PROBABILITIES, (len(fields), 1))
    expected_matches = pair_counts
    for _ in range(_EM_ITERATIONS):
        prior = math.log(
            (expected_matches.sum() + 1)
            / (max(total_pairs - expected_matches.sum(), 0) + 1)
        )
        match_weight = (
            prior + (one_hot_levels * np.log(m_probs)).sum(axis=(1, 2)) - log_u
        )
        expected_matches = pair_counts / (1 + np.exp(-match_weight))
        level_counts = (
            np.tensordot(expected_matches, one_hot_levels, axes=1)
            + _INITIAL_M_PROBABILITIES
        )
        m_probs = level_counts / level_counts.sum(axis=1, keepdims=True)
    return LinkageModel(prior, dict(zip(fields, np.log(m_probs).tolist())))


def score_pairs(
    records: DataFrame,
    id_col: str,
    blocking: Sequence[str],
    supporting: Sequence[str] = (),
) -> DataFrame:
    """Compute ``match_probability`` for the ``candidate_pairs`` generated from the ``blocking`` string fields.

    ``supporting`` fields contribute to the score but are not selective enough for blocking. Each field's
    comparison level is returned as ``<field>_match``.
    """
    fields = [*blocking, *supporting]
    records = materialize(records.select(F.col(id_col).alias("id"), *fields))
    record_count = records.count()
    total_pairs = max(record_count * (record_count - 1) / 2, 1)
    comparisons = materialize(
        _compare_pairs(
            candidate_pairs(records, blocking), records, fields, record_count
        )
    )
    return comparisons.select(
        F.col("id_a").alias(f"{id_col}_a"),
        F.col("id_b").alias(f"{id_col}_b"),
        *(F.get(F.lit(list(LEVELS)), name).alias(f"{name}_match") for name in fields),
        _fit_model(comparisons, fields, total_pairs)
        .probability()
        .alias("match_probability"),
    )
