"""Test exact set membership without a join, using a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the first filter's false positives in the universe, the third
holds the listed keys that pass the second, and so on until a filter has no false positives. A key in the universe is
listed if and only if it passes an odd number of consecutive filters, starting from the first.
See Larisch et al., "CRLite", IEEE S&P 2017.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import bit_mask
from landfall.sources.scratch import materialize, scratch_scope

# Number of hash functions per filter, giving a false positive rate of 1 in 2 ** 7.
NUM_PROBES = 7


def _bit_position(key: Column, level: int, probe: Column, num_bits: int) -> Column:
    # Hash the level first so it acts as a seed, making collisions independent across levels.
    return F.pmod(F.xxhash64(F.lit(level), probe, key), F.lit(num_bits))


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade: ``size`` bits stored as a literal array of longs. Each key sets ``probes`` bits."""

    level: int
    probes: int
    size: int
    bits: Column

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, level: int, probes: int) -> BloomFilter:
        """Build a filter from the ``key`` column, sized so that ``num_keys`` keys set about half of its bits.

        Only the bit array is collected to the driver.
        """
        words = [0] * math.ceil(num_keys * probes / math.log(2) / 64)
        key_probes = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(probes))).alias("probe")
        )
        position = _bit_position(F.col("key"), level, F.col("probe"), 64 * len(words))
        for index, word in (
            key_probes.groupBy(F.shiftright(position, 6))
            .agg(F.bit_or(bit_mask(position)))
            .collect()
        ):
            words[index] = word
        return cls(
            level,
            probes,
            64 * len(words),
            F.from_json(F.lit(json.dumps(words)), "array<bigint>"),
        )

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain ``key``. False positives are possible, false negatives are not."""

        def is_set(probe: Column) -> Column:
            position = _bit_position(key, self.level, probe, self.size)
            return (
                F.get(self.bits, F.shiftright(position, 6).cast("int")).bitwiseAND(
                    bit_mask(position)
                )
                != 0
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """A set stored in a few bytes per key. Membership is exact only for the universe it was built over."""

    levels: Sequence[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is in the set."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


@scratch_scope()
def build_cascade(
    listed: DataFrame, universe: DataFrame, probes: int = NUM_PROBES
) -> BloomCascade:
    """Build a cascade that distinguishes the ``listed`` keys from all other keys in ``universe``.

    Both DataFrames need a ``key`` column; duplicates and nulls are ignored. The first filter is sized to produce about
    as many false positives as there are listed keys, so the cascade grows linearly with the list and logarithmically
    with the universe. Only universe keys that pass it are shuffled. ``probes`` is the hash count of the later filters.
    """
    previous_keys = materialize(listed.select("key").dropna().distinct())
    if not (num_keys := previous_keys.count()):
        return BloomCascade([])
    levels = [
        BloomFilter.of(
            previous_keys,
            num_keys,
            0,
            max((universe.count() // num_keys).bit_length(), probes),
        )
    ]
    candidates = universe.select("key").dropna().filter(levels[0].passes(F.col("key")))
    tagged = candidates.withColumn("listed", F.lit(False)).union(
        previous_keys.withColumn("listed", F.lit(True))
    )
    false_positives = materialize(
        tagged.groupBy("key")
        .agg(F.max("listed").alias("listed"))
        .filter("NOT listed")
        .select("key")
    )
    while num_keys := false_positives.count():
        levels.append(BloomFilter.of(false_positives, num_keys, len(levels), probes))
        previous_keys, false_positives = false_positives, materialize(
            previous_keys.filter(levels[-1].passes(F.col("key")))
        )
    return BloomCascade(levels)
