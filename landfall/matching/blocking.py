"""Generate candidate pairs for record linkage using blocking.

Records share a block if their values in a field are equal or one typo apart. All pairs in a small block are compared.
A large block, such as one for a common name or a placeholder, is weak evidence of a match, so its records are
compared only if they are also similar in a second field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.frames import explode_cases, repartition_if_small, union_all
from landfall.operators.joins import with_group_totals
from landfall.operators.neighbours import fuzzy_self_join, generate_deletion_variants
from landfall.operators.repeats import flag_possible_duplicates
from landfall.session import map_concurrently
from landfall.sources.scratch import materialize, stored_step

MAX_BLOCK_SIZE = 40
# Values beyond this edit distance are treated as different.
MAX_EDIT_DISTANCE = 2


def _entries(records: DataFrame, field: str) -> DataFrame:
    """Generate each record's ``block`` keys and ``value`` hash for ``field``, dropping most singleton blocks.

    An ``exact`` block is useful only with at least two records, and a fuzzy block with at least two distinct values.
    """
    text_df = records.select("id", F.col(field).alias("text")).dropna(subset="text")
    max_entries = text_df.agg(F.sum(F.length("text") + 2)).first()[0] or 0
    text_df = repartition_if_small(text_df).withColumn(
        "value", F.xxhash64(F.lit(field), "text")
    )
    field_col = F.lit(field).alias("field")
    exact_df = text_df.withColumns({"block": F.col("value"), "exact": F.lit(True)})
    fuzzy_df = generate_deletion_variants(text_df).withColumns(
        {"block": F.xxhash64(field_col, F.xxhash64("form")), "exact": F.lit(False)}
    )
    entries = union_all([exact_df, fuzzy_df]).select(
        "id", field_col, "value", "block", "exact"
    )
    return materialize(
        flag_possible_duplicates(entries, F.col("block"), "shared", max_entries)
        .filter("shared")
        .drop("shared")
    )


def _all_pairs(members: DataFrame) -> DataFrame:
    blocks = members.groupBy("block").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    subsequent_ids = F.slice("ids", F.col("place") + 2, F.size("ids"))
    exploded_df = blocks.select("ids", F.posexplode("ids").alias("place", "id_a"))
    return exploded_df.select("id_a", F.explode(subsequent_ids).alias("id_b"))


def _similar_pairs(
    members: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Find the pairs in each block that are within ``MAX_EDIT_DISTANCE`` in a second field.

    Records with a common value appear in one block per deletion variant. Blocks with the same most frequent value
    (``hub``) are therefore searched together, and a pair is kept if it shares at least one of those blocks.
    """
    with_mode_df = with_group_totals(
        members.drop("size"), "block", "size", F.mode("value", True).alias("hub")
    )
    block_sets = with_mode_df.groupBy("id", "field", "hub").agg(
        F.collect_set("block").alias("blocks")
    )
    text_df = records.select("id", F.struct(*fields).alias("texts"))
    cases = (
        F.struct(F.lit(name).alias("further"), F.col("texts")[name].alias("text"))
        for name in fields
    )
    secondary_df = explode_cases(
        materialize(block_sets).join(text_df, "id"), block_sets.columns, cases
    ).filter("further != field")
    scoped_df = secondary_df.select(
        F.xxhash64("hub", "further").alias("scope"), "text", "id", "blocks"
    ).dropna(subset="text")
    matches = fuzzy_self_join(scoped_df, MAX_EDIT_DISTANCE).filter(
        F.arrays_overlap("a.blocks", "b.blocks")
    )
    return matches.select(
        F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b")
    )


@stored_step
def candidate_pairs(
    records: DataFrame, fields: Sequence[str], block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return distinct candidate pairs with ``id_a`` < ``id_b``. Each record must have a unique ``id``.

    Two records that are equal or one typo apart in a field are paired if their block has at most ``block_size``
    records, if there is no other field, or if they are within ``MAX_EDIT_DISTANCE`` in another field. A large group
    of duplicates therefore yields all of its pairs, so the output grows quadratically with the group size.
    """
    entries = union_all(
        map_concurrently(
            records.sparkSession, fields, lambda field: _entries(records, field)
        ).values()
    )
    is_eligible = (F.bool_or("exact") | (F.min("value") != F.max("value"))).alias(
        "varied"
    )
    eligible_df = with_group_totals(
        entries,
        "block",
        "size",
        is_eligible,
        having=F.col("varied") & (F.col("size") > 1),
    )
    members = materialize(eligible_df.drop("exact", "varied"))
    is_oversized = (F.col("size") > block_size) & F.lit(len(fields) > 1)
    return (
        _all_pairs(members.filter(~is_oversized))
        .union(_similar_pairs(members.filter(is_oversized), records, fields))
        .distinct()
    )
