"""Compute connected components by graph contraction.

The first iteration merges each node into its smallest neighbour, which resolves stars and cliques immediately. Each
later iteration merges it into its first neighbour in a random ordering. This shrinks even path graphs by a constant
factor, so the number of iterations is logarithmic and each is cheaper than the last. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import (
    join_with_key_counts,
    stored_lookup_join,
    with_group_totals,
)
from landfall.sources.scratch import materialize, stored_step


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        order = F.xxhash64(F.lit(iteration), col_name) if iteration else F.lit(0)
        return F.struct(order.alias("order"), F.col(col_name).alias("id"))

    symmetric_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    representative = F.least(
        build_sort_key("node"), F.min(build_sort_key("neighbour"))
    )["id"]
    return symmetric_edges.groupBy("node").agg(
        representative.alias("leader"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = join_with_key_counts(
            edges,
            representatives.toDF(side, f"{side}_leader", "degree"),
            side,
            "degree",
        ).drop("degree")
    return _normalize_edges(edges.select("a_leader", "b_leader")).distinct()


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each undirected edge so that ``a`` < ``b``, and drop self-loops."""
    ordered_edges = edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    )
    return ordered_edges.filter(F.col("a") != F.col("b"))


def _propagate_labels(representatives: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node its representative's label.

    An unlabelled representative had no remaining edges, so its own ID is used as the label.
    """
    joined_df = stored_lookup_join(
        representatives, labels.toDF("leader", "component"), "leader"
    )
    return joined_df.select(
        "node", F.coalesce("component", "leader").alias("component")
    )


@stored_step
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with the smallest node of its ``component``."""
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not contractions or edges.count():
        contractions.append(
            materialize(_choose_representatives(edges, len(contractions)))
        )
        edges = materialize(_contract_edges(edges, contractions[-1]))
    labels = contractions.pop().select("node", F.col("leader").alias("component"))
    if not contractions:
        return labels
    while len(contractions) > 1:
        labels = materialize(_propagate_labels(contractions.pop(), labels))
    # The smallest node is its own representative in the first iteration, so it is still present in the second.
    min_labels = with_group_totals(
        labels, "component", "nodes", F.min("node").alias("smallest")
    )
    return _propagate_labels(
        contractions.pop(), materialize(min_labels.select("node", "smallest"))
    )
