"""Histogram-based anomaly scoring and ranking."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import lookup_join
from landfall.operators.numbering import number_rows
from landfall.sources.scratch import materialize


class AnomalyFeature(NamedTuple):
    """A feature discretized into a bounded number of bins. Its distribution is learned per ``among`` group."""

    bin: Column
    among: Column


def rank_anomalies(
    df: DataFrame, key: str, features: Mapping[str, AnomalyFeature]
) -> DataFrame:
    """Return each row's ``anomaly_score``, ``main_reason`` and ``review_rank`` (most anomalous first).

    The model is one histogram per feature and group. Each feature contributes the log ratio of the group's largest
    bin count to the count of the row's bin, so a row in all the most frequent bins scores 0 and has a null reason.
    """
    bin_columns = (
        F.struct(
            feature.among.cast("string").alias("group"),
            feature.bin.cast("long").alias("bin"),
        ).alias(name)
        for name, feature in features.items()
    )
    binned = materialize(df.select(key, *bin_columns))
    histograms = (
        binned.unpivot([], list(features), "aspect", "cell")
        .groupBy("aspect", "cell")
        .count()
    )
    max_bin_count = F.max("count").over(Window.partitionBy("aspect", "cell.group"))
    model = materialize(
        histograms.select(
            "aspect", "cell", F.log(max_bin_count / F.col("count")).alias("surprise")
        )
    )
    joined = binned
    for name in features:
        bin_scores = (
            model.filter(F.col("aspect") == name).drop("aspect").toDF(name, f"_{name}")
        )
        joined = lookup_join(joined, bin_scores, name, "inner", census=binned)
    score = sum((F.col(f"_{name}") for name in features), F.lit(0.0))
    contributions = F.array(
        *(
            F.struct(F.col(f"_{name}").alias("surprise"), F.lit(name).alias("name"))
            for name in features
        )
    )
    scored = joined.select(
        key,
        score.alias("anomaly_score"),
        F.when(score > 0, F.array_max(contributions)["name"]).alias("main_reason"),
    )
    return number_rows(
        materialize(scored), [-F.col("anomaly_score"), key], "review_rank"
    )
