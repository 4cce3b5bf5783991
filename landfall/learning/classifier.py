"""Naive Bayes classifier for bags of tokens, trained on grouped counts.

The model is a table with one weight per token and label, so it scales to any number of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import stored_lookup_join, with_group_totals
from landfall.sources.scratch import materialize

# Each token's label distribution is smoothed towards the class priors, with a pseudo-count of
# PRIOR_EXAMPLES plus PRIOR_SHARE times the number of examples containing the token.
PRIOR_EXAMPLES = 20
PRIOR_SHARE = 0.1


def categorical_token(name: str, value: Column) -> Column:
    """Encode a categorical feature as a ``name=value`` token. Null is treated as its own category."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def _fit(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Return, per ``token`` and ``label``, the label's ``prior`` and the ``weight`` the token adds to the log prior."""
    counts = materialize(
        train_df.select("label", F.explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    counts = with_group_totals(
        counts, "token", "labels", F.sum("count").alias("holders")
    )
    counts = stored_lookup_join(counts, priors, "label", "inner")
    pseudo_count = (PRIOR_EXAMPLES + PRIOR_SHARE * F.col("holders")) * F.col("prior")
    return materialize(
        counts.select(
            "token",
            "label",
            "prior",
            F.log1p(F.col("count") / pseudo_count).alias("weight"),
        )
    )


def _argmax_label(score_col: str) -> Column:
    """Aggregate to the label with the highest score, breaking ties by the smallest label."""
    return F.min_by("label", F.struct(-F.col(score_col), "label"))


def predict_labels(examples: DataFrame, key: str) -> DataFrame:
    """Train on the rows whose ``training`` flag is set and predict labels for all others.

    ``examples`` must also have ``key``, a ``tokens`` array and a ``label``. The result has ``key``, the
    ``predicted`` label, its probability as ``confidence``, and the row's ``actual`` label, which is never
    used for training. Predictions are null if there are no training rows.
    """
    examples = examples.select(
        key, F.array_distinct("tokens").alias("tokens"), "label", "training"
    )
    examples = materialize(examples.fillna(False, ["training"]))
    train_df = examples.filter("training")
    inference_df = examples.filter(~F.col("training"))
    priors = materialize(
        train_df.groupBy("label").agg((F.count("*") / train_df.count()).alias("prior"))
    )
    majority_label, majority_prior = priors.agg(
        _argmax_label("prior"), F.max("prior")
    ).first()
    inference_tokens = inference_df.select(key, F.explode("tokens").alias("token"))
    # Round to suppress floating-point differences caused by summation order.
    score = F.round(F.log(F.max("prior")) + F.sum("weight"), 9).alias("score")
    scores = (
        stored_lookup_join(inference_tokens, _fit(train_df, priors), "token", "inner")
        .groupBy(key, "label")
        .agg(score)
    )
    scores_by_key = scores.groupBy(key).agg(
        _argmax_label("score"), F.max("score"), F.collect_list("score")
    )
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top"))
    )
    return inference_df.join(
        scores_by_key.toDF(key, "best", "top", "scores"), key, "left"
    ).select(
        key,
        F.coalesce("best", F.lit(majority_label)).alias("predicted"),
        F.coalesce(1 / softmax_denominator, F.lit(majority_prior)).alias("confidence"),
        F.col("label").alias("actual"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of labeled held-out rows and the prediction accuracy on them."""
    is_correct = (F.col("predicted") == F.col("actual")).cast("double")
    return predictions.agg(
        F.count("actual").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    )
