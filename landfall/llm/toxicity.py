"""Score documents for toxicity with a small convolutional network and flag them using per-language thresholds.

The model is trained on a bounded sample and broadcast, so scoring is a single scan with no shuffle. Scores depend only
on the text. Language only selects the threshold, because the model is less confident on languages with fewer training
examples. Thresholds are calibrated on a score histogram of all labelled documents held out from training.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.llm.batches import map_text_batches, split_batch
from landfall.llm.convnet import ConvNet, ConvNetConfig, train, hash_word_buckets
from landfall.llm.documents import bounded_sample, sample_by_id_hash
from landfall.operators.joins import stored_lookup_join
from landfall.sources.scratch import materialize, stored_step

SAMPLE_ROWS = 16_000
SAMPLE_BYTES = 64 << 20
# One fold is always held out from training, so calibration data remains even if every label fits in the sample.
CALIBRATION_FOLDS = 10
# Number of toxic examples at which a language's own threshold and the global threshold are weighted equally.
HALF_WEIGHT_EXAMPLES = 20
_THRESHOLD_STEPS = 100


def _select_text_and_language(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents.select(
        F.col("doc_id").cast("long"), text, F.col("lang").cast("string")
    )


def fit_network(sample: DataFrame, design: ConvNetConfig = ConvNetConfig()) -> ConvNet:
    """Train a model to predict ``toxic`` (0 or 1) from the full texts of a ``bounded_sample``."""
    examples = sample.select("draw", "toxic", "text").toArrow().sort_by("draw")
    chunks = (
        chunk["text"] for batch in examples.to_batches() for chunk in split_batch(batch)
    )
    return train(
        [buckets for chunk in chunks for buckets in hash_word_buckets(chunk, design)],
        examples["toxic"].to_numpy(),
        design,
    )


def score_texts(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``score`` for each row. The score covers every window of the text."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["lang"],
            broadcast_model.value.scores(
                hash_word_buckets(batch["text"], broadcast_model.value.design)
            ),
        ]

    return map_text_batches(
        _select_text_and_language(documents),
        score_batch,
        "doc_id long, lang string, score double",
    )


def _best_thresholds(
    histogram: DataFrame, fallback: float, *group_cols: str
) -> DataFrame:
    """Return the median F1-maximizing ``threshold``, shrunk towards ``fallback`` when there are few toxic examples."""
    step, toxic = F.col("step"), F.col("toxic")
    candidates = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    flagged = F.col("bin") >= step
    f1 = F.try_divide(
        2 * total(toxic, where=flagged), total("count", where=flagged) + total(toxic)
    )
    f1_scores = candidates.groupBy(*group_cols, step).agg(
        F.coalesce(f1, F.lit(0.0)).alias("f1"), total(toxic).alias("toxic")
    )
    median_steps = f1_scores.groupBy(*group_cols, "f1", toxic).agg(
        F.percentile_approx(step, 0.5).alias("step")
    )
    adjustment = F.max_by(
        (step / _THRESHOLD_STEPS - fallback) * toxic / (toxic + HALF_WEIGHT_EXAMPLES),
        "f1",
    )
    return median_steps.groupBy(*group_cols).agg(
        F.round(fallback + F.coalesce(adjustment, F.lit(0.0)), 4).alias("threshold")
    )


def flag_by_language(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a calibrated per-language ``threshold`` and ``flagged`` to materialized scores, using materialized labels."""
    labelled = stored_lookup_join(scores, labels, "doc_id", "inner")
    bins = labelled.groupBy(
        "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin")
    )
    histogram = materialize(
        bins.agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic"))
    )
    global_threshold = _best_thresholds(histogram, 0.5).first().threshold
    with_thresholds = stored_lookup_join(
        scores,
        materialize(_best_thresholds(histogram, global_threshold, "lang")),
        "lang",
    )
    flagged = (F.col("score") >= F.col("threshold")).alias("flagged")
    return with_thresholds.fillna(global_threshold, "threshold").select(
        "doc_id", "score", "threshold", flagged
    )


@stored_step
def judge_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    design: ConvNetConfig = ConvNetConfig(),
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), the per-``lang`` ``threshold`` and ``flagged`` for each row.

    The model is trained on ``labels`` (``doc_id``, ``toxic``) using at most ``max_rows`` full documents and
    ``max_bytes`` of text; the remaining labels calibrate the thresholds. Labels containing a null are ignored, and
    conflicting labels resolve to toxic. Unless both classes are present, every text gets the same score, which is
    below 0.5 unless all examples are toxic.

    Texts are never truncated. Null text is scored as an empty string, and a score equal to the threshold is flagged.
    Null or unlabelled languages use the global threshold. Each row is scored independently, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    train_labels = valid_labels.filter(
        F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_FOLDS)) != 0
    )
    sampled_labels = materialize(sample_by_id_hash(train_labels, max_rows).drop("draw"))
    sample = bounded_sample(
        _select_text_and_language(documents).join(
            F.broadcast(sampled_labels), "doc_id"
        ),
        max_rows,
        max_bytes,
    )
    scores = materialize(score_texts(documents, fit_network(sample, design)))
    holdout_labels = valid_labels.join(
        F.broadcast(sample.select("doc_id")), "doc_id", "left_anti"
    )
    return flag_by_language(scores, materialize(holdout_labels))
