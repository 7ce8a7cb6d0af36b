"""Detect toxic documents with a CNN classifier and per-language thresholds."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.llm.text_cnn import TextCnn, train_cnn
from tallyhouse.llm.training import collect_labelled_sample
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import checkpoint

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4000,
    max_bytes: int = 24_000_000,
) -> TextCnn:
    """Fit the classifier on at most ``max_per_label`` documents per label (1 is toxic) and ``max_bytes`` of text."""
    return train_cnn(
        collect_labelled_sample(documents, labels, max_per_label, max_bytes)
    )


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic.

    Null text is treated as empty. Does not shuffle.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts))

    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("score", predict_toxicity("text"))


def _language_join_key() -> Column:
    """Wrap ``lang`` in a struct to make a null-safe join key."""
    return F.struct("lang").alias("language")


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return ``(lang, threshold)`` with the threshold that maximizes F1 over each language's labelled scores.

    Ties go to the threshold closest to ``DEFAULT_THRESHOLD``, then to the higher one. Languages with fewer than
    ``min_examples`` of either label are omitted. Only per-language histograms are sorted, not individual scores.
    """
    doc_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = scores.select("doc_id", "lang", "score").join(doc_labels, "doc_id")
    histogram = labelled.groupBy(
        "lang",
        F.least(
            F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
        ).alias("bin"),
    ).agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("bin"))
    # All thresholds between a bin and the next lower non-empty bin reject the same documents.
    lower_bound = F.coalesce(F.lead("bin").over(desc_window), F.lit(0)) + 1
    total_toxic = F.sum("toxic").over(lang_window)
    candidates = histogram.select(
        "lang",
        (
            F.least(
                "bin",
                F.greatest(lower_bound, F.lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)),
            )
            / _THRESHOLD_STEPS
        ).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("texts").over(desc_window) + total_toxic)
        ).alias("f1"),
        F.least(total_toxic, F.sum("texts").over(lang_window) - total_toxic).alias(
            "examples"
        ),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    valid_candidates = candidates.filter(
        (F.col("examples") >= min_examples) & (F.col("threshold") > 0)
    )
    return valid_candidates.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return ``(doc_id, lang, score, threshold, rejected)`` for every row; other columns are ignored.

    ``labels`` has ``doc_id`` and ``label`` columns and is used to calibrate thresholds and, if none is given, fit the
    model. Language selects the threshold but does not affect the score. Null counts as a separate language, and
    languages with too few labels use ``DEFAULT_THRESHOLD``. Without labels, nothing is rejected. Duplicate rows are
    preserved.
    """
    model = model or fit_toxicity_model(documents, labels)
    scores = checkpoint(
        score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    thresholds = calibrate_thresholds(scores, labels).select(
        _language_join_key(), "threshold"
    )
    joined = skew_aware_join(
        scores.select("*", _language_join_key()),
        thresholds,
        ["language"],
        "doc_id",
        "left",
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined.select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop rows whose ``doc_id`` is rejected by :func:`classify_toxicity`. Keeps all columns and rows with null ids."""
    rejected = (
        classify_toxicity(documents, labels, model).filter("rejected").select("doc_id")
    )
    return sparse_lookup(documents, rejected, ["doc_id"], None, "left_anti").select(
        *documents.columns
    )
