"""Predict a line's commodity segment from its item text using multinomial naive Bayes.

Tokens are hashed into a fixed number of features and there are at most 100 segments, so the model size does not
grow with the data. Training takes a single aggregation and prediction needs no shuffle.
"""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import ancestor_code
from tallyhouse.models.holdout import TEST, TRAIN, row_role
from tallyhouse.sources.scratch import checkpoint_and_measure

log = logging.getLogger(__name__)

UNLABELED = "unlabeled"
NUM_FEATURES = 2**15
SMOOTHING = 0.05


def predict_segments(staged: DataFrame) -> DataFrame:
    """Return each line's ``row_role``, actual segment and predicted segment, and log the test accuracy."""
    role = F.col("row_role")
    actual = F.col("actual_segment")
    text = F.lower(F.concat_ws(" ", "item_name", "item_description"))
    lines = staged.withColumn(
        "actual_segment", ancestor_code(F.col("normalized_unspsc"), "segment")
    ).select(
        "raw_row_id",
        F.when(actual.isNull(), UNLABELED).otherwise(row_role()).alias("row_role"),
        actual,
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}{2,}+"), 0)).alias(
            "words"
        ),
    )
    lines, train_metrics = checkpoint_and_measure(
        lines, segments=F.array_join(F.collect_set(F.when(role == TRAIN, actual)), " ")
    )
    if not train_metrics["segments"]:
        return lines.drop("words").withColumn(
            "predicted_segment", F.lit(None).cast("string")
        )

    segments = F.lit(sorted(train_metrics["segments"].split()))
    features = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(lines)
    training = features.filter(role == TRAIN).withColumn(
        "label", F.array_position(segments, actual) - 1
    )
    model = NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol="").fit(
        training
    )
    predicted = F.get(segments, F.col("prediction").cast("int")).alias(
        "predicted_segment"
    )
    is_correct = F.when(
        role == TEST, (F.col("predicted_segment") == actual).cast("int")
    )
    predictions, test_metrics = checkpoint_and_measure(
        model.transform(features).select("raw_row_id", role, actual, predicted),
        accuracy=F.avg(is_correct),
    )
    log.info(
        "share of test lines whose segment is predicted: %s", test_metrics["accuracy"]
    )
    return predictions
