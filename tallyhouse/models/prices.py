"""Predict a line's unit price from its commodity and quantity.

The model is ``log(price) = intercept + elasticity * log(quantity)``, with one intercept per commodity. Each intercept
is shrunk towards its parent in the code hierarchy (class, family and so on), which gives rare and unseen codes a
sensible price. Both parameters are derived from a few sums per commodity, so fitting takes a single aggregation.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.codes import (
    LEVEL_DIGITS,
    UNCLASSIFIED,
    ancestor_code,
    is_full_code,
)
from tallyhouse.functions.counts import share
from tallyhouse.models.holdout import TEST, TRAIN, row_role
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import checkpoint, checkpoint_and_measure

log = logging.getLogger(__name__)

# Shrinkage strength: the parent's intercept has the same weight as this many of the child's lines.
PRIOR_LINES = 5

# Bound on the absolute elasticity. Below -1, the total cost would decrease as the quantity increases.
MAX_ELASTICITY = 1.0


def _fit_price_model(lines: DataFrame) -> tuple[DataFrame, float]:
    """Return the intercept (``level``) of every commodity and the elasticity, fitted on the training lines only."""
    x, y = (
        F.when(F.col("row_role") == TRAIN, value)
        for value in (F.col("log_quantity"), F.log("unit_price"))
    )
    sums = lines.groupBy("commodity").agg(
        F.count(y).alias("n"),
        F.sum(x).alias("x"),
        F.sum(y).alias("y"),
        F.regr_sxx(y, x).alias("xx"),
        F.regr_sxy(y, x).alias("xy"),
    )
    sums, totals = checkpoint_and_measure(
        sums.fillna(0), **{name: F.sum(name) for name in sums.columns[1:]}
    )
    if not totals["n"]:
        return sums.select("commodity", F.lit(None).cast("double").alias("level")), 0.0

    slope = totals["xy"] / (totals["xx"] + PRIOR_LINES)
    elasticity = max(-MAX_ELASTICITY, min(slope, MAX_ELASTICITY))
    residual = F.col("y") - elasticity * F.col("x")
    intercept = F.lit((totals["y"] - elasticity * totals["x"]) / totals["n"])
    # Window partitions are bounded: one row per commodity, and eight-digit codes allow at most a million per segment.
    with_ancestors = sums.withColumns(
        {name: ancestor_code(F.col("commodity"), name) for name in LEVEL_DIGITS}
    )
    hierarchy = [*LEVEL_DIGITS, "commodity"]
    for depth in range(1, len(hierarchy) + 1):
        window = Window.partitionBy(hierarchy[:depth])
        intercept = (F.sum(residual).over(window) + PRIOR_LINES * intercept) / (
            F.sum("n").over(window) + PRIOR_LINES
        )
    return with_ancestors.select("commodity", intercept.alias("level")), elasticity


def predict_unit_prices(staged: DataFrame) -> DataFrame:
    """Return the expected price and actual-to-expected ratio for positively priced lines, and log the test error."""
    code = F.col("normalized_unspsc")
    lines = staged.select(
        "raw_row_id",
        row_role().alias("row_role"),
        "unit_price",
        F.when(is_full_code(code), code).otherwise(UNCLASSIFIED).alias("commodity"),
        F.log(F.greatest(F.col("quantity"), F.lit(1))).alias("log_quantity"),
    )
    lines = checkpoint(lines).filter("unit_price > 0")
    intercepts, elasticity = _fit_price_model(lines)
    expected_price = F.exp(F.col("level") + elasticity * F.col("log_quantity"))
    predictions = skew_aware_join(
        lines, intercepts, ["commodity"], spread_by="raw_row_id"
    ).select(
        "raw_row_id",
        "row_role",
        "unit_price",
        expected_price.alias("expected_price"),
        share(F.col("unit_price"), expected_price).alias("price_ratio"),
    )
    (test_error,) = (
        predictions.filter(F.col("row_role") == TEST)
        .agg(F.avg(F.abs(F.log("price_ratio"))))
        .first()
    )
    log.info(
        "mean absolute log error of the expected price on test lines: %s", test_error
    )
    return predictions
