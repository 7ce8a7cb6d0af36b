"""Approximate metrics that use mergeable sketches to avoid shuffling every line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import AMOUNT
from tallyhouse.functions.counts import distinct_sketch
from tallyhouse.functions.dates import fiscal_year
from tallyhouse.plans.views import join_calendar
from tallyhouse.sources.scratch import checkpoint_and_measure

ALL_TIME = "all"
PER_MILLE = (500, 900, 990, 999)
RANK_ERROR = 0.0001

# A double has 15 significant digits, so amounts with six decimal places round-trip safely only below this value.
_MAX_EXACT_DOUBLE_PRICE = 1e9


def estimate_price_percentiles(
    staged_df: DataFrame, per_mille: Sequence[int] = PER_MILLE
) -> DataFrame:
    """Estimate total price percentiles, overall and per fiscal year.

    Each estimate is an actual price within ``RANK_ERROR`` of the target rank. The sketch uses doubles, so if an
    estimate is too large to cast back to decimal without loss, a second scan looks up the exact price.
    Four-digit years bound the number of periods, so the estimates are small enough to broadcast.
    """
    period = F.explode(F.array(F.lit(ALL_TIME), fiscal_year(F.col("creation_date"))))
    prices_df = staged_df.withColumn(
        "rough", F.col("total_price").cast("double")
    ).withColumn("period", period)
    percentiles = F.percentile_approx(
        "rough", [p / 1000 for p in per_mille], round(2 / RANK_ERROR)
    )
    stats_df = prices_df.groupBy("period").agg(
        F.count("rough").alias("price_count"), percentiles.alias("estimates")
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(per_mille)), "estimates")).alias(
        "per_mille", "rough"
    )
    estimates_df, metrics = checkpoint_and_measure(
        stats_df.select("period", "price_count", entries), largest=F.max(F.abs("rough"))
    )
    if (metrics["largest"] or 0) < _MAX_EXACT_DOUBLE_PRICE:
        result_df = estimates_df.withColumn(
            "price_estimate", F.col("rough").cast(AMOUNT)
        )
    else:
        matched_df = prices_df.join(F.broadcast(estimates_df), ["period", "rough"])
        result_df = matched_df.groupBy("period", "per_mille", "price_count").agg(
            F.min("total_price").alias("price_estimate")
        )
    return result_df.select("period", "per_mille", "price_count", "price_estimate")


def quarterly_summaries(lines_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute line counts and fixed-size HLL sketches of orders and suppliers per department and quarter."""
    period_cols = ("quarter_label", "fiscal_year")
    return (
        join_calendar(lines_df, calendar_df, *period_cols)
        .groupBy("department_name", *period_cols)
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch(F.col("purchase_order_number")).alias("orders"),
            distinct_sketch(F.col("supplier_code")).alias("suppliers"),
        )
    )


def estimate_distinct_counts(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries into line counts and distinct order and supplier estimates by quarter, fiscal year and all time."""
    period = F.explode(F.array("quarter_label", "fiscal_year", F.lit(ALL_TIME)))
    return (
        summaries_df.withColumn("period", period)
        .groupBy("department_name", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias(
                "supplier_estimate"
            ),
        )
    )
