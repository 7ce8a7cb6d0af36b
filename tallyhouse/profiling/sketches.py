"""Approximate profiling for exports too large to profile exactly on every load. Shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import distinct_sketch
from tallyhouse.functions.rows import named, record
from tallyhouse.operators.reshape import aggregate_to_rows

MIN_FREQUENT_SHARE = 0.01


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_cardinality_agg(name: str) -> Column:
        non_null_count = F.count(named(name))
        distinct_count = F.least(
            F.hll_sketch_estimate(distinct_sketch(named(name))), non_null_count
        )
        return record(
            column_name=F.lit(name),
            non_null=non_null_count,
            distinct_estimate=distinct_count,
        )

    return aggregate_to_rows(df, map(build_cardinality_agg, columns))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return all values that make up at least ``min_share`` of a column's non-null rows, and none below half that.

    The error of a frequent-items sketch is at most 3.5 * n / sketch_size, where n excludes a dominant item such as
    null. The sketch is sized to keep the error below 25% of ``min_share``, and the cutoff is 75% of ``min_share``.
    """
    top_k = F.lit(round(2 / min_share))
    sketch_size = F.lit(round(16 / min_share))

    def build_top_k_agg(name: str) -> Column:
        top_values = F.call_function("approx_top_k", named(name), top_k, sketch_size)
        return record(
            column_name=F.lit(name), commonest=top_values, non_null=F.count(named(name))
        )

    return (
        aggregate_to_rows(df, map(build_top_k_agg, columns))
        .select(
            "column_name",
            F.inline("commonest").alias("value", "count_estimate"),
            "non_null",
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("count_estimate") >= 0.75 * min_share * F.col("non_null"))
        )
    )
