"""Count and ratio expressions that handle empty input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def total(count: Column | str, condition: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by ``condition``, returning 0 instead of null."""
    count = F.col(count) if isinstance(count, str) else count
    return F.coalesce(
        F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return F.coalesce(share(numerator * 100, denominator), F.lit(0.0))


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)
