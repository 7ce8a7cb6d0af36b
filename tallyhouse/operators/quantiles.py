"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task. This module counts the values first and
then assigns them to narrow log-scale buckets. A group's bucket counts identify the bucket that contains a given
position, so only that bucket is sorted.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint

# Each bucket is 0.4% wide, so a group of 20-digit amounts has fewer than 17,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def _band(value: Column) -> Column:
    as_double = value.cast("double")
    return F.floor(
        F.signum(as_double) * F.log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT
    )


class _Position(NamedTuple):
    """The zero-based indexes on either side of a quantile, and the interpolation weight between them."""

    low: Column
    high: Column
    progress: Column

    @classmethod
    def of(cls, fraction: Decimal) -> "_Position":
        numerator, denominator = fraction.as_integer_ratio()
        scaled = (F.col("value_count") - 1) * numerator
        low = F.call_function("div", scaled, F.lit(denominator))
        remainder = (scaled % denominator).cast("int")
        interpolation_weight = (remainder * F.lit(1 / Decimal(denominator))).cast(
            "decimal(9,9)"
        )
        return cls(low, low + (remainder > 0).cast("int"), interpolation_weight)


class Distribution:
    """The distribution of a numeric column's non-null values, grouped by non-null ``keys``. Scans the input once.

    ``weight`` names a column of row counts if the input is already aggregated.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        keys: Sequence[str] = (),
        weight: str | None = None,
    ):
        self._value, self._keys = column, list(keys)
        counts = rows.groupBy(*keys, column).agg(
            (F.sum(weight) if weight else F.count("*")).alias("_rows")
        )
        self._counts = checkpoint(
            counts.withColumn("_band", _band(F.col(column)))
        ).filter(F.col(column).isNotNull())
        bucket_size = F.sum("_rows")
        running_window = Window.partitionBy(*keys).orderBy("_band")
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self._bands = self._counts.groupBy(*keys, "_band").agg(
            (F.sum(bucket_size).over(running_window) - bucket_size).alias("_start"),
            F.sum(bucket_size).over(running_window).alias("_end"),
            F.sum(bucket_size).over(group_window).alias("value_count"),
        )

    def _cumulated(self, bucket_filter: Column) -> DataFrame:
        """Return the values in the selected buckets, each with the cumulative count of rows at or below it."""
        buckets = self._bands.filter(bucket_filter)
        if not self._keys:
            buckets = F.broadcast(buckets)
        bucket_window = Window.partitionBy(*self._keys, "_band").orderBy(self._value)
        return self._counts.join(buckets, [*self._keys, "_band"]).withColumn(
            "_reach", F.col("_start") + F.sum("_rows").over(bucket_window)
        )

    def quantiles(self, **fractions: Decimal) -> DataFrame:
        """Return ``value_count`` and the named quantiles per non-empty group, interpolated at ``fraction * (n - 1)``."""
        positions = {
            name: _Position.of(fraction) for name, fraction in fractions.items()
        }
        bucket_filters = (
            (F.col("_start") <= pos.high) & (pos.low < F.col("_end"))
            for pos in positions.values()
        )

        def interpolate(pos: _Position) -> Column:
            low, high = (
                F.min(F.when(F.col("_reach") > index, F.col(self._value)))
                for index in (pos.low, pos.high)
            )
            return low + (high - low) * pos.progress

        return (
            self._cumulated(reduce(or_, bucket_filters))
            .groupBy(*self._keys, "value_count")
            .agg(*(interpolate(pos).alias(name) for name, pos in positions.items()))
        )

    def quantile(self, fraction: Decimal) -> Decimal | None:
        """Return a single quantile of an ungrouped distribution, or None if it is empty."""
        if self._keys:
            raise ValueError(
                "a grouped distribution has a quantile per group; use quantiles()"
            )
        rows = self.quantiles(quantile=fraction).collect()
        return rows[0]["quantile"] if rows else None

    def ranks_above(self, threshold: Column) -> DataFrame:
        """Return each value above ``threshold`` with its ``rank``: 1 plus the number of rows with a greater value."""
        return (
            self._cumulated(F.col("_band") >= _band(threshold))
            .filter(F.col(self._value) > threshold)
            .select(
                *self._keys,
                self._value,
                (F.col("value_count") - F.col("_reach") + 1).alias("rank")
            )
        )
