"""Distributed row numbers and running totals for windows too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint_and_measure

_RANGE = "_range"


def add_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add a running total column, including the current row, for each named non-null amount.

    ``order`` must have no ties. Totals restart in each ``within`` group, whose columns must not be null.
    Rows are range-partitioned by the sort order; each partition is summed independently and then offset by the
    totals of the preceding partitions. The checkpoint ensures both steps use the same sampled range boundaries.
    """
    partitioned, metrics = checkpoint_and_measure(
        rows.repartitionByRange(*within, *order).withColumn(
            _RANGE, F.spark_partition_id()
        ),
        last=F.max(_RANGE),
    )
    local_window = (
        Window.partitionBy(*within, _RANGE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = partitioned.withColumns(
        {name: F.sum(amount).over(local_window) for name, amount in amounts.items()}
    )
    if metrics["last"]:
        offset_window = (
            Window.partitionBy(*within)
            .orderBy(_RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = partitioned.groupBy(*within, _RANGE).agg(
            *(
                F.sum(F.sum(amount)).over(offset_window).alias(f"_before_{name}")
                for name, amount in amounts.items()
            )
        )
        totals = totals.join(offsets, [*within, _RANGE]).withColumns(
            {
                name: F.coalesce(F.col(name) + F.col(f"_before_{name}"), name)
                for name in amounts
            }
        )
    return totals.select(*rows.columns, *amounts)


def add_row_numbers(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column of consecutive row numbers starting at 1; see :func:`add_running_totals`."""
    return add_running_totals(rows, order, within, **{name: F.lit(1)})
