"""Compare two export snapshots of the same period that have no shared row identifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import percent, share, total
from tallyhouse.functions.rows import fingerprint
from tallyhouse.operators.reshape import labels, union_by_name
from tallyhouse.profiling.columns import unpivot


def _union_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return union_by_name(
        [
            old_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )


def _snapshot_counts() -> tuple[Column, Column]:
    return F.count_if(~F.col("is_new")).alias("old_count"), F.count_if("is_new").alias(
        "new_count"
    )


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    show: Sequence[str],
) -> DataFrame:
    """Return distinct rows that were added, removed or changed in count, with their lowest ID and count per snapshot.

    Rows are matched by content hash, so an updated row appears as one removal and one addition. Of the compared
    columns, only those in ``show`` are shuffled.
    """
    is_new = F.col("is_new")
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    change_kind = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        _union_snapshots(old_df, new_df)
        .groupBy(fingerprint(*columns), *show)
        .agg(
            F.min(F.when(~is_new, F.col(id_col))).alias("old_row_id"),
            F.min(F.when(is_new, F.col(id_col))).alias("new_row_id"),
            *_snapshot_counts(),
        )
        .filter(old_count != new_count)
        .select(
            "old_row_id",
            "new_row_id",
            change_kind.alias("change_kind"),
            old_count,
            new_count,
            *show,
        )
    )


def column_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's old and new null percentages, counts of added and removed values, and ``drift``.

    Drift is the total variation distance between the two distributions: 0 if they are identical, 1 if they are
    disjoint, and null if either snapshot is empty.
    """
    union_df = _union_snapshots(old_df, new_df)
    old_total, new_total = map(F.lit, union_df.agg(*_snapshot_counts()).first())
    counts_df = (
        unpivot(union_df, columns, keep=["is_new"])
        .groupBy("column_name", "value")
        .agg(*_snapshot_counts())
    )
    is_null = F.col("value").isNull()
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    distance = (
        F.sum(F.abs(share(old_count, old_total) - share(new_count, new_total))) / 2
    )
    return (
        union_by_name([counts_df, labels(old_df.sparkSession, "column_name", columns)])
        .groupBy("column_name")
        .agg(
            percent(total(old_count, is_null), old_total).alias("old_null_pct"),
            percent(total(new_count, is_null), new_total).alias("new_null_pct"),
            F.count_if(~is_null & (old_count == 0)).alias("new_values"),
            F.count_if(~is_null & (new_count == 0)).alias("lost_values"),
            F.when(distance > 1, 1.0).otherwise(distance).alias("drift"),
        )
    )
