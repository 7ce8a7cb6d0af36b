"""Duplicate detection across many columns. Nulls are equal to each other but not to empty strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.counts import percent, total
from tallyhouse.functions.rows import fingerprint
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.joins import JoinSide
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.sources.scratch import checkpoint

# Duplicate groups with more rows than this are numbered across multiple tasks.
LARGE_GROUP_THRESHOLD = 100_000


def number_duplicates(
    df: DataFrame,
    row_id: str,
    columns: Sequence[str],
    large_set: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each duplicated row's unique ``row_id`` and its ``occurrence`` within its group, ordered by that id."""
    digests = checkpoint(df.select(row_id, fingerprint(*columns).alias("content")))
    return number_duplicates_by_digest(digests, row_id, [row_id], large_set)


def number_duplicates_by_digest(
    digests: DataFrame,
    row_id: str,
    order: Sequence[Column | str],
    large_set: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Like :func:`number_duplicates`, for materialized rows with a ``content`` digest. ``order`` must have no ties."""
    group_counts = digests.groupBy("content").agg(F.count("*").alias("copies"))
    duplicate_groups = JoinSide(
        group_counts.filter("copies > 1"), largest=F.max("copies")
    )
    duplicates = sparse_lookup(digests, duplicate_groups, ["content"], spread_by=row_id)
    is_large = F.col("copies") > large_set
    window = Window.partitionBy("content").orderBy(*order)
    numbered = duplicates.filter(~is_large).withColumn(
        "occurrence", F.row_number().over(window).cast("long")
    )
    if (duplicate_groups.measures["largest"] or 0) > large_set:
        numbered = numbered.unionByName(
            add_row_numbers(
                duplicates.filter(is_large), "occurrence", order, ["content"]
            )
        )
    return numbered.select(row_id, "occurrence")


def summarize_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary with the number of duplicate groups and the count and percentage of rows in them."""
    group_counts = df.groupBy(fingerprint(*columns)).agg(F.count("*").alias("copies"))
    is_duplicate = F.col("copies") > 1
    return group_counts.agg(
        total("copies").alias("row_count"),
        F.count_if(is_duplicate).alias("duplicate_groups"),
        total("copies", is_duplicate).alias("duplicate_rows"),
        total(F.col("copies") - 1).alias("surplus_rows"),
        percent(total("copies", is_duplicate), total("copies")).alias("duplicate_pct"),
    )
