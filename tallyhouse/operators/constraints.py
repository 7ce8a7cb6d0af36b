"""Data quality checks that count or list violations of not-null, primary key and foreign key constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import total
from tallyhouse.functions.rows import named, record
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.reshape import union_by_name


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(or_, (named(column).isNull() for column in columns))


def check_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Check that the key is unique and non-null, and return a one-row summary with null and duplicate counts."""
    has_null_key = any_null(key_columns)
    group_size = F.col("_rows")
    return (
        df.groupBy(*map(named, key_columns))
        .agg(F.count("*").alias("_rows"))
        .agg(
            total(group_size).alias("row_count"),
            total(group_size, has_null_key).alias("null_key_rows"),
            F.count_if(~has_null_key & (group_size > 1)).alias("repeated_keys"),
            total(group_size - 1, ~has_null_key).alias("surplus_rows"),
        )
        .withColumn(
            "is_valid", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
        )
    )


def find_dangling_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(key_column, key_value, row_count)`` for non-null foreign keys with no parent, with values as strings.

    ``parents`` maps each foreign key column to a single-column DataFrame of its valid values. The child is scanned
    once and aggregated by value before the join, so skewed values add no cost.
    """
    parent_keys = union_by_name(
        parent.select(
            F.lit(column).alias("key_column"),
            parent[0].cast("string").alias("key_value"),
        )
        for column, parent in parents.items()
    )
    grouping_key = F.coalesce(
        *(F.when(named(column).isNotNull(), _key_struct(column)) for column in parents)
    )
    foreign_keys = [named(column) for column in parents]
    return (
        child.groupingSets([[key] for key in foreign_keys], *foreign_keys)
        .agg(F.count("*").alias("row_count"))
        .select(grouping_key.alias("key"), "row_count")
        .filter(F.col("key").isNotNull())
        .select("key.*", "row_count")
        .join(parent_keys, ["key_column", "key_value"], "left_anti")
    )


def find_orphan_rows(
    child: DataFrame, row_id: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(row_id, key_column, key_value)`` for each foreign key violation in each child row."""
    references = child.select(row_id, F.inline(F.array(*map(_key_struct, parents))))
    dangling_keys = find_dangling_keys(child, parents).drop("row_count")
    orphans = skew_aware_join(
        references,
        dangling_keys,
        ["key_column", "key_value"],
        spread_by=row_id,
        how="left_semi",
    )
    return orphans.select(row_id, "key_column", "key_value")


def _key_struct(column: str) -> Column:
    return record(key_column=F.lit(column), key_value=named(column).cast("string"))
