"""Functional dependency checks between a key and other columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import named, record
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.reshape import aggregate_to_rows
from tallyhouse.sources.scratch import checkpoint


def find_variants(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return one row per key-value pair, with its ``row_count``, for keys with multiple distinct non-null values.

    ``variant_count`` is the key's distinct value count, and ``keys_examined`` is the number of keys with at least
    one value. Values are returned as rows because a catch-all key may have too many to collect into an array.
    """
    pairs_df = checkpoint(
        df.select(key, value)
        .dropna()
        .groupBy(key, value)
        .agg(F.count("*").alias("row_count"))
    )
    variant_counts = JoinSide(
        pairs_df.groupBy(key).agg(F.count("*").alias("variant_count")),
        keys=F.count("*"),
    )
    variants_df = skew_aware_join(
        pairs_df, variant_counts, [key], spread_by=value
    ).filter("variant_count > 1")
    return variants_df.withColumn(
        "keys_examined", F.lit(variant_counts.measures["keys"]).cast("long")
    )


def count_values_per_key(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the non-null key count, multi-valued key count and maximum distinct values per key for each attribute."""
    distinct_df = (
        df.filter(named(key).isNotNull())
        .select(*map(named, (key, *attributes)))
        .distinct()
    )
    counts_df = distinct_df.groupBy(named(key)).agg(
        *(F.count_distinct(named(name)).alias(name) for name in attributes)
    )
    attribute_aggs = (
        record(
            key_column=F.lit(key),
            attribute_column=F.lit(name),
            key_count=F.count("*"),
            multi_valued_keys=F.count_if(named(name) > 1),
            max_values=F.coalesce(F.max(named(name)), F.lit(0)),
        )
        for name in attributes
    )
    return aggregate_to_rows(counts_df, attribute_aggs)
