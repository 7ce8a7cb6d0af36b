"""Joins that broadcast a table when its measured size allows, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyhouse.functions.counts import total
from tallyhouse.functions.rows import named
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint_and_measure

# Keys with at least this fraction of the rows are salted; adaptive query execution handles milder skew.
HOT_KEY_FRACTION = 0.005

_SALT = "_salt"


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(named(field.name)), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.coalesce(
                F.octet_length(F.to_json(named(field.name))), F.lit(0)
            )
    return row_bytes


class JoinSide:
    """A checkpointed join input whose size is measured against the session's broadcast threshold.

    Adaptive query execution also detects a small side, but only after shuffling the large one. Additional
    ``aggregates`` are evaluated in the same pass and stored in ``measures``.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        size_aggregates = {
            "bytes": total(_estimate_row_bytes(df)),
            "row_count": F.count("*"),
        }
        self.rows, self.measures = checkpoint_and_measure(
            df, **size_aggregates, **aggregates
        )
        self.is_small: bool = (
            self.measures["bytes"]
            <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join on a unique key, and add a broadcast hint if its measured size allows."""
    side = JoinSide(df)
    return F.broadcast(side.rows) if side.is_small else side.rows.hint("merge")


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of keys with roughly ``HOT_KEY_FRACTION`` of the rows or more, using a fixed-size sketch."""
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(round(1 / HOT_KEY_FRACTION))
    )
    candidates, row_count = df.agg(top_keys, F.count("*")).first()
    return [
        hash_value
        for hash_value, count in candidates
        if count >= HOT_KEY_FRACTION * row_count
    ]


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame | JoinSide,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys are salted across all shuffle partitions by hashing the
    ``spread_by`` column, and only their lookup rows are replicated per salt. ``how`` is inner, left, semi or anti.
    If ``spread_by`` is None, the keys are assumed to be evenly distributed, like ids, and are not salted.
    """
    right = lookup if isinstance(lookup, JoinSide) else JoinSide(lookup)
    if right.is_small:
        return df.join(F.broadcast(right.rows), list(keys), how)
    if spread_by is None:
        return df.join(right.rows.hint("merge"), list(keys), how)
    key_hash = F.xxhash64(*keys)
    num_salts = F.when(
        key_hash.isin(_find_hot_key_hashes(df, key_hash)),
        4 * shuffle_partitions(df.sparkSession),
    ).otherwise(1)
    salted = df.withColumn(_SALT, F.pmod(F.hash(named(spread_by)), num_salts))
    replicated = right.rows.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)
