"""Bloom filter pruning for selective joins, to avoid shuffling wide rows that cannot match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.sources.scratch import checkpoint

# Maximum number of 64-bit words in the broadcast filter table, regardless of the number of keys.
MAX_WORDS = 1 << 22

# With 4 bits set per key, the false positive rate is about 1 in 200 at 4 keys per word and 1 in 6 at 16.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16

_WORD, _BITS = "_bloom_word", "_bloom_bits"


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )


def split_by_bloom_filter(
    df: DataFrame, right: JoinSide, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a blocked Bloom filter built from ``right``.

    The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        key_hash,
        F.lit(min(right.measures["row_count"] // _KEYS_PER_WORD + 1, MAX_WORDS)),
    )
    bloom = checkpoint(
        right.rows.groupBy(word_index.alias(_WORD)).agg(
            F.bit_or(_bit_mask(key_hash)).alias(_BITS)
        )
    )
    probed = df.withColumn(_WORD, word_index).join(F.broadcast(bloom), _WORD, "left")
    might_match = (
        F.col(_BITS).bitwiseAND(_bit_mask(key_hash)).eqNullSafe(_bit_mask(key_hash))
    )
    return probed.filter(might_match).drop(_WORD, _BITS), probed.filter(
        ~might_match
    ).drop(_WORD, _BITS)


def sparse_lookup(
    df: DataFrame,
    lookup: DataFrame | JoinSide,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`~tallyhouse.operators.joins.skew_aware_join` against a lookup table that matches few rows of ``df``.

    If the table is too large to broadcast but its Bloom filter is not, only rows that pass the filter are shuffled.
    Left and anti joins then scan ``df`` twice, once for each side of the split, so it should be cheap to read.
    """
    right = lookup if isinstance(lookup, JoinSide) else JoinSide(lookup)
    if right.is_small or right.measures["row_count"] > MAX_WORDS * _MAX_KEYS_PER_WORD:
        return skew_aware_join(df, right, keys, spread_by, how)
    candidates, unmatched = split_by_bloom_filter(df, right, keys)
    joined = skew_aware_join(candidates, right, keys, spread_by, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
