"""Test rows for membership in large key sets, in a single scan and without shuffling the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.bloom import MAX_WORDS, sparse_lookup
from tallyhouse.operators.joins import JoinSide

_WORD = "_membership_word"


def _word_and_bit(key: str) -> tuple[Column, Column]:
    key_value = F.col(key).cast("long")
    one = F.lit(1).cast("long")
    return F.shiftright(key_value, 6), F.call_function(
        "shiftleft", one, key_value.bitwiseAND(63).cast("int")
    )


class KeySets:
    """Named key sets, each built from the rows of ``df`` that satisfy a condition and materialized once.

    Integer keys are packed into exact bitmaps, 64 consecutive keys per word, for a broadcast join. Other key types,
    and bitmaps that would exceed ``max_words``, fall back to :func:`~tallyhouse.operators.bloom.sparse_lookup`.
    """

    def __init__(
        self, df: DataFrame, key: str, max_words: int = MAX_WORDS, **conditions: Column
    ):
        self._key = key
        self._names = list(conditions)
        self._is_packed = False
        if isinstance(df.schema[key].dataType, IntegralType):
            word_index, bit_mask = _word_and_bit(key)
            bitmaps = (
                F.bit_or(F.when(condition, bit_mask)).alias(name)
                for name, condition in conditions.items()
            )
            self._sets = JoinSide(df.groupBy(word_index.alias(_WORD)).agg(*bitmaps))
            self._is_packed = (
                self._sets.measures["row_count"] * len(conditions) <= max_words
            )
        if not self._is_packed:
            flags = (
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
            self._sets = JoinSide(df.groupBy(key).agg(*flags))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a boolean column named after each set, true if it contains the row's key. Null keys never match."""
        if not self._is_packed:
            return sparse_lookup(df, self._sets, [self._key], None, "left").fillna(
                False, self._names
            )
        word_index, bit_mask = _word_and_bit(self._key)
        joined = (
            df.withColumn(_WORD, word_index)
            .join(F.broadcast(self._sets.rows), _WORD, "left")
            .drop(_WORD)
        )
        flags = {
            name: F.coalesce(F.col(name).bitwiseAND(bit_mask) != 0, F.lit(False))
            for name in self._names
        }
        return joined.withColumns(flags)
