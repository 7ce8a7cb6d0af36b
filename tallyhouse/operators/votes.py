"""Majority voting with grouped aggregations, so a key's candidates are never all held in memory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import record


def winner(candidate: str) -> Column:
    """Return an aggregate that picks the non-null candidate with the most ``votes``; ties go to the lowest value."""
    sort_key = record(against=-F.col("votes"), candidate=candidate)
    return F.min(F.when(F.col(candidate).isNotNull(), sort_key))["candidate"]


def mode_by_key(
    df: DataFrame, key: str, candidate: str, weight: str | None = None
) -> DataFrame:
    """Return the most frequent non-null candidate for each non-null key, omitting keys that have none.

    ``weight`` names a column of row counts if the input is already aggregated.
    """
    vote_counts = df.groupBy(key, candidate).agg(
        (F.sum(weight) if weight else F.count("*")).alias("votes")
    )
    return vote_counts.groupBy(key).agg(winner(candidate).alias(candidate)).dropna()


def count_votes(
    df: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count votes for several column pairs in a single scan, returning ``(ballot, key, candidate, votes)``.

    ``column_pairs`` maps each ``ballot`` name to its key and candidate columns, both of string type. Null keys are
    dropped. Null candidates are kept so that keys with no candidate still appear in the result.
    """
    columns = sorted({column for pair in column_pairs.values() for column in pair})
    structs = [
        record(ballot=F.lit(name), key=key, candidate=value)
        for name, (key, value) in column_pairs.items()
    ]
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("votes"))
        .select(F.inline(F.array(*structs)), "votes")
        .filter(F.col("key").isNotNull())
        .groupBy("ballot", "key", "candidate")
        .agg(F.sum("votes").alias("votes"))
    )


def select_winners(vote_counts: DataFrame) -> DataFrame:
    """Return the ``winner`` and number of ``candidates`` per ballot and key in the output of :func:`count_votes`."""
    return vote_counts.groupBy("ballot", "key").agg(
        winner("candidate").alias("winner"), F.count("candidate").alias("candidates")
    )
