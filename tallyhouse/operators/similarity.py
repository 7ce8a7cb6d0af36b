"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison within a group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

MAX_EDITS = 2

# When more texts than this share a segment, generating deletion variants is cheaper than pairwise comparison.
MAX_BLOCK_SIZE = 256

_SEGMENTS = MAX_EDITS + 1

# Join keys for candidate pairs. The hash comes first because sorting on a low-cardinality column is slow.
_BLOCKING_KEYS = ["key", "group"]

# Positions of a text's own segments, as (length difference, segment, shift).
_INDEX_POSITIONS = [(0, segment, 0) for segment in range(_SEGMENTS)]

# Positions to probe for an unedited segment of a text that is `gap` characters shorter. At least one such segment
# has no more edits than segments before it, and likewise after it (Li et al., Pass-Join, VLDB 2011).
_PROBE_POSITIONS = [
    (gap, segment, shift)
    for gap in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(gap - shift) <= MAX_EDITS - segment
]


def _segment_keys(texts: DataFrame, positions: list[tuple[int, int, int]]) -> DataFrame:
    """Return one row per text and position, keyed by a hash of the substring at that position."""
    structs = ", ".join(f"struct{position}" for position in positions)
    exploded = texts.selectExpr(
        "*", f"inline(array({structs})) AS (gap, segment, shift)"
    )
    length = F.length("text") - F.col("gap")
    segment = F.col("segment")
    start, end = (
        (length * boundary / _SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    substring = F.substring("text", start + F.col("shift") + 1, end - start)
    return exploded.select(
        "group", "text", F.xxhash64("group", length, segment, substring).alias("key")
    )


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """Hash every variant of each text with up to ``MAX_EDITS`` characters deleted, and partition by that hash."""
    num_partitions = shuffle_partitions(texts.sparkSession)
    variants = texts.withColumns({"rest": F.col("text"), "at": F.lit(1)})
    for _ in range(MAX_EDITS):
        # Deleting just past the end is a no-op. Repartition first to distribute the work for long texts.
        positions = F.explode(F.sequence("at", F.length("rest") + 1))
        variants = variants.repartition(num_partitions, "text", "at").withColumn(
            "at", positions
        )
        variants = variants.withColumn("rest", F.overlay("rest", F.lit(""), "at", 1))
    keyed = variants.select("group", "text", F.xxhash64("group", "rest").alias("key"))
    return keyed.repartition(num_partitions, *_BLOCKING_KEYS).distinct()


def find_pairs_by_deletion(texts: DataFrame, block_size: int) -> DataFrame:
    """Return the pairs ``text < other`` within a ``group``, once per shared deletion variant (``key``).

    Texts sharing a frequent variant are salted into blocks of about ``block_size`` to parallelize the self-join.
    """
    with_counts = _deletion_keys(texts).withColumn(
        "texts", F.count("*").over(Window.partitionBy(*_BLOCKING_KEYS))
    )
    shared_variants = checkpoint(with_counts.filter("texts > 1"))
    num_blocks = F.ceil(F.col("texts") / block_size).cast("int")
    keys = [*_BLOCKING_KEYS, "block"]
    salted = shared_variants.withColumn("block", F.pmod(F.hash("text"), num_blocks))
    replicated = shared_variants.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    num_partitions = shuffle_partitions(texts.sparkSession)
    left, right = (
        side.select(*keys, "text").repartition(num_partitions, *keys)
        for side in (salted, replicated)
    )
    return (
        left.join(right.toDF(*keys, "other").hint("merge"), keys)
        .filter("text < other")
        .drop("block")
    )


def _find_candidate_pairs(texts: DataFrame, block_size: int) -> DataFrame:
    """Return ``(text, other)`` candidates that include every similar pair, in one or both orders.

    Two edits leave at least one of a text's three segments unchanged, so similar texts share a segment. If a segment
    is too frequent to join on, the texts containing it are matched on a shared deletion variant instead.
    """
    index = _segment_keys(texts, _INDEX_POSITIONS).withColumnRenamed("text", "other")
    probes = _segment_keys(texts, _PROBE_POSITIONS)
    hot_keys = JoinSide(
        index.groupBy("key").count().filter(F.col("count") > block_size).select("key"),
        keys=F.count("*"),
    )
    if not hot_keys.measures["keys"]:
        return skew_aware_join(probes, index, _BLOCKING_KEYS, spread_by="text").drop(
            "key"
        )
    pruned_index = skew_aware_join(
        index, hot_keys, ["key"], spread_by="other", how="left_anti"
    )
    hot_key_texts = (
        skew_aware_join(probes, hot_keys, ["key"], spread_by="text", how="left_semi")
        .drop("key")
        .distinct()
    )
    variant_pairs = find_pairs_by_deletion(hot_key_texts, max(block_size, 1))
    return (
        skew_aware_join(probes, pruned_index, _BLOCKING_KEYS, spread_by="text")
        .unionByName(variant_pairs)
        .drop("key")
    )


def find_similar_pairs(
    df: DataFrame, item: str, text: str, within: str, block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all item pairs ``a < b`` in the same ``within`` group whose texts have an ``edit_distance`` of at most 2.

    Texts are deduplicated before matching and then joined back to their items.
    """
    items = checkpoint(
        df.select(
            F.col(within).alias("group"),
            F.col(text).alias("text"),
            F.col(item).alias("item"),
        )
    )
    # The joins below fan out, so set the partition count explicitly to prevent coalescing based on the input size.
    num_partitions = shuffle_partitions(df.sparkSession)
    texts = checkpoint(
        items.select("group", "text").dropna().distinct().repartition(num_partitions)
    )
    distance = F.levenshtein("text", "other", MAX_EDITS)
    text_pairs = (
        _find_candidate_pairs(texts, block_size)
        .filter(distance > 0)
        .select(
            "group",
            F.least("text", "other").alias("text"),
            F.greatest("text", "other").alias("other"),
        )
        .distinct()
        .unionByName(texts.withColumn("other", F.col("text")))
    )
    left_items = skew_aware_join(
        items, text_pairs, ["group", "text"], spread_by="item"
    ).repartition(num_partitions)
    pairs = skew_aware_join(
        left_items,
        items.toDF("group", "other", "partner"),
        ["group", "other"],
        spread_by="item",
    )
    return pairs.filter("text < other OR item < partner").select(
        F.col("group").alias(within),
        F.least("item", "partner").alias("a"),
        F.greatest("item", "partner").alias("b"),
        distance.alias("edit_distance"),
    )
