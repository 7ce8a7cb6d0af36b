"""Pack token pieces into training sequences using a plan computed from their length histogram."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.packing_plan import Layout, plan_sequences
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.sources.scratch import materialize

_SLOT_COLUMNS = ("length", "first_rank", "end_rank", "first_sequence", "offset")


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Map each layout slot to a range of ranks among pieces of that length, one piece per sequence."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, count in layouts:
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + count + 1,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += count
        first_sequence += count
    columns = {
        name: pa.array([slot[index] for slot in slots], pa.int64())
        for index, name in enumerate(_SLOT_COLUMNS)
    }
    return pa.table(columns)


def place_pieces(pieces_df: DataFrame, window: int = 2048, depth: int = 3) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Each row's ``length`` must be between 1 and ``window``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned to slots in row hash
    order, which randomizes the corpus order and is deterministic under any partitioning. Duplicate rows each get their
    own slot. Ranking is range-partitioned, so the most common length does not cause skew. The histogram and broadcast
    plan are bounded by the window size, and payload columns such as the token ids are shuffled only once.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    keyed_df = pieces_df.select(
        F.monotonically_increasing_id().alias("key"),
        "length",
        F.struct("*").alias("piece"),
    )
    materialized_df = materialize(keyed_df.withColumn("order", F.xxhash64("piece")))
    layouts = plan_sequences(
        dict(materialized_df.groupBy("length").count().collect()), window, depth
    )
    slots_df = pieces_df.sparkSession.createDataFrame(_build_slot_table(layouts))

    ranked_df = add_row_numbers(
        materialized_df.drop("piece"), "rank", ["order", "key"], within=["length"]
    )
    matched_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments_df = matched_df.selectExpr(
        "key", "first_sequence + rank - first_rank AS sequence_id", "offset"
    )
    return materialized_df.join(assignments_df.hint("shuffle_hash"), "key").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, ids, n_tokens, pieces)`` for each sequence, with token ids padded to ``window``.

    ``pieces`` holds the piece boundaries, from which a trainer derives position ids and the attention mask. Each
    aggregation group contains at most ``window`` tokens.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(token_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
