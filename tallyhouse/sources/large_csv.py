"""Parallel reader for large CSV files with line breaks in quoted fields.

Spark's text source splits the file at line feeds, and tasks concatenate the lines into chunks. A line feed ends a
record if an even number of quotes precedes it, so line ends are computed for both quote parities and a running quote
count over the file's chunks selects the correct one. Only records that span chunk boundaries are shuffled.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rows import record
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import checkpoint, materialize


def _read_chunks(spark: SparkSession, source: str, split_bytes: int) -> DataFrame:
    """Read chunks of whole lines, each with its quote count and line-end statistics for even and odd quote parity."""

    def compute_chunk_stats(content: bytes) -> dict:
        data = np.frombuffer(content, np.uint8)
        quotes = np.flatnonzero(data == ord('"'))
        line_feeds = np.flatnonzero(data == ord("\n"))
        parities = np.searchsorted(quotes, line_feeds) % 2
        ends_by_parity = (line_feeds[parities == parity] + 1 for parity in (0, 1))
        end_stats = [
            {"count": len(ends), "first": ends[:1].sum(), "last": ends[-1:].sum()}
            for ends in ends_by_parity
        ]
        return {
            "bytes": len(data),
            "quotes": len(quotes),
            "ends": end_stats,
            "content": content,
        }

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_indices = (
                np.cumsum(pc.binary_length(batch["line"]).to_numpy()) // split_bytes
            )
            boundaries = (
                np.flatnonzero(
                    np.diff(chunk_indices) | np.diff(batch["split"].to_numpy())
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                (metadata,) = (
                    batch.slice(start, 1).drop_columns(["split", "line"]).to_pylist()
                )
                content = pc.binary_join(
                    pa.ListArray.from_arrays([start, stop], batch["line"]), b""
                )[0].as_py()
                yield pa.RecordBatch.from_pylist(
                    [metadata | compute_chunk_stats(content)]
                )

    lines_df = spark.read.text(source, lineSep="\n").filter(
        F.col("_metadata.file_size") > split_bytes
    )
    return lines_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("chunk"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
    ).mapInArrow(
        build_chunks,
        "uri string, size long, block long, chunk long, bytes long, quotes long, "
        "ends array<struct<count: long, first: long, last: long>>, content binary",
    )


def _find_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Find each chunk's record boundaries, and count the records terminated before the chunk and in its file.

    The text source strips the BOM and hides whether there is a trailing newline; both are inferred from the file size.
    """
    file_window = Window.partitionBy("uri")
    ordered_window = file_window.orderBy("block", "chunk")
    parity = ((F.sum("quotes").over(ordered_window) - F.col("quotes")) % 2).cast("int")
    unread_bytes = F.col("size") - F.sum("bytes").over(file_window)
    lacks_final_newline = F.lead("chunk").over(
        ordered_window
    ).isNull() & unread_bytes.isin(-1, len(BOM_UTF8) - 1)
    return chunks_df.withColumns(
        {"ends": F.get("ends", parity), "begins_record": parity == 0}
    ).select(
        "chunk",
        "ends",
        "begins_record",
        (F.sum("ends.count").over(ordered_window) - F.col("ends.count")).alias(
            "ended_before"
        ),
        F.sum("ends.count").over(file_window).alias("ended_in_file"),
        (F.col("bytes") - lacks_final_newline.cast("int")).alias("bytes"),
        (~unread_bytes.isin(-1, 0)).alias("is_marked"),
    )


def _chunk_slice(record_number: Column, start: Column, stop: Column) -> Column:
    """Return a struct of a chunk's bytes from ``start`` to ``stop`` and the ``record_number`` they begin in."""
    length = F.least(stop, "bytes") - start
    return record(
        first_record=record_number,
        text=F.substring("content", start.cast("int") + 1, length.cast("int")),
    )


def read_csv_splits(spark: SparkSession, source: str, split_bytes: int) -> DataFrame:
    """Read files at ``source`` larger than ``split_bytes`` as record-aligned splits: ``(uri, first_record, csv_text)``.

    A final record with an unclosed quote can span most of the file. Such a file is rejected regardless of that
    record's content, so the record is truncated to its first lines.
    """
    chunks_df = materialize(_read_chunks(spark, source, split_bytes))
    joined_df = skew_aware_join(
        chunks_df.select("uri", "block", "chunk", "content"),
        _find_record_boundaries(chunks_df),
        ["chunk"],
        None,
    )
    prior_count, end_count, first_end, last_end = map(
        F.col, ("ended_before", "ends.count", "ends.first", "ends.last")
    )
    interior_df = joined_df.filter(end_count > 1).select(
        "uri", F.inline(F.array(_chunk_slice(prior_count + 1, first_end, last_end)))
    )

    keep_tail = (
        (prior_count + end_count < F.col("ended_in_file"))
        | (end_count > 0)
        | F.col("begins_record")
    )
    head = _chunk_slice(prior_count, F.lit(0), first_end)
    tail = _chunk_slice(prior_count + end_count, last_end, F.col("bytes"))
    edge_slices = F.array(head, F.when(keep_tail, tail))
    fragments_df = joined_df.select(
        "uri", "is_marked", "block", "chunk", F.inline(edge_slices)
    ).filter(F.length("text") > 0)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "chunk", "text")))[
        "text"
    ]
    bom = F.when(F.col("is_marked") & (F.col("first_record") == 0), BOM_UTF8).otherwise(
        b""
    )
    reassembled_df = fragments_df.groupBy("uri", "is_marked", "first_record").agg(
        F.aggregate(sorted_fragments, bom, lambda acc, text: F.concat(acc, text)).alias(
            "text"
        )
    )
    splits_df = interior_df.unionByName(checkpoint(reassembled_df.drop("is_marked")))
    return splits_df.select(
        "uri", "first_record", F.col("text").cast("string").alias("csv_text")
    )
