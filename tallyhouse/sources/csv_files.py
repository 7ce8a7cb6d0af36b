"""Read CSV exports into a DataFrame of ``(file_id, record_number, record, is_utf8)``. The header is record 0.

An empty file produces a single row with a null record, so that it is still reported.
"""

from collections.abc import Callable

from py4j.java_collections import JavaArray
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.counts import total
from tallyhouse.functions.csv_text import split_records
from tallyhouse.operators.reshape import get_scan_bytes, union_by_name
from tallyhouse.sources.large_csv import read_csv_splits

# Maximum bytes a task reads from a file at a time, unless a single record is longer.
SPLIT_BYTES = 8 * 1024 * 1024

# Target input size per task, chosen to produce reasonably sized Parquet files.
_TASK_BYTES = 256 * 1024 * 1024

# Spark assigns only a few dozen files to a task, however small they are, so each task would write a tiny output file.
# Below this average size, files are repartitioned into fewer tasks; shuffling such a file costs less than opening it.
_TINY_FILE_BYTES = 256 * 1024


def _parse_records(splits_df: DataFrame) -> DataFrame:
    """Explode record-aligned text splits into one row per record, numbered from each split's ``first_record``."""
    checked_df = splits_df.withColumn("is_utf8", F.is_valid_utf8("csv_text"))
    records_df = checked_df.select(
        "*",
        F.posexplode_outer(split_records(F.col("csv_text"))).alias(
            "position", "record"
        ),
    )
    record_number = F.col("first_record") + F.col("position")
    return records_df.select(
        "file_id", record_number.alias("record_number"), "record", "is_utf8"
    )


def parse_csv_texts(files_df: DataFrame) -> DataFrame:
    """Parse CSV records from a DataFrame with one row of ``file_id`` and ``csv_text`` per file."""
    return _parse_records(
        files_df.select(
            "file_id", F.lit(0).cast("long").alias("first_record"), "csv_text"
        )
    )


def read_csv_records(
    spark: SparkSession,
    source: str,
    identify: Callable[[Column], Column] | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read CSV records from ``source``: a folder, a glob or a single file. Large files are split across tasks.

    ``file_id`` determines file order. It is the file's URI, or the result of applying ``identify`` to the URI.
    """
    binary_df = spark.read.format("binaryFile").load(source)
    files_df = binary_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("size"),
        "content",
    )
    small_df = files_df.filter(F.col("size") <= piece_bytes)
    large_df = files_df.filter(F.col("size") > piece_bytes)
    large_bytes = large_df.agg(total("size")).first()[0]
    text_df = small_df.select(
        "uri",
        F.lit(0).alias("first_record"),
        F.col("content").cast("string").alias("csv_text"),
    )
    uris = binary_df._jdf.inputFiles()
    small_bytes = get_scan_bytes(binary_df) - large_bytes
    if small_bytes < len(uris) * _TINY_FILE_BYTES:
        text_df = text_df.repartition(
            max(spark.sparkContext.defaultParallelism, small_bytes // _TASK_BYTES),
            "uri",
        )
    splits = [text_df, _list_files(spark, uris)]
    if large_bytes:
        splits.append(read_csv_splits(spark, source, piece_bytes))
    return _parse_records(
        union_by_name(splits).withColumn(
            "file_id", identify(F.col("uri")) if identify else F.col("uri")
        )
    )


def to_scan_uri(listed_uri: Column) -> Column:
    """Normalize a URI from a file listing to the format that a file scan reports."""
    return F.regexp_replace(listed_uri, "^([^/]+:)///", "$1/")


def _list_files(spark: SparkSession, uris: JavaArray) -> DataFrame:
    """Return the URI of every file, including empty files, which Spark lists but does not scan.

    Spark's file listing is converted to a DataFrame inside the JVM and distributed across tasks.
    """
    uri_seq = spark._jvm.scala.Predef.genericWrapArray(uris).toSeq()
    encoder = spark._jvm.Encoders.STRING()
    uri_dataset = spark._jsparkSession.createDataset(uri_seq, encoder)
    return DataFrame(uri_dataset.toDF(), spark).select(
        to_scan_uri(F.col("value")).alias("uri")
    )
