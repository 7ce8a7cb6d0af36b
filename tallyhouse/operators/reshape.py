"""Helpers for combining, reshaping and repartitioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's default minimum split size, although far less Parquet data is enough to keep a task busy.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 300 * 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per value. Union the result with a DataFrame before grouping to include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, values))).alias(column)
    )


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of global aggregates in a single pass and return one row per struct, even if ``df`` is empty."""
    return df.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def get_scan_bytes(scan: DataFrame) -> int:
    """Return the total size of a plain scan's input files, as recorded when they were listed."""
    return scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition an input that is too small to be split across the cores, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    scan_bytes = get_scan_bytes(scan)
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, scan_bytes // _MIN_BYTES_PER_TASK)
    has_few_splits = (
        2 * (scan_bytes // _MIN_SPLIT_BYTES + 1) <= num_tasks
        and 2 * len(scan.inputFiles()) <= num_tasks
    )
    return scan.repartition(num_tasks) if has_few_splits else scan
