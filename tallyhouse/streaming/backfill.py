"""Backfill a streaming job from the available Parquet files, in micro-batches of bounded size."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.reshape import get_scan_bytes
from tallyhouse.session import SHUFFLE_PARTITIONS, shuffle_partitions
from tallyhouse.sources.inputs import SCHEMAS, input_path
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.sinks import starting_with

StreamingJob = Callable[[DataFrame, TableStore], StreamingQuery]

_BYTES_PER_STATE_PARTITION = 64 * 1024 * 1024


@dataclass(frozen=True)
class ParquetFileSource:
    """A streaming source for a folder of Parquet files or a single file. Files must not change after they arrive."""

    path: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return a stream that reads each file once, regardless of its age on arrival."""
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
        )
        # Spark can only stream a single file if its path is a glob pattern.
        return reader.parquet(re.sub(r"([^/]+)/*\Z", r"{\1}", self.path))


def backfill(
    data_dir: str,
    name: str,
    store: TableStore,
    job: StreamingJob,
    source: ParquetFileSource | None = None,
) -> None:
    """Run ``job`` over the unprocessed files of an input table, or of ``source`` if given, and then stop.

    Spark never coalesces state partitions, so a small table is limited to one partition per core.
    """
    spark = store.spark
    source = source or ParquetFileSource(input_path(data_dir, name))
    input_bytes = get_scan_bytes(
        spark.read.schema(SCHEMAS[name]).parquet(source.path, recursiveFileLookup=True)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_STATE_PARTITION
    )
    with starting_with(
        spark, {SHUFFLE_PARTITIONS: str(min(num_partitions, shuffle_partitions(spark)))}
    ):
        query = job(source.stream(spark, SCHEMAS[name]), store)
    query.awaitTermination()
