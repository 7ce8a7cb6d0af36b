"""Write micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import temporary_settings
from tallyhouse.sources.changes import TARGET_FILE_BYTES, merge_small_files
from tallyhouse.sources.store import TableStore, TableVersion

Trigger = Mapping[str, Any]

# Process all available data and stop. Pass for example ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# After this many batches, a changelog table is compacted to the latest row per key and small files are merged.
COMPACT_AFTER = 24

_BATCH_ID = "batch_id"

# Without a watermark, state grows with the keys seen, so it is kept in RocksDB and not on the executors' heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Hadoop already keeps checksums and renames are atomic. Spark's defaults would only add
# a second checksum file and several subprocesses to every checkpoint file.
_MOUNTED_FILE_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = RLock()


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings to a query started in this block. The query keeps a copy; the session is restored on exit."""
    with _start_lock, temporary_settings(spark, settings):
        yield


def _start_with_defaults(
    writer: DataStreamWriter, spark: SparkSession, checkpoints: str
) -> StreamingQuery:
    """Start a query, using the defaults above for any settings not set on the session."""
    defaults = _STATE_SETTINGS | (
        _MOUNTED_FILE_SETTINGS if checkpoints.startswith("file:") else {}
    )
    with starting_with(
        spark, {name: spark.conf.get(name, value) for name, value in defaults.items()}
    ):
        return writer.option("checkpointLocation", checkpoints).start()


def _checkpoint_location(store: TableStore, name: str) -> str:
    return store.folder.resolve(f"_streams/{name}")


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], Iterable[TableVersion]],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes the table versions written by ``write_batch`` for each micro-batch.

    The batch id is published in the same commit. If Spark replays that batch after a failure, it is consumed without
    being written, so that the query's state catches up.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(name, -1):
            batch.write.format("noop").mode("append").save()
            return
        # Stateful queries disable adaptive query execution (AQE). The streaming plan is fixed by now, so re-enable
        # it: without AQE, every batch would write one file per shuffle partition.
        with temporary_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            versions = write_batch(batch, batch_id)
            if (batch_id + 1) % COMPACT_AFTER == 0:
                versions = [
                    merge_small_files(store, version, TARGET_FILE_BYTES // 4)
                    for version in versions
                ]
            store.publish(*versions, marks={name: batch_id})

    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return _start_with_defaults(
        writer, stream.sparkSession, _checkpoint_location(store, name)
    )


def list_batch_files(store: TableStore, name: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of every file a query's file source assigned to a batch, even if it produced no rows."""
    log = f"{_checkpoint_location(store, name)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    return (
        store.spark.read.json(log, "path string, batchId long")
        .filter(F.col("batchId") == batch_id)
        .select("path")
    )


class KeyedTable:
    """A table that a stream upserts into. A batch appends only its changed rows; readers get the latest per key."""

    def __init__(
        self, name: str, key: Sequence[str], compact_after: int = COMPACT_AFTER
    ):
        self.name = name
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(self, store: TableStore, rows: DataFrame, batch_id: int) -> TableVersion:
        """Write an unpublished version in which ``rows`` replace existing rows with the same key."""
        version = store.write_more(
            self.name, rows.withColumn(_BATCH_ID, F.lit(batch_id).cast("long"))
        )
        if len(version.paths) < self.compact_after:
            return version
        return store.write(self.name, self._latest(store.read_version(version)))

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(store.read(self.name)).drop(_BATCH_ID)

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = F.struct(
            *(column for column in changes.columns if column not in self.key)
        )
        latest = changes.groupBy(self.key).agg(
            F.max_by(values, _BATCH_ID).alias("latest")
        )
        return latest.select(*self.key, "latest.*")
