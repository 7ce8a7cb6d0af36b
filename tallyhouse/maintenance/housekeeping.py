"""Limit storage growth by compacting patches, merging small files and vacuuming unreferenced directories.

A run deletes only directories that it wrote itself. Those left by earlier runs are reported with their sizes, to be
removed by the target's owner or a storage retention policy.
"""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import AMOUNT, spend
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.tables import RAW
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.changes import compact, list_data_files, merge_small_files
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 1024 * 1024

_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "folder": pa.string(),
        "files": pa.int64(),
        "bytes": pa.int64(),
        "freed": pa.bool_(),
    }
)


def compact_warehouse(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact every table, and return each superseded or incomplete directory with its size and a ``freed`` flag.

    New files are published before old ones are deleted, so tables stay consistent if the job is interrupted. Requires
    exclusive access to the target: files could be deleted while a reader of an older version still needs them.
    """
    store = warehouse.store
    store.refresh()
    for version in list(store.versions.values()):
        compacted = (
            compact(store, version)
            if version.patches
            else merge_small_files(store, version, small_file_bytes)
        )
        if compacted is not version:
            store.publish(compacted)
    warehouse.register()

    unused = []
    for table_name in store.folder.names("."):
        for folder in store.unused_folders(table_name):
            file_count, size_bytes = store.folder.usage(folder)
            unused.append(
                dict(
                    zip(
                        _REPORT_SCHEMA.names,
                        (
                            table_name,
                            folder,
                            file_count,
                            size_bytes,
                            store.folder.remove_own(folder),
                        ),
                    )
                )
            )
    for outcome, freed in (("freed", True), ("left by earlier runs", False)):
        file_count, size_bytes = (
            sum(entry[metric] for entry in unused if entry["freed"] == freed)
            for metric in ("files", "bytes")
        )
        log.info("%d unused file(s) of %d bytes %s", file_count, size_bytes, outcome)
    return store.spark.createDataFrame(pa.Table.from_pylist(unused, _REPORT_SCHEMA))


def _table_entries(
    store: TableStore, table_name: str, small_file_bytes: int
) -> DataFrame:
    """Return one entry, tagged by ``kind``, for each live row, physically stored row and small file in the table."""
    current = store.read(table_name)
    price = (
        F.col("total_price")
        if "total_price" in current.columns and table_name != RAW
        else F.lit(None).cast(AMOUNT)
    )
    stored = store.spark.read.schema(current.schema).parquet(
        store.folder.resolve(table_name), recursiveFileLookup=True
    )
    small_files = list_data_files(store, table_name).filter(
        F.col("length") < small_file_bytes
    )
    return union_by_name(
        [
            current.select(F.lit("row_count").alias("kind"), price.alias("price")),
            stored.select(F.lit("stored_rows").alias("kind")),
            small_files.select(F.lit("small_files").alias("kind")),
        ]
    )


def build_storage_report(
    store: TableStore, table_names: list[str], small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Report each table's live row count and spend, physical row count, and number of small files."""
    row_count, stored_rows, small_files = (
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("row_count", "stored_rows", "small_files")
    )
    metrics = row_count, spend("price").alias("total_spend"), stored_rows, small_files
    return union_by_name(
        _table_entries(store, name, small_file_bytes).agg(
            F.lit(name).alias("table_name"), *metrics
        )
        for name in table_names
    )
