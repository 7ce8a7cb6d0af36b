"""Incremental table updates whose cost scales with the size of the change. Each returns an unpublished version."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import PARTITION, TableStore, TableVersion

# Tables with more patches than this are compacted to limit read overhead.
MAX_PATCHES = 16

# Target output file size when merging small files.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _add_patch(
    store: TableStore,
    version: TableVersion,
    key: str,
    rows: DataFrame,
    remove: DataFrame,
) -> TableVersion:
    added, removed = run_concurrently(
        store.spark,
        lambda: store.write(version.name, rows),
        lambda: store.write(version.name, remove.select(key)),
    )
    if not added.rows and not removed.rows:
        return version
    patches = [*version.patches, {"removed": removed.paths[0], "added": added.paths[0]}]
    patched = replace(version, key=key, patches=patches, rows=None)
    return compact(store, patched) if len(patches) > MAX_PATCHES else patched


def upsert(
    store: TableStore,
    name: str,
    key: str,
    rows: DataFrame,
    remove: DataFrame | None = None,
) -> TableVersion:
    """Upsert ``rows`` by their unique ``key``. If given, ``remove`` lists all keys to delete before inserting.

    Only the changed rows and deleted keys are written, without scanning the table. Changes are merged on read.
    """
    if name not in store:
        return store.write(name, rows)
    return _add_patch(
        store, store.versions[name], key, rows, rows if remove is None else remove
    )


def replace_partition(
    store: TableStore,
    name: str,
    key: str,
    partition_col: Column,
    value: str,
    rows: DataFrame,
) -> TableVersion:
    """Overwrite the partition where ``partition_col`` equals ``value`` with ``rows``, which may be empty.

    The partition's directory is dropped from the version, and any of its rows stored elsewhere are deleted by
    ``key``. No other rows are rewritten. The new rows must have keys that have never appeared in the table.
    """
    current = store.versions[name]
    retained = replace(
        current,
        paths=[
            path for path in current.paths if not path.endswith(f"/{PARTITION}={value}")
        ],
    )
    retained, new_partition = run_concurrently(
        store.spark,
        lambda: _add_patch(
            store,
            retained,
            key,
            rows.limit(0),
            store.read_version(retained).filter(partition_col == value),
        ),
        lambda: store.write(name, rows, F.lit(value)),
    )
    return replace(retained, paths=retained.paths + new_partition.paths, rows=None)


def compact(store: TableStore, version: TableVersion) -> TableVersion:
    """Rewrite a table version with its patches applied and its file sizes rebalanced."""
    return store.write(
        version.name, store.read_version(version).hint("rebalance"), **version.tags
    )


def list_data_files(store: TableStore, *paths: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the Parquet files under the given store directories."""
    reader = store.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(list(map(store.folder.resolve, paths)), "binaryFile").select(
        "path", "length"
    )


def merge_small_files(
    store: TableStore, version: TableVersion, min_bytes: int
) -> TableVersion:
    """Merge appended directories that contain files smaller than ``min_bytes``, leaving at most one such file."""
    if not version.tags.get("appended") or version.patches:
        return version
    files_by_dir = list_data_files(store, *version.paths).groupBy(
        F.element_at(F.split("path", "/"), -2).alias("name")
    )
    sizes_df = files_by_dir.agg(
        F.count_if(F.col("length") < min_bytes).alias("small"),
        F.sum("length").alias("bytes"),
    )
    dirs_to_merge = sizes_df.filter("small > 0").collect()
    if sum(row.small for row in dirs_to_merge) < 2:
        return version
    paths = [f"{version.name}/{row.name}" for row in dirs_to_merge]
    num_files = max(
        1,
        sum(row.bytes for row in dirs_to_merge)
        // max(TARGET_FILE_BYTES, 4 * min_bytes),
    )
    merged = store.write(
        version.name,
        store.read_version(replace(version, paths=paths)).repartition(num_files),
    )
    return replace(
        version,
        paths=[path for path in version.paths if path not in paths] + merged.paths,
    )
