"""A store of named Parquet tables, updated by writing new files and then publishing a manifest that references them.

Readers use the latest manifest, so multi-table commits are atomic and files left by a failed job are never read.
Files are never overwritten, which gives running queries snapshot isolation. Only one application may write to a store
at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingTableError
from tallyhouse.operators.membership import KeySets
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import scratch_folder

PARTITION = "part"

# Partitions with an average file size below this threshold are scanned separately.
_SMALL_FILE_BYTES = 256 * 1024


@dataclass(frozen=True)
class TableVersion:
    """The data folders and metadata of one table version. ``rows`` is None if the row count was not recorded.

    Each entry in ``patches`` references two folders: ``removed`` holds the ``key`` values to delete from all earlier
    data, and ``added`` holds the rows to insert afterwards.
    """

    name: str
    schema: dict[str, Any]
    paths: list[str]
    rows: int | None = None
    tags: dict[str, Any] = field(default_factory=dict)
    key: str | None = None
    patches: list[dict[str, str]] = field(default_factory=list)


def _column_types(version: TableVersion) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(version.schema)
    }


def _manifest_path(sequence: int) -> str:
    return f"_manifests/{sequence:012d}.json"


class TableStore:
    """Versioned tables under ``root``, which defaults to a new folder in the session's scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark, "tables"))
        self._lock = Lock()
        self._opened: dict[str, tuple[TableVersion, DataFrame]] = {}
        self.refresh()

    def _last_sequence(self) -> int:
        """Find the latest manifest number by binary search, avoiding a listing. Numbers start at 1 and have no gaps."""
        upper_bound = 1
        while self.folder.has(_manifest_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda seq: not self.folder.has(_manifest_path(seq)),
        )

    def refresh(self) -> None:
        """Load the latest manifest to pick up changes published by other applications."""
        self._sequence = self._last_sequence()
        manifest = (
            json.loads(self.folder.read_text(_manifest_path(self._sequence)))
            if self._sequence
            else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.versions = {
            table["name"]: TableVersion(**table) for table in manifest.get("tables", [])
        }

    def __contains__(self, name: str) -> bool:
        return name in self.versions

    def read(self, name: str) -> DataFrame:
        """Read the published version of a table. Its files are listed once per version."""
        if name not in self:
            raise MissingTableError(f"{self.folder.uri} has no table {name}")
        version, (cached_version, df) = self.versions[name], self._opened.get(
            name, (None, None)
        )
        if cached_version is not version:
            df = self.read_version(version)
            self._opened[name] = version, df
        return df

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        return self.spark.read.load(
            list(map(self.folder.resolve, paths)), "parquet", schema
        )

    def _scan_evenly(self, schema: StructType, paths: list[str]) -> DataFrame:
        """Scan small-file partitions separately, as Spark's per-file open cost would pack large files into few tasks."""
        usage = {
            path: self.folder.usage(path) for path in paths if f"/{PARTITION}=" in path
        }
        small_paths = [
            path
            for path, (file_count, size) in usage.items()
            if size < file_count * _SMALL_FILE_BYTES
        ]
        if len(small_paths) in (0, len(paths)):
            return self._scan(schema, *paths)
        return union_by_name(
            [
                self._scan(
                    schema, *(path for path in paths if path not in small_paths)
                ),
                self._scan(schema, *small_paths),
            ]
        )

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a version, published or not, and apply its patches. Only rows a patch may have deleted are shuffled."""
        schema = StructType.fromJson(version.schema)
        base_df = self._scan_evenly(schema, version.paths)
        if not version.patches:
            return base_df
        layers = [base_df.withColumn("_added_in", F.lit(0))]
        deletes = []
        for patch_id, patch in enumerate(version.patches, start=1):
            layers.append(
                self._scan(schema, patch["added"]).withColumn(
                    "_added_in", F.lit(patch_id)
                )
            )
            deletes.append(
                self._scan(schema, patch["removed"]).select(
                    version.key, F.lit(patch_id).alias("number")
                )
            )
        delete_flags = {
            f"_removed_after_{layer}": F.col("number") > layer
            for layer in range(len(deletes))
        }
        flagged_df = KeySets(union_by_name(deletes), version.key, **delete_flags).mark(
            union_by_name(layers[:-1])
        )
        live_df = flagged_df.filter(~F.array(*delete_flags)[F.col("_added_in")])
        return union_by_name(
            layer.select(*base_df.columns) for layer in (live_df, layers[-1])
        )

    def row_count(self, name: str) -> int:
        """Return the row count of a published table, from the manifest if it is recorded there."""
        recorded_count = self.versions[name].rows
        return self.read(name).count() if recorded_count is None else recorded_count

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column | None = None,
        **tags: Any,
    ) -> TableVersion:
        """Write a new, unpublished version of a table, counting its rows in the same pass.

        If ``partition_by`` is given, each partition value is written to its own folder.
        """
        path = self.folder.new_subfolder(name)
        observation = Observation()
        df = rows.observe(observation, F.count("*").alias("rows"))
        if partition_by is None:
            df.write.parquet(self.folder.resolve(path))
            paths = [path]
        else:
            df.withColumn(PARTITION, partition_by).write.parquet(
                self.folder.resolve(path), partitionBy=PARTITION
            )
            paths = [f"{path}/{folder}" for folder in self.folder.names(path)]
        return TableVersion(
            name, rows.schema.jsonValue(), paths, observation.get["rows"], tags
        )

    def appended(self, added: TableVersion) -> TableVersion:
        """Return an unpublished version that appends ``added`` to the published table's rows, if any."""
        current = self.versions.get(added.name, replace(added, paths=[], rows=0))
        if _column_types(current) != _column_types(added):
            raise ValueError(
                f"{added.name} has the columns {_column_types(current)}, not {_column_types(added)}"
            )
        if added.rows == 0 and current.paths:
            return current
        count = (
            None if None in (current.rows, added.rows) else current.rows + added.rows
        )
        return replace(
            current,
            paths=current.paths + added.paths,
            rows=count,
            tags=current.tags | {"appended": True},
        )

    def write_more(self, name: str, rows: DataFrame) -> TableVersion:
        """Write an unpublished version that appends rows to a table."""
        return self.appended(self.write(name, rows))

    def publish(
        self,
        *versions: TableVersion,
        withdraw: Iterable[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the tables in ``withdraw``, commit ``versions`` and record progress markers."""
        with self._lock:
            dropped_tables = set(withdraw)
            tables = {
                name: version
                for name, version in self.versions.items()
                if name not in dropped_tables
            }
            tables.update((version.name, version) for version in versions)
            sequence, marks = self._sequence + 1, {**self.marks, **(marks or {})}
            manifest = {
                "marks": marks,
                "tables": [asdict(table) for table in tables.values()],
            }
            self.folder.create_text(_manifest_path(sequence), json.dumps(manifest))
            self._sequence, self.marks, self.versions = sequence, marks, tables

    def save(self, name: str, rows: DataFrame, **tags: Any) -> DataFrame:
        """Replace a table and read back the published version."""
        self.publish(self.write(name, rows, **tags))
        return self.read(name)

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded and uncommitted folders: those not referenced by the latest manifest."""
        version = self.versions.get(name)
        paths = (
            [
                *version.paths,
                *(path for patch in version.patches for path in patch.values()),
            ]
            if version
            else []
        )
        used = {part for path in paths for part in path.split("/")}
        unused = (
            folder for folder in self.folder.subfolders(name) if folder not in used
        )
        return [self.folder.resolve(f"{name}/{folder}") for folder in unused]
