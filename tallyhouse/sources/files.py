"""File operations missing from the DataFrame API, for any file system that Spark is configured to use."""

import re
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# URIs of the folders created by this run. These are the only folders it may delete.
_owned_folders: set[str] = set()


def arrow_uri(uri: Column) -> Column:
    """Convert a Hadoop URI for use with PyArrow, which supports ``s3:`` but not ``s3a:`` or ``s3n:``."""
    return F.regexp_replace(uri, "^s3[an]:", "s3:")


class Folder:
    """A folder whose contents are addressed by relative path. No operation overwrites existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._path(str(path)))
        self.uri: str = self._root.toString()

    def _at(self, relative_path: str):
        return self._path(self._root, relative_path)

    def resolve(self, relative_path: str) -> str:
        """Return the fully qualified URI of a path. An already qualified URI is returned unchanged."""
        return self._at(relative_path).toString()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._at(relative_path))

    def usage(self, relative_path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a folder, including its subfolders."""
        summary = self._files.getContentSummary(self._at(relative_path))
        return summary.getFileCount(), summary.getLength()

    def new_subfolder(self, parent: str) -> str:
        """Return a unique relative path under ``parent`` and register it as owned by this run."""
        relative_path = f"{parent}/{uuid4().hex}"
        _owned_folders.add(self.resolve(relative_path))
        return relative_path

    def subfolders(self, parent: str) -> list[str]:
        """List the names under ``parent`` that were generated by :meth:`new_subfolder` in any run."""
        return [
            name for name in self.names(parent) if re.fullmatch("[0-9a-f]{32}", name)
        ]

    def remove_own(self, relative_path: str) -> bool:
        """Delete a folder and return True if this run created it with :meth:`new_subfolder`; otherwise return False."""
        uri = self.resolve(relative_path)
        if uri not in _owned_folders:
            return False
        self._files.delete(self._at(relative_path), True)
        _owned_folders.remove(uri)
        return True

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only for a folder the application has just created."""
        self._files.deleteOnExit(self._root)

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.has(relative_path):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(relative_path))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = f"_pending/{uuid4().hex}"
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        target = self._at(destination)
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(source), target):
            raise OSError(
                f"could not rename {self.resolve(source)} to {target.toString()}"
            )
