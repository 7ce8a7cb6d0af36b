"""Unpack a table of exports into the original CSV files."""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder, arrow_uri
from tallyhouse.sources.scratch import scratch_folder


def unpack_exports(files_df: DataFrame, output_dir: str | None = None) -> str:
    """Write each row of ``file_id`` and ``csv_text`` to ``<output_dir>/<file_id>.csv``, byte for byte.

    Return the URI of the output folder, by default a new one in the session's scratch space. Each file is written to
    a temporary path and renamed once complete, so task failures and retries are safe.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fs, path = FileSystem.from_uri(batch["address"][0].as_py())
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                temp_path = f"{path}/_{uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_py() or b"")
                fs.move(temp_path, f"{path}/{file_id}.csv")
            yield batch.select(["file_id"])

    destination = Folder(
        files_df.sparkSession,
        output_dir or scratch_folder(files_df.sparkSession, "exports"),
    )
    destination.create()
    uri = arrow_uri(F.lit(quote(destination.uri, safe=":/@")))
    contents_df = files_df.select(
        "file_id",
        F.col("csv_text").cast("binary").alias("content"),
        uri.alias("address"),
    )
    contents_df.mapInArrow(write_files, "file_id long").write.format("noop").mode(
        "append"
    ).save()
    return destination.uri


def unpacked_file_id(uri: Column) -> Column:
    """Extract the file ID from the URI of a file written by :func:`unpack_exports`."""
    return F.regexp_extract(uri, r"/(-?\d+)\.csv\z", 1).cast("long")
