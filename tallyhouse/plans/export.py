"""Export tables as CSV and Parquet for reporting tools, committing only after both pass read-back validation.

``<target>/<format>/<table>`` contains only the current export. Previous exports are moved to
``<target>/_superseded`` and are never deleted automatically.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from itertools import product
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.errors import ExportError
from tallyhouse.functions.amounts import AMOUNT, spend
from tallyhouse.functions.counts import total
from tallyhouse.functions.rows import named
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.tables import SPECS, Tables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import checkpoint

STAR_SCHEMA = tuple(name for name, spec in SPECS.items() if spec.layer == "marts")

# Lossless CSV: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# With the default nullValue (the empty string), Spark would also read "" as null. A random marker matches no value.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": True, "mode": "FAILFAST", "nullValue": uuid4().hex},
}


def write_and_reread(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back with the same schema."""
    rows.write.save(path, file_format, **_WRITE_OPTIONS[file_format])
    return rows.sparkSession.read.load(
        path, file_format, rows.schema, **_READ_OPTIONS[file_format]
    )


def _compute_export_stats(
    rows: DataFrame, table_name: str, file_format: str
) -> DataFrame:
    """Return one row of statistics for the data read back, including an order-independent checksum."""
    null_flags = [named(column).isNull() for column in rows.columns]
    string_columns = [
        named(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    price = (
        F.col("total_price")
        if "total_price" in rows.columns
        else F.lit(None).cast(AMOUNT)
    )
    return rows.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(file_format).alias("file_format"),
        F.count("*").alias("row_count"),
        total(F.size(F.array_remove(F.array(*null_flags), False))).alias("null_cells"),
        total(F.length(F.concat_ws("", *string_columns))).alias("text_length"),
        spend(price).alias("total_spend"),
        F.sum(F.xxhash64("*", *null_flags).cast("decimal(28,0)")).alias("checksum"),
    )


def _write_temp_export(tables: Tables, draft: str, name: str) -> DataFrame:
    observation = Observation()
    df = tables[name].observe(observation, F.count("*").alias("rows"))
    parquet_df = write_and_reread(df, f"{draft}/parquet/{name}", "parquet")
    csv_df = write_and_reread(parquet_df, f"{draft}/csv/{name}", "csv")
    stats_df = checkpoint(
        union_by_name(
            [
                _compute_export_stats(parquet_df, name, "parquet"),
                _compute_export_stats(csv_df, name, "csv"),
            ]
        )
    )
    first, second = stats_df.drop("file_format").collect()
    if first != second or first.row_count != observation.get["rows"]:
        raise ExportError(
            f"{name} was written with {observation.get['rows']} rows but reads back as {first} and {second}"
        )
    return stats_df.drop("checksum")


def _commit_export(target: Folder, draft: str, table_names: Sequence[str]) -> None:
    """Rename the temporary folders to their final paths. If a rename fails, roll back the earlier ones."""
    archive_dir = f"_superseded/{uuid4().hex}"
    with ExitStack() as rollback:

        def move_with_rollback(source: str, destination: str) -> None:
            target.move(source, destination)
            rollback.callback(target.move, destination, source)

        for folder in map("/".join, product(_WRITE_OPTIONS, table_names)):
            if target.has(folder):
                move_with_rollback(folder, f"{archive_dir}/{folder}")
            move_with_rollback(f"{draft}/{folder}", folder)
        rollback.pop_all()


def export_tables(
    tables: Tables, target: str, table_names: Sequence[str] = STAR_SCHEMA
) -> DataFrame:
    """Replace ``parquet/<table>`` and ``csv/<table>`` under ``target``, and return read-back statistics for each.

    A failed export leaves the previous one unchanged.
    """
    folder = Folder(tables.spark, target)
    temp_dir = folder.resolve(folder.new_subfolder("_drafts"))
    try:
        stats_dfs = run_concurrently(
            tables.spark,
            *(
                partial(_write_temp_export, tables, temp_dir, name)
                for name in table_names
            ),
        )
        _commit_export(folder, temp_dir, table_names)
    finally:
        folder.remove_own(temp_dir)
    return union_by_name(stats_dfs)
