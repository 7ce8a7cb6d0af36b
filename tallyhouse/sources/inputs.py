"""Landed input tables, each stored as ``<name>.parquet`` in a data folder. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layout import TEXT_COLUMNS

RAW = "raw_purchase_orders"
REEXPORT = "po_reexport"
EXPORT_FILES = "po_export_files"
LINE_FEED = "po_line_feed"
CORRECTIONS = "po_corrections"

_TEXT_COLUMNS_DDL = ", ".join(f"`{name}` string" for name in TEXT_COLUMNS)

SCHEMAS = {
    RAW: f"raw_row_id bigint, {_TEXT_COLUMNS_DDL}",
    REEXPORT: f"raw_row_id bigint, {_TEXT_COLUMNS_DDL}",
    EXPORT_FILES: "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    LINE_FEED: f"feed_row_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {_TEXT_COLUMNS_DDL}",
    CORRECTIONS: (
        "correction_id bigint, raw_row_id bigint, column_name string, new_value string, corrected_at timestamp_ntz"
    ),
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str = RAW) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
