"""Entry points for profiling the raw tables in ``data_dir``, including rejected and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layout import LATEST_FISCAL_YEAR, TEXT_COLUMNS
from tallyhouse.operators.duplicates import summarize_duplicates
from tallyhouse.operators.reshape import repartition_if_small
from tallyhouse.plans.tables import read_raw_table
from tallyhouse.profiling import columns, report, sketches, vintages
from tallyhouse.profiling.variants import find_variants
from tallyhouse.sources.csv_files import parse_csv_texts
from tallyhouse.sources.inputs import EXPORT_FILES, REEXPORT, read_input
from tallyhouse.sources.unpacking import unpack_exports


def csv_profile_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile the CSV exports, write the results under ``target`` and return one summary row per column."""
    source = unpack_exports(read_input(spark, data_dir, EXPORT_FILES))
    return report.summarize_profile(report.profile_exports(spark, source, target))


def csv_line_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the physical line count with the record count for each valid export file."""
    return report.line_counts(
        parse_csv_texts(repartition_if_small(read_input(spark, data_dir, EXPORT_FILES)))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and value range of each text column."""
    return columns.profile(
        columns.count_cell_values(
            read_raw_table(spark, data_dir, heavy=True), TEXT_COLUMNS
        )
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per text column, each with a display-safe version."""
    return columns.top_values(
        columns.count_cell_values(
            read_raw_table(spark, data_dir, heavy=True), TEXT_COLUMNS
        )
    )


def column_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values with padding, line breaks, likely encoding errors or currency symbols in each column."""
    return columns.count_anomalies(
        columns.cells(read_raw_table(spark, data_dir, heavy=True), TEXT_COLUMNS)
    )


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats found in each date column and flag columns with mixed formats."""
    raw_df = read_raw_table(spark, data_dir)
    return columns.count_date_formats(
        columns.count_cell_values(raw_df, columns.text_columns(raw_df, "date"))
    )


def price_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, zero and negative values in each price column and report its range."""
    raw_df = read_raw_table(spark, data_dir)
    return columns.price_sanity(
        columns.cells(raw_df, columns.text_columns(raw_df, "price"))
    )


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants of each supplier code that has more than one name."""
    variants_df = find_variants(
        read_raw_table(spark, data_dir), "supplier_code", "supplier_name"
    )
    return variants_df.withColumnRenamed("keys_examined", "codes_examined")


def duplicate_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate rows in the export, comparing all text columns."""
    return summarize_duplicates(read_raw_table(spark, data_dir), TEXT_COLUMNS)


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column to within a few percent."""
    return sketches.estimate_cardinality(read_raw_table(spark, data_dir), TEXT_COLUMNS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values make up at least 1% of their column, such as hot keys and placeholders."""
    return sketches.find_frequent_values(
        read_raw_table(spark, data_dir, heavy=True), TEXT_COLUMNS
    )


def _read_snapshots(
    spark: SparkSession, data_dir: str, fiscal_year: str
) -> list[DataFrame]:
    snapshots = read_raw_table(spark, data_dir), read_input(spark, data_dir, REEXPORT)
    return [df.filter(F.trim("fiscal_year") == fiscal_year) for df in snapshots]


def export_vintage_diff(
    spark: SparkSession, data_dir: str, fiscal_year: str = LATEST_FISCAL_YEAR
) -> DataFrame:
    """Return one fiscal year's rows that were added, removed or changed in occurrence count in the re-export."""
    old_df, new_df = _read_snapshots(spark, data_dir, fiscal_year)
    return vintages.diff_rows(
        old_df,
        new_df,
        "raw_row_id",
        TEXT_COLUMNS,
        show=["purchase_order_number", "total_price"],
    )


def export_profile_drift(
    spark: SparkSession, data_dir: str, fiscal_year: str = LATEST_FISCAL_YEAR
) -> DataFrame:
    """Measure per-column distribution drift between the export and the re-export for one fiscal year."""
    return vintages.column_drift(
        *_read_snapshots(spark, data_dir, fiscal_year), TEXT_COLUMNS
    )
