"""Build a full profile of raw CSV exports, before any cleaning, and store it as tables."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.counts import total
from tallyhouse.functions.csv_text import count_physical_lines, split_fields
from tallyhouse.functions.text import contains_any
from tallyhouse.layout import EXPORT_HEADER
from tallyhouse.operators.duplicates import summarize_duplicates
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.landing import (
    STATUS_BAD_WIDTH,
    STATUS_OK,
    inspect_files,
    report_files,
)
from tallyhouse.profiling import columns
from tallyhouse.profiling.variants import find_variants
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv_records
from tallyhouse.sources.scratch import checkpoint, materialize
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

# Strings that spreadsheets and data tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def line_counts(records_df: DataFrame) -> DataFrame:
    """Compare physical line and record counts for each valid file, and list the columns containing line breaks."""
    record = F.col("record")

    def append_bit(mask: Column, value: Column) -> Column:
        return F.shiftleft(mask, 1).bitwiseOR(
            F.when(contains_any(value, "\r\n"), 1).otherwise(0)
        )

    multiline_mask = F.aggregate(
        F.reverse(split_fields(record)), F.lit(0).cast("long"), append_bit
    )
    multiline_names = (
        F.when(F.bit_get("mask", F.lit(i)) == 1, name)
        for i, name in enumerate(EXPORT_HEADER)
    )
    files_df = inspect_files(
        records_df.withColumns(
            {
                "lines": count_physical_lines(record),
                "mask": F.when(contains_any(record, "\r\n"), multiline_mask),
            }
        ),
        F.sum("lines").alias("physical_lines"),
        F.count("mask").alias("multiline_records"),
        F.bit_or("mask").alias("mask"),
    )
    return files_df.filter(F.col("status") == STATUS_OK).select(
        "file_id",
        "physical_lines",
        "record_count",
        (F.col("physical_lines") - F.col("record_count") - 1).alias("extra_lines"),
        "multiline_records",
        F.concat_ws(", ", *multiline_names).alias("multiline_columns"),
    )


def _read_permissive(records_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the parsed rows of all files with a valid column layout, plus their record and line counts.

    Short records are padded with nulls. Blank lines and records with too many fields are skipped.
    """
    files_df = checkpoint(inspect_files(records_df))
    is_usable = F.col("status").isin(STATUS_OK, STATUS_BAD_WIDTH)
    report_files(files_df.filter(~is_usable))
    usable_df = skew_aware_join(
        records_df,
        files_df.filter(is_usable).select("file_id"),
        ["file_id"],
        "record_number",
        "left_semi",
    )
    is_data_row = F.col("record_number") > 0
    is_valid = (
        is_data_row & (F.col("record") != "") & (F.size("fields") <= len(EXPORT_HEADER))
    )
    values = F.transform(
        split_fields(F.col("record")),
        lambda value: F.when(~value.isin(*MISSING_MARKERS), value),
    )
    observation = Observation()
    parsed_df = usable_df.withColumn("fields", values).observe(
        observation,
        F.count_if(is_valid).alias("record_count"),
        F.count_if(is_data_row & ~is_valid).alias("skipped_records"),
        total(count_physical_lines(F.col("record"))).alias("physical_lines"),
    )
    select_exprs = (
        f"get(fields, {i}) AS `{name}`" for i, name in enumerate(EXPORT_HEADER)
    )
    raw_df = materialize(parsed_df.filter(is_valid).selectExpr(*select_exprs))
    metrics = observation.get
    if metrics["skipped_records"]:
        log.warning(
            "%d blank or overlong record(s) are not in the profile",
            metrics["skipped_records"],
        )
    return raw_df, metrics


def profile_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> TableStore:
    """Profile the CSV exports at ``source`` and publish all result tables together under ``target``."""
    store = TableStore(spark, target)
    raw_df, metrics = _read_permissive(read_csv_records(spark, source))
    value_counts_df, name_variants_df = run_concurrently(
        spark,
        lambda: checkpoint(columns.count_cell_values(raw_df, EXPORT_HEADER)),
        lambda: find_variants(raw_df, "Supplier Code", "Supplier Name"),
    )

    def filter_by_column_name(keyword: str) -> DataFrame:
        return value_counts_df.filter(
            F.col("column_name").isin(columns.text_columns(raw_df, keyword))
        )

    multiline_df = value_counts_df.filter(contains_any(F.col("value"), "\r\n"))
    profile_tables = {
        "profile_columns": columns.profile(value_counts_df),
        "profile_top_values": columns.top_values(value_counts_df),
        "profile_anomalies": columns.count_anomalies(value_counts_df),
        "profile_date_formats": columns.count_date_formats(
            filter_by_column_name("date")
        ),
        "profile_prices": columns.price_sanity(filter_by_column_name("price")),
        "profile_duplicate_rows": summarize_duplicates(raw_df, EXPORT_HEADER),
        "profile_supplier_names": name_variants_df,
        "profile_line_counts": multiline_df.agg(
            *(F.lit(count).cast("long").alias(name) for name, count in metrics.items()),
            F.array_intersect(
                F.lit(list(EXPORT_HEADER)), F.collect_set("column_name")
            ).alias("multiline_columns"),
        ),
    }
    store.publish(
        *run_concurrently(
            spark,
            *(partial(store.write, name, df) for name, df in profile_tables.items()),
        )
    )
    return store


def summarize_profile(store: TableStore) -> DataFrame:
    """Summarize a stored profile as one row per column, with its statistics, top value and an anomaly flag."""
    stats_df = store.read("profile_columns")
    top_values_df = store.read("profile_top_values").filter("value_rank = 1")
    date_formats_df = store.read("profile_date_formats").filter(
        F.col("date_format") == columns.UNRECOGNIZED
    )
    position = F.array_position(F.lit(list(EXPORT_HEADER)), F.col("column_name")).cast(
        "int"
    )
    has_anomaly = (F.greatest(*columns.ANOMALY_COUNTS) > 0) | F.col(
        "is_mixed"
    ).eqNullSafe(True)
    return (
        stats_df.join(store.read("profile_anomalies"), "column_name")
        .join(top_values_df, "column_name", "left")
        .join(date_formats_df.select("column_name", "is_mixed"), "column_name", "left")
        .select(
            "column_name",
            position.alias("column_position"),
            *stats_df.columns[1:],
            F.col("value").alias("top_value"),
            F.col("value_count").alias("top_count"),
            has_anomaly.alias("has_anomaly"),
        )
    )
