"""Raw layer ingestion: validate each export file and load the valid ones unmodified.

Input records come from :mod:`tallyhouse.sources.csv_files`.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import HeaderMismatchError, InvalidSourceExportError
from tallyhouse.functions.csv_text import (
    ends_inside_quotes,
    has_field_count,
    split_fields,
)
from tallyhouse.layout import EXPORT_HEADER, TEXT_COLUMNS
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import add_running_totals

log = logging.getLogger(__name__)

STATUS_OK = "ok"
STATUS_BAD_HEADER = "bad_header"
STATUS_OPEN_QUOTE = "open_quote"
STATUS_BAD_WIDTH = "bad_width"
STATUS_BAD_ENCODING = "bad_encoding"


def inspect_files(records: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per file with its validation ``status``, record counts and any header mismatch.

    The counts are null when a bad header or an unclosed quote makes them meaningless. On a mismatch, ``found_header``
    is the file's first line. ``extra_aggregates`` are computed in the same pass.
    """
    record = F.col("record")
    is_first = F.col("record_number") == 0
    checked_df = records.withColumn(
        "fits", has_field_count(record, len(EXPORT_HEADER))
    ).select(
        "*",
        (
            is_first
            & F.col("fits")
            & (split_fields(record) == F.lit(list(EXPORT_HEADER)))
        ).alias("is_header"),
        (~F.col("fits") & ends_inside_quotes(record)).alias("is_open"),
        F.when(is_first, F.substring_index(record, "\n", 1)).alias("first_line"),
    )
    has_header = F.count_if("is_header") > 0
    quotes_closed = F.count_if("is_open") == 0
    bad_width_count = F.count_if(~F.col("fits"))
    status = (
        F.when(~has_header, STATUS_BAD_HEADER)
        .when(~quotes_closed, STATUS_OPEN_QUOTE)
        .when(bad_width_count > 0, STATUS_BAD_WIDTH)
        .when(~F.bool_and("is_utf8"), STATUS_BAD_ENCODING)
        .otherwise(STATUS_OK)
    )
    return checked_df.groupBy("file_id").agg(
        status.alias("status"),
        F.when(has_header & quotes_closed, F.count("fits") - 1).alias("record_count"),
        F.when(has_header & quotes_closed, bad_width_count).alias("bad_width_count"),
        F.when(~has_header, ",".join(EXPORT_HEADER)).alias("expected_header"),
        F.when(~has_header, F.max("first_line")).alias("found_header"),
        *extra_aggregates,
    )


def report_files(files: DataFrame, strict: bool = False) -> int:
    """Log the number of rejected files per status, with an example; if ``strict``, raise instead.

    Returns the number of records in the valid files.
    """
    example = F.min(F.struct("file_id", "expected_header", "found_header"))
    summary_df = files.groupBy("status").agg(
        F.count("*"), F.sum("record_count"), example
    )
    valid_record_count = 0
    for status, file_count, record_count, (file_id, expected, found) in sorted(
        summary_df.collect()
    ):
        if status == STATUS_OK:
            valid_record_count = record_count
            continue
        message = f"{file_count} file(s) refused as {status}, such as {file_id}"
        if status == STATUS_BAD_HEADER:
            message += f": expected {expected!r}, found {found!r}"
        if strict:
            raise (
                HeaderMismatchError
                if status == STATUS_BAD_HEADER
                else InvalidSourceExportError
            )(message)
        log.warning(message)
    return valid_record_count


def raw_rows(records: DataFrame, files: DataFrame, rows_before: int = 0) -> DataFrame:
    """Split the records of the files that passed :func:`inspect_files` into string columns.

    ``raw_row_id`` is a gapless sequence starting after ``rows_before``, ordered by file and then by position. It is
    the record number plus a per-file offset, so only the file list needs sorting.
    """
    valid_files_df = files.filter(F.col("status") == STATUS_OK).select(
        "file_id", "record_count"
    )
    offsets_df = add_running_totals(
        valid_files_df, ["file_id"], reach=F.col("record_count")
    ).select(
        "file_id",
        (F.col("reach") - F.col("record_count") + rows_before).alias("offset"),
    )
    joined_df = skew_aware_join(
        records.filter("record_number > 0"),
        offsets_df,
        ["file_id"],
        spread_by="record_number",
    )
    return joined_df.withColumn("fields", split_fields(F.col("record"))).selectExpr(
        "offset + record_number AS raw_row_id",
        "file_id",
        *(
            f"fields[{position}] AS `{name}`"
            for position, name in enumerate(TEXT_COLUMNS)
        ),
    )
