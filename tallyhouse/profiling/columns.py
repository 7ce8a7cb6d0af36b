"""Per-column statistics for any table of string columns.

All statistics take *cells*: unpivoted rows of ``(column_name, value, value_count)``. One scan and one shuffle cover
every column, and map-side aggregation collapses a skewed value to a single row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.amounts import parse_money
from tallyhouse.functions.counts import percent, total
from tallyhouse.functions.rows import named, record
from tallyhouse.functions.text import (
    contains_any,
    display_safe,
    is_padded,
    is_suspect,
    strip_padding,
)
from tallyhouse.operators.reshape import labels, union_by_name

TOP_VALUES = 10

# Known source date formats and the regexes that match them.
DATE_FORMATS = {
    "M/D/YYYY": r"\d{1,2}/\d{1,2}/\d{4}",
    "M/D/YYYY H:MM": r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}",
    "YYYY-MM-DD": r"\d{4}-\d{2}-\d{2}",
}
UNRECOGNIZED = "unrecognized"

ANOMALY_COUNTS = (
    "padded_count",
    "line_break_count",
    "mojibake_count",
    "currency_count",
    "parenthesized_count",
)


def text_columns(df: DataFrame, name_contains: str = "") -> list[str]:
    """Return the names of the string columns, optionally filtered by a lowercase substring."""
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return [name for name in string_columns if name_contains in name.lower()]


def unpivot(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``column_name`` and ``value`` per input row and column."""
    return df.unpivot(list(keep), list(map(named, columns)), "column_name", "value")


def _pad_missing_columns(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return union_by_name(
        [
            cells_df,
            labels(cells_df.sparkSession, "column_name", columns).withColumn(
                "value_count", F.lit(0)
            ),
        ]
    )


def cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per cell, plus a zero-count null row per column so that an empty table still has statistics."""
    return _pad_missing_columns(
        unpivot(df, columns).withColumn("value_count", F.lit(1)), columns
    )


def count_cell_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`cells` aggregated by value, for statistics that need one row per distinct non-null value."""
    value_counts = (
        unpivot(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("value_count"))
    )
    return _pad_missing_columns(value_counts, columns)


def profile(value_counts: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and min/max per column. Even numbers compare in code point order."""
    null_count = total("value_count", F.col("value").isNull())
    return value_counts.groupBy("column_name").agg(
        total("value_count", F.col("value").isNotNull()).alias("non_null"),
        null_count.alias("null_count"),
        percent(null_count, total("value_count")).alias("null_pct"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def top_values(value_counts: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """Return each column's most frequent values, lowest first on ties. Spark limits each task before the shuffle."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("value_count"), "value"
    )
    return (
        value_counts.filter(F.col("value").isNotNull())
        .withColumn("value_rank", F.row_number().over(frequency_window))
        .filter(F.col("value_rank") <= limit)
        .select("column_name", "value_rank", "value", "value_count")
        .withColumn("display_value", display_safe(F.col("value")))
    )


def count_anomalies(cells_df: DataFrame) -> DataFrame:
    """Count values with padding, line breaks or suspected mojibake per column.

    Columns named like a price or quantity also get counts of currency formatting and parenthesized negatives.
    """
    value = F.col("value")
    is_amount_column = F.col("column_name").rlike(r"(?i)price|^quantity\z")
    is_parenthesized = value.startswith("(") & value.rlike(r"^\([^\n]*\)\n?\z")
    return cells_df.groupBy("column_name").agg(
        total("value_count", is_padded(value)).alias("padded_count"),
        total("value_count", contains_any(value, "\r\n")).alias("line_break_count"),
        total("value_count", is_suspect(value)).alias("mojibake_count"),
        F.when(is_amount_column, total("value_count", contains_any(value, "$,"))).alias(
            "currency_count"
        ),
        F.when(is_amount_column, total("value_count", is_parenthesized)).alias(
            "parenthesized_count"
        ),
    )


def count_date_formats(cells_df: DataFrame) -> DataFrame:
    """Count known and unrecognized date formats per column. A column is mixed unless one format fits all non-nulls."""
    known_counts = {
        label: total("value_count", F.col("value").rlike(rf"^{pattern}\n?\z"))
        for label, pattern in DATE_FORMATS.items()
    }
    non_null_count = total("value_count", F.col("value").isNotNull())
    counts = {**known_counts, UNRECOGNIZED: non_null_count - sum(known_counts.values())}
    formats = F.array(
        *(
            record(date_format=F.lit(label), value_count=count)
            for label, count in counts.items()
        )
    )
    return (
        cells_df.groupBy("column_name")
        .agg(
            formats.alias("formats"),
            (F.greatest(*known_counts.values()) < non_null_count).alias("is_mixed"),
        )
        .select("column_name", F.inline("formats"), "is_mixed")
    )


def price_sanity(cells_df: DataFrame) -> DataFrame:
    """Count unparseable, zero and negative prices per column, with min/max. Unlike staging, strip all padding first."""
    value, price = F.col("value"), F.col("price")
    stripped = cells_df.withColumn("value", strip_padding(value))
    return (
        stripped.withColumn("price", parse_money(value))
        .groupBy("column_name")
        .agg(
            total("value_count", value.isNotNull()).alias("non_null"),
            total("value_count", value.isNotNull() & price.isNull()).alias(
                "unparseable_count"
            ),
            total("value_count", price == 0).alias("zero_count"),
            total("value_count", price < 0).alias("negative_count"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )
