"""The star schema: an order line fact table, four dimensions, and a bridge table to classification codes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.codes import LEVEL_DIGITS
from tallyhouse.functions.dates import (
    fiscal_quarter,
    fiscal_year,
    is_in_calendar,
    quarter_label,
)
from tallyhouse.layout import CALENDAR_END, CALENDAR_START, FISCAL_START_MONTH
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.operators.votes import winner
from tallyhouse.plans.transform import (
    FLAGS,
    VOTED_LEVELS,
    po_classification,
    title_results,
)

FACT_COLUMNS = (
    "raw_row_id",
    "supplier_code",
    "department_key",
    "unspsc_code",
    "creation_date_key",
    "purchase_date_key",
    "purchase_order_number",
    "requisition_number",
    "lpa_number",
    "acquisition_type",
    "sub_acquisition_type",
    "acquisition_method",
    "sub_acquisition_method",
    "calcard",
    "item_name",
    "item_description",
    "supplier_qualifications",
    "quantity",
    "unit_price",
    "total_price",
    *FLAGS,
)

# Conflicting values across a supplier's lines resolve to the maximum, which for the boolean flag is a logical OR.
SUPPLIER_ADDRESS = ("supplier_zip5", "is_foreign_zip", "location_lat", "location_lon")


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Build the date dimension: one row per day with calendar and fiscal attributes. ``day_of_week`` 0 is Sunday."""
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = F.col("date_key")
    return days_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_key")
    ).withColumns(
        {
            "year": F.year(day),
            "quarter": F.quarter(day),
            "quarter_label": quarter_label(day),
            "month": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "day": F.day(day),
            "day_of_week": F.dayofweek(day) - 1,
            "day_name": F.date_format(day, "EEEE"),
            "is_weekend": F.weekday(day) >= 5,
            "fiscal_year": fiscal_year(day, fiscal_start_month),
            "fiscal_quarter": fiscal_quarter(day, fiscal_start_month),
        }
    )


def dim_department(staged: DataFrame, last_key: int = 0) -> DataFrame:
    """Assign surrogate keys to the distinct department names in code point order, starting after ``last_key``."""
    names_df = staged.select("department_name").dropna().distinct()
    numbered_df = add_row_numbers(names_df, "number", ["department_name"])
    return numbered_df.select(
        (F.col("number") + last_key).cast("int").alias("department_key"),
        "department_name",
    )


def _max_aggregates(*columns: str) -> list[Column]:
    return [F.max(column).alias(column) for column in columns]


def supplier_tallies(staged: DataFrame) -> DataFrame:
    """Aggregate the line count and address by supplier code and name.

    Results from separate loads can be unioned and resolved together. The ZIP code is compared as an integer because
    ``max`` on a string would force a sort-based aggregation over all lines.
    """
    max_zip = F.lpad(
        F.max(F.col("supplier_zip5").cast("int")).cast("string"), 5, "0"
    ).alias("supplier_zip5")
    grouped = staged.filter(F.col("supplier_code").isNotNull()).groupBy(
        "supplier_code", "supplier_name"
    )
    return grouped.agg(
        F.count("*").alias("votes"), max_zip, *_max_aggregates(*SUPPLIER_ADDRESS[1:])
    )


def resolve_suppliers(name_counts_df: DataFrame) -> DataFrame:
    """Return one row per named supplier code, with its most frequent name and the address aggregated over its lines."""
    return (
        name_counts_df.groupBy("supplier_code", "supplier_name")
        .agg(F.sum("votes").alias("votes"), *_max_aggregates(*SUPPLIER_ADDRESS))
        .groupBy("supplier_code")
        .agg(
            winner("supplier_name").alias("supplier_name"),
            *_max_aggregates(*SUPPLIER_ADDRESS),
        )
        .filter(F.col("supplier_name").isNotNull())
    )


def dim_supplier(
    staged: DataFrame, name_counts_df: DataFrame | None = None
) -> DataFrame:
    """Build the supplier dimension in a single scan of ``staged``, or from precomputed :func:`supplier_tallies`."""
    return resolve_suppliers(
        supplier_tallies(staged) if name_counts_df is None else name_counts_df
    )


def dim_unspsc(
    codes_df: DataFrame, staged: DataFrame, title_results_df: DataFrame | None = None
) -> DataFrame:
    """Build the UNSPSC dimension, using the most frequent title across each whole family and segment.

    A title that is truncated on every line of one commodity is thus corrected by its sibling commodities. Pass
    ``title_results_df`` to reuse precomputed :func:`~tallyhouse.plans.transform.title_results`.
    """
    title_results_df = (
        title_results(staged) if title_results_df is None else title_results_df
    )
    for level in VOTED_LEVELS:
        code_column = f"{level}_code"
        title_column = f"{level}_title"
        titles_df = (
            title_results_df.filter(F.col("ballot") == level)
            .select("key", "winner")
            .toDF(code_column, title_column)
        )
        codes_df = codes_df.drop(title_column).join(titles_df, code_column, "left")
    return codes_df.select(
        "unspsc_code",
        "code_length",
        "is_full_code",
        *(
            f"{level}_{suffix}"
            for level in LEVEL_DIGITS
            for suffix in ("code", "title")
        ),
        "commodity_title",
        "title_source",
        "title_has_majority",
    )


def select_fact_lines(staged: DataFrame) -> DataFrame:
    """Filter the staged lines to those with a department, and add the fact table's natural keys."""
    purchase_date = F.col("purchase_date")
    return staged.filter(F.col("department_name").isNotNull()).withColumns(
        {
            "unspsc_code": F.col("normalized_unspsc"),
            "creation_date_key": F.col("creation_date"),
            "purchase_date_key": F.when(is_in_calendar(purchase_date), purchase_date),
        }
    )


def with_department_key(
    lines_df: DataFrame, departments: DataFrame | JoinSide
) -> DataFrame:
    """Join the department dimension to add its surrogate key to each line."""
    return skew_aware_join(
        lines_df, departments, ["department_name"], spread_by="raw_row_id"
    )


def bridge_po_classification(staged: DataFrame) -> DataFrame:
    """Map fact rows to their classification codes. Both come from the same staged row, so no fact join is needed."""
    return po_classification(select_fact_lines(staged))
