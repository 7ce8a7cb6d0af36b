"""The five predefined spend views over the star schema.

Spend is the sum of total prices over all lines, net of credits and including duplicates. Periods use the creation
date, which is never null. Lines are aggregated by key before joining any dimension that can grow.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    spend,
    spend_and_line_aggs,
    spend_and_line_rollup_aggs,
)
from tallyhouse.functions.codes import UNCLASSIFIED, ancestor_code
from tallyhouse.functions.counts import share
from tallyhouse.plans.tables import DIM_DATE, DIM_SUPPLIER, Tables


def join_calendar(
    lines: DataFrame, dim_date: DataFrame, *period_columns: str
) -> DataFrame:
    """Add period columns by an inner join on creation date. The date dimension is always small enough to broadcast."""
    dates = dim_date.select(
        F.col("date_key").alias("creation_date_key"), *period_columns
    )
    return lines.drop(*period_columns).join(F.broadcast(dates), "creation_date_key")


def _order_by_spend_desc(totals: DataFrame) -> DataFrame:
    return totals.orderBy(F.desc_nulls_last("total_spend"))


def spend_by_department_quarter(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate spend and line count by department and calendar quarter."""
    quarter_columns = ("year", "quarter", "quarter_label")
    return (
        join_calendar(lines, dim_date, *quarter_columns)
        .groupBy("department_name", *quarter_columns)
        .agg(*spend_and_line_aggs())
    )


def spend_by_fiscal_year(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate spend and line count by the date dimension's fiscal year, ignoring the source's fiscal year."""
    return (
        join_calendar(lines, dim_date, "fiscal_year")
        .groupBy("fiscal_year")
        .agg(*spend_and_line_aggs())
    )


def supplier_totals(lines: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Aggregate spend, line count and distinct order count for each known supplier."""
    po_count = F.count_distinct("purchase_order_number").alias("po_count")
    totals = lines.groupBy("supplier_code").agg(*spend_and_line_aggs(), po_count)
    return dim_supplier.select("supplier_code", "supplier_name").join(
        totals, "supplier_code"
    )


def top_suppliers(lines: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Return all :func:`supplier_totals`, ordered by spend descending."""
    return _order_by_spend_desc(supplier_totals(lines, dim_supplier))


def spend_by_acquisition_method(lines: DataFrame) -> DataFrame:
    """Aggregate spend, line count and share of total spend by acquisition method. Nulls form their own group."""
    totals = lines.groupBy("acquisition_method").agg(*spend_and_line_aggs())
    # Referencing both measures keeps this subquery's shuffle identical to the outer one, so Spark reuses the exchange.
    grand_total = totals.filter("line_count > 0").agg(spend("total_spend")).scalar()
    return _order_by_spend_desc(
        totals.withColumn("spend_share", share(F.col("total_spend"), grand_total))
    )


def spend_by_unspsc_segment(lines: DataFrame, segment_titles: DataFrame) -> DataFrame:
    """Aggregate spend and line count by segment title. Lines with no code or no segment title are unclassified."""
    totals = lines.groupBy(
        ancestor_code(F.col("unspsc_code"), "segment").alias("segment_code")
    ).agg(*spend_and_line_aggs())
    with_titles = totals.join(segment_titles, "segment_code", "left")
    segment_title = F.coalesce("segment_title", F.lit(UNCLASSIFIED)).alias(
        "segment_title"
    )
    return _order_by_spend_desc(
        with_titles.groupBy(segment_title).agg(*spend_and_line_rollup_aggs())
    )


VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "v_spend_by_department_quarter": lambda tables: spend_by_department_quarter(
        tables.lines(), tables[DIM_DATE]
    ),
    "v_spend_by_fiscal_year": lambda tables: spend_by_fiscal_year(
        tables.lines(), tables[DIM_DATE]
    ),
    "v_top_suppliers": lambda tables: top_suppliers(
        tables.lines(), tables[DIM_SUPPLIER]
    ),
    "v_spend_by_acquisition_method": lambda tables: spend_by_acquisition_method(
        tables.lines()
    ),
    "v_spend_by_unspsc_segment": lambda tables: spend_by_unspsc_segment(
        tables.lines(), tables.segment_titles()
    ),
}


def register_view(tables: Tables, name: str) -> DataFrame:
    """Register the named spend view as a temporary view and return it."""
    view = VIEWS[name](tables)
    view.createOrReplaceTempView(name)
    return view
