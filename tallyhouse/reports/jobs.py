"""Entry points for reports on ``data_dir``, which is either a warehouse or a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.marts import select_fact_lines
from tallyhouse.plans.tables import (
    DIM_DATE,
    DIM_SUPPLIER,
    STAGED,
    Tables,
    read_staged_table,
)
from tallyhouse.plans.views import supplier_totals
from tallyhouse.reports import commodities, departments, estimates, suppliers
from tallyhouse.sources.store import TableStore

DEFAULT_KEYWORDS = ("pump", "gloves", "help desk", "café")


def spend_resliced_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's yearly spend by credit, duplicate, outlier and price inconsistency flags."""
    tables = Tables.at(spark, data_dir)
    return departments.spend_by_flags(tables.flagged_lines(), tables[DIM_DATE])


def spend_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily spend, to show weekend activity and year-end spikes."""
    tables = Tables.at(spark, data_dir)
    return departments.daily_spend(tables.lines(), tables[DIM_DATE])


def department_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled monthly spend per department, with fiscal year-to-date and year-over-year metrics."""
    return departments.monthly_trend(Tables.at(spark, data_dir).lines())


def purchase_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to one row per order, with its total spend, date range and main item."""
    return departments.order_totals(Tables.at(spark, data_dir).numbered_lines())


def top_suppliers_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by spend for each department and fiscal year."""
    tables = Tables.at(spark, data_dir)
    return departments.top_suppliers_by_department(
        tables.lines(), tables[DIM_DATE], tables[DIM_SUPPLIER]
    )


def spend_by_zip_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by supplier ZIP code centroid for plotting on a map."""
    tables = Tables.at(spark, data_dir)
    return suppliers.spend_by_centroid(tables.lines(), tables[DIM_SUPPLIER])


def spend_by_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and share of annual spend by fiscal year and supplier qualification."""
    tables = Tables.at(spark, data_dir)
    return suppliers.spend_by_qualification(tables.lines(), tables[DIM_DATE])


def supplier_spend_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend and compute their cumulative share to measure spend concentration."""
    tables = Tables.at(spark, data_dir)
    return suppliers.spend_concentration(
        supplier_totals(tables.lines(), tables[DIM_SUPPLIER])
    )


def spend_by_item_keyword(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Aggregate spend by department for items whose name or description contains each keyword."""
    return commodities.spend_by_keyword(
        Tables.at(spark, data_dir, heavy=True).lines(), keywords
    )


def spend_by_listed_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by listed commodity code, both in full and allocated to avoid double counting."""
    tables = Tables.at(spark, data_dir)
    return commodities.spend_by_listed_code(
        select_fact_lines(tables[STAGED]), tables.commodity_titles()
    )


def spend_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and supplier counts to every level of the commodity hierarchy for drill-down."""
    return commodities.hierarchy_rollup(Tables.at(spark, data_dir).lines())


def unit_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's median unit price for a commodity with the median across all suppliers."""
    return commodities.price_benchmark(Tables.at(spark, data_dir).lines())


def code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commodity codes that co-occur on lines, as candidates for joint purchasing."""
    return commodities.count_code_pairs(
        select_fact_lines(read_staged_table(spark, data_dir))
    )


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles, including the outlier threshold, overall and per fiscal year."""
    return estimates.estimate_price_percentiles(read_staged_table(spark, data_dir))


def approx_order_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store quarterly summaries under ``target`` and estimate distinct orders and suppliers from them."""
    tables = Tables.at(spark, data_dir)
    summaries_df = estimates.quarterly_summaries(tables.lines(), tables[DIM_DATE])
    return estimates.estimate_distinct_counts(
        TableStore(spark, target).save("quarterly_summaries", summaries_df)
    )
