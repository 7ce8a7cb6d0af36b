"""Department spend reports by data quality flag, day, month, order and supplier."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import SPEND, spend, spend_and_line_aggs, sum_or_zero
from tallyhouse.functions.counts import share
from tallyhouse.functions.dates import fiscal_year
from tallyhouse.functions.rows import record
from tallyhouse.layout import ORDER_KEY, REPORTING_END, REPORTING_START
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.views import join_calendar
from tallyhouse.sources.scratch import checkpoint

_DEPARTMENT_YEAR = ["department_name", "fiscal_year"]


def spend_by_flags(flagged_lines_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Aggregate spend by department and fiscal year for each of four flags and for unflagged lines. Flags may overlap."""
    conditions = {
        "credit_spend": F.col("is_credit"),
        "repeat_spend": F.col("dup_occurrence") > 1,
        "outlier_spend": F.col("is_price_outlier"),
        "inconsistent_spend": F.col("price_consistency_flag"),
    }
    conditions["unflagged_spend"] = is_unflagged = ~reduce(or_, conditions.values())
    return (
        join_calendar(flagged_lines_df, calendar_df, "fiscal_year")
        .groupBy(_DEPARTMENT_YEAR)
        .agg(
            sum_or_zero().alias("net_spend"),
            *(
                sum_or_zero(F.when(condition, F.col("total_price"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.count("*").alias("line_count"),
            F.count_if(is_unflagged).alias("unflagged_lines"),
        )
    )


def daily_spend(lines_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the full date dimension with spend, line count and department count by creation date."""
    daily_totals_df = lines_df.groupBy(
        F.col("creation_date_key").alias("date_key")
    ).agg(
        *spend_and_line_aggs(),
        F.count_distinct("department_name").alias("department_count"),
    )
    return calendar_df.join(daily_totals_df, "date_key", "left").fillna(
        0, ["line_count", "department_count"]
    )


def monthly_trend(
    lines_df: DataFrame,
    start_date: date = REPORTING_START,
    end_date: date = REPORTING_END,
) -> DataFrame:
    """Compute zero-filled monthly spend per department, with fiscal year-to-date and year-over-year metrics."""
    creation_date = F.col("creation_date_key")
    zero = F.lit(0).cast(SPEND)
    month = F.when(
        creation_date.between(start_date, end_date), F.trunc(creation_date, "month")
    ).alias("month")
    totals_df = lines_df.groupBy("department_name", month).agg(*spend_and_line_aggs())
    entry = F.when(
        F.col("month").isNotNull(),
        F.struct("month", F.struct("total_spend", "line_count")),
    )
    departments_df = totals_df.groupBy("department_name").agg(
        F.map_from_entries(F.collect_list(entry)).alias("months")
    )
    month_spine = F.sequence(
        F.lit(start_date.replace(day=1)), F.lit(end_date), F.expr("INTERVAL 1 MONTH")
    )
    month_totals = F.col("months")[F.col("month_start")]
    filled_df = departments_df.withColumn("month_start", F.explode(month_spine)).select(
        "department_name",
        "month_start",
        F.coalesce(month_totals["line_count"], F.lit(0)).alias("line_count"),
        F.coalesce(month_totals["total_spend"], zero).alias("month_spend"),
    )
    ytd_window = Window.partitionBy(
        "department_name", fiscal_year(F.col("month_start"))
    ).orderBy("month_start")
    prior_year_spend = F.lag("month_spend", 12).over(
        Window.partitionBy("department_name").orderBy("month_start")
    )
    return filled_df.withColumns(
        {
            "fiscal_ytd_spend": F.sum("month_spend").over(ytd_window),
            "prior_year_spend": prior_year_spend,
            "yoy_change": share(
                F.col("month_spend") - prior_year_spend, F.abs(prior_year_spend)
            ),
        }
    )


def order_totals(numbered_lines_df: DataFrame) -> DataFrame:
    """Aggregate lines by order. ``main_item`` comes from the highest-priced line, with ties broken by lowest row ID."""
    price = F.col("total_price")
    sort_key = record(
        unpriced=price.isNull(), cheapness=-price, row_id="raw_row_id", item="item_name"
    )
    return (
        numbered_lines_df.filter(F.col("purchase_order_number").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("dup_occurrence") > 1).alias("repeat_lines"),
            F.count_distinct("supplier_code").alias("supplier_count"),
            F.min("creation_date_key").alias("first_date"),
            F.max("creation_date_key").alias("last_date"),
            spend().alias("total_spend"),
            F.min(sort_key)["item"].alias("main_item"),
        )
    )


def top_suppliers_by_department(
    lines_df: DataFrame,
    calendar_df: DataFrame,
    suppliers_df: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top known suppliers by spend per department and fiscal year, with their share of its total spend."""
    dated_df = join_calendar(lines_df, calendar_df, "fiscal_year")
    totals_df = checkpoint(
        dated_df.groupBy(*_DEPARTMENT_YEAR, "supplier_code").agg(
            spend().alias("total_spend")
        )
    )
    department_totals_df = totals_df.groupBy(_DEPARTMENT_YEAR).agg(
        spend("total_spend").alias("budget")
    )
    matched_df = skew_aware_join(
        totals_df,
        suppliers_df.select("supplier_code", "supplier_name"),
        ["supplier_code"],
        "department_name",
    )
    rank_window = Window.partitionBy(_DEPARTMENT_YEAR).orderBy(
        F.desc("total_spend"), "supplier_code"
    )
    return (
        matched_df.filter(F.col("total_spend").isNotNull())
        .withColumn("spend_rank", F.row_number().over(rank_window))
        .filter(F.col("spend_rank") <= limit)
        .join(department_totals_df, _DEPARTMENT_YEAR)
        .withColumn("spend_share", share(F.col("total_spend"), F.col("budget")))
        .select(
            *_DEPARTMENT_YEAR,
            "spend_rank",
            "supplier_code",
            "supplier_name",
            "total_spend",
            "spend_share",
        )
    )
