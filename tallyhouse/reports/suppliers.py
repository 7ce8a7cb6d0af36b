"""Supplier spend reports covering location, qualification and concentration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    SPEND,
    spend,
    spend_and_line_aggs,
    spend_and_line_rollup_aggs,
)
from tallyhouse.functions.counts import share
from tallyhouse.functions.text import split_distinct
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.plans.views import join_calendar
from tallyhouse.sources.scratch import checkpoint, checkpoint_and_measure

NO_QUALIFICATION = "(none)"


def supplier_count() -> Column:
    """Return an aggregate expression for the exact count of distinct supplier codes."""
    return F.count_distinct("supplier_code").alias("supplier_count")


def spend_by_centroid(lines_df: DataFrame, suppliers_df: DataFrame) -> DataFrame:
    """Aggregate supplier count, line count and spend by location. Missing or partial coordinates are grouped as null."""
    coordinate_cols = ["location_lat", "location_lon"]
    totals_df = lines_df.groupBy("supplier_code").agg(*spend_and_line_aggs())
    locations_df = suppliers_df.select("supplier_code", *coordinate_cols).dropna()
    return (
        totals_df.join(locations_df, "supplier_code", "left")
        .groupBy(coordinate_cols)
        .agg(supplier_count(), *reversed(spend_and_line_rollup_aggs()))
    )


def spend_by_qualification(lines_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Aggregate spend by fiscal year and supplier qualification. A line counts toward every qualification it lists."""
    dated_df = join_calendar(lines_df, calendar_df, "fiscal_year")
    supplier_groups = dated_df.groupBy(
        "fiscal_year", "supplier_qualifications", "supplier_code"
    )
    totals_df = checkpoint(supplier_groups.agg(*spend_and_line_aggs()))
    yearly_totals_df = totals_df.groupBy("fiscal_year").agg(
        spend("total_spend").alias("year_spend")
    )
    qualifications = split_distinct(F.col("supplier_qualifications"), " ")
    return (
        totals_df.withColumn("held", F.explode_outer(qualifications))
        .groupBy(
            "fiscal_year",
            F.coalesce("held", F.lit(NO_QUALIFICATION)).alias("qualification"),
        )
        .agg(*spend_and_line_rollup_aggs(), supplier_count())
        .join(yearly_totals_df, "fiscal_year")
        .withColumn("spend_share", share(F.col("total_spend"), F.col("year_spend")))
        .drop("year_spend")
    )


def spend_concentration(supplier_totals_df: DataFrame) -> DataFrame:
    """Rank suppliers with positive spend in descending order and compute cumulative spend and share."""
    positive_df, metrics = checkpoint_and_measure(
        supplier_totals_df.filter("total_spend > 0").select(
            "supplier_code", "total_spend"
        ),
        spend=spend("total_spend"),
    )
    ranked_df = add_running_totals(
        positive_df,
        [F.desc("total_spend"), "supplier_code"],
        spend_rank=F.lit(1),
        cumulative_spend=F.col("total_spend"),
    )
    cumulative_share = share(
        F.col("cumulative_spend"), F.lit(metrics["spend"]).cast(SPEND)
    ).alias("cumulative_share")
    return ranked_df.select(
        "supplier_code",
        "spend_rank",
        "total_spend",
        "cumulative_spend",
        cumulative_share,
    )
