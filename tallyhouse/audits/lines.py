"""Line-level audits for rejects, outliers, implausible dates, post-cleaning duplicates, split orders and credits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import spend
from tallyhouse.functions.counts import share, total
from tallyhouse.functions.dates import is_in_calendar, is_implausible_purchase
from tallyhouse.functions.rows import fingerprint, record
from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.operators.quantiles import Distribution
from tallyhouse.plans.staging import (
    HARD_RULES,
    stage_valid_lines,
    is_rejected,
    staged_values,
)
from tallyhouse.plans.transform import OUTLIER_QUANTILE
from tallyhouse.sources.scratch import checkpoint

# Order value at which approval is required, and the window in days over which smaller orders are summed.
APPROVAL_LIMIT = 5000
SPLIT_WINDOW_DAYS = 7


def rejects_by_department(raw_df: DataFrame) -> DataFrame:
    """Count failures per department and hard rule, with the first failing row as an example."""
    department = F.trim("department_name").alias("department_name")
    checks = (
        record(failed_column=F.lit(rule.column), failed=rule.fails, text=rule.column)
        for rule in HARD_RULES
    )
    failures_df = (
        raw_df.filter(is_rejected())
        .select(department, "raw_row_id", F.inline(F.array(*checks)))
        .filter("failed")
        .groupBy("department_name", "failed_column")
        .agg(
            F.count("*").alias("failed_rows"),
            F.min(record(row_id="raw_row_id", text="text")).alias("first"),
        )
    )
    row_counts_df = raw_df.groupBy(department.alias("sized")).agg(
        F.count("*").alias("department_rows")
    )
    return failures_df.join(
        row_counts_df, F.col("department_name").eqNullSafe(F.col("sized"))
    ).select(
        "department_name",
        "failed_column",
        "failed_rows",
        "department_rows",
        share(F.col("failed_rows"), F.col("department_rows")).alias("failure_rate"),
        F.col("first.row_id").alias("example_row_id"),
        F.col("first.text").alias("example_value"),
    )


def join_rejects_to_raw(rejected_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Join each quarantined row's rejection reason to its raw text columns for manual correction."""
    reasons_df = broadcast_if_small(rejected_df.select("raw_row_id", "reason"))
    return raw_df.join(reasons_df, "raw_row_id").select(
        "raw_row_id", "reason", *TEXT_COLUMNS
    )


def find_price_outliers(staged_df: DataFrame) -> DataFrame:
    """Return lines above the outlier threshold, with their rank by total price and the threshold value."""
    distribution = Distribution(staged_df, "total_price")
    threshold = F.lit(distribution.quantile(OUTLIER_QUANTILE))
    output_cols = [
        "raw_row_id",
        "department_name",
        "supplier_code",
        "item_name",
        "total_price",
    ]
    outliers_df = staged_df.filter(F.col("total_price") > threshold).select(
        *output_cols
    )
    return skew_aware_join(
        outliers_df,
        distribution.ranks_above(threshold),
        ["total_price"],
        spread_by="raw_row_id",
    ).select(
        *output_cols,
        F.col("rank").alias("price_rank"),
        threshold.cast("double").alias("threshold"),
    )


def audit_purchase_dates(staged_df: DataFrame) -> DataFrame:
    """Report missing, out-of-calendar and implausible purchase dates and entry lag percentiles per department.

    Lags are whole days, so their cardinality per department is bounded by the date range, not the line count.
    """
    purchase_date = F.col("purchase_date")
    creation_date = F.col("creation_date")
    is_implausible = is_implausible_purchase(purchase_date, creation_date)
    conditions = {
        "line_count": F.lit(True),
        "missing_count": purchase_date.isNull(),
        "uncovered_count": ~is_in_calendar(purchase_date),
        "out_of_range_count": is_implausible,
    }
    lag_percentiles = F.percentile("lag", [0.5, 0.9], F.col("line_count"))
    return (
        staged_df.groupBy(
            "department_name",
            F.when(~is_implausible, F.datediff(creation_date, purchase_date)).alias(
                "lag"
            ),
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("department_name")
        .agg(
            *(total(name).alias(name) for name in conditions),
            lag_percentiles[0].alias("median_lag_days"),
            lag_percentiles[1].alias("p90_lag_days"),
        )
    )


def find_duplicates_after_cleaning(raw_df: DataFrame) -> DataFrame:
    """Find groups of lines that are identical after staging but have more than one raw variant."""
    staged_df = stage_valid_lines(
        raw_df.withColumn("raw_form", fingerprint(*TEXT_COLUMNS)),
        keep=["raw_row_id", "raw_form"],
    )
    variants_df = staged_df.groupBy(
        fingerprint(*staged_values()).alias("content"), "total_price", "raw_form"
    ).agg(
        F.min("raw_row_id").alias("first"),
        F.max("raw_row_id").alias("last"),
        F.count("*").alias("lines"),
    )
    return (
        variants_df.groupBy("content", "total_price")
        .agg(
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            F.sum("lines").alias("line_count"),
            F.count("*").alias("raw_forms"),
        )
        .filter("raw_forms > 1")
        .select("first_row_id", "last_row_id", "line_count", "raw_forms", "total_price")
    )


def find_split_purchases(
    lines_df: DataFrame,
    limit: int = APPROVAL_LIMIT,
    window_days: int = SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Find dates when the rolling total of below-limit orders for a department and supplier reaches the limit.

    Splitting a purchase this way bypasses the approval a single order would need. Each order contributes its net
    value on the date of its first line. The window runs over daily totals, so it holds at most one row per date.
    """
    partition_cols = ["department_name", "supplier_code"]
    orders_df = lines_df.groupBy(*partition_cols, "purchase_order_number").agg(
        F.min("creation_date_key").alias("last_day"), spend().alias("value")
    )
    below_limit_df = orders_df.dropna().filter(
        (F.col("value") > 0) & (F.col("value") < limit)
    )
    daily_df = below_limit_df.groupBy(*partition_cols, "last_day").agg(
        F.count("*").alias("orders"), spend("value").alias("value")
    )
    rolling_window = (
        Window.partitionBy(partition_cols)
        .orderBy(F.unix_date("last_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_df.select(
        *partition_cols,
        F.min("last_day").over(rolling_window).alias("first_day"),
        "last_day",
        F.sum("orders").over(rolling_window).alias("order_count"),
        F.sum("value").over(rolling_window).alias("total_spend"),
    ).filter(F.col("total_spend") >= limit)


def match_credits(lines_df: DataFrame) -> DataFrame:
    """Match each credit to the latest charge on or before its date with the same department, supplier and amount.

    This as-of join runs on one row per join key and date, which bounds each window partition by the date range and
    avoids a many-to-many join of credits and charges. Charges with no credit of the same amount are filtered out
    before the shuffle.
    """
    join_keys = ["department_name", "supplier_code", "amount"]
    date_col = "creation_date_key"
    price = F.col("total_price")
    amounts_df = lines_df.select(
        "raw_row_id",
        "total_price",
        *join_keys[:-1],
        F.abs(price).alias("amount"),
        date_col,
    )
    credits_df = checkpoint(amounts_df.filter(price < 0))
    credit_keys_df = broadcast_if_small(credits_df.select(*join_keys).distinct())
    daily_df = (
        amounts_df.groupBy(*join_keys, date_col)
        .agg(F.max(F.when(price > 0, F.col("raw_row_id"))).alias("row_id"))
        .join(credit_keys_df, join_keys, "left_semi")
    )
    charge = F.when(F.col("row_id").isNotNull(), record(row_id="row_id", day=date_col))
    latest_charges_df = daily_df.select(
        *join_keys,
        date_col,
        F.last(charge, True)
        .over(Window.partitionBy(*join_keys).orderBy(date_col))
        .alias("charge"),
    )
    matches_df = latest_charges_df.select(
        *join_keys,
        date_col,
        F.col("charge.row_id").alias("charge_row_id"),
        F.datediff(date_col, "charge.day").alias("days_after"),
    )
    joined_df = skew_aware_join(
        credits_df,
        matches_df,
        [*join_keys, date_col],
        spread_by="raw_row_id",
        how="left",
    )
    return joined_df.select("raw_row_id", "total_price", "charge_row_id", "days_after")
