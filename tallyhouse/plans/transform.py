"""The transform layer: canonical values and quality flags computed across all staged lines. No lines are dropped."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import is_price_inconsistent
from tallyhouse.functions.codes import (
    LEVEL_DIGITS,
    ancestor_code,
    is_full_code,
    listed_codes,
)
from tallyhouse.functions.dates import fiscal_year, is_implausible_purchase
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.quantiles import Distribution
from tallyhouse.operators.votes import select_winners, mode_by_key, count_votes

OUTLIER_QUANTILE = Decimal("0.999")

TITLES = ("commodity_title", "class_title", "family_title", "segment_title")

# Hierarchy levels whose title is the mode across all of their commodities.
VOTED_LEVELS = ("segment", "family")

FLAGS = (
    "is_credit",
    "is_zero_price",
    "is_price_outlier",
    "price_consistency_flag",
    "is_exact_duplicate",
    "dup_occurrence",
    "fiscal_year_mismatch",
    "purchase_date_out_of_range",
)
BOOLEAN_FLAGS = tuple(flag for flag in FLAGS if flag != "dup_occurrence")


def supplier_canonical(staged: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the most frequent name for each supplier code, omitting codes that never have a name.

    ``weight`` names the line count column if the input is pre-aggregated.
    """
    return mode_by_key(staged, "supplier_code", "supplier_name", weight)


def po_classification(staged: DataFrame) -> DataFrame:
    """Return one row per line and classification code. Codes are deduplicated within the row to avoid a shuffle."""
    return staged.select(
        "raw_row_id",
        F.explode(listed_codes(F.col("classification_codes_raw"))).alias("unspsc_code"),
    )


def title_results(staged: DataFrame) -> DataFrame:
    """Return the most frequent titles per primary code, and per family and segment as given in the source.

    All come from a single aggregation, so a plan that uses several of them scans the lines only once.
    """
    per_code = {title: ("normalized_unspsc", title) for title in TITLES}
    per_level = {level: (level, f"{level}_title") for level in VOTED_LEVELS}
    return select_winners(count_votes(staged, per_code | per_level))


def unspsc_codes(staged: DataFrame, title_modes: DataFrame | None = None) -> DataFrame:
    """Return every primary or listed UNSPSC code with its hierarchy and most frequent titles.

    ``title_has_majority`` is true if no title has conflicting values, and null for codes found only in code lists.
    Pass ``title_modes`` to reuse precomputed :func:`title_results`.
    """
    code = F.col("unspsc_code")
    code_list = listed_codes(F.coalesce("classification_codes_raw", F.lit("")))
    all_codes = staged.select(
        F.explode(F.array_append(code_list, F.col("normalized_unspsc"))).alias(
            "unspsc_code"
        )
    )
    title_modes = (
        title_results(staged) if title_modes is None else title_modes
    ).filter(F.col("ballot").isin(*TITLES))
    titles = title_modes.groupBy(F.col("key").alias("unspsc_code")).agg(
        *(
            F.max(F.when(F.col("ballot") == title, F.col("winner"))).alias(title)
            for title in TITLES
        ),
        (F.max("candidates") <= 1).alias("title_has_majority"),
    )
    return (
        all_codes.dropna()
        .distinct()
        .join(titles, "unspsc_code", "left")
        .select(
            code,
            F.length(code).alias("code_length"),
            is_full_code(code).alias("is_full_code"),
            *(
                ancestor_code(code, level).alias(f"{level}_code")
                for level in LEVEL_DIGITS
            ),
            *TITLES,
            F.nvl2(
                "title_has_majority", F.lit("from_normalized"), F.lit("code_only")
            ).alias("title_source"),
            "title_has_majority",
        )
    )


def outlier_threshold(staged: DataFrame) -> Decimal | None:
    """Return the exact 99.9th percentile of ``total_price``, or None if there are no prices."""
    return Distribution(staged, "total_price").quantile(OUTLIER_QUANTILE)


def is_price_outlier(threshold: Decimal | None) -> Column:
    """Return whether a staged line's total price is strictly above the threshold; false if either is null."""
    return F.coalesce(F.col("total_price") > F.lit(threshold), F.lit(False))


def duplicate_flags(duplicates: DataFrame) -> DataFrame:
    """Build the two duplicate flags from ``occurrence``, only for lines whose raw text matches another line's.

    Duplicates are flagged rather than dropped: without a line identifier, an export error is indistinguishable from
    an item that was ordered twice.
    """
    return duplicates.select(
        "raw_row_id",
        F.lit(True).alias("is_exact_duplicate"),
        F.col("occurrence").cast("int").alias("dup_occurrence"),
    )


def with_sparse_flags(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join sparse flags onto the lines, filling in unflagged defaults for unmatched lines.

    If ``flags`` is too large to broadcast, only lines that pass a Bloom filter of its ids are shuffled.
    """
    defaults = {
        flag: 1 if flag == "dup_occurrence" else False
        for flag in FLAGS
        if flag in flags.columns
    }
    return sparse_lookup(lines, flags, ["raw_row_id"], None, "left").fillna(defaults)


@cache
def own_flags() -> dict[str, Column]:
    """Return the row-level quality flag expressions. Checks on null values evaluate to false."""
    total_price = F.col("total_price")
    creation_date = F.col("creation_date")
    return {
        "is_credit": F.coalesce(total_price < 0, F.lit(False)),
        "is_zero_price": total_price.eqNullSafe(0),
        "price_consistency_flag": is_price_inconsistent(
            F.col("quantity"), F.col("unit_price"), total_price
        ),
        "fiscal_year_mismatch": F.coalesce(
            F.col("fiscal_year") != fiscal_year(creation_date), F.lit(False)
        ),
        "purchase_date_out_of_range": is_implausible_purchase(
            F.col("purchase_date"), creation_date
        ),
    }
