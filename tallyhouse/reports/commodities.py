"""Commodity reports: spend by keyword and listed code, hierarchy rollups, price benchmarks and co-occurrence."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    spend,
    spend_and_line_aggs,
    spend_and_line_rollup_aggs,
)
from tallyhouse.functions.codes import (
    LEVEL_DIGITS,
    UNCLASSIFIED,
    ancestor_code,
    is_full_code,
    listed_codes,
)
from tallyhouse.functions.counts import share, total
from tallyhouse.functions.rows import record
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.quantiles import Distribution
from tallyhouse.reports.suppliers import supplier_count
from tallyhouse.session import run_concurrently, shuffle_partitions
from tallyhouse.sources.scratch import checkpoint, checkpoint_and_measure

# Chunk size for pair generation: the maximum number of codes that one task pairs with the rest of their list.
_CODES_PER_TASK = 64


def spend_by_keyword(lines_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Aggregate spend by keyword and department, matching item names and descriptions case-insensitively."""
    lowercase_df = lines_df.withColumns(
        {"name": F.lower("item_name"), "description": F.lower("item_description")}
    )
    matches = (
        F.when(
            F.col("name").contains(keyword.lower())
            | F.col("description").contains(keyword.lower()),
            keyword,
        )
        for keyword in dict.fromkeys(keywords)
    )
    return (
        lowercase_df.withColumn(
            "keyword", F.explode(F.array(*matches).cast("array<string>"))
        )
        .filter(F.col("keyword").isNotNull())
        .groupBy("keyword", "department_name")
        .agg(*reversed(spend_and_line_aggs()))
    )


def _with_code_lists(staged_df: DataFrame) -> DataFrame:
    """Add each line's listed codes as an array column to avoid joining the fact table to the bridge table."""
    return staged_df.withColumn(
        "listed", listed_codes(F.col("classification_codes_raw"))
    )


def spend_by_listed_code(
    staged_df: DataFrame, commodity_titles_df: DataFrame
) -> DataFrame:
    """Aggregate spend by listed code, both in full and allocated evenly across each line's codes."""
    allocated_spend = F.round(F.try_divide("total_price", F.size("listed")), 6)
    totals_df = (
        _with_code_lists(staged_df)
        .withColumns({"allocated": allocated_spend, "main_code": F.col("unspsc_code")})
        .withColumn("unspsc_code", F.explode("listed"))
        .groupBy("unspsc_code")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("main_code") == F.col("unspsc_code")).alias(
                "main_code_lines"
            ),
            spend().alias("touched_spend"),
            spend("allocated").alias("allocated_spend"),
        )
    )
    return commodity_titles_df.join(totals_df, "unspsc_code", "right")


def hierarchy_rollup(lines_df: DataFrame) -> DataFrame:
    """Roll up spend, line count and distinct suppliers by segment, family, class and commodity, with a grand total.

    Lines without a full code count only toward the grand total and the unclassified segment.
    """
    code = F.col("unspsc_code")
    path = {
        "total": F.lit("all"),
        **{level: ancestor_code(code, level) for level in LEVEL_DIGITS},
    }
    path.update(
        segment=F.coalesce(path["segment"], F.lit(UNCLASSIFIED)),
        commodity=F.when(is_full_code(code), code),
    )
    parents = [F.lit(None).cast("string"), *path.values()]
    nodes = (
        record(code_level=F.lit(level), code=path[level], parent_code=parent)
        for level, parent in zip(path, parents)
    )
    return (
        lines_df.groupBy(code, "supplier_code")
        .agg(*spend_and_line_aggs())
        .select(F.inline(F.array(*nodes)), "supplier_code", "total_spend", "line_count")
        .filter(F.col("code").isNotNull())
        .groupBy("code_level", "code", "parent_code")
        .agg(*spend_and_line_rollup_aggs(), supplier_count())
    )


def price_benchmark(lines_df: DataFrame) -> DataFrame:
    """Compare each supplier's exact median unit price for a commodity with that commodity's overall median."""
    prices_df = lines_df.groupBy("unspsc_code", "supplier_code", "unit_price").agg(
        F.count("*").alias("lines")
    )
    prices_df = checkpoint(prices_df).filter(
        is_full_code(F.col("unspsc_code")) & (F.col("unit_price") > 0)
    )

    def compute_medians(*keys: str) -> DataFrame:
        return Distribution(
            prices_df.dropna(subset=keys), "unit_price", keys, "lines"
        ).quantiles(median=Decimal("0.5"))

    supplier_medians_df, code_medians = run_concurrently(
        lines_df.sparkSession,
        lambda: checkpoint(compute_medians("unspsc_code", "supplier_code")),
        lambda: JoinSide(
            compute_medians("unspsc_code").toDF(
                "unspsc_code", "code_lines", "code_median"
            )
        ),
    )
    return skew_aware_join(
        supplier_medians_df, code_medians, ["unspsc_code"], spread_by="supplier_code"
    ).select(
        "unspsc_code",
        "supplier_code",
        F.col("value_count").alias("line_count"),
        F.col("median").cast("double").alias("supplier_median"),
        "code_lines",
        F.col("code_median").cast("double"),
        share(F.col("median"), F.col("code_median")).alias("price_ratio"),
    )


def count_code_pairs(staged_df: DataFrame) -> DataFrame:
    """Count pairs of codes that co-occur on a line and compute their ``lift`` relative to independence.

    Identical code lists are aggregated first so that each is exploded only once. Pairs are generated within each
    row to avoid a self-join, and long lists are split into chunks across tasks.
    """
    sorted_codes = F.sort_array("listed").alias("listed")
    code_lists_df = (
        _with_code_lists(staged_df)
        .groupBy(sorted_codes)
        .agg(F.count("*").alias("lines"))
    )
    code_lists_df, metrics = checkpoint_and_measure(
        code_lists_df, lines=total("lines", F.size("listed") > 0)
    )
    code_counts_df = checkpoint(
        code_lists_df.select(F.explode("listed").alias("code"), "lines")
        .groupBy("code")
        .agg(F.sum("lines"))
    )

    num_codes = F.size("listed")
    pairs_df = (
        code_lists_df.filter(num_codes > 1)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), num_codes - 1, F.lit(_CODES_PER_TASK))),
        )
        .repartition(shuffle_partitions(code_lists_df.sparkSession), "listed", "start")
        .withColumn(
            "at",
            F.explode(
                F.sequence(
                    "start", F.least(F.col("start") + _CODES_PER_TASK, num_codes) - 1
                )
            ),
        )
        .withColumn("code_a", F.element_at("listed", F.col("at")))
        .withColumn("code_b", F.explode(F.slice("listed", F.col("at") + 1, num_codes)))
        .groupBy("code_a", "code_b")
        .agg(F.sum("lines").alias("pair_lines"))
    )
    for side, other in ("ab", "ba"):
        pairs_df = skew_aware_join(
            pairs_df,
            code_counts_df.toDF(f"code_{side}", f"lines_{side}"),
            [f"code_{side}"],
            f"code_{other}",
        )
    lift = (
        F.col("pair_lines")
        * float(metrics["lines"])
        / (F.col("lines_a").cast("double") * F.col("lines_b"))
    )
    return pairs_df.select(
        "code_a", "code_b", "pair_lines", "lines_a", "lines_b", lift.alias("lift")
    )
