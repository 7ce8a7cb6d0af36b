"""Entity resolution for firms registered under multiple supplier codes, which splits their spend in rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import spend, spend_and_line_aggs
from tallyhouse.functions.rows import record
from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.sources.scratch import checkpoint


def find_names_with_multiple_codes(staged_df: DataFrame) -> DataFrame:
    """Find supplier names that occur with more than one code, matching exactly on the staged name."""
    by_name_and_code = staged_df.filter(F.col("supplier_code").isNotNull()).groupBy(
        "supplier_name", "supplier_code"
    )
    return (
        by_name_and_code.agg(*spend_and_line_aggs())
        .groupBy("supplier_name")
        .agg(
            F.count("supplier_name").alias("code_count"),
            F.min("supplier_code").alias("first_code"),
            F.sum("line_count").alias("line_count"),
            spend("total_spend").alias("total_spend"),
        )
        .filter("code_count > 1")
    )


def find_similar_suppliers(suppliers_df: DataFrame) -> DataFrame:
    """Find supplier pairs in the same postcode with names within edit distance 2, ignoring case and punctuation."""
    normalized_df = suppliers_df.select(
        "supplier_zip5",
        normalize_name(F.col("supplier_name")).alias("form"),
        record(code="supplier_code", name="supplier_name").alias("supplier"),
    ).filter(F.col("supplier_zip5").isNotNull() & (F.col("form") != ""))
    return find_similar_pairs(
        normalized_df, item="supplier", text="form", within="supplier_zip5"
    ).selectExpr(
        "a.code AS code_a",
        "b.code AS code_b",
        "supplier_zip5",
        "a.name AS name_a",
        "b.name AS name_b",
        "edit_distance",
    )


def resolve_supplier_entities(staged_df: DataFrame) -> DataFrame:
    """Map each supplier code to its firm, the connected component of codes linked by shared normalized names.

    Codes that share a normalized name are linked to the lowest of them rather than pairwise, so the edge count
    grows linearly, not quadratically, with the number of name variants.
    """
    code = F.col("supplier_code")
    variants_df = (
        staged_df.filter(code != "")
        .groupBy(code, "supplier_name")
        .agg(spend().alias("spend"))
    )
    variants_df = checkpoint(
        variants_df.select(
            code, normalize_name(F.col("supplier_name")).alias("form"), "spend"
        )
    )
    code_ranges_df = variants_df.groupBy("form").agg(
        F.min(code).alias("low"), F.max(code).alias("high")
    )
    shared_names_df = code_ranges_df.filter("form <> '' AND low < high").drop("high")
    edges_df = skew_aware_join(
        variants_df, shared_names_df, ["form"], spread_by="supplier_code"
    )
    components_df = connected_components(edges_df.select(code, "low")).toDF(
        "supplier_code", "firm_code"
    )

    suppliers_df = (
        variants_df.groupBy(code)
        .agg(spend("spend").alias("spend"))
        .join(components_df, "supplier_code", "left")
    )
    suppliers_df = checkpoint(
        suppliers_df.withColumn("firm_code", F.coalesce("firm_code", code))
    )
    firm_totals_df = suppliers_df.groupBy("firm_code").agg(
        F.count("*").alias("code_count"), spend("spend").alias("firm_spend")
    )
    joined_df = skew_aware_join(
        suppliers_df, firm_totals_df, ["firm_code"], spread_by="supplier_code"
    )
    return joined_df.select(code, "firm_code", "code_count", "firm_spend")
