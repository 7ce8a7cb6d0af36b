"""Audit job entry points. ``data_dir`` is either a warehouse or a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audits import lines, modelling, suppliers
from tallyhouse.operators.constraints import check_key
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.marts import SUPPLIER_ADDRESS
from tallyhouse.plans.tables import (
    DIM_SUPPLIER,
    REJECTED,
    Tables,
    read_raw_table,
    read_staged_table,
)
from tallyhouse.profiling.variants import count_values_per_key
from tallyhouse.sources.inputs import CORRECTIONS, LINE_FEED, RAW, read_input

# Declared and candidate keys of the input tables.
KEYS = {
    "raw_row": (RAW, ("raw_row_id",)),
    "order_line": (RAW, ("department_name", "purchase_order_number", "item_name")),
    "feed_row": (LINE_FEED, ("feed_row_id",)),
    "corrected_cell": (CORRECTIONS, ("raw_row_id", "column_name")),
}

# Candidate functional dependencies: an attribute can move to a dimension if its key determines it.
DEPENDENCIES = {
    "supplier_code": ("supplier_name", *SUPPLIER_ADDRESS, "supplier_qualifications"),
    "purchase_order_number": ("department_name", "supplier_code", "creation_date"),
}


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each declared or candidate key for nulls and duplicates, since Parquet does not enforce constraints."""
    return union_by_name(
        check_key(read_input(spark, data_dir, table), key_cols).select(
            F.lit(key_name).alias("key_name"), "*"
        )
        for key_name, (table, key_cols) in KEYS.items()
    )


def single_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which attributes have a single value per supplier or order number and so belong on a dimension."""
    staged_df = read_staged_table(spark, data_dir)
    return union_by_name(
        count_values_per_key(staged_df, key, attributes)
        for key, attributes in DEPENDENCIES.items()
    )


def zip_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether postcode and location are redundant and each postcode has a single centroid."""
    return modelling.check_postcode_consistency(read_staged_table(spark, data_dir))


def code_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether commodity code prefixes match the source's class, family and segment."""
    return modelling.check_hierarchy_consistency(read_staged_table(spark, data_dir))


def fiscal_year_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much spend would change fiscal year if source labels were used instead of the creation date."""
    return modelling.compare_fiscal_year_labels(read_staged_table(spark, data_dir))


def title_vote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes with conflicting titles and flag the title with the most votes."""
    return modelling.find_conflicting_titles(read_staged_table(spark, data_dir))


def rejects_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by department and staging rule, with an example value for each."""
    return lines.rejects_by_department(read_raw_table(spark, data_dir))


def rejected_rows_traced(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined rows with their rejection reasons and raw values for manual review."""
    tables = Tables.at(spark, data_dir)
    return lines.join_rejects_to_raw(tables[REJECTED], tables[RAW])


def get_price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines above the exact 99.9th percentile of total price."""
    return lines.find_price_outliers(read_staged_table(spark, data_dir))


def purchase_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and implausible purchase dates and the purchase-to-entry lag per department."""
    return lines.audit_purchase_dates(read_staged_table(spark, data_dir))


def cleaned_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that become duplicates only after cleaning, which the exact duplicate flag misses."""
    return lines.find_duplicates_after_cleaning(
        read_raw_table(spark, data_dir, heavy=True)
    )


def credit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit (negative line) to the earlier charge it most likely reverses."""
    return lines.match_credits(Tables.at(spark, data_dir).lines())


def split_purchase_candidates(
    spark: SparkSession, data_dir: str, limit: int = lines.APPROVAL_LIMIT
) -> DataFrame:
    """Find small orders with the same department and supplier that together reach the approval limit in a week."""
    return lines.find_split_purchases(Tables.at(spark, data_dir).lines(), limit)


def supplier_names_with_many_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier names registered under multiple codes."""
    return suppliers.find_names_with_multiple_codes(read_staged_table(spark, data_dir))


def supplier_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate suppliers by fuzzy matching names within each postcode."""
    return suppliers.find_similar_suppliers(Tables.at(spark, data_dir)[DIM_SUPPLIER])


def supplier_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier codes transitively linked by shared names into firms, and report each firm's spend."""
    return suppliers.resolve_supplier_entities(read_staged_table(spark, data_dir))
