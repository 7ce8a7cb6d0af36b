"""Checks of the dimensional model's assumptions about postcodes, commodity codes, fiscal years and titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import spend_and_line_aggs
from tallyhouse.functions.codes import LEVEL_DIGITS, ancestor_code, is_full_code
from tallyhouse.functions.counts import total
from tallyhouse.functions.dates import fiscal_year
from tallyhouse.functions.rows import record
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.reshape import aggregate_to_rows
from tallyhouse.operators.votes import select_winners, count_votes
from tallyhouse.sources.scratch import checkpoint


def check_postcode_consistency(staged_df: DataFrame) -> DataFrame:
    """Return a one-row summary of supplier/location postcode agreement and postcodes with multiple coordinates."""
    supplier_zip = F.col("supplier_zip_code_raw")
    location_zip = F.col("location_zip")
    conditions = {
        "both_present": supplier_zip.isNotNull() & location_zip.isNotNull(),
        "zip_only": supplier_zip.isNotNull() & location_zip.isNull(),
        "location_only": supplier_zip.isNull() & location_zip.isNotNull(),
        "mismatch_lines": supplier_zip != location_zip,
    }
    line_count_aggs = [total(name).alias(name) for name in conditions]
    has_coordinates = (
        F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull()
    )
    return (
        staged_df.groupBy(location_zip, "location_lat", "location_lon")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy(location_zip)
        .agg(*line_count_aggs, F.count_if(has_coordinates).alias("points"))
        .agg(
            *line_count_aggs,
            F.count(location_zip).alias("distinct_zips"),
            F.count_if(location_zip.isNotNull() & (F.col("points") > 1)).alias(
                "zips_with_several_points"
            ),
        )
    )


def check_hierarchy_consistency(staged_df: DataFrame) -> DataFrame:
    """Count mismatches per hierarchy level between the source code and the code derived from the commodity prefix."""
    code = F.col("normalized_unspsc")

    def build_level_metrics(level: str) -> Column:
        return record(
            code_level=F.lit(level),
            underivable_lines=total(f"{level}_stated", ~is_full_code(code)),
            compared_lines=total(f"{level}_stated", is_full_code(code)),
            mismatch_lines=total(f"{level}_wrong"),
            mismatch_codes=F.count_if(F.col(f"{level}_wrong") > 0),
        )

    code_counts_df = (
        staged_df.filter(code.isNotNull())
        .groupBy(code)
        .agg(
            *(F.count(level).alias(f"{level}_stated") for level in LEVEL_DIGITS),
            *(
                F.count_if(F.col(level) != ancestor_code(code, level)).alias(
                    f"{level}_wrong"
                )
                for level in LEVEL_DIGITS
            ),
        )
    )
    return aggregate_to_rows(code_counts_df, map(build_level_metrics, LEVEL_DIGITS))


def compare_fiscal_year_labels(staged_df: DataFrame) -> DataFrame:
    """Aggregate spend and line count by the source's fiscal year and the one derived from the creation date."""
    stated_year = F.col("fiscal_year")
    derived_year = fiscal_year(F.col("creation_date"))
    totals_df = staged_df.groupBy(
        stated_year.alias("stated_year"), derived_year.alias("derived_year")
    ).agg(*spend_and_line_aggs())
    return totals_df.withColumn("agrees", F.col("stated_year") == F.col("derived_year"))


def find_conflicting_titles(staged_df: DataFrame) -> DataFrame:
    """List conflicting titles for each commodity, class, family or segment, with vote counts and a winner flag."""
    cols_by_level = {level: (level, f"{level}_title") for level in LEVEL_DIGITS}
    vote_counts_df = count_votes(
        staged_df,
        {"commodity": ("normalized_unspsc", "commodity_title"), **cols_by_level},
    )
    vote_counts_df = checkpoint(vote_counts_df.filter(F.col("candidate").isNotNull()))
    conflicts_df = select_winners(vote_counts_df).filter("candidates > 1")
    return skew_aware_join(
        vote_counts_df, conflicts_df, ["ballot", "key"], spread_by="candidate"
    ).selectExpr(
        "ballot AS code_level",
        "key AS code",
        "candidate AS title",
        "votes",
        "candidate = winner AS is_winner",
    )
