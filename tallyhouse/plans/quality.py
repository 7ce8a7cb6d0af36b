"""Data quality checks. Hard checks detect constraint violations; soft checks report anomalies in the source data."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import QualityError
from tallyhouse.functions.counts import total
from tallyhouse.functions.dates import is_in_calendar
from tallyhouse.functions.rows import record
from tallyhouse.layout import DROPPED_COLUMN, REPORTING_END, REPORTING_START
from tallyhouse.operators.constraints import any_null, check_key, find_dangling_keys
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.reshape import union_by_name, aggregate_to_rows
from tallyhouse.plans.revisions import (
    REVISED,
    SUPERSEDED,
    get_inserted_lines,
    get_staged_digests,
)
from tallyhouse.plans.staging import is_repaired
from tallyhouse.plans.tables import (
    BRIDGE,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_SUPPLIER,
    DIM_UNSPSC,
    ENRICHED,
    FACT,
    RAW,
    REJECTED,
    SPECS,
    STAGED,
    Tables,
)
from tallyhouse.plans.transform import BOOLEAN_FLAGS, FLAGS

log = logging.getLogger(__name__)

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {
    "supplier_code": DIM_SUPPLIER,
    "department_key": DIM_DEPARTMENT,
    "unspsc_code": DIM_UNSPSC,
    "creation_date_key": DIM_DATE,
    "purchase_date_key": DIM_DATE,
}


def dimension_keys(tables: Tables) -> dict[str, DataFrame]:
    """Return the valid dimension key values for each foreign key of the fact table."""
    return {
        column: tables[name].select(*SPECS[name].key)
        for column, name in FOREIGN_KEYS.items()
    }


def find_orphan_bridge_rows(
    bridge_df: DataFrame, fact_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Return the bridge rows that reference a missing fact row or UNSPSC code."""
    known_codes_df = codes_df.select("unspsc_code", F.lit(True).alias("has_code"))
    return (
        skew_aware_join(
            bridge_df,
            known_codes_df,
            ["unspsc_code"],
            spread_by="raw_row_id",
            how="left",
        )
        .join(
            fact_df.select("raw_row_id", F.lit(True).alias("has_line")),
            "raw_row_id",
            "left",
        )
        .filter(any_null(["has_code", "has_line"]))
        .select(*bridge_df.columns)
    )


def warn_of_fact_gaps(staged: DataFrame) -> None:
    """Log how many lines are excluded from the fact table or will have orphaned foreign keys, using one narrow scan.

    A correct build can only orphan two keys: a supplier code that never has a name, and a creation date outside the
    date dimension.
    """
    has_department = F.col("department_name").isNotNull()
    supplier_counts_df = staged.groupBy("supplier_code").agg(
        F.count_if(~has_department).alias("lost"),
        F.count_if(has_department & ~is_in_calendar(F.col("creation_date"))).alias(
            "undated"
        ),
        F.when(F.count("supplier_name") == 0, F.count_if(has_department)).alias(
            "unnamed"
        ),
    )
    checks = {
        "have no department and are not in the fact": total("lost"),
        f"have a creation_date_key that is not in {DIM_DATE}": total("undated"),
        f"have a supplier_code that is not in {DIM_SUPPLIER}": total(
            "unnamed", F.col("supplier_code").isNotNull()
        ),
    }
    for message, line_count in zip(
        checks, supplier_counts_df.agg(*checks.values()).first()
    ):
        if line_count:
            log.warning("%d line(s) %s", line_count, message)


def _key_checks(tables: Tables) -> DataFrame:
    """Count duplicate primary keys and department names. Tables with the same key columns share a shuffle."""
    unique_keys = [
        *((name, spec.key) for name, spec in SPECS.items()),
        (DIM_DEPARTMENT, ("department_name",)),
    ]
    checks = []
    for key in dict.fromkeys(key for _, key in unique_keys):
        same_key_dfs = (
            tables[name] for name, table_key in unique_keys if table_key == key
        )
        keys_df = union_by_name(
            df.select(F.lit(index).alias("table"), *key)
            for index, df in enumerate(same_key_dfs)
        )
        checks.append(
            check_key(keys_df, keys_df.columns).withColumn(
                "key", F.lit(" and ".join(key))
            )
        )
    return union_by_name(checks)


def enforce_unique_keys(tables: Tables) -> None:
    """Raise ``QualityError`` if any primary key or department name is duplicated."""
    if failed_checks := _key_checks(tables).filter("surplus_rows > 0").collect():
        raise QualityError(
            ", ".join(
                f"{check.surplus_rows} row(s) repeat their {check.key}"
                for check in failed_checks
            )
        )


def _counts(df: DataFrame, **checks: Column) -> DataFrame:
    """Evaluate several count aggregates in one pass and return them as ``(check_name, violations)`` rows."""
    return aggregate_to_rows(
        df,
        (
            record(check_name=F.lit(name), violations=count)
            for name, count in checks.items()
        ),
    )


def _hard_checks(tables: Tables) -> Iterator[DataFrame]:
    """Yield constraint violation counts, to be summed by check name. Reconciliation counts should sum to zero."""
    staged = tables[STAGED]
    fact_df = tables[FACT]
    codes_df = tables[DIM_UNSPSC]
    row_count = F.count("*")

    out_of_period = ~F.col("creation_date").between(REPORTING_START, REPORTING_END)
    yield _counts(tables[RAW], reconciliation=row_count)
    yield _counts(
        staged, reconciliation=-row_count, creation_date_range=F.count_if(out_of_period)
    )
    yield _counts(tables[REJECTED], reconciliation=-row_count)
    if tables.is_stored(SUPERSEDED):
        yield _counts(get_inserted_lines(tables[REVISED]), reconciliation=row_count)
        yield _counts(tables[SUPERSEDED], reconciliation=-row_count)
    yield _counts(staged.join(fact_df, "raw_row_id", "left_anti"), fact_grain=row_count)

    yield _counts(_key_checks(tables), primary_keys=total("surplus_rows"))
    yield _counts(
        fact_df,
        required_columns=F.count_if(
            any_null(["department_key", "creation_date_key", *FLAGS])
        ),
    )

    yield _counts(
        find_dangling_keys(fact_df, dimension_keys(tables)),
        fact_references=total("row_count"),
    )
    yield _counts(
        find_orphan_bridge_rows(tables[BRIDGE], fact_df, codes_df),
        bridge_references=row_count,
    )

    by_family = codes_df.filter(F.col("family_code").isNotNull()).groupBy("family_code")
    title_counts_df = by_family.agg(F.count_distinct("family_title").alias("titles"))
    yield _counts(title_counts_df.filter("titles > 1"), family_titles=row_count)


def _soft_checks(tables: Tables) -> Iterator[DataFrame]:
    """Yield counts of source data anomalies that do not cause a row to be rejected."""
    if tables.is_stored(REVISED):
        repaired_df = get_staged_digests(
            tables[RAW], tables[STAGED], tables[REVISED]
        ).filter("is_repaired")
    else:
        repaired_df = tables[STAGED].join(
            tables[RAW].filter(is_repaired()), "raw_row_id", "left_semi"
        )
    yield _counts(repaired_df, repaired_rows=F.count("*"))
    yield _counts(
        tables[ENRICHED], **{flag: F.count_if(flag) for flag in BOOLEAN_FLAGS}
    )
    yield _counts(tables[RAW], dropped_column=F.count(DROPPED_COLUMN))


def quality_report(tables: Tables) -> DataFrame:
    """Return one row per check with its ``severity``, number of ``violations`` and whether it ``passed``."""
    hard_df = union_by_name(_hard_checks(tables)).withColumn("severity", F.lit("hard"))
    soft_df = union_by_name(_soft_checks(tables)).withColumn("severity", F.lit("soft"))
    violations = F.abs(F.sum("violations"))
    by_check = hard_df.unionByName(soft_df).groupBy("check_name", "severity")
    return by_check.agg(
        violations.alias("violations"), (violations == 0).alias("passed")
    )


def enforce_hard_checks(report_df: DataFrame) -> None:
    """Raise ``QualityError`` if any hard check in the quality report failed."""
    failed_checks = report_df.filter(
        (F.col("severity") == "hard") & ~F.col("passed")
    ).collect()
    if failed_checks:
        raise QualityError(
            ", ".join(
                sorted(
                    f"{check.check_name}: {check.violations}" for check in failed_checks
                )
            )
        )
