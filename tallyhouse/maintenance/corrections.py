"""Apply manual cell-level corrections and restage the affected rows. The raw table is never modified."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans import staging
from tallyhouse.plans.revisions import (
    FROM_EXPORT,
    REVISED,
    REVISION_COLUMNS,
    SUPERSEDED,
    with_revision_metadata,
    get_inserted_lines,
)
from tallyhouse.plans.tables import REJECTED, STAGED
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableVersion

_OUTCOME_COLUMNS = ("creation_date", "department_name", "quantity", "total_price")


def apply_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the raw rows that have corrections, with the latest correction applied to each cell.

    Adds a ``corrected_cells`` count and a ``was_rejected`` flag for rows that failed validation before correction.
    """
    latest_value = F.max_by("new_value", F.struct("corrected_at", "correction_id"))
    edits = (
        corrections.filter(F.col("column_name").isin(*TEXT_COLUMNS))
        .groupBy("raw_row_id", "column_name")
        .agg(latest_value.alias("new_value"))
        .groupBy("raw_row_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("column_name", "new_value"))
            ).alias("edits")
        )
    )
    rows_with_edits = checkpoint(sparse_lookup(raw, edits, ["raw_row_id"], None))
    return rows_with_edits.withColumn("was_rejected", staging.is_rejected()).selectExpr(
        "raw_row_id",
        "size(edits) AS corrected_cells",
        "was_rejected",
        *(
            f"if(map_contains_key(edits, '{name}'), edits['{name}'], `{name}`) AS `{name}`"
            for name in TEXT_COLUMNS
        ),
    )


def _build_quarantine_entries(corrected: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Build quarantine entries for rejected rows, preserving ``rejected_at`` for existing entries."""
    entries = staging.rejected_lines(corrected)
    existing = sparse_lookup(
        quarantine, entries.select("reject_id"), ["reject_id"], None
    )
    joined = entries.join(
        existing.selectExpr("reject_id", "rejected_at AS first_rejected_at"),
        "reject_id",
        "left",
    )
    return joined.withColumn(
        "rejected_at", F.coalesce("first_rejected_at", "rejected_at")
    ).drop("first_rejected_at")


def replay_corrections(
    warehouse: Warehouse, raw: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert each corrected row into staging or quarantine, delete it from the other, and return its outcome.

    ``corrections`` must be the full correction log, not just new entries. Lines superseded by a later delivery are
    not restored. Nothing is published unless row counts reconcile, with every other raw row in exactly one of the two
    tables. Only the corrected rows are shuffled and written.
    """
    store = warehouse.store
    corrected = checkpoint(apply_corrections(raw, corrections))
    to_restage, expected_count = corrected, raw.count()
    if SUPERSEDED in store:
        to_restage = skew_aware_join(
            corrected, store.read(SUPERSEDED), ["raw_row_id"], None, "left_anti"
        )
        expected_count += get_inserted_lines(
            store.read(REVISED)
        ).count() - store.row_count(SUPERSEDED)
    revisions = with_revision_metadata(to_restage, FROM_EXPORT, "raw_row_id").select(
        *REVISION_COLUMNS
    )

    def upsert_and_count(table_name: str, df: DataFrame) -> TableVersion:
        version = upsert(store, table_name, "raw_row_id", df, remove=to_restage)
        return replace(version, rows=store.read_version(version).count())

    staged, rejected, revised = run_concurrently(
        warehouse.spark,
        lambda: upsert_and_count(STAGED, staging.stage_valid_lines(to_restage)),
        lambda: upsert_and_count(
            REJECTED, _build_quarantine_entries(to_restage, store.read(REJECTED))
        ),
        lambda: upsert(store, REVISED, "raw_row_id", revisions),
    )
    staging.reconcile_row_counts(expected_count, staged.rows, rejected.rows)
    warehouse.publish(staged, rejected, revised)
    return _report_outcomes(corrected)


def _report_outcomes(corrected: DataFrame) -> DataFrame:
    was_rejected = F.col("was_rejected")
    is_accepted = F.col("reason").isNull()
    outcome = (
        F.when(was_rejected & is_accepted, "recovered")
        .when(was_rejected, "still_rejected")
        .when(is_accepted, "still_accepted")
        .otherwise("broken")
    )
    values = (
        F.when(is_accepted, staging.staged_values()[name]).alias(name)
        for name in _OUTCOME_COLUMNS
    )
    validated = corrected.withColumn("reason", staging.reject_reason())
    return validated.select(
        "raw_row_id", "corrected_cells", outcome.alias("outcome"), "reason", *values
    )
