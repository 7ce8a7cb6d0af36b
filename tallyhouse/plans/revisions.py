"""Change tracking for the staging layer after corrections, re-exports or feed updates.

The raw table is immutable. A line whose text does not come unchanged from a raw row has an entry in ``REVISED``, and
an exported line replaced by a later delivery is listed in ``SUPERSEDED``. Row counts always reconcile: raw rows plus
inserted lines equal staged plus rejected plus superseded rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import fingerprint
from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.membership import KeySets
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.staging import is_repaired

REVISED = "staging_revised_lines"
SUPERSEDED = "staging_superseded_lines"
REEXPORT_QUARANTINE = "reexport_quarantine"
FEED_QUARANTINE = "feed_quarantine"

# These tables are dropped when staging is rebuilt from the raw table.
CHANGE_TABLES = (REVISED, SUPERSEDED, REEXPORT_QUARANTINE, FEED_QUARANTINE)

# Line origins, in the order used to number duplicates.
ORIGINS = FROM_EXPORT, FROM_REEXPORT, FROM_FEED = "export", "reexport", "feed"

REVISION_COLUMNS = (
    "raw_row_id",
    "origin",
    "row_id",
    "changed_at",
    "content",
    "is_repaired",
)


def _lineage_columns(origin: str, row_id_column: str) -> dict[str, Column]:
    changed_at = (
        F.col("changed_at")
        if origin == FROM_FEED
        else F.lit(None).cast("timestamp_ntz")
    )
    return {
        "origin": F.lit(origin),
        "row_id": F.col(row_id_column),
        "changed_at": changed_at,
    }


def with_revision_metadata(df: DataFrame, origin: str, row_id_column: str) -> DataFrame:
    """Add lineage, a content digest and a repair flag to raw-schema rows. Only feed rows have a ``changed_at``."""
    content_columns = {
        "content": fingerprint(*TEXT_COLUMNS),
        "is_repaired": is_repaired(),
    }
    return df.withColumns(_lineage_columns(origin, row_id_column) | content_columns)


def with_lineage(lines: DataFrame, revised: DataFrame | None) -> DataFrame:
    """Add each line's ``origin``, source ``row_id`` and ``changed_at``. Unrevised lines get the export origin."""
    if revised is None:
        return lines.withColumns(_lineage_columns(FROM_EXPORT, "raw_row_id"))
    joined = skew_aware_join(
        lines,
        revised.select("raw_row_id", "origin", "row_id", "changed_at"),
        ["raw_row_id"],
        None,
        "left",
    )
    return joined.fillna({"origin": FROM_EXPORT}).withColumn(
        "row_id", F.coalesce("row_id", "raw_row_id")
    )


def get_inserted_lines(revised: DataFrame) -> DataFrame:
    """Return the revision entries for lines that have no raw row."""
    return revised.filter(F.col("origin") != FROM_EXPORT)


def get_staged_digests(
    raw: DataFrame, staged: DataFrame, revised: DataFrame
) -> DataFrame:
    """Return one row of ``REVISION_COLUMNS`` per currently staged line.

    Digests are computed only for raw rows that are still staged and unrevised.
    """
    ids = union_by_name(
        [staged.select("raw_row_id"), revised.select("raw_row_id", "origin")]
    )
    origin = F.col("origin")
    key_sets = KeySets(
        ids, "raw_row_id", is_staged=origin.isNull(), is_revised=origin.isNotNull()
    )
    unrevised = with_revision_metadata(
        key_sets.mark(raw).filter("is_staged AND NOT is_revised"),
        FROM_EXPORT,
        "raw_row_id",
    )
    return union_by_name(
        df.select(*REVISION_COLUMNS)
        for df in (unrevised, key_sets.mark(revised).filter("is_staged"))
    )
