"""Merge the line feed into a warehouse's staging table. Lines have no natural key, so entire orders are replaced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layout import ORDER_KEY
from tallyhouse.maintenance.deliveries import Delivery, select_staging_columns
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.constraints import any_null
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans import staging
from tallyhouse.plans.revisions import FEED_QUARANTINE, FROM_FEED, REVISED, with_lineage
from tallyhouse.plans.tables import STAGED
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore

MISSING_ORDER_KEY_REASON = "department or order number missing"


def _find_stored_lines(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Return the ids and lineage of stored lines for the incoming orders. Scans only three staging columns."""
    order_keys = incoming.select(*ORDER_KEY).distinct()
    staged_keys = store.read(STAGED).select("raw_row_id", *ORDER_KEY)
    lines = checkpoint(
        sparse_lookup(staged_keys, order_keys, ORDER_KEY, "raw_row_id", "left_semi")
    )
    if REVISED not in store:
        return with_lineage(lines, None)
    return with_lineage(
        lines,
        sparse_lookup(
            store.read(REVISED), lines.select("raw_row_id"), ["raw_row_id"], None
        ),
    )


def _build_merge_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and new lines, flagging each order's latest version as ``is_current``. A version may span batches."""
    new_lines = incoming.select(*stored.columns).join(
        stored.filter(F.col("origin") == FROM_FEED), "row_id", "left_anti"
    )
    lines = checkpoint(
        union_by_name(
            [
                stored.withColumn("is_new", F.lit(False)),
                new_lines.withColumn("is_new", F.lit(True)),
            ]
        )
    )
    latest = lines.groupBy(*ORDER_KEY).agg(F.max("changed_at").alias("latest"))
    return skew_aware_join(lines, latest, ORDER_KEY, "raw_row_id").withColumn(
        "is_current", F.expr("changed_at <=> latest")
    )


def _new_quarantine_entries(store: TableStore, feed: DataFrame) -> DataFrame:
    reason = F.coalesce(staging.reject_reason(), F.lit(MISSING_ORDER_KEY_REASON)).alias(
        "reason"
    )
    entries = (
        feed.filter(staging.is_rejected() | any_null(ORDER_KEY))
        .select("feed_row_id", reason)
        .distinct()
    )
    if FEED_QUARANTINE not in store:
        return entries
    return entries.join(store.read(FEED_QUARANTINE), "feed_row_id", "left_anti")


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge feed rows idempotently. Rows may arrive out of order; an older version never replaces a newer one.

    Any feed version supersedes exported and re-exported lines. Rows that fail validation or lack an order key go to
    the feed quarantine. Shuffle and write volume scale with the size of the feed, not the table.
    """
    store = warehouse.store
    delivery = Delivery(
        warehouse,
        feed.filter(~any_null(ORDER_KEY)).distinct(),
        FROM_FEED,
        "feed_row_id",
    )
    candidates = _build_merge_candidates(
        _find_stored_lines(store, delivery.lines), delivery.lines
    )
    deletes = candidates.filter("NOT is_new AND NOT is_current")
    insert_ids = candidates.filter("is_new AND is_current").select("raw_row_id")
    inserts = skew_aware_join(
        delivery.lines, insert_ids, ["raw_row_id"], None, "left_semi"
    )
    delivery.publish(
        inserts,
        deletes,
        lambda: upsert(
            store, STAGED, "raw_row_id", select_staging_columns(inserts), remove=deletes
        ),
        lambda: store.write_more(FEED_QUARANTINE, _new_quarantine_entries(store, feed)),
    )
