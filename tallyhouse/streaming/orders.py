"""Track order versions from a feed whose messages arrive late, split across batches and out of order.

Subtotals are kept in streaming state keyed by order, so a batch touches only its own orders regardless of history size.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.functions.amounts import SPEND, spend
from tallyhouse.functions.dates import is_in_calendar, quarter_label
from tallyhouse.layout import ORDER_KEY
from tallyhouse.operators.constraints import any_null
from tallyhouse.plans import staging
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.streaming.backfill import ParquetFileSource
from tallyhouse.streaming.redeliveries import deduplicate_feed
from tallyhouse.streaming.sinks import AVAILABLE_NOW, KeyedTable, Trigger, start

CURRENT_ORDERS = KeyedTable("current_orders", ORDER_KEY)

QUARTERLY_SPEND = "quarterly_spend"
EXPORT_SUBTOTALS = "export_order_subtotals"

_GROUP = ("department_name", "quarter_label")
_MEASURES = ("total_spend", "line_count", "priced_lines")
_MEASURES_DDL = f"total_spend {SPEND}, line_count long, priced_lines long"

# Versions are timestamp strings, which sort chronologically. The export's version sorts before all others.
_EXPORT_VERSION = ""


def _to_line_subtotals(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each line to a single-line subtotal.

    Lines outside the calendar get an empty quarter label but still count when determining an order's versions.
    """
    creation_date = F.col("creation_date")
    return lines.select(
        *extra_columns,
        *ORDER_KEY,
        "version",
        F.when(is_in_calendar(creation_date), quarter_label(creation_date))
        .otherwise("")
        .alias("quarter_label"),
        F.coalesce("total_price", F.lit(0)).cast(SPEND).alias("total_spend"),
        F.lit(1).cast("long").alias("line_count"),
        F.col("total_price").isNotNull().cast("long").alias("priced_lines"),
    )


def _latest_versions(subtotals: pa.Table) -> pa.Table:
    latest = subtotals.group_by(list(ORDER_KEY), use_threads=False).aggregate(
        [("version", "max")]
    )
    return subtotals.join(
        latest,
        [*ORDER_KEY, "version"],
        [*ORDER_KEY, "version_max"],
        "left semi",
        use_threads=False,
    )


def _feed_subtotals(
    feed: DataFrame, extra_keys: Sequence[str], every_version: bool = True
) -> DataFrame:
    """Deduplicate valid messages with a non-null order key and pre-aggregate them per Arrow batch to avoid hot keys.

    If ``every_version`` is false, versions superseded within the same Arrow batch are dropped.
    """
    lines = staging.stage_valid_lines(
        feed.where(~any_null(ORDER_KEY)), ["feed_row_id", "changed_at"]
    )
    keys = [*ORDER_KEY, *extra_keys]
    version = F.col("changed_at").cast("string")
    messages = deduplicate_feed(
        _to_line_subtotals(lines.withColumn("version", version), "feed_row_id")
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in _MEASURES])
            )
            sums = sums.rename_columns(batch.schema.names)
            yield from (sums if every_version else _latest_versions(sums)).to_batches()

    projected = messages.select(*keys, *_MEASURES)
    return projected.mapInArrow(pre_aggregate, projected.schema)


def _order_summaries(subtotals: DataFrame) -> DataFrame:
    """Return the version count and the first and current versions' subtotals for each order in a batch."""

    def update_order_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        versions = dict(state.get[0]) if state.exists else {}
        for *_, version, amount, lines, priced in (
            row for pdf in pdfs for row in pdf.values.tolist()
        ):
            versions[version] = tuple(
                map(sum, zip(versions.get(version, (0, 0, 0)), (amount, lines, priced)))
            )
        state.update((versions,))
        (first_amount, _, first_priced), (amount, lines, priced) = (
            versions[min(versions)],
            versions[max(versions)],
        )
        summary = {
            "version_count": len(versions),
            "changed_at": max(versions),
            "line_count": lines,
        }
        spends = {
            "total_spend": amount if priced else None,
            "first_spend": first_amount if first_priced else None,
        }
        yield pd.DataFrame([dict(zip(ORDER_KEY, key)) | summary | spends], dtype=object)

    summaries = subtotals.groupBy(*ORDER_KEY).applyInPandasWithState(
        update_order_state,
        "department_name string, purchase_order_number string, version_count long, changed_at string, "
        f"line_count long, total_spend {SPEND}, first_spend {SPEND}",
        f"versions map<string, struct<{_MEASURES_DDL}>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return summaries.withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))


def track_orders(
    feed: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one row per order with its version count, current line count and spend, and first version's spend."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> list[TableVersion]:
        return [CURRENT_ORDERS.upsert(store, batch, batch_id)]

    return start(
        _order_summaries(_feed_subtotals(feed, ["version"])),
        store,
        CURRENT_ORDERS.name,
        upsert_batch,
        trigger,
    )


def _sum_subtotals(subtotals: DataFrame) -> DataFrame:
    """Sum signed subtotals by department and quarter. Spend is null, not 0, if no priced lines remain in a group."""
    priced_lines = F.sum("priced_lines")
    totals = (
        subtotals.where("department_name IS NOT NULL AND quarter_label <> ''")
        .groupBy(*_GROUP)
        .agg(
            F.when(priced_lines > 0, spend("total_spend")).alias("total_spend"),
            F.sum("line_count").alias("line_count"),
            priced_lines.alias("priced_lines"),
        )
    )
    return totals.where("line_count > 0")


def _compute_deltas(subtotals: DataFrame) -> DataFrame:
    """Compute the additions to and retractions from the summary for each order in a batch. Requires update mode.

    The state stores each subtotal with its batch timestamp, which identifies the version that applied before this
    batch and the one that applies now. A native aggregation is used because the Python stateful API holds the state
    of every order that emits no row in memory, and most exported orders never emit one.
    """
    batch_time = F.current_timestamp()
    version = F.col("version")
    entry = F.struct("batch_time", "version", "quarter_label", *_MEASURES)
    orders = (
        subtotals.withColumn("batch_time", batch_time)
        .groupBy(*ORDER_KEY)
        .agg(F.collect_list(entry).alias("seen"))
    )
    prior = F.filter("seen", lambda subtotal: subtotal["batch_time"] != batch_time)
    versioned = orders.withColumns(
        {
            "current": F.array_max("seen.version"),
            "previous": F.array_max(prior["version"]),
        }
    )
    entries = versioned.select(
        "department_name", "current", "previous", F.inline("seen")
    )
    # The summary is initialised from the export, so the export's lines are already counted.
    counted_version = F.when(
        F.col("batch_time") == batch_time, F.lit(_EXPORT_VERSION)
    ).otherwise(F.col("previous"))
    sign = (version == F.col("current")).cast("int") - (
        version == counted_version
    ).cast("int")
    signed_measures = (
        F.when(sign > 0, F.col(name)).otherwise(-F.col(name)).alias(name)
        for name in _MEASURES
    )
    return entries.where(sign != 0).select(*_GROUP, *signed_measures)


def store_quarterly_spend(store: TableStore, staged: DataFrame) -> None:
    """Initialise the summary from an export and store the per-order subtotals that seed the streaming state once."""
    lines = _to_line_subtotals(staged.withColumn("version", F.lit(_EXPORT_VERSION)))
    orders = lines.groupBy(*ORDER_KEY, "version", "quarter_label").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    subtotals = store.write(EXPORT_SUBTOTALS, orders)
    store.publish(
        subtotals,
        store.write(QUARTERLY_SPEND, _sum_subtotals(store.read_version(subtotals))),
    )


def track_quarterly_spend(
    feed: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the summary from :func:`store_quarterly_spend` as the feed adds and replaces orders."""
    (folder,) = store.versions[EXPORT_SUBTOTALS].paths
    exported = ParquetFileSource(store.folder.resolve(folder)).stream(
        store.spark, store.read(EXPORT_SUBTOTALS).schema
    )
    incoming = _feed_subtotals(feed, ["version", "quarter_label"], every_version=False)
    subtotals = incoming.unionByName(exported.where(~any_null(ORDER_KEY)))

    def apply_deltas(batch: DataFrame, batch_id: int) -> list[TableVersion]:
        return [
            store.write(
                QUARTERLY_SPEND,
                _sum_subtotals(store.read(QUARTERLY_SPEND).unionByName(batch)),
            )
        ]

    return start(
        _compute_deltas(subtotals),
        store,
        QUARTERLY_SPEND,
        apply_deltas,
        trigger,
        "update",
    )
