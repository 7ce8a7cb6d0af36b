"""Watching arriving lines: daily feed quality, exact duplicates, and alerts against the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.counts import share, total
from tallyhouse.functions.rows import fingerprint
from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans import staging, transform
from tallyhouse.plans.tables import CODES, DIM_DEPARTMENT, DIM_SUPPLIER, STAGED, Tables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.streaming.redeliveries import deduplicate_feed
from tallyhouse.streaming.sinks import AVAILABLE_NOW, KeyedTable, Trigger, start

DAILY_QUALITY = KeyedTable("feed_daily_quality", ["change_day"])
DUPLICATE_GROUPS = KeyedTable("duplicate_sets", ["content"])
ALERTS = "line_alerts"

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

# Maps each referential integrity alert to its key column and reference table.
_REFERENTIAL_CHECKS = {
    "unknown_supplier": ("supplier_code", DIM_SUPPLIER),
    "unknown_department": ("department_name", DIM_DEPARTMENT),
    "unknown_code": ("unspsc_code", CODES),
}


def _start_upsert_query(
    agg_df: DataFrame, store: TableStore, table: KeyedTable, trigger: Trigger
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregate into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> list[TableVersion]:
        return [table.upsert(store, batch_df, batch_id)]

    return start(agg_df, store, table.name, upsert_batch, trigger, output_mode="update")


def watch_daily_quality(
    feed: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain daily message, redelivery, reject and late-arrival counts. Late rows count toward their change date."""
    day = F.col("changed_at").cast("date").alias("change_day")
    is_late = F.col("received_at") > F.col("changed_at") + F.expr(LATENESS_THRESHOLD)
    flagged_df = feed.select(
        "feed_row_id",
        day,
        staging.is_rejected().alias("is_rejected"),
        is_late.alias("is_late"),
    )
    message_count = F.count("feed_row_id")
    rejected_count = F.count_if("is_rejected")
    combined_df = union_by_name(
        [deduplicate_feed(flagged_df), feed.select(day, F.lit(1).alias("deliveries"))]
    )
    metrics_df = combined_df.groupBy("change_day").agg(
        message_count.alias("message_count"),
        (total("deliveries") - message_count).alias("redelivered_count"),
        rejected_count.alias("rejected_count"),
        F.count_if("is_late").alias("late_count"),
        share(rejected_count, message_count).alias("reject_rate"),
    )
    return _start_upsert_query(metrics_df, store, DAILY_QUALITY, trigger)


def watch_duplicates(
    raw: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain groups of raw rows with identical text. The state stores a content hash instead of the full text."""
    groups_df = raw.groupBy(
        fingerprint(*TEXT_COLUMNS).alias("content"), "purchase_order_number"
    ).agg(
        F.min("raw_row_id").alias("first_row_id"),
        F.max("raw_row_id").alias("last_row_id"),
        F.count("*").alias("copy_count"),
    )
    return _start_upsert_query(
        groups_df.filter("copy_count > 1"), store, DUPLICATE_GROUPS, trigger
    )


class LineAlerts:
    """Checks feed lines against a snapshot of the warehouse taken at initialization."""

    def __init__(self, warehouse: Tables):
        def build_lookup(key: str, table: str) -> JoinSide:
            return JoinSide(
                warehouse[table].select(key, F.lit(True).alias(f"has_{key}"))
            )

        self._threshold, *lookups = run_concurrently(
            warehouse.spark,
            partial(transform.outlier_threshold, warehouse[STAGED]),
            *(
                partial(build_lookup, key, table)
                for key, table in _REFERENTIAL_CHECKS.values()
            ),
        )
        self._known = dict(zip(_REFERENTIAL_CHECKS, lookups))

    def raised_by(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per staged feed line and triggered alert. Null values never trigger an alert."""
        conditions = {
            "price_outlier": transform.is_price_outlier(self._threshold),
            "price_inconsistent": transform.own_flags()["price_consistency_flag"],
        }
        for name, (key, _) in _REFERENTIAL_CHECKS.items():
            lookup = self._known[name]
            if not lookup.is_small:
                # Filter a large dimension to the batch's keys first, to avoid shuffling it for every batch.
                lookup = skew_aware_join(
                    lookup.rows,
                    lines_df.select(key).distinct(),
                    [key],
                    spread_by=key,
                    how="left_semi",
                )
            lines_df = skew_aware_join(
                lines_df, lookup, [key], spread_by="feed_row_id", how="left"
            )
            conditions[name] = F.col(key).isNotNull() & F.col(f"has_{key}").isNull()
        alert = F.explode(
            F.array(
                *(F.when(condition, name) for name, condition in conditions.items())
            )
        )
        return lines_df.select(
            "feed_row_id", alert.alias("alert"), "total_price"
        ).filter(F.col("alert").isNotNull())

    def watch_lines(
        self, feed: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Append the alerts for each valid message to the alerts table exactly once."""
        lines_df = staging.stage_valid_lines(feed, ["feed_row_id"]).withColumnRenamed(
            "normalized_unspsc", "unspsc_code"
        )
        join_keys = (key for key, _ in _REFERENTIAL_CHECKS.values())
        alert_input_df = lines_df.select(
            "feed_row_id", "quantity", "unit_price", "total_price", *join_keys
        )

        def append_alerts(batch_df: DataFrame, batch_id: int) -> list[TableVersion]:
            return [store.write_more(ALERTS, self.raised_by(checkpoint(batch_df)))]

        return start(
            deduplicate_feed(alert_input_df), store, ALERTS, append_alerts, trigger
        )
