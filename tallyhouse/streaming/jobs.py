"""Entry points that backfill a streaming job from the tables in ``data_dir`` and return its stored output.

Tables and checkpoints are written under ``target``, which defaults to the session's scratch space. Rerunning with the
same target processes only the new files in the input table or ``source``. To consume any other live source, pass its
streaming DataFrame directly to the underlying job function.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.tables import Tables, read_staged_table
from tallyhouse.sources.inputs import EXPORT_FILES, LINE_FEED, RAW
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import ingest, monitors, orders
from tallyhouse.streaming.backfill import ParquetFileSource, backfill


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Validate, land and stage each CSV export as it arrives, and return a per-file ingestion summary."""
    store = TableStore(spark, target)
    backfill(data_dir, EXPORT_FILES, store, ingest.ingest_exports, source)
    return ingest.summarize_ingested_files(store)


def stream_staging(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Clean and deduplicate the feed, quarantine invalid rows, and return one row per message."""
    store = TableStore(spark, target)
    backfill(data_dir, LINE_FEED, store, ingest.stage_feed, source)
    messages_df = union_by_name(
        [store.read(ingest.FEED_STAGED), store.read(ingest.FEED_REJECTED)]
    )
    output_cols = (
        "creation_date",
        "department_name",
        "supplier_code",
        "item_name",
        "quantity",
        "total_price",
    )
    return messages_df.select(
        "feed_row_id",
        F.col("reason").isNotNull().alias("is_rejected"),
        "reason",
        *output_cols
    )


def stream_order_versions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Maintain the current version of every order in the feed."""
    store = TableStore(spark, target)
    backfill(data_dir, LINE_FEED, store, orders.track_orders, source)
    return orders.CURRENT_ORDERS.read(store)


def stream_spend_by_department_quarter(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Maintain spend per department and quarter as the feed adds new orders and replaces exported ones."""
    store = TableStore(spark, target)
    if orders.QUARTERLY_SPEND not in store:
        orders.store_quarterly_spend(store, read_staged_table(spark, data_dir))
    backfill(data_dir, LINE_FEED, store, orders.track_quarterly_spend, source)
    return store.read(orders.QUARTERLY_SPEND).drop("priced_lines")


def stream_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Detect exact duplicate rows as they land, regardless of the delay between copies."""
    store = TableStore(spark, target)
    backfill(data_dir, RAW, store, monitors.watch_duplicates, source)
    groups_df = monitors.DUPLICATE_GROUPS.read(store)
    return groups_df.select(
        "first_row_id", "last_row_id", "copy_count", "purchase_order_number"
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Monitor feed quality by change date: volume, reject rate, redeliveries and late arrivals."""
    store = TableStore(spark, target)
    backfill(data_dir, LINE_FEED, store, monitors.watch_daily_quality, source)
    return monitors.DAILY_QUALITY.read(store)


def stream_line_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Raise alerts for feed lines with outlier or inconsistent prices, or unknown suppliers, departments or codes."""
    store = TableStore(spark, target)
    alerts = monitors.LineAlerts(Tables.at(spark, data_dir))
    backfill(data_dir, LINE_FEED, store, alerts.watch_lines, source)
    return store.read(monitors.ALERTS)
