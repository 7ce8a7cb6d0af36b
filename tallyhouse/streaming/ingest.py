"""Streaming ingestion that lands and stages CSV exports and line feed messages."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.amounts import spend
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans import landing, staging
from tallyhouse.plans.tables import RAW, REJECTED, STAGED
from tallyhouse.plans.warehouse import FILE_REPORT
from tallyhouse.session import run_concurrently, shuffle_partitions
from tallyhouse.sources.csv_files import to_scan_uri, parse_csv_texts
from tallyhouse.sources.scratch import checkpoint_and_measure
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.streaming.redeliveries import deduplicate_feed
from tallyhouse.streaming.sinks import AVAILABLE_NOW, Trigger, list_batch_files, start

FEED_STAGED = "feed_staged"
FEED_REJECTED = "feed_rejected"

# If any file has more records than this, its batch is repartitioned before landing and staging.
LARGE_FILE_RECORDS = 20_000

# Metadata flag for IDs that are file source paths. That source emits no row for empty files, which must be reported.
_IS_PATH = "is_path"


def _route_batch(
    store: TableStore,
    raw: DataFrame,
    raw_count: int,
    keep: list[str],
    staged_table: str,
    rejected_table: str,
) -> list[TableVersion]:
    """Append a batch's rows to the staging or quarantine table, and reconcile the row counts."""
    staged_version, rejected_version = run_concurrently(
        store.spark,
        partial(store.write, staged_table, staging.stage_valid_lines(raw, keep)),
        partial(store.write, rejected_table, staging.rejected_lines(raw, keep)),
    )
    staging.reconcile_row_counts(raw_count, staged_version.rows, rejected_version.rows)
    return [store.appended(staged_version), store.appended(rejected_version)]


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the CSV files arriving in a folder for :func:`ingest_exports`, using each file's path as its ID.

    Each file is read by a single task. Use a batch load for gigabyte-scale exports.
    """
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(folder)
    file_id = F.col("_metadata.file_path").alias("file_id", metadata={_IS_PATH: True})
    return files_df.select(file_id, F.col("content").cast("string").alias("csv_text"))


def ingest_exports(
    files: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Validate, land and stage a stream of ``file_id`` and ``csv_text``. Row IDs are sequential across batches."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> list[TableVersion]:
        records_df = parse_csv_texts(batch_df)
        observation = Observation()
        if files.schema["file_id"].metadata.get(_IS_PATH):
            paths_df = list_batch_files(store, "ingest_exports", batch_id)
            records_df = union_by_name(
                [
                    records_df,
                    paths_df.select(to_scan_uri(F.col("path")).alias("file_id")),
                ]
            )
        report_df = landing.inspect_files(records_df).observe(
            observation, F.max("record_count").alias("largest")
        )
        report_version = store.write(FILE_REPORT, report_df)
        if (observation.get["largest"] or 0) > LARGE_FILE_RECORDS:
            records_df = records_df.repartition(
                shuffle_partitions(store.spark), "file_id", "record_number"
            )
        row_id_offset = store.row_count(RAW) if RAW in store else 0
        raw_version = store.write(
            RAW,
            landing.raw_rows(
                records_df, store.read_version(report_version), row_id_offset
            ),
        )
        routed_versions = _route_batch(
            store,
            store.read_version(raw_version),
            raw_version.rows,
            ["raw_row_id", "file_id"],
            STAGED,
            REJECTED,
        )
        return [
            store.appended(report_version),
            store.appended(raw_version),
            *routed_versions,
        ]

    return start(files, store, "ingest_exports", ingest_batch, trigger)


def summarize_ingested_files(store: TableStore) -> DataFrame:
    """Return each ingested file's status, its raw, staged and rejected row counts, and its total staged spend."""
    row_marker = F.lit(1)
    combined_df = union_by_name(
        [
            store.read(RAW).select("file_id", row_marker.alias("raw_rows")),
            store.read(STAGED).select(
                "file_id", row_marker.alias("staged_rows"), "total_price"
            ),
            store.read(REJECTED).select("file_id", row_marker.alias("rejected_rows")),
        ]
    )
    count_cols = ["raw_rows", "staged_rows", "rejected_rows"]
    totals_df = combined_df.groupBy("file_id").agg(
        *(F.count(name).alias(name) for name in count_cols),
        spend().alias("total_spend"),
    )
    return (
        store.read(FILE_REPORT)
        .select("file_id", "status")
        .join(totals_df, "file_id", "left")
        .fillna(0, count_cols)
    )


def stage_feed(
    feed: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stage or quarantine each feed message exactly once, regardless of redelivery or late arrival."""

    def stage_batch(batch_df: DataFrame, batch_id: int) -> list[TableVersion]:
        messages_df, metrics = checkpoint_and_measure(batch_df, rows=F.count("*"))
        passthrough_cols = ["feed_row_id", "changed_at", "received_at"]
        return _route_batch(
            store,
            messages_df,
            metrics["rows"],
            passthrough_cols,
            FEED_STAGED,
            FEED_REJECTED,
        )

    return start(deduplicate_feed(feed), store, "stage_feed", stage_batch, trigger)
