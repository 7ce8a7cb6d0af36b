"""Streaming fault-tolerance tests: out-of-order data, duplicates across batches, and a crash after publishing."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import build_query
from tallyhouse.sources.inputs import EXPORT_FILES, LINE_FEED, RAW, SCHEMAS, input_path
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import ingest, jobs, sinks
from tallyhouse.streaming.backfill import ParquetFileSource
from tallyhouse.streaming.orders import (
    QUARTERLY_SPEND,
    store_quarterly_spend,
    track_quarterly_spend,
)
from tallyhouse.streaming.sinks import KeyedTable
from tests.awkward import make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_as_sql,
    csv_text,
    append_input_files,
    line,
    message,
    with_row_ids,
    rows,
    rows_moved,
    precompute_checks,
    staged_frame,
    write_inputs,
)

SOURCES = {
    "stream_csv_ingest": EXPORT_FILES,
    "stream_duplicate_groups": RAW,
    "stream_staging": LINE_FEED,
    "stream_order_versions": LINE_FEED,
    "stream_spend_by_department_quarter": LINE_FEED,
    "stream_daily_quality": LINE_FEED,
    "stream_line_alerts": LINE_FEED,
}


class CrashingStore(TableStore):
    """Table store that fails after publishing the first batch, before Spark commits it to the checkpoint."""

    def publish(self, *versions, **options):
        super().publish(*versions, **options)
        if 0 in options.get("marks", {}).values():
            raise OSError("power cut")


@pytest.fixture(scope="module")
def after_bad_deliveries(request, spark, tmp_path_factory):
    tables = make_edge_case_tables(seed=1)
    full_data_dir = write_inputs(tmp_path_factory.mktemp("complete"), **tables)
    data_dirs = {name: tmp_path_factory.mktemp("arriving") for name in SOURCES}

    def check_recovery(name):
        source = SOURCES[name]
        data_dir = data_dirs[name]
        job = getattr(jobs, name)
        shuffled_records = random.Random(1).sample(tables[source], len(tables[source]))
        if source != RAW:
            append_input_files(data_dir, RAW, tables[RAW])
        append_input_files(data_dir, source, shuffled_records[::2])
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, str(data_dir), str(data_dir / "target"))
        append_input_files(data_dir, source, shuffled_records[1::2])
        assert_same_as_sql(
            job(spark, str(data_dir), str(data_dir / "target")),
            full_data_dir,
            build_query(name),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "TableStore", CrashingStore)
        return precompute_checks(request, check_recovery)


@pytest.mark.parametrize("name", SOURCES)
def test_result_matches_sql_after_out_of_order_data_batch_replay_and_late_file(
    after_bad_deliveries, name
):
    after_bad_deliveries[name].result()


@pytest.mark.parametrize("files", [1, 2, 3])
def test_rerun_processes_new_files_and_matches_fresh_run(spark, tmp_path, files):
    data_dir = str(tmp_path)
    target = str(tmp_path / "target")
    append_input_files(
        tmp_path, LINE_FEED, *([message(row_id, 1)] for row_id in range(files))
    )
    assert jobs.stream_staging(spark, data_dir, target).count() == files
    append_input_files(
        tmp_path, LINE_FEED, [message(8, 2), message(9, 2), message(0, 1)]
    )
    os.utime(f"{input_path(data_dir, LINE_FEED)}/{files}.parquet", (10**9, 10**9))
    rerun_rows = rows(jobs.stream_staging(spark, data_dir, target))
    assert len(rerun_rows) == files + 2 and rerun_rows == rows(
        jobs.stream_staging(spark, data_dir)
    )


def test_backfill_runs_in_batches_compacts_files_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 3)
    append_input_files(
        tmp_path,
        LINE_FEED,
        *([message(day, day), message(0, 1)] for day in range(1, 7)),
    )
    target = str(tmp_path / "target")
    source = ParquetFileSource(input_path(str(tmp_path), LINE_FEED), files_per_batch=2)
    for _ in range(2):
        assert jobs.stream_staging(spark, str(tmp_path), target, source).count() == 7
    store = TableStore(spark, target)
    assert (
        store.marks == {"stage_feed": 2}
        and len(store.read(ingest.FEED_STAGED).inputFiles()) == 1
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_order_versions, jobs.stream_spend_by_department_quarter]
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path_factory, job):
    def measure_incremental_batch(order_count):
        data_dir = tmp_path_factory.mktemp("history")
        orders = [{"purchase_order_number": str(n)} for n in range(order_count)]
        append_input_files(
            data_dir, RAW, with_row_ids(line(**order) for order in orders)
        )
        append_input_files(
            data_dir,
            LINE_FEED,
            [message(n, 1, **order) for n, order in enumerate(orders)],
        )
        job(spark, str(data_dir), str(data_dir / "target"))
        append_input_files(data_dir, LINE_FEED, [message(-1, 2, **orders[0])])
        with rows_moved(spark) as metrics:
            job(spark, str(data_dir), str(data_dir / "target"))
        return metrics

    small_metrics = measure_incremental_batch(100)
    large_metrics = measure_incremental_batch(1000)
    assert small_metrics == large_metrics and 0 < large_metrics["read"] < 10


def test_quarterly_spend_updates_each_batch_using_only_native_state_operators(
    spark, tmp_path
):
    store = TableStore(spark)
    q2_fields = {"creation_date": "5/5/2014"}
    store_quarterly_spend(
        store,
        staged_frame(
            spark, line(1), line(2, **q2_fields), line(100, purchase_order_number="B")
        ),
    )
    batches = [
        ([message(1, 2, price=4), message(2, 3, price=8)], [("2014-Q3", 108, 2)]),
        ([message(3, 1, price=16), message(2, 3, price=8)], [("2014-Q3", 108, 2)]),
        (
            [message(4, 3, price=32, **q2_fields)],
            [("2014-Q2", 32, 1), ("2014-Q3", 108, 2)],
        ),
        (
            [message(5, 4, total_price=None, **q2_fields)],
            [("2014-Q2", None, 1), ("2014-Q3", 100, 1)],
        ),
    ]
    for messages, expected in batches:
        append_input_files(tmp_path, LINE_FEED, messages)
        feed_df = ParquetFileSource(input_path(str(tmp_path), LINE_FEED)).stream(
            spark, SCHEMAS[LINE_FEED]
        )
        query = track_quarterly_spend(feed_df, store)
        query.awaitTermination()
        assert (
            rows(
                store.read(QUARTERLY_SPEND),
                "quarter_label",
                "total_spend",
                "line_count",
            )
            == expected
        )
        assert {
            operator.operatorName for operator in query.lastProgress.stateOperators
        } == {"dedupe", "stateStoreSave"}


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    store = TableStore(spark)
    for name, lines in {
        "monday.csv": [line(), line("?")],
        "tuesday.csv": [line(5)],
    }.items():
        (tmp_path / name).write_bytes(csv_text(lines).encode())
        ingest.ingest_exports(
            ingest.read_export_stream(spark, str(tmp_path)), store
        ).awaitTermination()
    assert rows(ingest.summarize_ingested_files(store).drop("file_id")) == [
        ("ok", 1, 1, 0, 5),
        ("ok", 2, 1, 1, 10),
    ]
    assert rows(store.read(RAW), "raw_row_id") == [(1,), (2,), (3,)]


def test_empty_file_is_reported_with_or_without_other_files_in_batch(spark, tmp_path):
    store = TableStore(spark)
    (tmp_path / "full é.csv").write_bytes(csv_text([line()]).encode())
    for name in ("empty one.csv", "empty two.csv"):
        (tmp_path / name).touch()
        ingest.ingest_exports(
            ingest.read_export_stream(spark, str(tmp_path)), store
        ).awaitTermination()
    assert rows(ingest.summarize_ingested_files(store), "status", "raw_rows") == [
        ("bad_header", 0),
        ("bad_header", 0),
        ("ok", 1),
    ]


def test_large_export_is_ingested_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "LARGE_FILE_RECORDS", 10)
    (tmp_path / "large.csv").write_bytes(csv_text(map(line, range(1, 41))).encode())
    store = TableStore(spark)
    ingest.ingest_exports(
        ingest.read_export_stream(spark, str(tmp_path)), store
    ).awaitTermination()
    assert rows(store.read(RAW), "raw_row_id", "total_price") == [
        (row_id, str(row_id)) for row_id in range(1, 41)
    ]
    assert len(store.read(RAW).inputFiles()) > 1


def test_repeated_messages_are_deduplicated_before_reaching_state_store(
    spark, tmp_path
):
    pq.write_table(
        arrow_table(LINE_FEED, [message(1, 1)] * 3000 + [message(2, 1)]),
        tmp_path / "feed.parquet",
    )
    store = TableStore(spark)
    query = ingest.stage_feed(
        spark.readStream.schema(SCHEMAS[LINE_FEED]).parquet(str(tmp_path)), store
    )
    query.awaitTermination()
    assert rows(store.read(ingest.FEED_STAGED), "feed_row_id") == [(1,), (2,)]
    (operator,) = query.recentProgress[0].stateOperators
    assert (
        operator.customMetrics["numDroppedDuplicateRows"] == 0
        and "rocksdbPutCount" in operator.customMetrics
    )


def test_keyed_table_compaction_preserves_rows(spark):
    store = TableStore(spark)
    table = KeyedTable("latest", ["key"], compact_after=3)
    for batch_id, updates in enumerate(
        [[(1, "a"), (2, "a")], [(2, None)], [(3, "c")], [(3, "d")]]
    ):
        store.publish(
            table.upsert(
                store, spark.createDataFrame(updates, "key int, value string"), batch_id
            )
        )
    assert rows(table.read(store)) == [(1, "a"), (2, None), (3, "d")]
    assert len(store.versions["latest"].paths) == 2
