"""Test that housekeeping preserves table contents and deletes only files written by the current run."""

from threading import Event

import pytest
from pyspark.errors import PySparkException

from tallyhouse.maintenance import jobs
from tallyhouse.maintenance.housekeeping import compact_warehouse, build_storage_report
from tallyhouse.maintenance.jobs import warehouse_housekeeping
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import LINE_FEED, RAW, REEXPORT, input_path
from tallyhouse.streaming.backfill import ParquetFileSource
from tallyhouse.streaming.jobs import stream_staging
from tests.support import append_input_files, line, message, with_row_ids, rows


def test_housekeeping_retains_only_current_rows_and_stream_resumes(spark, tmp_path):
    append_input_files(tmp_path, RAW, with_row_ids([line(1), line(2), line(3)]))
    append_input_files(tmp_path, REEXPORT, with_row_ids([line(5), line("?")]))
    append_input_files(
        tmp_path,
        LINE_FEED,
        *([message(day, day), message(-day, day, calcard="?")] for day in (1, 2, 3))
    )
    data_dir = str(tmp_path)
    target = str(tmp_path / "target")
    report_df = warehouse_housekeeping(
        spark, data_dir, target, ParquetFileSource(input_path(data_dir, LINE_FEED), 1)
    )
    table_stats = {name: tuple(stats) for name, *stats in report_df.collect()}
    assert len(table_stats) == 15 and all(
        live_rows == stored_rows
        for live_rows, _, stored_rows, _ in table_stats.values()
    )
    assert (table_stats["feed_staged"], table_stats["feed_rejected"]) == (
        (3, 30, 3, 1),
        (3, None, 3, 1),
    )
    assert (table_stats[RAW][:2], table_stats["fact_purchase_orders"][:2]) == (
        (2, None),
        (1, 5),
    )

    assert compact_warehouse(Warehouse(spark, target)).isEmpty()
    append_input_files(tmp_path, LINE_FEED, [message(1, 1), message(4, 4)])
    assert stream_staging(spark, data_dir, target).count() == 7


def test_feed_backfill_runs_concurrently_with_build_and_survives_reload(
    spark, tmp_path, monkeypatch
):
    append_input_files(tmp_path, RAW, with_row_ids([line(1)]))
    append_input_files(tmp_path, REEXPORT, with_row_ids([line(5)]))
    append_input_files(tmp_path, LINE_FEED, [message(1, 1), message(2, 1, calcard="?")])
    backfill_done = Event()
    original_backfill = jobs.backfill
    original_build = Warehouse.build

    def backfill_and_signal(*args):
        original_backfill(*args)
        backfill_done.set()

    def build_after_backfill(warehouse):
        assert backfill_done.wait(120)
        original_build(warehouse)

    monkeypatch.setattr(jobs, "backfill", backfill_and_signal)
    monkeypatch.setattr(Warehouse, "build", build_after_backfill)
    spend = dict(
        rows(warehouse_housekeeping(spark, str(tmp_path)), "table_name", "total_spend")
    )
    assert (spend["feed_staged"], spend["fact_purchase_orders"]) == (10, 5)


def test_compaction_retry_deletes_superseded_and_incomplete_directories(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    store = warehouse.store
    for row_count in (5, 6, 3):
        store.save("numbers", spark.range(row_count))
    store.publish(upsert(store, "numbers", "id", spark.range(2, 4)))
    with pytest.raises(PySparkException):
        store.write("numbers", spark.range(1).selectExpr("1 / id AS id"))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "remove_own", lambda *_: 1 / 0)
        compact_warehouse(warehouse)
    assert rows(Warehouse(spark, str(tmp_path)).store.read("numbers")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    deleted_folders = compact_warehouse(warehouse).filter("freed").collect()
    assert (
        len(deleted_folders) == 6
        and sum(folder.bytes for folder in deleted_folders) > 0
    )
    assert len(list((tmp_path / "numbers").iterdir())) == 1
    assert rows(build_storage_report(store, ["numbers"])) == [
        ("numbers", 4, None, 4, 1)
    ]


def test_compaction_preserves_files_from_other_writers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store.save("numbers", spark.range(1))
    external_files = [
        tmp_path / "numbers" / ("0" * 32) / "part-0.parquet",
        tmp_path / "notes" / "mine" / "todo.txt",
    ]
    for file in external_files:
        file.parent.mkdir(parents=True)
        file.write_text("keep")
    (entry,) = compact_warehouse(warehouse).collect()
    assert entry.folder.endswith("0" * 32) and (
        entry.files,
        entry.bytes,
        entry.freed,
    ) == (1, 4, False)
    assert all(file.exists() for file in external_files)
