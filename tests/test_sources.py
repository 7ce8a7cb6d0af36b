"""Tests for CSV reading, table storage and incremental table updates."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.plans import export, landing
from tallyhouse.session import temporary_settings
from tallyhouse.sources import changes, scratch
from tallyhouse.sources.csv_files import read_csv_records
from tallyhouse.sources.inputs import EXPORT_FILES
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.unpacking import unpack_exports
from tests.awkward import make_edge_case_tables
from tests.support import HEADER, csv_text, frame, line, rows, rows_moved

LINES = [
    line(),
    line(item_name="", item_description=' say "hi",\r\nthen \\ é\n' * 40),
    line(item_name="N/A"),
] * 3


def file_name(uri):
    return F.substring_index(uri, "/", -1)


@pytest.mark.parametrize("piece_bytes", [10**6, 301, 7])
def test_exports_land_verbatim_for_any_split_size(spark, tmp_path, piece_bytes):
    (tmp_path / "b two.csv").write_bytes(csv_text(LINES).removesuffix("\r\n").encode())
    (tmp_path / "a.csv").write_bytes(csv_text(LINES[:2], "\n").encode())
    records_df = read_csv_records(spark, str(tmp_path), piece_bytes=piece_bytes)
    file_report_df = landing.inspect_files(records_df)
    assert rows(file_report_df, "status", "record_count") == [("ok", 2), ("ok", 9)]
    raw_df = landing.raw_rows(records_df, file_report_df)
    expected = [
        (row_id, *(record[name] for name in TEXT_COLUMNS))
        for row_id, record in enumerate(LINES[:2] + LINES, 1)
    ]
    assert rows(raw_df.drop("file_id")) == expected


@pytest.mark.parametrize("piece_bytes", [10**6, 500])
def test_inspect_files_classifies_malformed_files(spark, tmp_path, piece_bytes):
    valid_csv = csv_text([line()]).encode()
    cases = {
        "empty": (b"", "bad_header", None, None),
        "marked": (b"\xef\xbb\xbf" + valid_csv, "bad_header", None, None),
        "lower": (valid_csv.lower(), "bad_header", None, None),
        "swapped": (
            valid_csv.replace(b"Class,Class Title", b"Class Title,Class"),
            "bad_header",
            None,
            None,
        ),
        "short": (valid_csv.replace(b",Location", b""), "bad_header", None, None),
        "cut": (valid_csv + b'x\r\na,"b\r\n', "open_quote", None, None),
        "stray": (
            valid_csv + b'5" pipe\r\n' + b"a,b\r\n" * 400,
            "open_quote",
            None,
            None,
        ),
        "blank": (valid_csv + b"\r\n", "bad_width", 2, 1),
        "latin": (valid_csv.replace(b"rake", b"r\xe2teau"), "bad_encoding", 1, 0),
        "alone": (HEADER.encode(), "ok", 0, 0),
        "quoted": (('"' + HEADER.replace(",", '","') + '"\n').encode(), "ok", 0, 0),
    }
    for name, (content, *_) in cases.items():
        (tmp_path / name).write_bytes(content)
    file_report_df = landing.inspect_files(
        read_csv_records(spark, str(tmp_path), file_name, piece_bytes)
    )
    expected = sorted((name, *result) for name, (_, *result) in cases.items())
    assert (
        rows(file_report_df, "file_id", "status", "record_count", "bad_width_count")
        == expected
    )


def test_preserves_quotes_inside_unquoted_fields(spark, tmp_path):
    item_names = ['pipe 5" x 3" long', '"big" pipe', 'pipe "big"']
    (tmp_path / "a.csv").write_bytes(
        csv_text([line(item_name="{}")] * 3).format(*item_names).encode()
    )
    records_df = read_csv_records(spark, str(tmp_path))
    raw_df = landing.raw_rows(records_df, landing.inspect_files(records_df))
    assert rows(raw_df, "raw_row_id", "item_name") == [*enumerate(item_names, 1)]


def test_split_reads_use_session_file_system_and_match_whole_file_reads(
    spark, tmp_path
):
    valid_csv = csv_text(LINES).encode()
    contents = [
        valid_csv,
        valid_csv[:-1],
        valid_csv[:-2],
        b"\xef\xbb\xbf" + valid_csv,
        b"\xef\xbb\xbf" + valid_csv[:-2],
        b"\n" * 400,
    ]
    for index, content in enumerate([*contents, b'Date,"Order\r\n' + b"a,b\r\n" * 400]):
        (tmp_path / f"{index}.csv").write_bytes(content)
    settings = {
        "fs.viewfs.mounttable.exports.link./in": tmp_path.as_uri(),
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with temporary_settings(spark, settings):
        whole_df, split_df = (
            read_csv_records(spark, "viewfs://exports/in", file_name, size)
            for size in (10**6, 300)
        )
        assert rows(landing.inspect_files(split_df)) == rows(
            landing.inspect_files(whole_df)
        )
        assert rows(split_df.filter("file_id < '6'")) == rows(
            whole_df.filter("file_id < '6'")
        )


def test_unpacked_files_match_source_csv_text(spark, tmp_path):
    files = make_edge_case_tables()[EXPORT_FILES]
    unpack_exports(frame(spark, EXPORT_FILES, files), str(tmp_path / "new folder"))
    actual = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "new folder").iterdir()
    }
    assert actual == {
        f"{file['file_id']}.csv": file["csv_text"] or "" for file in files
    }


def test_writes_are_invisible_until_published_and_reads_are_snapshot_isolated(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    snapshot_df = store.save("numbers", spark.range(2))
    pending_version = store.write("numbers", spark.range(5))
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 2
    store.publish(pending_version)
    assert (
        snapshot_df.count(),
        TableStore(spark, str(tmp_path)).row_count("numbers"),
    ) == (2, 5)
    (unused_path,) = store.unused_folders("numbers")
    assert spark.read.parquet(unused_path).count() == 2


def test_stale_writer_conflicts_until_refreshed(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("b", spark.range(1))
    second_writer.refresh()
    second_writer.save("b", spark.range(1))
    assert set(second_writer.versions) == {"a", "b"}


def test_append_requires_matching_columns_and_unpublished_table_is_unreadable(spark):
    store = TableStore(spark)
    for _ in range(2):
        store.publish(store.write_more("numbers", spark.range(3)))
    assert store.row_count("numbers") == store.read("numbers").count() == 6
    with pytest.raises(ValueError, match="columns"):
        store.write_more("numbers", spark.range(3).toDF("other"))
    store.publish(withdraw=["numbers"])
    with pytest.raises(LookupError):
        store.read("numbers")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " x ",
        "a\r",
        "a\r\nb",
        "\n",
        '"',
        '""',
        '"a"',
        '\\"',
        "a,b",
    ]
    values += ["#c", "\ufeffz", "é😀", "null"]
    df = spark.createDataFrame(
        [(value, value) for value in values], "first string, last string"
    )
    assert rows(export.write_and_reread(df, str(tmp_path / "texts"), "csv")) == rows(df)


def test_upsert_writes_only_changed_rows_until_patches_are_compacted(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(changes, "MAX_PATCHES", 3)
    store, expected = TableStore(spark), dict.fromkeys(range(40), "old")
    before_df = store.save(
        "items", spark.range(40, numPartitions=4).withColumn("label", F.lit("old"))
    )
    steps = [
        ([3, 99], [], 1),
        ([4, 3], [99, 15], 2),
        ([], [], 2),
        ([15], [], 3),
        ([5], [4], 0),
    ]
    for step, (upsert_keys, delete_keys, patch_count) in enumerate(steps):
        changes_df = spark.createDataFrame(
            [(key, str(step)) for key in upsert_keys + delete_keys],
            "id long, label string",
        )
        store.publish(
            changes.upsert(
                store,
                "items",
                "id",
                changes_df.filter(F.col("id").isin(upsert_keys)),
                remove=changes_df,
            )
        )
        expected = {
            key: label for key, label in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, str(step))
        after_df = TableStore(spark, store.folder.uri).read("items")
        assert (
            rows(after_df) == sorted(expected.items())
            and len(store.versions["items"].patches) == patch_count
        )
        assert (set(before_df.inputFiles()) <= set(after_df.inputFiles())) == (
            patch_count > 0
        )


def test_patched_table_with_many_deletes_is_scanned_once_without_shuffle(
    spark, as_if_large
):
    store = TableStore(spark)
    store.save("numbers", spark.range(1000))
    store.publish(
        changes.upsert(
            store,
            "numbers",
            "id",
            spark.range(0, 1000, 10),
            remove=spark.range(0, 1000, 2),
        )
    )
    patched_df = store.read("numbers")
    with rows_moved(spark) as metrics:
        assert rows(patched_df) == [
            (key,) for key in range(1000) if key % 2 or key % 10 == 0
        ]
    assert (metrics["read"], metrics["shuffled"]) == (1100, 0)


def test_skewed_partitions_are_read_as_one_table(spark):
    store = TableStore(spark)
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS text"
    )
    store.publish(store.write("texts", df, F.expr("least(id, 3)")))
    assert rows(store.read("texts")) == rows(df)


def test_compaction_preserves_rows_and_reduces_file_count(spark):
    store = TableStore(spark)
    before_df = store.save("numbers", spark.range(40, numPartitions=8))
    store.publish(changes.compact(store, store.versions["numbers"]))
    assert (
        rows(store.read("numbers")) == rows(before_df)
        and len(store.read("numbers").inputFiles()) == 1
    )


def test_replace_partition_replaces_rows_by_key_in_unpartitioned_table(spark):
    store = TableStore(spark)
    before_df = store.save("numbers", spark.range(4))
    store.publish(
        changes.replace_partition(
            store, "numbers", "id", F.expr("string(id % 2)"), "1", spark.range(7, 8)
        )
    )
    after_df = store.read("numbers")
    assert rows(after_df) == [(0,), (2,), (7,)] and set(before_df.inputFiles()) <= set(
        after_df.inputFiles()
    )


def test_store_loads_latest_manifest_after_each_publish(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for step in range(10):
        store.publish(marks={"step": step})
        assert TableStore(spark, str(tmp_path)).marks == {"step": step}


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert scratch.scratch_folder(spark, "any").startswith(f"file:{checkpoint_dir}/")


def session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        scratch.shared_folder(session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(session_without_checkpoint_dir("yarn"))
