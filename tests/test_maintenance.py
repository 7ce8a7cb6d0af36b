"""Test that incremental jobs are idempotent and independent of the order in which changes arrive."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.maintenance import corrections, dimensions, fiscal_years, jobs, orders
from tallyhouse.plans import marts
from tallyhouse.plans.jobs import spend_by_fiscal_year
from tallyhouse.plans.revisions import (
    FEED_QUARANTINE,
    REEXPORT_QUARANTINE,
    REVISED,
    with_lineage,
)
from tallyhouse.plans.staging import stage_valid_lines
from tallyhouse.plans.tables import DIM_DEPARTMENT, DIM_SUPPLIER, FACT, REJECTED, STAGED
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.inputs import CORRECTIONS
from tallyhouse.sources.store import TableStore
from tests.support import (
    feed_frame,
    frame,
    line,
    message,
    july_timestamp,
    with_row_ids,
    raw_frame,
    rows,
    rows_moved,
    write_inputs,
)


def staged_warehouse(raw_df, partition=None):
    warehouse = Warehouse(raw_df.sparkSession)
    warehouse.stage(raw_df, partition)
    return warehouse


def correction_log(*edits):
    return [
        {
            "correction_id": n,
            "raw_row_id": row_id,
            "column_name": name,
            "new_value": value,
            "corrected_at": july_timestamp(day),
        }
        for n, (row_id, name, value, day) in enumerate(edits)
    ]


def test_order_merge_handles_split_out_of_order_and_duplicate_messages(spark):
    export_df = raw_frame(
        spark, line(), line(department_name="Roads"), line(purchase_order_number=None)
    )
    warehouse = staged_warehouse(export_df)
    invalid_messages = [
        message(5, 9, quantity="many"),
        message(6, 9, department_name=None),
    ]
    batches = [
        [message(1, day=2)],
        [message(2, day=3), message(2, day=3), *invalid_messages],
        [message(3, day=1)],
        [message(4, day=3), message(2, day=3), *invalid_messages],
    ]
    for batch in batches:
        orders.merge_feed(warehouse, feed_frame(spark, *batch))
    store = warehouse.store
    current_rows = rows(
        with_lineage(store.read(STAGED), store.read(REVISED)), "origin", "row_id"
    )
    assert current_rows == [("export", 2), ("export", 3), ("feed", 2), ("feed", 4)]
    assert rows(store.read(FEED_QUARANTINE)) == [
        (5, "quantity unparseable: many"),
        (6, orders.MISSING_ORDER_KEY_REASON),
    ]


def test_replace_year_does_not_rewrite_other_partitions(spark):
    prior_year_line = line(1, creation_date="6/30/2014")
    warehouse = staged_warehouse(
        raw_frame(spark, prior_year_line, line(2), line(3)), fiscal_years.year_created()
    )
    prior_year_files = {
        file
        for file in warehouse.store.read(STAGED).inputFiles()
        if "2013-2014" in file
    }
    for reexport, quarantined_count, prices in [
        ([line(4), prior_year_line, line("?")], 1, [1, 4])
    ] * 2 + [([], 0, [1])]:
        assert (
            fiscal_years.replace_year(
                warehouse, raw_frame(spark, *reexport), "2014-2015"
            )
            == quarantined_count
        )
        staged_df = warehouse.store.read(STAGED)
        assert [price for (price,) in rows(staged_df, "total_price")] == prices
        assert (
            prior_year_files
            and prior_year_files <= set(staged_df.inputFiles())
            and not warehouse.store.versions[STAGED].patches
        )
        assert warehouse.store.row_count(REEXPORT_QUARANTINE) == quarantined_count


def test_sparse_updates_write_and_shuffle_in_proportion_to_changed_rows(
    spark, as_if_large
):
    ids_df = spark.range(20_000, numPartitions=10).selectExpr(
        "id AS raw_row_id", "string(id) AS purchase_order_number"
    )
    default_columns = {
        name: F.lit(value).cast("string")
        for name, value in line().items()
        if name not in ids_df.columns
    }
    raw_df = ids_df.withColumns(default_columns)
    updated_ids = range(0, 20_000, 1_000)
    warehouse = staged_warehouse(raw_df)
    feed_df = feed_frame(
        spark,
        *(message(n, 1, price=1, purchase_order_number=str(n)) for n in updated_ids),
    )
    corrections_df = frame(
        spark,
        CORRECTIONS,
        correction_log(*((n + 1, "total_price", "2", 1) for n in updated_ids)),
    )
    with rows_moved(spark) as merge_metrics:
        orders.merge_feed(warehouse, feed_df)
    with rows_moved(spark) as replay_metrics:
        corrections.replay_corrections(warehouse, raw_df, corrections_df)
    assert all(
        20 <= metrics["written"] <= 200 and metrics["shuffled"] < 2_000
        for metrics in (merge_metrics, replay_metrics)
    )
    assert rows(warehouse.store.read(STAGED).groupBy("total_price").count()) == [
        (1, 20),
        (2, 20),
        (10, 19_960),
    ]


def test_duplicates_are_numbered_among_valid_lines_using_corrected_values(spark):
    raw_df = raw_frame(
        spark,
        *[line(7, quantity="two")] * 2,
        *[line(10)] * 2,
        line(3),
        line(3, item_name="rak"),
    )
    warehouse = Warehouse(spark)
    warehouse.load_raw(raw_df)
    warehouse.stage(raw_df)
    log = correction_log(
        (2, "quantity", "1", 1), (3, "calcard", "?", 1), (6, "item_name", "rake", 1)
    )
    corrections.replay_corrections(warehouse, raw_df, frame(spark, CORRECTIONS, log))
    warehouse.build()
    flags = rows(
        warehouse.store.read(FACT), "raw_row_id", "is_exact_duplicate", "dup_occurrence"
    )
    assert flags == [(2, False, 1), (4, False, 1), (5, True, 1), (6, True, 2)]


@pytest.mark.parametrize(
    "job, spend", [(jobs.fiscal_year_replace, 99), (jobs.order_upsert, 55)]
)
def test_changes_propagate_to_existing_warehouse_reports(spark, tmp_path, job, spend):
    tables = {
        "po_reexport": with_row_ids([line(99)]),
        "po_line_feed": [message(1, 1, price=55)],
    }
    data_dir = write_inputs(
        tmp_path, raw_purchase_orders=with_row_ids([line(10)]), **tables
    )
    warehouse = Warehouse(spark)
    warehouse.link_raw(data_dir)
    warehouse.build()
    job(spark, data_dir, warehouse.store.folder.uri)
    assert rows(spend_by_fiscal_year(spark, warehouse.store.folder.uri)) == [
        ("2014-2015", spend, 1)
    ]


def test_apply_changes_is_idempotent_and_row_counts_reconcile(spark, tmp_path):
    old_order_fields = {"creation_date": "5/5/2013", "purchase_order_number": "OLD"}
    data_dir = write_inputs(
        tmp_path,
        raw_purchase_orders=with_row_ids(
            [line(1, **old_order_fields, quantity="one"), line(2), line("?")]
        ),
        po_corrections=correction_log(
            (1, "quantity", "1", 1), (2, "item_name", "hoe", 1)
        ),
        po_reexport=with_row_ids([line(3), *[line(4, purchase_order_number="B")] * 2]),
        po_line_feed=[message(1, 2, price=5), message(2, 1, price=6)],
    )
    target = str(tmp_path / "target")
    for _ in range(2):
        lines_df = jobs.warehouse_apply_changes(spark, data_dir, target)
        assert rows(lines_df, "origin", "row_id", "total_price", "dup_occurrence") == [
            ("export", 1, 1, 1),
            ("feed", 1, 5, 1),
            ("reexport", 2, 4, 1),
            ("reexport", 3, 4, 2),
        ]
    warehouse = Warehouse(spark, target)
    warehouse.check(strict=True)
    assert rows(warehouse.sql("FROM marts.v_spend_by_fiscal_year")) == [
        ("2012-2013", 1, 1),
        ("2014-2015", 13, 3),
    ]
    assert rows(
        warehouse.sql("SELECT sum(total_price) FROM staging.purchase_orders")
    ) == [(14,)]


def test_supplier_name_counts_accumulate_across_loads_without_double_counting(spark):
    store = TableStore(spark)
    null_name_line = line(
        supplier_code="11", supplier_name=None, supplier_zip_code="99999"
    )
    dimensions.init_supplier_dimension(
        store, stage_valid_lines(raw_frame(spark, line(), line(), null_name_line))
    )

    def upsert_and_read(*messages):
        dimensions.upsert_suppliers(store, feed_frame(spark, *messages))
        return rows(store.read(DIM_SUPPLIER), "supplier_name", "supplier_zip5")

    rename_messages = [
        message(message_id, 1, supplier_name="Cedar") for message_id in range(3)
    ]
    assert (
        upsert_and_read(*rename_messages[:2])
        == upsert_and_read(*rename_messages[:2])
        == [("Birch Supply", "11111")]
    )
    message_with_name = message(9, 1, supplier_code="11", supplier_name="Fir")
    assert upsert_and_read(rename_messages[2], message_with_name) == [
        ("Cedar", "11111"),
        ("Fir", "99999"),
    ]


def test_department_surrogate_keys_are_stable(spark):
    store = TableStore(spark)
    store.save(
        DIM_DEPARTMENT,
        marts.dim_department(stage_valid_lines(raw_frame(spark, line()))),
    )
    feed_df = feed_frame(
        spark,
        message(1, 1, department_name="Zoo"),
        *[message(2, 1, department_name="Arts")] * 2,
    )
    for is_new in (True, False):
        expected = [
            (1, "Parks", False, 0),
            (2, "Arts", is_new, 1),
            (3, "Zoo", is_new, 1),
        ]
        assert rows(dimensions.append_departments(store, feed_df)) == expected


def test_corrections_move_rows_between_staged_and_rejected_idempotently(spark):
    raw_df = raw_frame(spark, line(quantity="two"), line(), line(calcard="?"), line())
    edits = [
        (1, "quantity", "2", 2),
        (1, "quantity", "9", 1),
        (2, "calcard", None, 1),
        (3, "item_name", "hoe", 1),
    ]
    log = correction_log(*edits)
    warehouse = staged_warehouse(raw_df)
    snapshots = []
    for _ in range(2):
        outcomes_df = corrections.replay_corrections(
            warehouse, raw_df, frame(spark, CORRECTIONS, log)
        )
        snapshots.append(
            [rows(warehouse.store.read(name)) for name in (STAGED, REJECTED)]
        )
    assert snapshots[0] == snapshots[1]
    assert rows(outcomes_df, "raw_row_id", "outcome") == [
        (1, "recovered"),
        (2, "broken"),
        (3, "still_rejected"),
    ]
    assert rows(warehouse.store.read(STAGED), "raw_row_id", "quantity") == [
        (1, 2),
        (4, 1),
    ]
    assert rows(warehouse.store.read(REJECTED), "raw_row_id") == [(2,), (3,)]
