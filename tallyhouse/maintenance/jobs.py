"""Entry points that apply the changes in ``data_dir`` to the tables stored under ``target``.

Tables missing from the target are first built from the export in ``data_dir``. The target defaults to the session's
scratch space. Changing a warehouse's lines invalidates downstream tables; reports compute them on demand until the
next build materializes them again.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.layout import LATEST_FISCAL_YEAR, ORDER_KEY
from tallyhouse.maintenance import (
    corrections,
    deliveries,
    dimensions,
    fiscal_years,
    housekeeping,
    orders,
)
from tallyhouse.plans.quality import enforce_unique_keys
from tallyhouse.plans.revisions import REVISED, with_lineage
from tallyhouse.plans.tables import (
    DIM_DEPARTMENT,
    DIM_SUPPLIER,
    RAW,
    SPECS,
    STAGED,
    Tables,
    read_staged_table,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import CORRECTIONS, LINE_FEED, REEXPORT, read_input
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.backfill import ParquetFileSource, backfill
from tallyhouse.streaming.ingest import FEED_REJECTED, FEED_STAGED, stage_feed


def _create_staged_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    partition: Column | None = None,
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    if RAW not in warehouse.store:
        warehouse.link_raw(data_dir)
    if STAGED not in warehouse.store:
        warehouse.stage(warehouse.store.read(RAW), partition)
    return warehouse


def warehouse_apply_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fiscal_year: str = LATEST_FISCAL_YEAR,
) -> DataFrame:
    """Apply corrections, a re-exported year and the feed, then return the rebuilt fact rows with their lineage."""
    warehouse = _create_staged_warehouse(
        spark, data_dir, target, fiscal_years.year_created()
    )
    warehouse.build()
    corrections.replay_corrections(
        warehouse, warehouse.store.read(RAW), read_input(spark, data_dir, CORRECTIONS)
    )
    fiscal_years.replace_year(
        warehouse, read_input(spark, data_dir, REEXPORT), fiscal_year
    )
    orders.merge_feed(warehouse, read_input(spark, data_dir, LINE_FEED))
    warehouse.build()
    enforce_unique_keys(warehouse.tables)
    return deliveries.trace_fact_lineage(warehouse.tables)


def warehouse_housekeeping(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: ParquetFileSource | None = None,
) -> DataFrame:
    """Load the export, overwrite it with the re-export, backfill the feed, compact, and return a storage report.

    The feed writes to separate tables, so its batches run concurrently with the two builds to avoid idle cores.
    """
    warehouse = Warehouse(spark, target)

    def load_and_reload() -> None:
        for export in (RAW, REEXPORT):
            warehouse.load_raw(read_input(spark, data_dir, export))
            warehouse.build()

    run_concurrently(
        spark,
        load_and_reload,
        lambda: backfill(data_dir, LINE_FEED, warehouse.store, stage_feed, source),
    )
    housekeeping.compact_warehouse(warehouse)
    return housekeeping.build_storage_report(
        warehouse.store, [*SPECS, FEED_STAGED, FEED_REJECTED]
    )


def fiscal_year_replace(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fiscal_year: str = LATEST_FISCAL_YEAR,
) -> DataFrame:
    """Overwrite one fiscal year of staged lines from the re-export, and compare yearly totals before and after."""
    warehouse = _create_staged_warehouse(
        spark, data_dir, target, fiscal_years.year_created()
    )
    before = warehouse.store.read(STAGED)
    fiscal_years.replace_year(
        warehouse, read_input(spark, data_dir, REEXPORT), fiscal_year
    )
    return fiscal_years.compare_years(before, warehouse.store.read(STAGED))


def order_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's new and re-sent orders into the staging table, and return the current lines."""
    warehouse = _create_staged_warehouse(spark, data_dir, target)
    orders.merge_feed(warehouse, read_input(spark, data_dir, LINE_FEED))
    lines = with_lineage(warehouse.store.read(STAGED), warehouse.store.read(REVISED))
    return lines.select(
        "origin", "row_id", *ORDER_KEY, "supplier_code", "creation_date", "total_price"
    )


def dim_supplier_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's suppliers into the supplier dimension, and return each supplier with its change type."""
    store = TableStore(spark, target)
    if dimensions.SUPPLIER_TALLIES not in store:
        dimensions.init_supplier_dimension(store, read_staged_table(spark, data_dir))
    before = store.read(DIM_SUPPLIER)
    dimensions.upsert_suppliers(store, read_input(spark, data_dir, LINE_FEED))
    return dimensions.with_change_type(
        before, store.read(DIM_SUPPLIER), "supplier_code"
    )


def dim_department_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the feed's new departments to the department dimension, preserving existing surrogate keys."""
    store = TableStore(spark, target)
    if DIM_DEPARTMENT not in store:
        store.save(DIM_DEPARTMENT, Tables.at(spark, data_dir)[DIM_DEPARTMENT])
    return dimensions.append_departments(store, read_input(spark, data_dir, LINE_FEED))


def quarantine_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply manual corrections to the staging and quarantine tables, and return each corrected row's outcome."""
    warehouse = _create_staged_warehouse(spark, data_dir, target)
    return corrections.replay_corrections(
        warehouse, warehouse.store.read(RAW), read_input(spark, data_dir, CORRECTIONS)
    )


def supplier_qualification_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the SCD Type 2 table of supplier qualifications."""
    history = dimensions.build_qualification_history(read_staged_table(spark, data_dir))
    return TableStore(spark, target).save("supplier_qualification_history", history)
