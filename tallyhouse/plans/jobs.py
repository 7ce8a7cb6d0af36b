"""Entry points that build, check, export and query the warehouse.

Each reads the tables in ``data_dir``. Those that store something do so under ``target``, or in the session's
scratch space if none is given.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import QualityError
from tallyhouse.functions.dates import is_in_calendar
from tallyhouse.operators.constraints import find_orphan_rows
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans import catalog, cleaning, export, landing, marts, quality
from tallyhouse.plans.tables import (
    BRIDGE,
    CANONICAL_NAMES,
    CLASSIFICATION,
    CODES,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_SUPPLIER,
    DIM_UNSPSC,
    ENRICHED,
    FACT,
    RAW,
    REJECTED,
    SPECS,
    STAGED,
    Tables,
    read_raw_table,
)
from tallyhouse.plans.views import register_view
from tallyhouse.plans.warehouse import FILE_REPORT, Warehouse, build_warehouse
from tallyhouse.sources.csv_files import read_csv_records, parse_csv_texts
from tallyhouse.sources.inputs import EXPORT_FILES, REEXPORT, read_input
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.unpacking import unpack_exports, unpacked_file_id

log = logging.getLogger(__name__)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    last_stage: str = "all",
) -> DataFrame:
    """Build the warehouse from the CSV exports, up to ``last_stage``, and list its tables with rows and spend."""
    source = unpack_exports(read_input(spark, data_dir, EXPORT_FILES))
    return build_warehouse(
        spark, source, target, last_stage, identify=unpacked_file_id
    ).inventory()


def warehouse_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload a warehouse from the re-export, and return the published row counts after each of three runs.

    Run 1 builds from the original export, run 2 loads and stages the new one, and run 3 builds the downstream tables.
    """
    warehouse = Warehouse(spark, target)
    table_names = [name for name in SPECS if name != DIM_DATE]
    row_counts = []
    for run_number, (source, last_stage) in enumerate(
        [(RAW, "all"), (REEXPORT, "staging"), (None, "all")], start=1
    ):
        if source:
            warehouse.load_raw(read_input(spark, data_dir, source))
        warehouse.build(last_stage)
        row_counts.append(
            warehouse.inventory(table_names).select(
                F.lit(run_number).alias("run_number"), "table_name", "row_count"
            )
        )
    return union_by_name(row_counts)


def warehouse_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate an interrupted build and a restart, and report which attempt wrote each table.

    The first attempt stops in the worst case: the fact table's files are written but not published. The second
    resumes from persisted state only.
    """
    interrupted = Warehouse(spark, target)
    interrupted.link_raw(data_dir)
    interrupted.build(leave_out=[FACT, BRIDGE])
    interrupted.write(FACT, interrupted.tables[FACT])

    restarted = Warehouse(spark, interrupted.store.folder.uri)
    restarted.build()
    attempts_df = restarted.describe().select("table_name", "built_in_attempt")
    return restarted.inventory([name for name in SPECS if name != RAW]).join(
        attempts_df, "table_name"
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse, publish it for SQL as four described layers, and list what is found under those names."""
    warehouse = Warehouse(spark, target)
    warehouse.load_raw(read_input(spark, data_dir))
    warehouse.build()
    warehouse.publish_catalog()
    return catalog.describe_catalog(spark)


def data_quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the warehouse and store its quality report; if ``strict``, fail on any hard violation."""
    warehouse = Warehouse(spark, target)
    warehouse.link_raw(data_dir)
    warehouse.build()
    return warehouse.check(strict)


def marts_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as CSV and Parquet, and return read-back statistics per table and format."""
    return export.export_tables(
        Tables.at(spark, data_dir, heavy=True),
        target or scratch_folder(spark, "export"),
    )


def csv_file_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the header and record structure of each export. The stored report includes any mismatched headers."""
    records = parse_csv_texts(read_input(spark, data_dir, EXPORT_FILES))
    report_df = TableStore(spark, target).save(
        FILE_REPORT, landing.inspect_files(records)
    )
    landing.report_files(report_df)
    return report_df.select("file_id", "status", "record_count", "bad_width_count")


def csv_raw_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the unmodified records of all valid exports, adding sequential row IDs."""
    source = unpack_exports(read_input(spark, data_dir, EXPORT_FILES))
    warehouse = Warehouse(spark, target)
    warehouse.load_exports(read_csv_records(spark, source, identify=unpacked_file_id))
    return warehouse.store.read(RAW)


def staging_purchase_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the staging and quarantine tables, provided row counts reconcile, and return the accepted lines."""
    warehouse = Warehouse(spark, target)
    warehouse.stage(read_raw_table(spark, data_dir))
    return warehouse.store.read(STAGED)


def staging_rejected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the quarantine table and return each rejected row's ID with all its rejection reasons."""
    return (
        Warehouse(spark, target)
        .rebuild(REJECTED, Tables.at(spark, data_dir))
        .select("raw_row_id", "reason")
    )


def transform_supplier_canonical(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the table that maps each supplier code to its most frequent name."""
    return Warehouse(spark, target).rebuild(CANONICAL_NAMES, Tables.at(spark, data_dir))


def transform_unspsc_codes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the table of UNSPSC codes with their hierarchy and most frequent titles."""
    return Warehouse(spark, target).rebuild(CODES, Tables.at(spark, data_dir))


def transform_purchase_orders_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the table of data quality flags, recomputing the outlier threshold."""
    return Warehouse(spark, target).rebuild(ENRICHED, Tables.at(spark, data_dir))


def transform_po_classification(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the table that maps accepted lines to their classification codes."""
    return Warehouse(spark, target).rebuild(CLASSIFICATION, Tables.at(spark, data_dir))


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the calendar, and report how many accepted lines were created outside it."""
    tables = Tables.at(spark, data_dir)
    out_of_range_count = (
        tables[STAGED].filter(~is_in_calendar(F.col("creation_date"))).count()
    )
    log.log(
        logging.WARNING if out_of_range_count else logging.INFO,
        "%d line(s) were created outside the calendar",
        out_of_range_count,
    )
    return Warehouse(spark, target).rebuild(DIM_DATE, tables)


def dim_department(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the department dimension, with surrogate keys starting at 1."""
    return Warehouse(spark, target).rebuild(DIM_DEPARTMENT, Tables.at(spark, data_dir))


def dim_supplier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the supplier dimension."""
    return Warehouse(spark, target).rebuild(DIM_SUPPLIER, Tables.at(spark, data_dir))


def dim_unspsc(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the UNSPSC commodity code dimension."""
    return Warehouse(spark, target).rebuild(DIM_UNSPSC, Tables.at(spark, data_dir))


def fact_purchase_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the fact table, logging warnings for lines without a department and for orphaned foreign keys."""
    return Warehouse(spark, target).rebuild(
        FACT, Tables.at(spark, data_dir, heavy=True)
    )


def bridge_po_classification(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the bridge table between fact rows and their codes, publishing it only if it has no orphan rows."""
    tables = Tables.at(spark, data_dir)
    warehouse = Warehouse(spark, target)
    bridge_version = warehouse.write(
        BRIDGE, marts.bridge_po_classification(tables[STAGED])
    )
    orphans_df = quality.find_orphan_bridge_rows(
        warehouse.store.read_version(bridge_version), tables.lines(), tables[CODES]
    )
    if orphan_count := orphans_df.count():
        raise QualityError(
            f"{orphan_count} bridge rows lack their fact line or their code"
        )
    warehouse.publish(bridge_version)
    return warehouse.store.read(BRIDGE)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact row and foreign key that has no matching dimension row."""
    tables = Tables.at(spark, data_dir)
    return find_orphan_rows(
        tables.keyed_lines(), "raw_row_id", quality.dimension_keys(tables)
    )


def spend_by_department_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of spend and line count by department and calendar quarter."""
    return register_view(Tables.at(spark, data_dir), "v_spend_by_department_quarter")


def spend_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of spend and line count by fiscal year."""
    return register_view(Tables.at(spark, data_dir), "v_spend_by_fiscal_year")


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of all known suppliers ordered by spend, with line and distinct order counts."""
    return register_view(Tables.at(spark, data_dir), "v_top_suppliers")


def spend_by_acquisition_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of spend and share of total spend by acquisition method."""
    return register_view(Tables.at(spark, data_dir), "v_spend_by_acquisition_method")


def spend_by_unspsc_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of spend by UNSPSC segment, with unclassified lines grouped separately."""
    return register_view(Tables.at(spark, data_dir), "v_spend_by_unspsc_segment")


def sql_cleaning_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four cleaning rules as SQL functions, and profile their effect on each raw text column."""
    return cleaning.profile_cleaning_rules(read_raw_table(spark, data_dir, heavy=True))


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's quantity and prices as decimals, and count its parse failures."""
    return cleaning.parse_amounts(read_raw_table(spark, data_dir))


def mojibake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text values that appear incorrectly decoded, and repair them where possible."""
    return cleaning.repair_texts(read_raw_table(spark, data_dir))


def item_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the encoding and collapse whitespace in each raw row's item name and description."""
    return cleaning.clean_item_texts(read_raw_table(spark, data_dir))


def zip_location_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's ZIP code, flag foreign ones, and split the location into ZIP code and coordinates."""
    return cleaning.split_addresses(read_raw_table(spark, data_dir))
