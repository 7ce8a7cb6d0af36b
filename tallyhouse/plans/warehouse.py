"""Loading, building, resuming and publishing a stored warehouse."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError, ReconciliationError
from tallyhouse.functions.amounts import AMOUNT, spend
from tallyhouse.functions.sql_functions import register_cleaning_functions
from tallyhouse.operators.reshape import labels, repartition_if_small, union_by_name
from tallyhouse.plans import catalog, landing, quality, staging, views
from tallyhouse.plans.revisions import CHANGE_TABLES
from tallyhouse.plans.tables import (
    FACT,
    RAW,
    REJECTED,
    SPECS,
    STAGED,
    Tables,
    get_downstream_tables,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv_records
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)

# The stages at which a build can stop, mapped to the layers built by that point.
STAGES = {
    "staging": ("staging",),
    "transform": ("staging", "transform"),
    "marts": ("staging", "transform", "marts"),
    "all": ("staging", "transform", "marts"),
}

FILE_REPORT = "export_file_report"
QUALITY_REPORT = "data_quality_report"

_DESCRIPTION_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "layer": pa.string(),
        "description": pa.string(),
        "built_in_attempt": pa.int32(),
    }
)


def _validate_stage(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"the stage must be one of {', '.join(STAGES)}, not {stage!r}")
    return stage


class Warehouse:
    """The warehouse in the ``target`` directory, or a new one in the session's scratch space if none is given.

    Replacing a table invalidates its downstream tables in the same step, and :meth:`build` creates any missing
    tables. A full refresh is therefore a load followed by a build, and resuming only needs a build.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.store = TableStore(spark, target)

    @property
    def tables(self) -> Tables:
        """The stored tables, for reports and checks."""
        return Tables(self.spark, store=self.store)

    def load_exports(self, records: DataFrame, strict: bool = False) -> None:
        """Replace the raw layer from CSV records. Invalid files are skipped and reported, or raise if ``strict``."""
        report_version = self.store.write(FILE_REPORT, landing.inspect_files(records))
        file_report = self.store.read_version(report_version)
        expected_count, rows = run_concurrently(
            self.spark,
            partial(landing.report_files, file_report, strict),
            partial(landing.raw_rows, records, file_report),
        )
        raw_version = self.write(RAW, rows)
        if raw_version.rows != expected_count:
            raise ReconciliationError(
                f"{expected_count} records were validated but {raw_version.rows} landed"
            )
        self.publish(raw_version, report_version)

    def load_raw(self, raw: DataFrame) -> None:
        """Replace the raw layer with a copy of already ingested rows."""
        self.publish(self.write(RAW, repartition_if_small(raw)))

    def link_raw(self, data_dir: str) -> None:
        """Point the raw layer at a data directory's raw table without copying it."""
        path = Folder(self.spark, input_path(data_dir, RAW)).uri
        schema = read_input(self.spark, data_dir).schema.jsonValue()
        self.publish(TableVersion(RAW, schema, [path], tags=self._tags(RAW)))

    def stage(self, raw: DataFrame, partition_by: Column | None = None) -> None:
        """Replace the staging and quarantine tables, raising if their row counts do not add up to the raw count.

        Earlier corrections and deliveries are discarded. Staged lines are partitioned on disk by ``partition_by``.
        """
        raw_count, staged_version, rejected_version = run_concurrently(
            self.spark,
            raw.count,
            partial(
                self.write,
                STAGED,
                staging.stage_valid_lines(repartition_if_small(raw)),
                partition_by,
            ),
            partial(self.write, REJECTED, staging.rejected_lines(raw)),
        )
        staging.reconcile_row_counts(
            raw_count, staged_version.rows, rejected_version.rows
        )
        self.publish(staged_version, rejected_version, withdraw=CHANGE_TABLES)

    def build(self, last_stage: str = "all", leave_out: Collection[str] = ()) -> None:
        """Build the tables up to ``last_stage`` that the warehouse lacks, publishing each as it completes."""
        layers = STAGES[_validate_stage(last_stage)]
        skipped = {*leave_out, *get_downstream_tables(*leave_out)}
        self.store.publish(marks={"attempt": self.store.marks.get("attempt", 0) + 1})
        if STAGED not in self.store or REJECTED not in self.store:
            self.stage(self.store.read(RAW))
        missing = {
            name
            for name, spec in SPECS.items()
            if spec.layer in layers and name not in self.store
        } - skipped
        tables = self.tables
        while missing:
            ready = {name for name in missing if missing.isdisjoint(SPECS[name].inputs)}
            run_concurrently(
                self.spark,
                *(partial(self.rebuild, name, tables) for name in sorted(ready)),
            )
            missing -= ready
        self.register()

    def rebuild(self, name: str, tables: Tables) -> DataFrame:
        """Rebuild one table from ``tables``, publish it and return the stored result."""
        checks = (
            [partial(quality.warn_of_fact_gaps, tables.outline())]
            if name == FACT
            else []
        )
        version, *_ = run_concurrently(
            self.spark, lambda: self.write(name, SPECS[name].derive(tables)), *checks
        )
        self.publish(version)
        return self.store.read(name)

    def write(
        self, name: str, rows: DataFrame, partition_by: Column | None = None
    ) -> TableVersion:
        """Write a version of a warehouse table without publishing it."""
        return self.store.write(name, rows, partition_by, **self._tags(name))

    def _tags(self, name: str) -> dict[str, object]:
        spec = SPECS[name]
        attempt = None if name == RAW else self.store.marks.get("attempt")
        return {
            "layer": spec.layer,
            "description": spec.description,
            "built_in_attempt": attempt,
        }

    def publish(
        self,
        *versions: TableVersion,
        withdraw: Collection[str] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Make written table versions visible and invalidate their downstream tables and views."""
        replaced = [version.name for version in versions]
        stale = {*get_downstream_tables(*replaced), *withdraw, QUALITY_REPORT}
        if RAW in replaced:
            stale, marks = {*stale, *CHANGE_TABLES, FILE_REPORT}, {"attempt": 0}
        invalidated = [name for name in (*replaced, *stale) if name in self.store]
        self.store.publish(*versions, withdraw=stale, marks=marks)
        if invalidated:
            for name in (*invalidated, *views.VIEWS):
                self.spark.catalog.dropTempView(name)
            if catalog.is_attached(self.store):
                catalog.sync_tables(self.store, *SPECS.keys() & invalidated)
        for version in versions:
            if version.name in SPECS and version.rows is not None:
                log.info(
                    "%s layer: %s has %d rows",
                    SPECS[version.name].layer,
                    version.name,
                    version.rows,
                )

    def register(self) -> None:
        """Register the stored tables as temporary views, plus the spend views once the star schema is complete.

        If the warehouse is attached to the catalog, its layer-qualified names are refreshed as well.
        """
        if catalog.is_attached(self.store):
            catalog.attach(self.store)
        for name in SPECS.keys() & self.store.versions.keys():
            self.store.read(name).createOrReplaceTempView(name)
        if all(
            name in self.store for name, spec in SPECS.items() if spec.layer == "marts"
        ):
            tables = self.tables
            for name in views.VIEWS:
                views.register_view(tables, name)

    def _complete_tables(self) -> Tables:
        if missing := [name for name in SPECS if name not in self.store]:
            raise MissingTableError(f"the warehouse lacks {', '.join(missing)}")
        return self.tables

    def publish_catalog(self) -> None:
        """Register the four layers, their tables and the spend views in Spark's catalog. Raise on duplicate keys."""
        quality.enforce_unique_keys(self._complete_tables())
        catalog.attach(self.store)

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL in any session, with qualified and unqualified table names and cleaning functions available."""
        self.register()
        if not catalog.is_attached(self.store):
            catalog.attach(self.store)
        register_cleaning_functions(self.spark)
        return self.spark.sql(query)

    def check(self, strict: bool = False) -> DataFrame:
        """Save and return the quality report. If ``strict``, raise on any hard violation after saving."""
        report = self.store.save(
            QUALITY_REPORT, quality.quality_report(self._complete_tables())
        )
        if strict:
            quality.enforce_hard_checks(report)
        return report

    def describe(self) -> DataFrame:
        """List the stored tables with their layer, description and the build attempt that wrote them."""
        versions = (self.store.versions[name] for name in SPECS if name in self.store)
        metadata = pa.Table.from_pylist(
            [{"table_name": v.name, **v.tags} for v in versions], _DESCRIPTION_SCHEMA
        )
        return self.spark.createDataFrame(metadata)

    def inventory(self, names: Sequence[str] = tuple(SPECS)) -> DataFrame:
        """Return each table's current ``row_count`` (0 if it is not published) and ``total_spend``."""
        dfs = [
            labels(self.spark, "table_name", names).withColumn(
                "total_price", F.lit(None).cast(AMOUNT)
            )
        ]
        for name in filter(self.store.__contains__, names):
            price_columns = ["total_price"] if name in (STAGED, FACT) else []
            dfs.append(
                self.store.read(name).select(
                    F.lit(name).alias("table_name"), *price_columns
                )
            )
        count_without_placeholder = (F.count("*") - 1).alias("row_count")
        return (
            union_by_name(dfs)
            .groupBy("table_name")
            .agg(count_without_placeholder, spend().alias("total_spend"))
        )


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_stage: str = "all",
    strict: bool = False,
    identify: Callable[[Column], Column] | None = None,
) -> Warehouse:
    """Replace the warehouse at ``target`` by one built from the CSV exports at ``source``, up to ``last_stage``.

    Rows are numbered in the order of the files' paths, or of the ids that ``identify`` reads from them.
    """
    last_stage = _validate_stage(last_stage)
    warehouse = Warehouse(spark, target)
    warehouse.load_exports(read_csv_records(spark, source, identify), strict)
    warehouse.build(last_stage)
    return warehouse
