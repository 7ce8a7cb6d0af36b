"""Load incremental deliveries into a warehouse's staging layer, replacing the lines they supersede."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans import staging
from tallyhouse.plans.revisions import (
    FROM_EXPORT,
    REVISED,
    REVISION_COLUMNS,
    SUPERSEDED,
    with_revision_metadata,
    with_lineage,
)
from tallyhouse.plans.tables import (
    BRIDGE,
    DIM_DEPARTMENT,
    DIM_SUPPLIER,
    DIM_UNSPSC,
    FACT,
    REJECTED,
    STAGED,
    Tables,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableVersion

_LAST_LINE_ID_KEY = "last_line_id"


class Delivery:
    """The accepted ``lines`` among some raw-shaped rows, staged under ids that the warehouse has never used."""

    def __init__(self, warehouse: Warehouse, rows: DataFrame, origin: str, row_id: str):
        self._warehouse = warehouse
        store = warehouse.store
        existing_ids = union_by_name(
            store.read(name).select("raw_row_id") for name in (STAGED, REJECTED)
        )
        self._last_id = max(
            _last_id(existing_ids), store.marks.get(_LAST_LINE_ID_KEY, 0)
        )
        new_id = F.monotonically_increasing_id() + self._last_id + 1
        rows_with_ids = with_revision_metadata(rows, origin, row_id).withColumn(
            "raw_row_id", new_id
        )
        self.lines = materialize(
            staging.stage_valid_lines(rows_with_ids, REVISION_COLUMNS)
        )

    def publish(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        *write_fns: Callable[[], TableVersion]
    ) -> None:
        """Record which lines were inserted and deleted. ``deletes`` must include each line's origin.

        These records are published atomically with the tables written by ``write_fns``. Tables derived from the old
        lines are invalidated until the next warehouse build.
        """
        store = self._warehouse.store
        superseded_ids = deletes.filter(F.col("origin") == FROM_EXPORT).select(
            "raw_row_id"
        )
        last_id, *versions = run_concurrently(
            store.spark,
            lambda: max(_last_id(self.lines), self._last_id),
            lambda: upsert(
                store,
                REVISED,
                "raw_row_id",
                inserts.select(*REVISION_COLUMNS),
                remove=deletes,
            ),
            lambda: store.write_more(SUPERSEDED, superseded_ids),
            *write_fns,
        )
        self._warehouse.publish(*versions, marks={_LAST_LINE_ID_KEY: last_id})


def _last_id(lines: DataFrame) -> int:
    return lines.agg(F.max("raw_row_id")).first()[0] or 0


def select_staging_columns(lines: DataFrame) -> DataFrame:
    """Drop revision metadata from a delivery's lines to match the staging schema."""
    return lines.drop(*REVISION_COLUMNS[1:])


def trace_fact_lineage(tables: Tables) -> DataFrame:
    """Return each fact row of an updated warehouse with its origin, source row id and dimension attributes.

    The two joins on line id come last so that they share one shuffle.
    """
    lines = tables[FACT]
    for dim_table, join_key, attribute in (
        (DIM_DEPARTMENT, "department_key", "department_name"),
        (DIM_SUPPLIER, "supplier_code", "supplier_name"),
        (DIM_UNSPSC, "unspsc_code", "segment_title"),
    ):
        lines = skew_aware_join(
            lines,
            tables[dim_table].select(join_key, attribute),
            [join_key],
            "raw_row_id",
            "left",
        )
    code_counts = (
        tables[BRIDGE].groupBy("raw_row_id").agg(F.count("*").alias("code_count"))
    )
    return (
        with_lineage(lines, tables[REVISED])
        .join(code_counts, "raw_row_id", "left")
        .select(
            "origin",
            "row_id",
            "department_name",
            "purchase_order_number",
            "supplier_code",
            "supplier_name",
            "unspsc_code",
            "segment_title",
            "creation_date_key",
            "total_price",
            "is_price_outlier",
            "is_exact_duplicate",
            "dup_occurrence",
            F.coalesce("code_count", F.lit(0)).alias("code_count"),
        )
    )
