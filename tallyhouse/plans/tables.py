"""Definitions, dependencies and build logic for the warehouse's thirteen tables."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError
from tallyhouse.functions.rows import fingerprint
from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.operators.duplicates import (
    number_duplicates_by_digest,
    number_duplicates,
)
from tallyhouse.operators.joins import JoinSide
from tallyhouse.operators.reshape import repartition_if_small
from tallyhouse.operators.votes import mode_by_key
from tallyhouse.plans import marts, staging, transform
from tallyhouse.plans.revisions import ORIGINS, REVISED, get_staged_digests
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import RAW, read_input
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore

STAGED = "staging_purchase_orders"
REJECTED = "staging_rejected_rows"
CANONICAL_NAMES = "transform_supplier_canonical"
CODES = "transform_unspsc_codes"
ENRICHED = "transform_purchase_orders_enriched"
CLASSIFICATION = "transform_po_classification"
DIM_DATE = "dim_date"
DIM_DEPARTMENT = "dim_department"
DIM_SUPPLIER = "dim_supplier"
DIM_UNSPSC = "dim_unspsc"
FACT = "fact_purchase_orders"
BRIDGE = "bridge_po_classification"

_CORE_COLUMNS = (
    "creation_date",
    "department_name",
    "supplier_code",
    "supplier_name",
    "total_price",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's place in the warehouse. ``inputs`` are the tables it is built from and goes stale with."""

    layer: str
    description: str
    key: tuple[str, ...]
    inputs: tuple[str, ...]
    derive: Callable[["Tables"], DataFrame]


def _not_loaded(tables: "Tables") -> DataFrame:
    raise MissingTableError("no export has been loaded")


def _canonical_names(tables: "Tables") -> DataFrame:
    if tables.is_stored(STAGED):
        return transform.supplier_canonical(tables.supplier_tallies(), weight="votes")
    return transform.supplier_canonical(tables[STAGED])


def _fact(tables: "Tables") -> DataFrame:
    def get_departments() -> DataFrame:
        return (
            tables[DIM_DEPARTMENT]
            if tables.is_stored(DIM_DEPARTMENT)
            else marts.dim_department(tables.outline())
        )

    staged, departments = run_concurrently(
        tables.spark, tables.with_flags, lambda: JoinSide(get_departments())
    )
    return marts.with_department_key(
        marts.select_fact_lines(staged), departments
    ).select(*marts.FACT_COLUMNS)


SPECS = {
    RAW: TableSpec(
        "raw", "The export as it arrived, all text.", ("raw_row_id",), (), _not_loaded
    ),
    STAGED: TableSpec(
        "staging",
        "Accepted lines, typed and cleaned.",
        ("raw_row_id",),
        (RAW,),
        lambda tables: staging.stage_valid_lines(tables[RAW]),
    ),
    REJECTED: TableSpec(
        "staging",
        "Quarantined lines with every reason.",
        ("raw_row_id",),
        (RAW,),
        lambda tables: staging.rejected_lines(tables[RAW]),
    ),
    CANONICAL_NAMES: TableSpec(
        "transform",
        "The commonest name of each supplier code.",
        ("supplier_code",),
        (STAGED,),
        _canonical_names,
    ),
    CODES: TableSpec(
        "transform",
        "Every commodity code in use, with its hierarchy and voted titles.",
        ("unspsc_code",),
        (STAGED,),
        lambda tables: transform.unspsc_codes(tables[STAGED], tables.title_results()),
    ),
    ENRICHED: TableSpec(
        "transform",
        "The quality flags of each accepted line.",
        ("raw_row_id",),
        (RAW, STAGED),
        lambda tables: tables.judge().select("raw_row_id", *transform.FLAGS),
    ),
    CLASSIFICATION: TableSpec(
        "transform",
        "Each accepted line paired with each code on its list.",
        ("raw_row_id", "unspsc_code"),
        (STAGED,),
        lambda tables: transform.po_classification(tables[STAGED]),
    ),
    DIM_DATE: TableSpec(
        "marts",
        "Days with their calendar and fiscal periods.",
        ("date_key",),
        (),
        lambda tables: marts.dim_date(tables.spark),
    ),
    DIM_DEPARTMENT: TableSpec(
        "marts",
        "Buying departments with compact keys.",
        ("department_key",),
        (STAGED,),
        lambda tables: marts.dim_department(tables[STAGED]),
    ),
    DIM_SUPPLIER: TableSpec(
        "marts",
        "Suppliers with canonical name, postcode and centroid.",
        ("supplier_code",),
        (STAGED,),
        lambda tables: marts.dim_supplier(tables[STAGED], tables.supplier_tallies()),
    ),
    DIM_UNSPSC: TableSpec(
        "marts",
        "Commodity codes with one title per family and per segment.",
        ("unspsc_code",),
        (STAGED, CODES),
        lambda tables: marts.dim_unspsc(
            tables[CODES], tables[STAGED], tables.title_results()
        ),
    ),
    FACT: TableSpec(
        "marts",
        "Order lines with dimension keys, measures and quality flags.",
        ("raw_row_id",),
        (STAGED, ENRICHED, DIM_DEPARTMENT),
        _fact,
    ),
    BRIDGE: TableSpec(
        "marts",
        "Each fact line paired with each code on its list.",
        ("raw_row_id", "unspsc_code"),
        (STAGED,),
        lambda tables: marts.bridge_po_classification(tables[STAGED]),
    ),
}


def get_downstream_tables(*names: str) -> set[str]:
    """Return the tables that depend, directly or transitively, on any of the named tables."""
    affected = set(names)
    for name, spec in SPECS.items():
        if affected.intersection(spec.inputs):
            affected.add(name)
    return affected.difference(names)


class Tables:
    """Resolve warehouse tables by name, reading from ``store`` if present and otherwise deriving from their inputs.

    This lets the same report run on a built warehouse or directly on raw rows, where column pruning skips the
    cleaning of unused columns. Derived DataFrames are memoized in a thread-safe way.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame | None = None,
        store: TableStore | None = None,
    ):
        self.spark = spark
        self._store = store
        self._derived: dict[str, DataFrame] = {} if raw is None else {RAW: raw}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str, heavy: bool = False) -> "Tables":
        """The tables of a folder that is either a warehouse or holds ``raw_purchase_orders.parquet``.

        ``heavy`` says that the job does enough work per row to make a small input worth dealing out to all cores.
        """
        store = TableStore(spark, data_dir)
        if RAW in store:
            return cls(spark, store=store)
        raw = read_input(spark, data_dir)
        return cls(spark, raw=repartition_if_small(raw) if heavy else raw)

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from the store rather than derived."""
        return self._store is not None and name in self._store

    def _once(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._derived:
                self._derived[name] = derive()
            return self._derived[name]

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._store.read(name)
            if self.is_stored(name)
            else self._once(name, lambda: SPECS[name].derive(self))
        )

    def outline(self) -> DataFrame:
        """Return the staged columns needed for flags, department keys and warnings, scanning raw rows at most once."""

        def derive() -> DataFrame:
            with_digest = self[RAW].withColumn("content", fingerprint(*TEXT_COLUMNS))
            passthrough = ("raw_row_id", "content")
            return checkpoint(
                staging.stage_valid_lines(with_digest, passthrough).select(
                    *passthrough, *_CORE_COLUMNS
                )
            )

        return self[STAGED] if self.is_stored(STAGED) else self._once("outline", derive)

    def _counted(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an aggregation shared by several tables, checkpointing it once if the staged table is stored."""
        if not self.is_stored(STAGED):
            return aggregate(self[STAGED])
        return self._once(
            aggregate.__name__, lambda: checkpoint(aggregate(self[STAGED]))
        )

    def supplier_tallies(self) -> DataFrame:
        """Return the line count and address per supplier code and name."""
        return self._counted(marts.supplier_tallies)

    def title_results(self) -> DataFrame:
        """Return the most frequent titles per primary code, family and segment."""
        return self._counted(transform.title_results)

    def _copies(self) -> DataFrame:
        """Compute duplicate flags for valid lines. Without revisions, identical rows pass or fail validation together."""
        if self.is_stored(REVISED):
            digests = checkpoint(
                get_staged_digests(self[RAW], self[STAGED], self[REVISED]).drop(
                    "is_repaired"
                )
            )
            origin_rank = F.array_position(F.lit(list(ORIGINS)), F.col("origin"))
            duplicates = number_duplicates_by_digest(
                digests, "raw_row_id", [origin_rank, "row_id"]
            )
        elif self.is_stored(STAGED):
            duplicates = number_duplicates(self[RAW], "raw_row_id", TEXT_COLUMNS)
        else:
            duplicates = number_duplicates_by_digest(
                self.outline().select("raw_row_id", "content"),
                "raw_row_id",
                ["raw_row_id"],
            )
        return transform.duplicate_flags(duplicates)

    def _staged_with(self, flags: DataFrame) -> DataFrame:
        """Return staged lines with sparse flags. Raw rows are joined before cleaning to avoid cleaning them twice."""
        if self.is_stored(STAGED):
            return transform.with_sparse_flags(self[STAGED], flags)
        return staging.stage_valid_lines(
            transform.with_sparse_flags(self[RAW], flags), flags.columns
        )

    def judge(self) -> DataFrame:
        """Return the staged lines with all quality flags recomputed."""
        lines, threshold = run_concurrently(
            self.spark,
            lambda: self._staged_with(self._copies()),
            lambda: transform.outlier_threshold(self.outline()),
        )
        return lines.withColumns(
            {
                **transform.own_flags(),
                "is_price_outlier": transform.is_price_outlier(threshold),
            }
        )

    def with_flags(self) -> DataFrame:
        """Like :meth:`judge`, but reuse the stored duplicate and outlier flags when available."""
        if not self.is_stored(ENRICHED):
            return self.judge()
        flags = (
            self[ENRICHED]
            .filter("is_exact_duplicate OR is_price_outlier")
            .drop(*transform.own_flags())
        )
        return self._staged_with(flags).withColumns(transform.own_flags())

    def lines(self) -> DataFrame:
        """Return the fact lines with their department name, for reports that need no flags.

        Spark broadcasts the stored dimension if its files are small enough, and otherwise handles join skew itself.
        """
        if self.is_stored(FACT):
            return self[FACT].join(self[DIM_DEPARTMENT], "department_key")
        return marts.select_fact_lines(self[STAGED])

    def keyed_lines(self) -> DataFrame:
        """Return the fact lines with all dimension keys, for checks that need no flags."""
        return (
            self[FACT]
            if self.is_stored(FACT)
            else marts.with_department_key(self.lines(), self[DIM_DEPARTMENT])
        )

    def numbered_lines(self) -> DataFrame:
        """Return :meth:`lines` with the two duplicate flags."""
        return (
            self.lines()
            if self.is_stored(FACT)
            else marts.select_fact_lines(self._staged_with(self._copies()))
        )

    def flagged_lines(self) -> DataFrame:
        """Return :meth:`lines` with all quality flags."""
        return (
            self.lines()
            if self.is_stored(FACT)
            else marts.select_fact_lines(self.with_flags())
        )

    def commodity_titles(self) -> DataFrame:
        """Return ``commodity_title`` per ``unspsc_code`` without building the full UNSPSC dimension."""
        return self._titles(
            "unspsc_code", "commodity_title", voted_by="normalized_unspsc"
        )

    def segment_titles(self) -> DataFrame:
        """Return ``segment_title`` per ``segment_code`` without building the full UNSPSC dimension."""
        return self._titles("segment_code", "segment_title", voted_by="segment")

    def _titles(self, code_column: str, title_column: str, voted_by: str) -> DataFrame:
        if self.is_stored(DIM_UNSPSC):
            return self[DIM_UNSPSC].select(code_column, title_column).distinct()
        return mode_by_key(self[STAGED], voted_by, title_column).toDF(
            code_column, title_column
        )


def read_raw_table(
    spark: SparkSession, data_dir: str, heavy: bool = False
) -> DataFrame:
    """Read the raw rows from a warehouse or data directory; see :meth:`Tables.at`."""
    return Tables.at(spark, data_dir, heavy)[RAW]


def read_staged_table(
    spark: SparkSession, data_dir: str, heavy: bool = False
) -> DataFrame:
    """Read the staged lines from a warehouse or data directory; see :meth:`Tables.at`."""
    return Tables.at(spark, data_dir, heavy)[STAGED]
