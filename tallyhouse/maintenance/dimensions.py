"""Update the supplier and department dimensions from the line feed, and build supplier qualification history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans import marts, staging
from tallyhouse.plans.tables import DIM_DEPARTMENT, DIM_SUPPLIER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore

SUPPLIER_TALLIES = "supplier_tallies"
TALLIED_MESSAGES = "supplier_tallied_messages"


def _get_accepted_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``feed_row_id`` and the given staged columns for valid messages, deduplicating redeliveries."""
    return (
        staging.stage_valid_lines(feed, ["feed_row_id"])
        .select("feed_row_id", *columns)
        .distinct()
    )


def init_supplier_dimension(store: TableStore, staged: DataFrame) -> None:
    """Initialize the supplier dimension and store its value counts, so that updates never rescan these lines."""
    counts_version = store.write(SUPPLIER_TALLIES, marts.supplier_tallies(staged))
    dim_version = store.write(
        DIM_SUPPLIER, marts.resolve_suppliers(store.read_version(counts_version))
    )
    store.publish(counts_version, dim_version, withdraw=[TALLIED_MESSAGES])


def upsert_suppliers(store: TableStore, feed: DataFrame) -> None:
    """Add unprocessed messages to the value counts and upsert the affected suppliers, matching a full rebuild."""
    messages = _get_accepted_messages(
        feed, "supplier_code", "supplier_name", *marts.SUPPLIER_ADDRESS
    )
    if TALLIED_MESSAGES in store:
        messages = messages.join(
            store.read(TALLIED_MESSAGES), "feed_row_id", "left_anti"
        )
    messages = checkpoint(messages)
    counts_version, processed_version = run_concurrently(
        store.spark,
        lambda: store.write_more(SUPPLIER_TALLIES, marts.supplier_tallies(messages)),
        lambda: store.write_more(TALLIED_MESSAGES, messages.select("feed_row_id")),
    )
    codes = messages.select("supplier_code").distinct()
    affected = skew_aware_join(
        store.read_version(counts_version),
        codes,
        ["supplier_code"],
        "supplier_name",
        "left_semi",
    )
    resolved = checkpoint(marts.resolve_suppliers(affected))
    store.publish(
        counts_version,
        processed_version,
        upsert(store, DIM_SUPPLIER, "supplier_code", resolved),
    )


def with_change_type(before: DataFrame, after: DataFrame, join_key: str) -> DataFrame:
    """Return ``after`` with a ``change_kind`` column: inserted, updated or unchanged."""
    previous = before.select(join_key, F.struct(*after.columns).alias("earlier"))
    change_type = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == F.struct(*after.columns), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, join_key, "left").select(
        *after.columns, change_type.alias("change_kind")
    )


def append_departments(store: TableStore, feed: DataFrame) -> DataFrame:
    """Append the feed's new departments with the next available surrogate keys. Existing keys never change.

    Returns the dimension with an ``is_new`` flag and a ``feed_lines`` count per department.
    """
    existing = store.read(DIM_DEPARTMENT)
    messages = _get_accepted_messages(feed, "department_name")
    feed_counts, (max_key,) = run_concurrently(
        store.spark,
        lambda: checkpoint(
            messages.groupBy("department_name").agg(F.count("*").alias("feed_lines"))
        ),
        existing.agg(F.coalesce(F.max("department_key"), F.lit(0))).first,
    )
    new_departments = marts.dim_department(
        feed_counts.join(existing, "department_name", "left_anti"), max_key
    )
    store.publish(store.write_more(DIM_DEPARTMENT, new_departments))
    return (
        store.read(DIM_DEPARTMENT)
        .join(feed_counts, "department_name", "left")
        .select(
            *existing.columns,
            (F.col("department_key") > max_key).alias("is_new"),
            F.coalesce("feed_lines", F.lit(0)).alias("feed_lines"),
        )
    )


def build_qualification_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of supplier qualifications; ``valid_to`` is exclusive.

    Each day uses the value from its last line, so the windows process at most one row per supplier per day.
    """
    tracked_col = "supplier_qualifications"
    daily_values = (
        staged.filter(F.col("supplier_code").isNotNull())
        .groupBy("supplier_code", F.col("creation_date").alias("valid_from"))
        .agg(F.max_by(tracked_col, "raw_row_id").alias(tracked_col))
    )
    supplier_window = Window.partitionBy("supplier_code").orderBy("valid_from")
    # Wrap the value in a struct to distinguish an initial null from a missing previous row.
    is_change = (
        ~F.lag(F.struct(tracked_col))
        .over(supplier_window)
        .eqNullSafe(F.struct(tracked_col))
    )
    valid_to = F.lead("valid_from").over(supplier_window)
    return (
        daily_values.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "supplier_code",
            F.row_number().over(supplier_window).alias("version_number"),
            tracked_col,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
