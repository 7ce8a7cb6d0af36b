"""Overwrite one fiscal year of a warehouse's staged lines from a re-export."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import fiscal_year
from tallyhouse.maintenance.deliveries import Delivery, select_staging_columns
from tallyhouse.operators.reshape import repartition_if_small, union_by_name
from tallyhouse.plans import staging
from tallyhouse.plans.revisions import (
    FROM_REEXPORT,
    REEXPORT_QUARANTINE,
    REVISED,
    with_lineage,
)
from tallyhouse.plans.tables import STAGED
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.changes import replace_partition

log = logging.getLogger(__name__)


def year_created() -> Column:
    """Return a staged line's fiscal year. Partitioning by it lets a year be replaced as a single directory."""
    return fiscal_year(F.col("creation_date"))


def replace_year(warehouse: Warehouse, reexport: DataFrame, year: str) -> int:
    """Overwrite one fiscal year with the re-export's valid lines for that year, and quarantine its rejected rows.

    Other years are not rewritten. Returns the number of valid lines that were skipped because they belong to
    other years.
    """
    store = warehouse.store
    in_year = year_created() == year
    delivery = Delivery(
        warehouse, repartition_if_small(reexport), FROM_REEXPORT, "raw_row_id"
    )
    inserts = delivery.lines.filter(in_year)
    replaced_ids = store.read(STAGED).filter(in_year).select("raw_row_id")
    delivery.publish(
        inserts,
        with_lineage(replaced_ids, store.read(REVISED) if REVISED in store else None),
        lambda: replace_partition(
            store,
            STAGED,
            "raw_row_id",
            year_created(),
            year,
            select_staging_columns(inserts),
        ),
        lambda: store.write(REEXPORT_QUARANTINE, staging.rejected_lines(reexport)),
    )
    if skipped_count := delivery.lines.filter(~in_year).count():
        log.warning(
            "%d re-exported line(s) were not created in %s and were not loaded",
            skipped_count,
            year,
        )
    return skipped_count


def compare_years(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare line counts and spend per fiscal year between two versions of the table."""
    sides = {"before": before, "after": after}
    combined = union_by_name(
        lines.withColumn("side", F.lit(side)) for side, lines in sides.items()
    )
    return combined.groupBy(year_created().alias("fiscal_year")).agg(
        *(F.count_if(F.col("side") == side).alias(f"lines_{side}") for side in sides),
        *(
            sum_or_zero(F.when(F.col("side") == side, F.col("total_price"))).alias(
                f"spend_{side}"
            )
            for side in sides
        ),
    )
