"""The staging layer: each raw line is either typed and cleaned, or quarantined with its reasons.

Everything here looks at one row at a time, so it needs no shuffle and works on streams as well. Whether a row is
accepted is decided by patterns alone, so a query pays for converting only those columns that it reads.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ReconciliationError
from tallyhouse.functions import addresses
from tallyhouse.functions.amounts import is_money, is_number, money_value, number_value
from tallyhouse.functions.dates import date_value, is_date
from tallyhouse.functions.text import (
    collapse_whitespace,
    is_repairable,
    repair_mojibake,
)
from tallyhouse.layout import DROPPED_COLUMN, TEXT_COLUMNS


@dataclass(frozen=True)
class HardRule:
    """A validation rule that rejects a row if a column fails to parse. Nulls pass unless the column is required."""

    column: str
    is_valid: Callable[[Column], Column]
    convert: Callable[[Column], Column]
    required: bool = False
    complaint: str = "unparseable"

    @cached_property
    def value(self) -> Column:
        """The typed value for a row that passes the rule."""
        return self.convert(F.col(self.column))

    @cached_property
    def fails(self) -> Column:
        """Whether the row violates the rule; never null."""
        return F.coalesce(~self.is_valid(F.col(self.column)), F.lit(self.required))

    @cached_property
    def message(self) -> Column:
        """The error message, including the invalid value; null if the row passes."""
        raw_value = F.coalesce(self.column, F.lit("<null>"))
        return F.when(
            self.fails, F.concat(F.lit(f"{self.column} {self.complaint}: "), raw_value)
        )


HARD_RULES = (
    HardRule("creation_date", is_date, date_value, required=True),
    HardRule("purchase_date", is_date, date_value),
    HardRule(
        "calcard",
        is_valid=lambda text: text.isin("YES", "NO"),
        convert=lambda text: text == "YES",
        required=True,
        complaint="not in {YES,NO}",
    ),
    HardRule("quantity", is_number, number_value),
    HardRule("unit_price", is_money, money_value),
    HardRule("total_price", is_money, money_value),
)


@cache
def is_rejected() -> Column:
    """Return whether a raw row violates any hard rule."""
    return reduce(or_, (rule.fails for rule in HARD_RULES))


@cache
def reject_reason() -> Column:
    """Concatenate the error messages of all rules a raw row violates; null if the row is valid."""
    return F.when(
        is_rejected(), F.concat_ws("; ", *(rule.message for rule in HARD_RULES))
    )


def texts_to_repair() -> dict[str, Column]:
    """Return the input expressions for mojibake repair, keyed by column name."""
    return {
        "supplier_name": F.trim("supplier_name"),
        "commodity_title": F.trim("commodity_title"),
        "item_name": F.col("item_name"),
        "item_description": F.col("item_description"),
    }


@cache
def is_repaired() -> Column:
    """Return whether staging repairs mojibake in any column of a raw row."""
    return reduce(or_, map(is_repairable, texts_to_repair().values()))


@cache
def staged_values() -> dict[str, Column]:
    """Map each staged column to its expression over a valid raw row, in export column order.

    Text columns with no specific transformation are trimmed of spaces.
    """
    repaired = {name: repair_mojibake(text) for name, text in texts_to_repair().items()}
    zip_code = F.trim("supplier_zip_code")
    location = F.col("location")
    latitude, longitude = addresses.parse_coordinates(location)
    cleaned = {
        **{rule.column: rule.value for rule in HARD_RULES},
        **repaired,
        **{
            name: collapse_whitespace(repaired[name])
            for name in ("item_name", "item_description")
        },
    }
    replacements = {
        "supplier_zip_code": {
            "supplier_zip_code_raw": zip_code,
            "supplier_zip5": addresses.zip5(zip_code),
            "is_foreign_zip": addresses.is_foreign_zip(zip_code),
        },
        "classification_codes": {
            "classification_codes_raw": F.trim("classification_codes")
        },
        "location": {
            "location_zip": addresses.location_zip(location),
            "location_lat": latitude,
            "location_lon": longitude,
        },
        DROPPED_COLUMN: {},
    }
    expressions: dict[str, Column] = {}
    for name in TEXT_COLUMNS:
        expressions.update(
            replacements.get(name, {name: cleaned.get(name, F.trim(name))})
        )
    return expressions


@cache
def staged_columns(*names: str) -> tuple[Column, ...]:
    """Return aliased expressions that select the named staged columns (all by default) from raw rows."""
    return tuple(staged_values()[name].alias(name) for name in names or staged_values())


def stage_valid_lines(
    raw: DataFrame, keep: Sequence[str] = ("raw_row_id",)
) -> DataFrame:
    """Return the cleaned rows that pass every hard rule, with the ``keep`` columns first and unchanged."""
    return raw.filter(~is_rejected()).select(*keep, *staged_columns())


def rejected_lines(raw: DataFrame, keep: Sequence[str] = ("raw_row_id",)) -> DataFrame:
    """Return invalid rows as quarantine records. ``reject_id`` is a deterministic hash of the row id and reason."""
    rejected = raw.filter(is_rejected()).select(*keep, reject_reason().alias("reason"))
    reject_id = F.md5(F.concat_ws(":", F.col(keep[0]).cast("string"), "reason"))
    return rejected.select(
        reject_id.alias("reject_id"), "*", F.current_timestamp().alias("rejected_at")
    )


def reconcile_row_counts(raw: int, staged_count: int, rejected_count: int) -> None:
    """Raise ``ReconciliationError`` unless the staged and rejected counts add up to the raw count."""
    if raw != staged_count + rejected_count:
        raise ReconciliationError(
            f"{raw} raw rows became {staged_count} staged and {rejected_count} rejected rows"
        )
