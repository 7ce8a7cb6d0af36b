"""Parsing and aggregation of quantities and prices as exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import null_if_empty, remove_chars

AMOUNT = "decimal(20,6)"
SPEND = "decimal(38,6)"

# A line's total may differ from quantity times unit price by one cent plus half a percent.
ABSOLUTE_TOLERANCE = Decimal("0.01")
RELATIVE_TOLERANCE = Decimal("0.005")

# Formatting characters allowed anywhere in a price and stripped before casting.
PRICE_FORMAT_CHARS = "()$,"

# Fast path that covers nearly all prices: a special case of the full pattern that matches in half the time.
_STANDARD_PRICE_PATTERN = r"\$\d[\d,]{0,12}+\.\d\d ?\z"


def _amount_pattern(ignored_pattern: str = "") -> str:
    """Build a regex for a number with an optional minus and fraction, and at most 14 integer digits after rounding.

    Leading and trailing spaces are allowed, and ``ignored_pattern`` may match between any two characters.
    """
    digit, zero, nine, point = (
        f"(?:{symbol}{ignored_pattern})" for symbol in (r"\d", "0", "9", r"\.")
    )
    rounding_overflow = f"{nine}{{14}}+{point}{nine}{{6}}+[5-9]"
    integer_part = rf"(?=\d){zero}*+(?!{rounding_overflow}){digit}{{0,14}}+"
    return rf"^ *+{ignored_pattern}-?+{ignored_pattern}{integer_part}(?:{point}{digit}++)?+ *+\z"


NUMBER_PATTERN = _amount_pattern()
MONEY_PATTERN = (
    f"^(?:{_STANDARD_PRICE_PATTERN}|{_amount_pattern(f'[{PRICE_FORMAT_CHARS}]*+')})"
)


def is_number(text: Column) -> Column:
    """Return whether the text is a plain number, such as ``-12.5``, that fits the ``AMOUNT`` type."""
    return text.rlike(NUMBER_PATTERN)


def is_money(text: Column) -> Column:
    """Return whether the text is a valid amount, ignoring dollar signs, commas and parentheses."""
    return text.rlike(MONEY_PATTERN)


def number_value(text: Column) -> Column:
    """Cast text validated by :func:`is_number` to a decimal, rounded to six places."""
    return text.try_cast(AMOUNT)


def money_value(text: Column) -> Column:
    """Convert text validated by :func:`is_money` to a decimal. Enclosing parentheses negate it, as in accounting."""
    trimmed = F.trim(text)
    amount = number_value(remove_chars(text, PRICE_FORMAT_CHARS))
    return F.when(trimmed.startswith("(") & trimmed.endswith(")"), -amount).otherwise(
        amount
    )


def parse_number(text: Column) -> Column:
    """Parse a plain number, returning null for invalid input."""
    return number_value(null_if_empty(F.regexp_extract(text, NUMBER_PATTERN, 0)))


def parse_money(text: Column) -> Column:
    """Parse a price such as ``$1,250.40`` or ``($8.10)``, returning null for invalid input."""
    return F.when(is_money(text), money_value(text))


def is_price_inconsistent(
    quantity: Column, unit_price: Column, total: Column
) -> Column:
    """Return whether ``quantity * unit_price`` differs from the total beyond the tolerance; false if any is null.

    The exact product of two amounts needs 40 digits but Spark's maximum precision is 38, so one factor is downcast
    first. If neither fits the narrower type, their product exceeds any possible total.
    """
    narrow_type = "decimal(14,6)"
    product = F.coalesce(
        quantity.try_cast(narrow_type) * unit_price,
        quantity * unit_price.try_cast(narrow_type),
    )
    tolerance = F.abs(total) * F.lit(RELATIVE_TOLERANCE) + F.lit(ABSOLUTE_TOLERANCE)
    is_complete = quantity.isNotNull() & unit_price.isNotNull() & total.isNotNull()
    return F.coalesce(F.abs(product - total) > tolerance, is_complete)


def spend(amount: Column | str = "total_price") -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(SPEND)


def sum_or_zero(amount: Column | str = "total_price") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(spend(amount), F.lit(0).cast(SPEND))


def spend_and_line_aggs() -> tuple[Column, Column]:
    """Return aggregates for ``total_spend`` (net of credits, including duplicates) and ``line_count``."""
    return spend().alias("total_spend"), F.count("*").alias("line_count")


def spend_and_line_rollup_aggs() -> tuple[Column, Column]:
    """Return aggregates that roll up :func:`spend_and_line_aggs` results to a coarser grain."""
    return spend("total_spend").alias("total_spend"), F.sum("line_count").alias(
        "line_count"
    )
