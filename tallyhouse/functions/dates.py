"""Expressions for parsing source dates and deriving calendar and fiscal periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.layout import CALENDAR_END, CALENDAR_START, FISCAL_START_MONTH

_DAY_OF_ANY_YEAR = (
    r"(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1\d|2[0-8])"  # days 1-28 of any month
    r"|(?:0?[13-9]|1[0-2])/(?:29|30)"  # days 29-30 of any month except February
    r"|(?:0?[13578]|1[02])/31"  # months with 31 days
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"0?2/29/(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"


def is_date(text: Column) -> Column:
    """Return whether the text is a valid Gregorian date in strict ``M/D/YYYY`` format."""
    return text.rlike(rf"^(?:(?:{_DAY_OF_ANY_YEAR})/(?!0000)\d{{4}}|{_LEAP_DAY})\z")


def date_value(text: Column) -> Column:
    """Convert text validated by :func:`is_date` to a date.

    Moving the year to the front and casting is faster than parsing with a format pattern, and does not depend on
    the session's time parser policy.
    """
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat(F.substring_index(text, "/", -1), F.lit("-"), month_day).try_cast(
        "date"
    )


def parse_date(text: Column) -> Column:
    """Parse an ``M/D/YYYY`` date, returning null for invalid input such as February 30 or a value with a time."""
    return F.when(is_date(text), date_value(text))


def fiscal_year(date: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the date's fiscal year label, such as ``2013-2014``."""
    start_year = F.year(F.add_months(date, 1 - start_month))
    return F.concat(
        start_year.cast("string"), F.lit("-"), (start_year + 1).cast("string")
    )


def fiscal_quarter(date: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the date's fiscal quarter, from 1 to 4."""
    return F.quarter(F.add_months(date, 1 - start_month))


def quarter_label(date: Column) -> Column:
    """Return the date's calendar quarter label, such as ``2013-Q3``."""
    return F.concat(
        F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string")
    )


def is_in_calendar(date: Column) -> Column:
    """Return whether the date is within the range of the date dimension."""
    return date.between(CALENDAR_START, CALENDAR_END)


def is_implausible_purchase(purchase_date: Column, creation_date: Column) -> Column:
    """Return whether the purchase date is before ``CALENDAR_START`` or over a year after creation; false if null."""
    return F.coalesce(
        (purchase_date < CALENDAR_START)
        | (purchase_date > F.add_months(creation_date, 12)),
        F.lit(False),
    )
