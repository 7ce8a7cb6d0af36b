"""UNSPSC commodity codes: eight digits, two for each of segment, family, class and commodity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import split_distinct

CODE_DIGITS = 8

# Prefix length that identifies each hierarchy level above the commodity.
LEVEL_DIGITS = {"segment": 2, "family": 4, "class": 6}

UNCLASSIFIED = "(unclassified)"


def is_full_code(code: Column) -> Column:
    """Return whether the code is exactly eight ASCII digits."""
    return code.rlike(rf"^\d{{{CODE_DIGITS}}}\z")


def ancestor_code(code: Column, level: str) -> Column:
    """Derive the segment, family or class code from an eight-digit code, returning null for any other input."""
    return F.when(
        is_full_code(code),
        F.rpad(F.substring(code, 1, LEVEL_DIGITS[level]), CODE_DIGITS, "0"),
    )


def listed_codes(code_list: Column) -> Column:
    """Split a newline-delimited list into distinct codes. Codes are trimmed of spaces but not validated."""
    return split_distinct(code_list, "\n")
