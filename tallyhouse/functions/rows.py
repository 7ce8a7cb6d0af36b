"""Row-level expressions over multiple columns."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def record(**fields: Column | str) -> Column:
    """Build a struct with the given field names."""
    columns = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in fields.items()
    }
    return F.struct(*(column.alias(name) for name, column in columns.items()))


@cache
def fingerprint(*columns: str) -> Column:
    """Hash the columns with SHA-256 so that row comparisons shuffle only a 32-byte digest.

    Values are delimited by the byte 0xFF and nulls are encoded as 0xFE. Neither occurs in UTF-8, so null is distinct
    from an empty string and value boundaries are unambiguous.
    """
    separator = F.lit(b"\xff")
    null_marker = F.lit(b"\xfe")
    values = (
        F.coalesce(named(name).cast("string").cast("binary"), null_marker)
        for name in columns
    )
    return F.unhex(
        F.sha2(
            F.concat(*(part for value in values for part in (value, separator))), 256
        )
    )
