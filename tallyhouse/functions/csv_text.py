"""Lossless splitting of CSV text into records and fields.

Spark's CSV reader skips blank lines, drops the byte order mark and rewrites line breaks inside quotes. The raw layer
and validation both need these preserved, so exports are split with these expressions instead. Every double quote
opens or closes a quoted section. All quantifiers are possessive, so matching is linear with no backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'


def split_records(text: Column) -> Column:
    """Split text into records without their LF or CRLF endings. An unclosed quote extends to the end of the text."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def count_physical_lines(record: Column) -> Column:
    """Count the physical lines that the record spans."""
    return F.octet_length(record) - F.octet_length(F.replace(record, F.lit("\n"))) + 1


def ends_inside_quotes(record: Column) -> Column:
    """Return whether the record is truncated inside a quoted field."""
    return ~record.rlike(r'^(?:[^"]++|"[^"]*+")*+\z')


def has_field_count(record: Column, num_fields: int) -> Column:
    """Return whether the record has exactly ``num_fields`` complete fields."""
    return record.rlike(
        rf"^(?:{_FIELD_PATTERN},){{{num_fields - 1}}}+{_FIELD_PATTERN}\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into field values. An empty field becomes null if unquoted, or an empty string if quoted.

    A field is unquoted only if it starts and ends with a quote. Otherwise, its quotes are treated as literals.
    """

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unquoted).when(
            field != "", field
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
        ),
        parse_field,
    )
