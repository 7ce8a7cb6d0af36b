"""Column expressions for cleaning, repairing and formatting free text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters produced when common UTF-8 lead bytes are incorrectly decoded as Latin-1.
MOJIBAKE_CHARS = "ÃÂâ"
SUSPECT_LATIN1_PATTERN = rf"(?s)^(?=.*?[{MOJIBAKE_CHARS}])[\x00-\xFF]*+\z"
MAX_REPAIR_PASSES = 5

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"\s(?:\s++|(?<! ))"

DISPLAY_WIDTH = 60
_DISPLAY_ESCAPES = {"\n": "\\n", "\r": "\\r", "|": "\\|"}


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Compares bytes, which is cheaper than a regex."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def remove_chars(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters from the text."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), characters, text
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Avoids ``nullif``, where Spark adds a full row copy to evaluate the text once."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def is_suspect(text: Column) -> Column:
    """Check whether the text may be mojibake. Valid accented words can be false positives."""
    return contains_any(text, MOJIBAKE_CHARS)


def _repair_mojibake_once(text: Column) -> Column:
    """Undo one layer of mojibake, returning null if the text is already valid or cannot be repaired."""
    is_suspect_latin1 = text.rlike(SUSPECT_LATIN1_PATTERN)
    return F.when(
        is_suspect_latin1,
        F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string")),
    )


def _repair_passes() -> Column:
    """Return the pass numbers to aggregate over. Nesting the passes would grow the query plan exponentially."""
    return F.sequence(F.lit(1), F.lit(MAX_REPAIR_PASSES))


def is_repairable(text: Column) -> Column:
    """Check whether :func:`repair_mojibake` would change the text."""
    return (
        F.coalesce(is_suspect(text), F.lit(False))
        & _repair_mojibake_once(text).isNotNull()
    )


def repair_outcome(text: Column) -> Column:
    """Return a struct with the ``repaired`` text and the number of successful ``passes``."""

    def build_outcome(repaired: Column, passes: Column) -> Column:
        return F.struct(repaired.alias("repaired"), passes.alias("passes"))

    def apply_repair_pass(acc: Column, pass_number: Column) -> Column:
        decoded = _repair_mojibake_once(acc["repaired"])
        return F.when(decoded.isNull(), acc).otherwise(
            build_outcome(decoded, pass_number)
        )

    return F.aggregate(
        _repair_passes(), build_outcome(text, F.lit(0)), apply_repair_pass
    )


def repair_mojibake(text: Column) -> Column:
    """Undo up to five layers of UTF-8 decoded as Latin-1. Valid or unrecoverable text is returned unchanged."""
    repaired = F.aggregate(
        _repair_passes(),
        text,
        lambda acc, _: F.coalesce(_repair_mojibake_once(acc), acc),
    )
    return F.when(is_suspect(text), repaired).otherwise(text)


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and trim the result. Blank text becomes null."""
    return null_if_empty(F.trim(F.regexp_replace(text, _IRREGULAR_SPACE, " ")))


def is_padded(text: Column) -> Column:
    """Check whether the text has leading or trailing Unicode whitespace."""
    return text.rlike(r"(?Us)^(?:\s|.*+(?<=\s))")


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def split_distinct(text: Column, separator: str) -> Column:
    """Split a space- or newline-delimited list into distinct, non-empty items with surrounding spaces trimmed."""
    trimmed = F.regexp_replace(F.trim(text), f" *{separator} *", separator)
    items = F.split(F.when(text.contains(" "), trimmed).otherwise(text), separator)
    return F.array_distinct(F.array_remove(items, ""))


def normalize_name(name: Column) -> Column:
    """Normalize a name for comparison by keeping only ASCII letters and digits and converting to lowercase."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]+", ""))


def display_safe(text: Column, width: int = DISPLAY_WIDTH) -> Column:
    """Escape text for a single-line table cell, truncating it with an ellipsis if it exceeds ``width``."""
    for character, escape in _DISPLAY_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width - 1), F.lit("…"))
    ).otherwise(text)
