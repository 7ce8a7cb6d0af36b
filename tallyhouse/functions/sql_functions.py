"""The four cleaning rules as Spark SQL functions. Spark inlines them, so they cost the same as column expressions."""

from pyspark.sql import SparkSession

from tallyhouse.functions.amounts import (
    AMOUNT,
    MONEY_PATTERN,
    NUMBER_PATTERN,
    PRICE_FORMAT_CHARS,
)
from tallyhouse.functions.text import MAX_REPAIR_PASSES, SUSPECT_LATIN1_PATTERN


def quoted(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_SUSPECT_LATIN1_SQL = quoted(SUSPECT_LATIN1_PATTERN)

# Function name -> (return type, description, SQL body). Each function takes a single ``text`` argument.
CLEANING_FUNCTIONS = {
    "parse_money": (
        AMOUNT,
        "The value of a price such as $1,250.40 or ($8.10); null for any other text.",
        f"""CASE WHEN text RLIKE {quoted(MONEY_PATTERN)} THEN
            if(trim(text) LIKE '(%)', -1, 1) * try_cast(translate(text, {quoted(PRICE_FORMAT_CHARS)}, '') AS {AMOUNT})
        END""",
    ),
    "safe_numeric": (
        AMOUNT,
        "The value of a plain number such as -12.5; null for any other text.",
        f"try_cast(regexp_substr(text, {quoted(NUMBER_PATTERN)}) AS {AMOUNT})",
    ),
    "repair_mojibake": (
        "string",
        f"The text with up to {MAX_REPAIR_PASSES} layers of UTF-8 misread as Latin-1 undone.",
        f"""if(text RLIKE {_SUSPECT_LATIN1_SQL}, aggregate(sequence(1, {MAX_REPAIR_PASSES}), text, (best, pass) -> coalesce(
            CASE WHEN best RLIKE {_SUSPECT_LATIN1_SQL} THEN try_validate_utf8(string(encode(best, 'ISO-8859-1'))) END, best
        )), text)""",
    ),
    "collapse_whitespace": (
        "string",
        "The text trimmed and with each run of ASCII white space as one space; null if nothing is left.",
        r"nullif(trim(regexp_replace(text, '\\s+', ' ')), '')",
    ),
}


def register_cleaning_functions(spark: SparkSession) -> None:
    """Make the rules callable by name in the session's SQL; ``DESCRIBE FUNCTION EXTENDED`` shows what each does."""
    for name, (return_type, description, body) in CLEANING_FUNCTIONS.items():
        signature = (
            f"{name}(text string) RETURNS {return_type} COMMENT {quoted(description)}"
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
