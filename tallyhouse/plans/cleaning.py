"""Apply individual cleaning steps to all raw rows, including rejected ones, so each can be reviewed in isolation."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.counts import total
from tallyhouse.functions.rows import record
from tallyhouse.functions.sql_functions import (
    CLEANING_FUNCTIONS,
    register_cleaning_functions,
)
from tallyhouse.functions.text import is_suspect, repair_outcome
from tallyhouse.layout import TEXT_COLUMNS
from tallyhouse.plans.staging import (
    HARD_RULES,
    staged_columns,
    staged_values,
    texts_to_repair,
)
from tallyhouse.profiling.columns import cells

_AMOUNT_COLUMNS = ("quantity", "unit_price", "total_price")
_ITEM_TEXT_COLUMNS = ("item_name", "item_description")
_ADDRESS_COLUMNS = (
    "supplier_zip_code_raw",
    "supplier_zip5",
    "is_foreign_zip",
    "location_zip",
    "location_lat",
    "location_lon",
)


def parse_amounts(raw_df: DataFrame) -> DataFrame:
    """Parse quantity, unit price and total price as decimals, and count the parse failures in each row."""
    rules = [rule for rule in HARD_RULES if rule.column in _AMOUNT_COLUMNS]
    amounts = (F.when(~rule.fails, rule.value).alias(rule.column) for rule in rules)
    failed_count = reduce(add, (rule.fails.cast("int") for rule in rules))
    return raw_df.select("raw_row_id", *amounts, failed_count.alias("failed_count"))


def repair_texts(raw_df: DataFrame) -> DataFrame:
    """Return one row per suspected mojibake value, with the repaired text, pass count and ``still_suspect`` flag."""
    text_columns = texts_to_repair()
    cell_structs = F.array(
        *(
            record(column_name=F.lit(name), text=text)
            for name, text in text_columns.items()
        )
    )
    return (
        raw_df.filter(reduce(or_, map(is_suspect, text_columns.values())))
        .select("raw_row_id", F.inline(cell_structs))
        .filter(is_suspect(F.col("text")))
        .withColumn("outcome", repair_outcome(F.col("text")))
        .select(
            "raw_row_id",
            "column_name",
            "outcome.*",
            is_suspect(F.col("outcome.repaired")).alias("still_suspect"),
        )
    )


def clean_item_texts(raw_df: DataFrame) -> DataFrame:
    """Clean item names and descriptions using the staging rules, and flag rows where either changed."""
    cleaned_df = raw_df.withColumns(
        {f"clean_{name}": staged_values()[name] for name in _ITEM_TEXT_COLUMNS}
    )
    was_changed = reduce(
        or_,
        (
            ~F.col(name).eqNullSafe(F.col(f"clean_{name}"))
            for name in _ITEM_TEXT_COLUMNS
        ),
    )
    return cleaned_df.select(
        "raw_row_id",
        *(F.col(f"clean_{name}").alias(name) for name in _ITEM_TEXT_COLUMNS),
        was_changed.alias("was_changed"),
    )


def split_addresses(raw_df: DataFrame) -> DataFrame:
    """Return the staged supplier ZIP code columns, and the location split into ZIP code and coordinates."""
    return raw_df.select("raw_row_id", *staged_columns(*_ADDRESS_COLUMNS))


def _rule_metrics(rule_name: str, returns_string: bool) -> Column:
    """Build a struct of aggregates comparing the ``value`` column with the rule's output, in column ``rule_name``."""
    value, result = F.col("value"), F.col(rule_name)
    return record(
        rule_name=F.lit(rule_name),
        result_count=F.count(result),
        lost_count=F.count(value) - F.count(result),
        result_sum=F.lit(None) if returns_string else sum_or_zero(result),
        changed_count=F.count_if(result != value) if returns_string else F.lit(None),
        result_length=total(F.length(result)) if returns_string else F.lit(None),
    )


def profile_cleaning_rules(raw_df: DataFrame) -> DataFrame:
    """Profile the effect of each SQL cleaning function on each text column in a single scan."""
    register_cleaning_functions(raw_df.sparkSession)
    rule_exprs = ", ".join(f"{rule}(value) AS {rule}" for rule in CLEANING_FUNCTIONS)
    results_df = raw_df.sparkSession.sql(
        f"SELECT column_name, value, {rule_exprs} FROM {{cells}}",
        cells=cells(raw_df, TEXT_COLUMNS),
    )
    metrics = F.array(
        *(
            _rule_metrics(rule, return_type == "string")
            for rule, (return_type, *_) in CLEANING_FUNCTIONS.items()
        )
    )
    metrics_df = (
        results_df.groupBy("column_name")
        .agg(metrics.alias("effects"))
        .select("column_name", F.inline("effects"))
    )
    return metrics_df.select("rule_name", *metrics_df.drop("rule_name").columns)
