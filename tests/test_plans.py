"""Test the physical plan properties that jobs rely on to scale to large data."""

import re

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.operators.reshape import repartition_if_small
from tallyhouse.plans.staging import HARD_RULES
from tallyhouse.plans.tables import BRIDGE, FACT, REJECTED, STAGED, Tables
from tallyhouse.session import temporary_settings
from tallyhouse.sources.csv_files import read_csv_records
from tests.support import csv_text, line, with_row_ids, rows, rows_moved, write_inputs


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [STAGED, REJECTED, BRIDGE, FACT])
def test_wide_tables_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        r"\bExchange|Python|Arrow", get_initial_plan(Tables.at(spark, sample_dir)[name])
    )


def test_flagging_shuffles_only_candidate_rows_without_broadcasts(
    spark, sample_dir, as_if_large
):
    lines_df = Tables.at(spark, sample_dir).flagged_lines()
    with rows_moved(spark) as metrics:
        actual = lines_df.collect()
    assert (
        sum(row.is_exact_duplicate for row in actual)
        <= metrics["shuffled"]
        < 0.06 * len(actual)
    )


def test_fact_table_side_inputs_share_one_scan(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_purchase_orders=with_row_ids([line(), line()])
    )
    tables = Tables.at(spark, data_dir)
    raw_path = tmp_path / "raw_purchase_orders.parquet"
    tables.outline()
    original_bytes = raw_path.read_bytes()
    raw_path.write_bytes(b"any further scan fails")
    fact_df = tables[FACT]
    raw_path.write_bytes(original_bytes)
    assert get_initial_plan(fact_df).count("FileScan") == 1 and rows(
        fact_df, "dup_occurrence"
    ) == [(1,), (2,)]


def test_view_prunes_unused_columns_and_cleaning_expressions(spark, sample_dir, capsys):
    discover_jobs()["spend_by_fiscal_year"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "department_name",
        *(rule.column for rule in HARD_RULES),
    }
    assert "partial_sum" in plan and "regexp_replace" not in plan


def test_share_of_total_reuses_exchange(spark, sample_dir):
    assert "ReusedExchange" in get_final_plan(
        discover_jobs()["spend_by_acquisition_method"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["column_top_values", "top_suppliers_per_department"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        get_initial_plan(discover_jobs()[name](spark, sample_dir)),
    )


def test_large_input_is_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df


def test_large_csv_file_is_read_in_chunks(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(csv_text([line()] * 100).encode())
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "2000"}):
        assert (
            read_csv_records(spark, str(tmp_path), piece_bytes=2000).dropna().count()
            == 101
        )
