"""Test every job against empty input tables."""

import pytest

from tallyhouse.jobs import discover_jobs
from tests.support import precompute_checks, write_inputs

# Expected row counts for jobs that return a fixed number of rows regardless of input.
FIXED_ROW_COUNTS = {
    "warehouse_build": 13,
    "warehouse_reload": 36,
    "warehouse_resume": 12,
    "warehouse_catalog": 18,
    "warehouse_housekeeping": 15,
    "sql_cleaning_functions": 128,
    "dim_date": 6026,
    "data_quality_report": 17,
    "marts_export": 12,
    "csv_profile_report": 32,
    "column_profile": 32,
    "column_anomalies": 32,
    "approx_column_distinct": 32,
    "export_profile_drift": 32,
    "date_format_mix": 8,
    "price_sanity": 2,
    "duplicate_row_summary": 1,
    "key_uniqueness_check": 4,
    "single_value_audit": 9,
    "zip_location_audit": 1,
    "code_hierarchy_audit": 3,
    "spend_by_calendar_day": 6026,
}

# Count columns that are null by design when not applicable.
OPTIONAL_COUNTS = {
    "top_count",
    "currency_count",
    "parenthesized_count",
    "changed_count",
    "result_length",
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("empty"))

    def run_job(name):
        result_df = discover_jobs()[name](spark, data_dir)
        return result_df, result_df.collect()

    return precompute_checks(request, run_job)


@pytest.mark.parametrize("name", discover_jobs())
def test_empty_input_returns_expected_row_count_and_non_null_counts(results, name):
    result_df, result_rows = results[name].result()
    assert len(result_rows) == FIXED_ROW_COUNTS.get(name, 0)
    count_columns = {
        column for column, dtype in result_df.dtypes if dtype == "bigint"
    } - OPTIONAL_COUNTS
    assert all(
        row[column] is not None for row in result_rows for column in count_columns
    )
