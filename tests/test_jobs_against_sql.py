"""Compare each job that has a SQL definition with that query's result on an independent engine."""

import pytest

from tallyhouse.definitions import has_sql_definition, build_query
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.views import VIEWS
from tallyhouse.plans.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_as_sql,
    force_large_data_plans,
    precompute_checks,
    write_inputs,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(name)}

STAR_SCHEMA_JOBS = [
    *(view.removeprefix("v_") for view in VIEWS),
    *(
        name
        for name, job in JOBS.items()
        if job.__module__ == "tallyhouse.reports.jobs"
    ),
    "foreign_key_orphans",
    "credit_matching",
    "split_purchase_candidates",
    "rejected_rows_traced",
]


def make_sql_check(spark, data_dir, job_dir=None):
    return lambda name: assert_same_as_sql(
        JOBS[name](spark, job_dir or data_dir), data_dir, build_query(name)
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_dir):
    return precompute_checks(request, make_sql_check(spark, sample_dir))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )
    with force_large_data_plans(spark):
        return precompute_checks(request, make_sql_check(spark, data_dir))


@pytest.fixture(scope="module")
def on_a_warehouse(request, spark, tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=2)
    )
    warehouse = Warehouse(spark)
    warehouse.link_raw(data_dir)
    warehouse.build()
    return precompute_checks(
        request, make_sql_check(spark, data_dir, warehouse.store.folder.uri)
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_without_broadcasts(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", STAR_SCHEMA_JOBS)
def test_matches_sql_on_stored_star_schema(on_a_warehouse, name):
    on_a_warehouse[name].result()
