"""Tests for the SQL catalog: layer-qualified names, descriptions, persistent views and cleaning functions."""

import pytest

from tallyhouse.errors import CatalogError
from tallyhouse.functions.sql_functions import (
    CLEANING_FUNCTIONS,
    register_cleaning_functions,
)
from tallyhouse.maintenance.fiscal_years import year_created
from tallyhouse.plans import catalog
from tallyhouse.plans.jobs import dim_date, warehouse_catalog
from tallyhouse.plans.tables import RAW
from tallyhouse.plans.views import VIEWS
from tallyhouse.plans.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_mojibake,
    line,
    with_row_ids,
    raw_frame,
    rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("catalog")
    target = str(folder / "the warehouse")
    return (
        target,
        warehouse_catalog(
            spark, write_inputs(folder, **make_edge_case_tables()), target
        ).collect(),
    )


def test_catalog_objects_have_descriptions_and_match_stored_tables(spark, published):
    target, entries = published
    warehouse = Warehouse(spark, target)
    inventory = {
        catalog.qualified_name(name): stats
        for name, *stats in warehouse.inventory().collect()
    }
    tables = [entry for entry in entries if entry.object_kind == "table"]
    assert {
        f"{entry.layer}.{entry.object_name}": [entry.row_count, entry.total_spend]
        for entry in tables
    } == inventory
    assert {
        "raw.purchase_orders",
        "staging.rejected_rows",
        "transform.unspsc_codes",
        "marts.dim_date",
    } < set(inventory)
    assert len(entries) == 18 and all(
        entry.description and entry.layer_description for entry in entries
    )
    warehouse.publish_catalog()
    assert catalog.describe_catalog(spark).collect() == entries


@pytest.mark.parametrize("name", VIEWS)
def test_published_view_matches_report(spark, published, name):
    view_df = spark.table(f"marts.{name}")
    report_df = VIEWS[name](Warehouse(spark, published[0]).tables)
    assert view_df.dtypes == report_df.dtypes and rows(view_df) == rows(report_df)


def test_new_session_restores_catalog_from_target_and_reflects_reload(spark, published):
    for layer in catalog.LAYERS:
        spark.sql(f"DROP DATABASE {layer} CASCADE")
    warehouse = Warehouse(spark.newSession(), published[0])
    versions_before = warehouse.store.versions
    metadata = dict(
        rows(warehouse.sql("DESCRIBE EXTENDED marts.dim_date"), "col_name", "data_type")
    )
    assert (
        metadata["Comment"].startswith("Days")
        and warehouse.store.versions == versions_before
    )

    warehouse.load_raw(
        raw_frame(warehouse.spark, line(7), line(1, creation_date="1/1/2013"))
    )
    assert spark.table(
        "raw.purchase_orders"
    ).count() == 2 and not spark.catalog.tableExists("marts.dim_supplier")
    warehouse.stage(warehouse.store.read(RAW), year_created())
    warehouse.build()
    assert rows(spark.table("marts.v_spend_by_fiscal_year")) == [
        ("2012-2013", 1, 1),
        ("2014-2015", 7, 1),
    ]
    assert rows(spark.table("staging.purchase_orders"), "total_price") == [(1,), (7,)]


def test_attach_rejects_database_not_owned_by_warehouse(spark, tmp_path, monkeypatch):
    spark.sql(f"CREATE DATABASE theirs LOCATION '{tmp_path}'")
    monkeypatch.setitem(catalog.LAYERS, "theirs", "A layer whose name is taken.")
    with pytest.raises(CatalogError, match="theirs"):
        catalog.attach(Warehouse(spark).store)


def test_cleaning_functions_compose_and_have_descriptions(spark):
    register_cleaning_functions(spark)
    query = """SELECT parse_money(collapse_whitespace(:price)), safe_numeric(:price),
        repair_mojibake(collapse_whitespace(:name)), parse_money(NULL)"""
    # The mojibake name is synthetic test data.
    result_df = spark.sql(
        query, {"price": "\t($1,250.50)\n", "name": make_mojibake(" Crème  pen", 2)}
    )
    assert rows(result_df) == [(-1250.5, None, "Crème pen", None)]
    for name, (_, description, _) in CLEANING_FUNCTIONS.items():
        assert any(
            description in row[0]
            for row in spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect()
        )


def test_out_of_range_dates_are_logged_and_do_not_extend_dim_date(
    spark, tmp_path, caplog
):
    dates = ["12/31/1999", "1/1/2000", "6/30/2016", "7/1/2016", "never"]
    data_dir = write_inputs(
        tmp_path,
        raw_purchase_orders=with_row_ids(line(creation_date=date) for date in dates),
    )
    assert (
        dim_date(spark, data_dir).count() == 6026
        and "2 line(s) were created outside" in caplog.text
    )
