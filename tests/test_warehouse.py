"""End-to-end tests from CSV to star schema on a small export with known results, including build failures."""

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyarrow.dataset import dataset
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.errors import (
    ExportError,
    HeaderMismatchError,
    MissingTableError,
    QualityError,
    ReconciliationError,
)
from tallyhouse.plans import catalog, export, landing, marts, staging
from tallyhouse.plans.tables import (
    BRIDGE,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_SUPPLIER,
    DIM_UNSPSC,
    FACT,
    RAW,
    REJECTED,
    SPECS,
    STAGED,
    Tables,
)
from tallyhouse.plans.transform import BOOLEAN_FLAGS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.csv_files import read_csv_records
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import TableStore
from tests.support import HEADER, csv_text, make_mojibake, line, raw_frame, rows

ROADS = {
    "department_name": " Roads ",
    "supplier_code": "20",
    "supplier_name": "Elm, Ltd",
}

# Row IDs are 1-based positions in this list. The mojibake item name is synthetic test data.
EXPORT = [
    line("$1,000.00 ", classification_codes="27112003\n27119999\n27112003"),
    line(creation_date="2014-08-05", purchase_date="2/30/2014"),
    line(calcard=None),
    line("$0.00 ", supplier_name="BIRCH SUPPLY", purchase_date="1/1/1911"),
    line("$5.00", **ROADS),
    line("$5.00", **ROADS),
    line(
        "($25.00)", item_name=make_mojibake("Crème®  pen", 2), acquisition_method=None
    ),
    line(
        quantity="3",
        creation_date="6/30/2014",
        normalized_unspsc="27112004",
        family_title="and tools",
    ),
    line(
        "$5.00",
        supplier_code=None,
        normalized_unspsc=None,
        classification_codes=None,
        purchase_order_number="A-2",
    ),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "orders.csv").write_bytes(csv_text(EXPORT).encode())
    (export_dir / "wrong.csv").write_bytes(HEADER.lower().encode())
    return str(export_dir)


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warehouse"))
    main(["build", source, target])
    return Warehouse(spark, target)


@pytest.fixture
def copy(spark, built, tmp_path):
    """Return a shallow clone of the built warehouse that tests can safely modify."""
    warehouse = Warehouse(spark, str(tmp_path))
    versions = built.store.versions.values()
    resolve = built.store.folder.resolve
    warehouse.store.publish(
        *(
            replace(version, paths=list(map(resolve, version.paths)))
            for version in versions
        )
    )
    return warehouse


def test_rejected_rows_include_all_rejection_reasons(built):
    assert rows(built.tables[REJECTED], "raw_row_id", "reason") == [
        (
            2,
            "creation_date unparseable: 2014-08-05; purchase_date unparseable: 2/30/2014",
        ),
        (3, "calcard not in {YES,NO}: <null>"),
    ]
    assert (
        built.tables[REJECTED]
        .select("reject_id", "rejected_at")
        .dropna()
        .distinct()
        .count()
        == 2
    )


def test_accepted_rows_are_typed_and_cleaned(built):
    staged_df = built.tables[STAGED]
    assert (
        "remove_amerisource" not in staged_df.columns and len(staged_df.columns) == 36
    )
    assert rows(
        staged_df.filter("raw_row_id = 7"),
        "item_name",
        "total_price",
        "creation_date",
        "location_lon",
    ) == [("Crème® pen", -25, date(2014, 8, 5), Decimal("-100.25"))]


def test_fact_flags_lines_without_dropping_rows(built):
    fact_rows = built.tables[FACT].orderBy("raw_row_id").collect()
    assert {
        flag: [row.raw_row_id for row in fact_rows if row[flag]]
        for flag in BOOLEAN_FLAGS
    } == {
        "is_credit": [7],
        "is_zero_price": [4],
        "is_price_outlier": [1],
        "price_consistency_flag": [8],
        "is_exact_duplicate": [5, 6],
        "fiscal_year_mismatch": [8],
        "purchase_date_out_of_range": [4],
    }
    assert [row.dup_occurrence for row in fact_rows] == [1, 1, 1, 2, 1, 1, 1]
    assert [row.raw_row_id for row in fact_rows if row.purchase_date_key is None] == [4]


def test_dimensions(built):
    tables = built.tables
    assert rows(tables[DIM_DEPARTMENT]) == [(1, "Parks"), (2, "Roads")]
    assert rows(tables[DIM_SUPPLIER], "supplier_code", "supplier_name") == [
        ("10", "Birch Supply"),
        ("20", "Elm, Ltd"),
    ]
    assert rows(
        tables[DIM_UNSPSC],
        "unspsc_code",
        "family_title",
        "title_source",
        "title_has_majority",
    ) == [
        ("27112003", "Hand tools", "from_normalized", True),
        ("27112004", "Hand tools", "from_normalized", True),
        ("27119999", "Hand tools", "code_only", None),
    ]
    assert rows(tables[BRIDGE].filter("raw_row_id IN (1, 9)")) == [
        (1, "27112003"),
        (1, "27119999"),
    ]


def test_date_dimension(spark):
    dim_date_df = marts.dim_date(spark)
    assert dim_date_df.count() == 6026
    assert rows(dim_date_df.filter("date_key = '2013-09-01'")) == [
        (
            date(2013, 9, 1),
            2013,
            3,
            "2013-Q3",
            9,
            "September",
            1,
            0,
            "Sunday",
            True,
            "2013-2014",
            1,
        )
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            "v_spend_by_fiscal_year ORDER BY 1",
            [("2013-2014", 10, 1), ("2014-2015", 990, 6)],
        ),
        (
            "v_spend_by_department_quarter WHERE department_name ILIKE 'ro%'",
            [("Roads", 2014, 3, "2014-Q3", 10, 2)],
        ),
        (
            "v_top_suppliers",
            [("10", "Birch Supply", 985, 4, 1), ("20", "Elm, Ltd", 10, 2, 1)],
        ),
        (
            "v_spend_by_acquisition_method",
            [("Open Tender", 1025, 6, 1.025), (None, -25, 1, -0.025)],
        ),
        ("v_spend_by_unspsc_segment", [("Tools", 995, 6), ("(unclassified)", 5, 1)]),
    ],
)
def test_views(spark, built, query, expected):
    built.register()
    assert spark.sql(f"SELECT * FROM {query}").collect() == expected


def test_view_filter_is_pushed_down_to_fact_and_dimension(spark, built, capsys):
    built.register()
    spark.sql("SELECT * FROM v_top_suppliers WHERE supplier_code = '20'").explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("EqualTo(supplier_code,20)") == 2


def test_reload_invalidates_downstream_tables_and_views_until_rebuilt(
    spark, copy, caplog
):
    copy.register()
    with caplog.at_level(logging.INFO, "tallyhouse"):
        copy.load_raw(
            raw_frame(spark, line(department_name="Zoo"), line(department_name=None))
        )
        copy.build("staging")
        assert SPECS.keys() & copy.store.versions.keys() == {
            RAW,
            STAGED,
            REJECTED,
            DIM_DATE,
        }
        assert not spark.catalog.tableExists(
            "v_top_suppliers"
        ) and not spark.catalog.tableExists(FACT)
        with pytest.raises(MissingTableError, match=FACT):
            copy.check()
        copy.build()
    assert rows(copy.tables[DIM_DEPARTMENT]) == [(1, "Zoo")]
    assert (
        f"staging layer: {STAGED} has 2 rows" in caplog.text
        and "1 line(s) have no department" in caplog.text
    )


def test_strict_load_fails_on_header_mismatch_and_leaves_store_unchanged(
    spark, source, copy
):
    versions_before = copy.store.versions
    with pytest.raises(
        HeaderMismatchError, match="expected 'Creation Date.*found 'creation date"
    ):
        copy.load_exports(read_csv_records(spark, source), strict=True)
    assert copy.store.versions == versions_before


def test_load_fails_if_file_changes_between_validation_and_landing(
    spark, tmp_path, monkeypatch
):
    export_file = tmp_path / "orders.csv"
    original_raw_rows = landing.raw_rows
    export_file.write_bytes(csv_text([line()] * 2).encode())

    def land_after_truncation(*args):
        export_file.write_bytes(csv_text([line()]).encode())
        return original_raw_rows(*args)

    monkeypatch.setattr(landing, "raw_rows", land_after_truncation)
    with pytest.raises(
        ReconciliationError, match="2 records were validated but 1 landed"
    ):
        Warehouse(spark).load_exports(read_csv_records(spark, str(export_file)))


def test_staging_does_not_publish_if_row_counts_do_not_reconcile(copy, monkeypatch):
    versions_before = copy.store.versions
    original_rejected_lines = staging.rejected_lines
    monkeypatch.setattr(
        staging,
        "rejected_lines",
        lambda *args: original_rejected_lines(*args).filter("raw_row_id <> 2"),
    )
    with pytest.raises(
        ReconciliationError, match="9 raw rows became 7 staged and 1 rejected"
    ):
        copy.stage(copy.tables[RAW])
    assert copy.store.versions == versions_before


def test_build_resumes_after_write_failure(spark, built, copy, monkeypatch):
    copy.store.publish(withdraw=[FACT])
    versions_before = copy.store.versions
    failing_df = built.tables[FACT].filter(
        F.assert_true(F.col("raw_row_id") < 8, "disk on fire").isNull()
    )
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk on fire"
    ):
        patch.setitem(
            SPECS, FACT, replace(SPECS[FACT], derive=lambda tables: failing_df)
        )
        copy.build()

    restarted = Warehouse(spark, copy.store.folder.uri)
    assert restarted.store.versions == versions_before
    restarted.build()
    assert all(
        restarted.store.versions[name] == version
        for name, version in versions_before.items()
    )
    assert rows(restarted.tables[FACT]) == rows(built.tables[FACT])


def test_valid_warehouse_passes_all_hard_checks(copy):
    report = dict(rows(copy.check(strict=True), "check_name", "violations"))
    assert len(report) == 17 and (
        report["repaired_rows"],
        report["is_exact_duplicate"],
    ) == (1, 2)


def test_each_hard_check_detects_violations(copy):
    def corrupt_table(name, **column_exprs):
        copy.store.save(
            name,
            copy.store.read(name).withColumns(
                {column: F.expr(sql) for column, sql in column_exprs.items()}
            ),
        )

    corrupt_table(
        FACT,
        raw_row_id="if(raw_row_id = 4, 5, raw_row_id)",
        is_credit="nullif(is_credit, true)",
    )
    corrupt_table(DIM_SUPPLIER, supplier_code="replace(supplier_code, '20', '21')")
    corrupt_table(
        DIM_UNSPSC,
        family_title="unspsc_code",
        unspsc_code="replace(unspsc_code, '9999', '8888')",
    )
    corrupt_table(
        STAGED, creation_date="if(raw_row_id = 1, DATE '2012-06-30', creation_date)"
    )
    copy.store.save(REJECTED, copy.store.read(REJECTED).filter("raw_row_id = 2"))
    with pytest.raises(QualityError) as exc_info:
        copy.check(strict=True)
    assert str(exc_info.value) == (
        "bridge_references: 2, creation_date_range: 1, fact_grain: 1, fact_references: 2, family_titles: 1, "
        "primary_keys: 1, reconciliation: 1, required_columns: 1"
    )


def test_duplicate_department_name_fails_key_check_and_catalog_publish(spark, copy):
    copy.store.save(
        DIM_DEPARTMENT,
        copy.store.read(DIM_DEPARTMENT).withColumn("department_name", F.lit("Parks")),
    )
    assert dict(rows(copy.check(), "check_name", "violations"))["primary_keys"] == 1
    with pytest.raises(QualityError, match="repeat their department_name"):
        copy.publish_catalog()
    assert not catalog.is_attached(copy.store)


def test_exports_round_trip_and_report_table_metrics(spark, built, tmp_path):
    metrics = {
        (name, file_format): values
        for name, file_format, *values in export.export_tables(
            built.tables, str(tmp_path)
        ).collect()
    }
    assert len(metrics) == 12
    for (name, file_format), actual_metrics in metrics.items():
        expected_rows = rows(built.tables[name])
        cells = [cell for row in expected_rows for cell in row]
        text_length = sum(len(cell) for cell in cells if isinstance(cell, str))
        assert (
            rows(
                spark.read.load(
                    f"{tmp_path}/{file_format}/{name}",
                    file_format,
                    built.tables[name].schema,
                    header=True,
                )
            )
            == expected_rows
        )
        assert actual_metrics == [
            len(expected_rows),
            cells.count(None),
            text_length,
            1000 if name == FACT else None,
        ]


def exported_departments(export_dir):
    """Read the department names from the Parquet and CSV exports using PyArrow, without Spark."""
    tables = (
        dataset(
            export_dir / file_format / DIM_DEPARTMENT, format=file_format
        ).to_table()
        for file_format in ("parquet", "csv")
    )
    return [sorted(table["department_name"].to_pylist()) for table in tables]


def test_export_overwrites_previous_export_only_on_success(
    spark, built, tmp_path, monkeypatch
):
    new_tables = Tables(spark, raw_frame(spark, line(department_name="Zoo")))
    original_write_and_reread = export.write_and_reread
    original_move = Folder.move

    def corrupt_csv_read(table, path, file_format):
        reread_df = original_write_and_reread(table, path, file_format)
        return reread_df.replace("Zoo", "Zoe") if file_format == "csv" else reread_df

    def fail_on_last_move(folder, source, destination):
        if "_drafts" in source and "/csv/" in source:
            raise OSError("disk on fire")
        original_move(folder, source, destination)

    export.export_tables(built.tables, str(tmp_path), [DIM_DEPARTMENT])
    for fault in (
        (export, "write_and_reread", corrupt_csv_read),
        (Folder, "move", fail_on_last_move),
    ):
        with monkeypatch.context() as patch, pytest.raises((ExportError, OSError)):
            patch.setattr(*fault)
            export.export_tables(new_tables, str(tmp_path), [DIM_DEPARTMENT])
        assert exported_departments(tmp_path) == [["Parks", "Roads"]] * 2
    export.export_tables(new_tables, str(tmp_path), [DIM_DEPARTMENT])
    assert exported_departments(tmp_path) == [["Zoo"]] * 2 and not list(
        (tmp_path / "_drafts").iterdir()
    )


def test_cli_exits_with_error_message_on_invalid_data(spark, source, tmp_path):
    with pytest.raises(SystemExit, match="HeaderMismatchError: 1 file"):
        main(["build", source, str(tmp_path), "--strict"])


def test_cli_sql_run_and_profile_commands(spark, source, built, tmp_path, capsys):
    main(
        [
            "sql",
            built.store.folder.uri,
            "SELECT max(collapse_whitespace(supplier_name)) FROM marts.v_top_suppliers",
        ]
    )
    assert "Elm, Ltd" in capsys.readouterr().out
    main(
        [
            "--output",
            str(tmp_path / "credits"),
            "run",
            "credit_matching",
            built.store.folder.uri,
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "credits"))) == [(7, -25, None, None)]
    main(["profile", source, str(tmp_path / "profile")])
    line_counts_df = TableStore(spark, str(tmp_path / "profile")).read(
        "profile_line_counts"
    )
    assert rows(line_counts_df) == [(9, 0, 21, ["Classification Codes", "Location"])]
