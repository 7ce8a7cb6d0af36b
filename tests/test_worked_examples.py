"""Tests for profiling, audit and report jobs on small synthetic inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.sources.inputs import EXPORT_FILES, RAW, REEXPORT
from tests.support import (
    HEADER,
    csv_text,
    line,
    with_row_ids,
    rows,
    precompute_checks,
    write_inputs,
)

YEAR = "2014-2015"
AUGUST_5 = date(2014, 8, 5)
UNPRICED = {"unit_price": None, "total_price": None}
REJECTED = {"calcard": "maybe"}

EXAMPLES = {}


def example(name, lines, expected, where="true", columns=(), **tables):
    EXAMPLES[name] = {RAW: with_row_ids(lines), **tables}, where, columns, expected


def supplier(code, name="Fir"):
    return {"supplier_code": code, "supplier_name": name}


example(
    "date_format_mix",
    [
        line(creation_date="2/30/2014\n", purchase_date=None),
        line(creation_date="1/2/2014 3:04"),
        line(creation_date="2014-01-02"),
        line(creation_date=" 1/2/2014"),
        line(creation_date=""),
    ],
    [
        ("creation_date", "M/D/YYYY", 1, True),
        ("creation_date", "M/D/YYYY H:MM", 1, True),
        ("creation_date", "YYYY-MM-DD", 1, True),
        ("creation_date", "unrecognized", 2, True),
        ("purchase_date", "M/D/YYYY", 4, False),
        ("purchase_date", "M/D/YYYY H:MM", 0, False),
        ("purchase_date", "YYYY-MM-DD", 0, False),
        ("purchase_date", "unrecognized", 0, False),
    ],
)
example(
    "price_sanity",
    [
        line(unit_price=None, total_price=raw_price)
        for raw_price in ("\xa0$1,200.50\n", "($0.00)", "($3)", "", "free", None)
    ],
    [("total_price", 5, 2, 1, 1, -3, 1200.5), ("unit_price", 0, 0, 0, 0, None, None)],
)
example(
    "supplier_name_variants",
    [
        line(**supplier(*pair))
        for pair in (("1", "Fir"), ("1", "Fir"), ("1", "Fir "), ("1", ""), ("1", None))
    ]
    + [line(**supplier(*pair)) for pair in (("01", "Elm"), ("2", None), (None, "Oak"))],
    [("1", "", 1, 3, 2), ("1", "Fir", 2, 3, 2), ("1", "Fir ", 1, 3, 2)],
)
example(
    "export_vintage_diff",
    [
        line(1),
        line(2),
        line(2),
        line(3, lpa_number=None),
        line(4, fiscal_year="2013-2014"),
    ],
    [
        (None, 2, "added", 0, 1, "A-1", "3"),
        (None, 4, "added", 0, 1, "A-1", "5"),
        (2, 1, "recounted", 2, 1, "A-1", "2"),
        (4, None, "removed", 1, 0, "A-1", "3"),
    ],
    **{
        REEXPORT: with_row_ids(
            [line(2), line(3, lpa_number=""), line(1), line(5, fiscal_year=f" {YEAR} ")]
        )
    },
)
example(
    "csv_line_count_audit",
    [],
    [(0, 7, 3, 3, 2, "Item Name, Item Description, Location"), (1, 1, 0, 0, 0, "")],
    **{
        EXPORT_FILES: [
            {
                "file_id": 0,
                "csv_text": csv_text(
                    [
                        line(item_name="a\r\nb\nc"),
                        line(location=None),
                        line(location="", item_description="a\rb"),
                    ]
                ),
            },
            {"file_id": 1, "csv_text": HEADER},
            {"file_id": 2, "csv_text": ""},
        ]
    },
)
example(
    "zip_location_audit",
    [
        line(),
        line(supplier_zip_code="", location="11111\n(40.50, -100.250)"),
        line(location=None),
        line(supplier_zip_code=None, location="22222\n(1, 2)"),
        line(supplier_zip_code=None, location="22222\n(1, 3)"),
        line(**REJECTED, location="33333\n(1, 2)"),
    ],
    [(2, 1, 2, 1, 2, 1)],
)
example(
    "code_hierarchy_audit",
    [
        line(),
        line(segment="27"),
        line(segment="", family=None),
        line(normalized_unspsc="2711"),
        line(normalized_unspsc=None),
    ],
    [("class", 1, 3, 0, 0), ("family", 1, 2, 0, 0), ("segment", 1, 3, 2, 1)],
)
example(
    "fiscal_year_label_audit",
    [
        line(1, creation_date="7/1/2014"),
        line(2),
        line(4, creation_date="6/30/2014"),
        line(fiscal_year=None, **UNPRICED),
    ],
    [
        (None, YEAR, None, 1, None),
        (YEAR, "2013-2014", 4, 1, False),
        (YEAR, YEAR, 3, 2, True),
    ],
)
example(
    "title_vote_conflicts",
    [
        line(class_title="b", segment_title=""),
        line(class_title="B"),
        line(class_title=None),
        line(**REJECTED, family_title="x"),
    ],
    [
        ("class", "27112000", "B", 1, True),
        ("class", "27112000", "b", 1, False),
        ("segment", "27000000", "", 1, False),
        ("segment", "27000000", "Tools", 2, True),
    ],
)
example(
    "rejects_by_department",
    [
        line(),
        line(department_name=" Parks ", quantity="", calcard=None),
        line(quantity="2 ea"),
        line(),
    ]
    + [line(department_name=None, total_price="free")],
    [
        (None, "total_price", 1, 1, 1.0, 5, "free"),
        ("Parks", "calcard", 1, 4, 0.25, 2, None),
        ("Parks", "quantity", 2, 4, 0.5, 2, ""),
    ],
)
example(
    "rejected_rows_traced",
    [line(), line(quantity="", creation_date=None, item_name=" hoe ")],
    [(2, "creation_date unparseable: <null>; quantity unparseable: ", None, " hoe ")],
    columns=("raw_row_id", "reason", "creation_date", "item_name"),
)
example(
    "purchase_date_audit",
    [
        line(purchase_date=raw_date)
        for raw_date in (
            "8/15/2014",
            "8/5/2014",
            "7/26/2014",
            None,
            "1/1/1999",
            "8/6/2015",
            "7/1/2016",
        )
    ]
    + [line(department_name=None, purchase_date=None)],
    [(None, 1, 1, 0, 0, None, None), ("Parks", 7, 1, 2, 3, 0.0, 8.0)],
)
example(
    "cleaned_duplicate_groups",
    [
        line("$5"),
        line("5.00"),
        line("$5"),
        line(6),
        line(6),
        line(7, lpa_number=""),
        line(7),
    ]
    + [line(**UNPRICED), line(**UNPRICED, creation_date="08/05/2014")],
    [(1, 3, 3, 2, 5), (8, 9, 2, 2, None)],
)
example(
    "single_value_audit",
    [
        line(),
        line(supplier_name="", department_name="Roads"),
        line(**supplier("2", None)),
        line(**supplier(None)),
    ],
    [
        ("purchase_order_number", "creation_date", 1, 0, 1),
        ("purchase_order_number", "department_name", 1, 1, 2),
        ("purchase_order_number", "supplier_code", 1, 1, 2),
        ("supplier_code", "is_foreign_zip", 2, 0, 1),
        ("supplier_code", "location_lat", 2, 0, 1),
        ("supplier_code", "location_lon", 2, 0, 1),
        ("supplier_code", "supplier_name", 2, 1, 2),
        ("supplier_code", "supplier_qualifications", 2, 0, 0),
        ("supplier_code", "supplier_zip5", 2, 0, 1),
    ],
)
example(
    "supplier_names_with_many_codes",
    [line(1, **supplier(code)) for code in ("9", "10", "010", "9", None)]
    + [line(**UNPRICED, **supplier(code, "")) for code in ("1", "2")]
    + [line(**supplier("3", "FIR"))],
    [("", 2, "1", 2, None), ("Fir", 3, "010", 4, 4)],
)
example(
    "spend_resliced_by_flags",
    [
        line(1000),
        line(5),
        line(5),
        line("(2)"),
        line(30, quantity="2"),
        line(**UNPRICED),
    ]
    + [line(1, department_name=None), line(1, creation_date="7/1/2016")],
    [("Parks", YEAR, 1038, -2, 5, 1000, 30, 5, 6, 2)],
)
example(
    "spend_by_calendar_day",
    [
        line(1),
        line(2),
        line(4, department_name=""),
        line(8, department_name=None),
        line(creation_date="8/3/2014", **UNPRICED),
    ],
    [
        ("Monday", False, None, 0, 0),
        ("Sunday", True, None, 1, 1),
        ("Tuesday", False, 7, 3, 2),
    ],
    where="date_key BETWEEN '2014-08-03' AND '2014-08-05'",
    columns=("day_name", "is_weekend", "total_spend", "line_count", "department_count"),
)
example(
    "purchase_order_totals",
    [
        line(**UNPRICED),
        line(5, item_name=None, creation_date="7/1/2014"),
        line(5, **supplier("2")),
        line(5, **supplier("2")),
    ]
    + [
        line(department_name="Roads", **UNPRICED, **supplier(None)),
        line(purchase_order_number=None),
    ],
    [
        ("Parks", "A-1", 4, 1, 2, date(2014, 7, 1), AUGUST_5, 15, None),
        ("Roads", "A-1", 1, 0, 0, AUGUST_5, AUGUST_5, None, "rake"),
    ],
)
example(
    "top_suppliers_per_department",
    [line(1, **supplier(str(code))) for code in range(1, 12)]
    + [
        line(3, **supplier("5")),
        line(2, **supplier(None)),
        line(**UNPRICED, **supplier("0")),
    ]
    + [line(0, department_name="Roads", **supplier("1"))],
    [
        ("Parks", YEAR, 1, "5", "Fir", 4, 0.25),
        ("Parks", YEAR, 2, "1", "Fir", 1, 0.0625),
        ("Parks", YEAR, 3, "10", "Fir", 1, 0.0625),
        ("Parks", YEAR, 10, "8", "Fir", 1, 0.0625),
        ("Roads", YEAR, 1, "1", "Fir", 0, None),
    ],
    where="spend_rank NOT BETWEEN 4 AND 9",
)
example(
    "spend_by_zip_centroid",
    [
        line(1),
        line(2, location=None),
        line(4, **supplier("2")),
        line(8, **supplier("3", None)),
        line(16, **supplier(None)),
    ]
    + [line(**UNPRICED, **supplier("4"), location="11111")],
    [(None, None, 2, 3, 24), (Decimal("40.5"), Decimal("-100.25"), 2, 3, 7)],
)
example(
    "spend_by_qualification",
    [
        line(6, supplier_qualifications="SB  MB SB"),
        line(1, supplier_qualifications=" "),
        line(1, **supplier(None)),
    ]
    + [line(**UNPRICED, supplier_qualifications="sb")],
    [
        (YEAR, "(none)", 2, 2, 1, 0.25),
        (YEAR, "MB", 6, 1, 1, 0.75),
        (YEAR, "SB", 6, 1, 1, 0.75),
        (YEAR, "sb", None, 1, 1, None),
    ],
)
example(
    "supplier_spend_pareto",
    [
        line(price, **supplier(code))
        for code, price in (
            ("9", 2),
            ("10", 2),
            ("7", 5),
            ("7", -1),
            ("1", 0),
            ("2", -3),
            (None, 9),
        )
    ],
    [("10", 2, 2, 6, 0.75), ("7", 1, 4, 4, 0.5), ("9", 3, 2, 8, 1.0)],
)
example(
    "spend_by_item_keyword",
    [
        line(1, item_name="PUMPkin", item_description="pump and gloves"),
        line(2, item_name=None, item_description="Help\n desk pump"),
        line(4, item_name="help", item_description="desk cafe"),
        line(**UNPRICED, item_name="CAFÉ", item_description=""),
    ],
    [
        ("café", "Parks", 1, None),
        ("gloves", "Parks", 1, 1),
        ("help desk", "Parks", 1, 2),
        ("pump", "Parks", 2, 3),
    ],
)
example(
    "spend_hierarchy_rollup",
    [
        line(1),
        line(2, normalized_unspsc="27119901"),
        line(normalized_unspsc="", **UNPRICED, **supplier(None)),
    ],
    [
        ("class", "27112000", "27110000", 1, 1, 1),
        ("class", "27119900", "27110000", 2, 1, 1),
        ("commodity", "27112003", "27112000", 1, 1, 1),
        ("commodity", "27119901", "27119900", 2, 1, 1),
        ("family", "27110000", "27000000", 3, 2, 1),
        ("segment", "(unclassified)", "all", None, 1, 0),
        ("segment", "27000000", "all", 3, 2, 1),
        ("total", "all", None, 3, 3, 1),
    ],
)
example(
    "unit_price_benchmark",
    [
        line(1),
        line(2),
        line(8, **supplier("")),
        line(4, **supplier(None)),
        line(4, **supplier(None)),
    ]
    + [line(0), line("(5)"), line(**UNPRICED), line(99, normalized_unspsc="2711")],
    [("27112003", "", 1, 8.0, 5, 4.0, 2.0), ("27112003", "10", 2, 1.5, 5, 4.0, 0.375)],
)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp("example") for name in EXAMPLES}

    def run_example(name):
        tables, where, columns, _ = EXAMPLES[name]
        return rows(
            discover_jobs()[name](
                spark, write_inputs(data_dirs[name], **tables)
            ).filter(where),
            *columns,
        )

    return precompute_checks(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(answers, name):
    assert answers[name].result() == EXAMPLES[name][-1]
