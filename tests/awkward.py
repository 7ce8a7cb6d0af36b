"""A small dataset in which nearly every row is an edge case. All data, including corrupted text, is synthetic."""

import random

from tests.support import (
    HEADER,
    csv_text,
    make_mojibake,
    line,
    message,
    july_timestamp,
    with_row_ids,
)

_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "N/A",
    " a\t\tPUMP\r\n",
    "CAFÉ gloves",
    "help\ndesk",
    "bâton",
    "Â",
    "€ Ã©",
    "x|y" * 40,
]
_TEXTS += ['say "hi", \\n', "\xa0a\xa0", "😀", "\uffff"]
_TEXTS += [make_mojibake("café à la crème", layers) for layers in (1, 2, 5, 6)]
_DATES = [
    "7/1/2012",
    "6/30/2015",
    "06/30/2016",
    "7/1/2016",
    "1/1/2000",
    "12/31/1999",
    "2/29/2012",
    "8/6/2014",
]
_DATES += ["2/28/2013", "3/1/2013", "8/5/2013", "10/10/1582", "1/1/0001", "1/1/7013"]
_PRICES = [
    None,
    "$0.00",
    "($0.00)",
    "($10.00)",
    "-10",
    "(-8)",
    "(8",
    "$1,250.40 ",
    "10.0000005",
    "10.06",
    "10.07",
]
_PRICES += ["0.000001", "$7,337,000,000.123456", "10"]
_CODES = [
    None,
    "",
    "27112004",
    "27112103",
    "27122003",
    "44112003",
    " 44112003 ",
    "271120",
    "2711200X",
    "27112003\n",
]
_NAMES = [None, "", "...", "BIRCH SUPPLY.", "Birch Suply", "Birk Supply"]
_TITLES = [None, "", "Tools", "tools", "ools", " Tools", make_mojibake("Outils à main")]

VALID_EDGE_CASES = {
    "creation_date": _DATES,
    "purchase_date": [None, *_DATES],
    "fiscal_year": [None, "", " 2014-2015 ", "2013-2014", "FY14"],
    "purchase_order_number": [None, "", "A-2", "A-3", " A-1", "a-1"],
    "acquisition_method": [None, "", "Direct", "direct"],
    "department_name": [
        None,
        "",
        " Parks ",
        "parks",
        "Parks\xa0",
        "Roads",
        "😀",
        "\uffff",
    ],
    "supplier_code": [None, "", "010", "11", "12", "13", "14", " 10", "nameless"],
    "supplier_name": [*_NAMES, "Oak", "Oa", "\u212a", make_mojibake("Bïrch")],
    "supplier_qualifications": ["", " ", "SB", "SB  SB MB", "sb", "MB\tSB", "(none)"],
    "supplier_zip_code": [
        None,
        "",
        "22222-1234",
        "222221234",
        "2222",
        " 11111 ",
        "K1A 0B1",
        "11111\n",
    ],
    "calcard": ["YES"],
    "item_name": _TEXTS,
    "item_description": _TEXTS,
    "quantity": [None, "0", " 2 ", "0.5", "-1", "1.000"],
    "unit_price": _PRICES,
    "total_price": _PRICES,
    "classification_codes": [
        None,
        "",
        "\n \n",
        "1\n2\n1\n 3 ",
        "27112003\r\n99887766",
        "44112003\n27112003\n2",
        "a b",
    ],
    "normalized_unspsc": _CODES,
    **dict.fromkeys(
        ["class", "family", "segment"], [None, "", "27", "44000000", "44110000"]
    ),
    **dict.fromkeys(
        ["commodity_title", "class_title", "family_title", "segment_title"], _TITLES
    ),
    "location": [
        None,
        "",
        "11111",
        "\n(1, 2)",
        "11111\n(41, x)",
        "22222\r\n(1.5,-2.5,9)\nmore",
        "11111\n(40.50 -100)",
    ],
    "remove_amerisource": ["x"],
}

INVALID_VALUES = {
    "creation_date": [
        None,
        "",
        "2/30/2014",
        "2014-08-05",
        "8/5/2014 9:30",
        "8/5/2014\n",
        "1/1/0000",
        "2/29/1500",
    ],
    "purchase_date": ["", "13/1/2014", " 8/1/2014", "８/1/2014"],
    "calcard": [None, "", "yes", "NO "],
    "quantity": ["", ".5", "7.", "+4", "1e3", "1,000", "(2)", "１２"],
    "unit_price": ["", "$ 8", "$5.00\n", "\xa0$5.00", "100000000000000"],
    "total_price": ["TBD", "99999999999999.9999995", "--1", "(1)\n"],
}


def _generate_edge_case_lines(rng, count):
    lines = []
    while len(lines) < count:
        overrides = {
            name: rng.choice(values)
            for name, values in VALID_EDGE_CASES.items()
            if rng.random() < 0.45
        }
        if overrides.get("supplier_code") == "nameless":
            overrides["supplier_name"] = None
        overrides |= {
            name: rng.choice(values)
            for name, values in INVALID_VALUES.items()
            if rng.random() < 0.04
        }
        lines += [line(**overrides)] * rng.choice([1, 1, 1, 1, 2, 3])
        if rng.random() < 0.1:
            lines.append(line(**overrides, acquisition_type=" Goods "))
    rng.shuffle(lines)
    return lines


def _files(rng):
    def make_csv(count, line_ending="\r\n"):
        return csv_text(_generate_edge_case_lines(rng, count), line_ending)

    texts = [
        make_csv(40),
        make_csv(30, "\n"),
        make_csv(5).removesuffix("\r\n"),
        HEADER,
        None,
        "",
        "\ufeff" + make_csv(2),
    ]
    texts += [
        make_csv(2).lower(),
        make_csv(2) + "\r\n",
        make_csv(2) + "a,b",
        make_csv(2) + "," * 32,
        make_csv(2) + '1,"cut\n',
    ]
    texts.append(texts[2])
    arrival_times = [None, *(july_timestamp(day) for day in range(1, 9))]
    return [
        {
            "file_id": 10**index,
            "file_name": "orders.csv",
            "received_at": rng.choice(arrival_times),
            "csv_text": text,
        }
        for index, text in enumerate(texts)
    ]


def make_edge_case_tables(seed=0):
    """Generate the five input tables, keyed by table name."""
    rng = random.Random(seed)
    invalid_lines = [
        line(**{name: value})
        for name, values in INVALID_VALUES.items()
        for value in values
    ]
    lines = _generate_edge_case_lines(rng, 400) + invalid_lines + [line()] * 200
    rng.shuffle(lines)
    raw = with_row_ids(lines, first=2**31 - 50, step=3)
    feed = [
        message(feed_row_id, rng.randint(1, 4), rng.choice([1, 24, 25, 200]), **fields)
        for feed_row_id, fields in enumerate(_generate_edge_case_lines(rng, 150))
    ]
    feed += [
        message(
            1000,
            2,
            department_name="Ferries",
            supplier_code="99",
            normalized_unspsc="55555555",
        ),
        message(
            1001,
            2,
            department_name="Airports",
            supplier_code="nameless",
            price=9 * 10**10,
        ),
        *rng.choices(feed, k=20),
    ]
    candidates = [
        *INVALID_VALUES.items(),
        *VALID_EDGE_CASES.items(),
        *((name, [line()[name]]) for name in INVALID_VALUES),
    ]
    candidates += [(None, ["x"]), ("Quantity", ["3"]), ("raw_row_id", ["3"])]
    target_row_ids = [row["raw_row_id"] for row in raw[:120]] + [-1]
    corrections = [
        {
            "correction_id": correction_id,
            "raw_row_id": rng.choice(target_row_ids),
            "column_name": name,
            "new_value": rng.choice(values),
            "corrected_at": july_timestamp(rng.randint(1, 2)),
        }
        for correction_id, (name, values) in enumerate(rng.choices(candidates, k=600))
    ]
    return {
        "raw_purchase_orders": raw,
        "po_reexport": with_row_ids(
            rng.sample(lines, 300) + _generate_edge_case_lines(rng, 60)
        ),
        "po_export_files": _files(rng),
        "po_line_feed": feed,
        "po_corrections": corrections,
    }
