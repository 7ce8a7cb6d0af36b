"""Test column functions against explicit cases and Python reference implementations."""

import csv
import io
import itertools
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import addresses, amounts, codes, csv_text, dates, text
from tallyhouse.functions.rows import fingerprint
from tests.support import apply_column_function, csv_record, make_mojibake

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def assert_maps(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases)))) == cases
    )


def reference_parse_amount(amount_text):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", amount_text):
        return None
    with localcontext(prec=200):
        value = Decimal(amount_text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return value if abs(value) < 10**14 else None


def reference_parse_money(price):
    price = price.strip(" ")
    value = reference_parse_amount(
        "".join(character for character in price if character not in "()$,")
    )
    return -value if value is not None and price[0] + price[-1] == "()" else value


def test_parse_money_handles_common_formats(spark):
    cases = {
        "$1,234.56 ": Decimal("1234.56"),
        "($25.00)": -25,
        "-10.00": -10,
        "(-8)": 8,
        "(8": 8,
        "($0.00)": 0,
    }
    assert_maps(
        spark,
        amounts.parse_money,
        cases | dict.fromkeys([None, "", "$ 8", "$5.00\n", "TBD", "１２", "1e3"]),
    )


def test_amount_parsing_matches_reference_for_short_strings_and_boundary_values(spark):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("05.-$() ", repeat=length)
    ]
    integer_parts = [
        "0",
        "9" * 14,
        "0" * 60 + "9" * 14,
        "99,999,999,999,999",
        "9" * 13 + "8",
        "1" + "0" * 14,
        "9" * 50,
    ]
    fractional_parts = [
        "",
        ".25 ",
        ".9999994999",
        ".9999995",
        ".999,999$5",
        ".0000005",
        "." + "4" * 60,
    ]
    inputs += [
        "".join(parts)
        for parts in itertools.product(
            ["", "-", "$", " $"], integer_parts, fractional_parts
        )
    ]
    assert_maps(
        spark,
        amounts.parse_money,
        {price: reference_parse_money(price) for price in inputs},
    )
    assert_maps(
        spark,
        amounts.parse_number,
        {number: reference_parse_amount(number.strip(" ")) for number in inputs},
    )


def test_very_long_amounts_do_not_cause_stack_overflow(spark):
    assert apply_column_function(
        spark, amounts.parse_money, ["0," * 20_000 + "7", "1" * 40_000]
    ) == [7, None]


def test_price_consistency_is_exact_at_tolerance_boundary_and_for_large_products(spark):
    cases = [
        ("1", "10.06", "10", False),
        ("1", "10.060001", "10", True),
        ("0.000001", "10000.000001", "0", True),
        ("0.000001", "10000", "0", False),
        ("99999999999999", "99999999999999", "1", True),
        ("99999999999999", "0.5", "50000000000000", False),
        ("0.5", "99999999999999", "50000000000000", False),
        (None, "1", "99", False),
        ("99999999999999", "99999999999999", None, False),
    ]
    lines_df = spark.createDataFrame(
        cases, "quantity string, unit string, total string, expected boolean"
    )
    is_inconsistent = amounts.is_price_inconsistent(
        *(F.col(name).cast(amounts.AMOUNT) for name in lines_df.columns[:3])
    )
    assert [row[0] for row in lines_df.select(is_inconsistent).collect()] == [
        case[3] for case in cases
    ]


def test_parse_date_matches_gregorian_calendar(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        *itertools.product([0, 1, 1582, 1911, 2012, 6070], range(14), range(33))
    ]
    date_parts += [(year, 2, 29) for year in range(10_000)]
    cases = {
        f"{m:0{width}}/{d:0{width}}/{y:04}": date_or_none(y, m, d)
        for y, m, d in date_parts
        for width in (1, 2)
    }
    malformed = [
        None,
        "",
        "2013-09-01",
        "9/1/2013 0:00",
        "9/1/2013\n",
        " 9/1/2013",
        "9/1/13",
        "９/1/2013",
        "009/1/2013",
    ]
    assert_maps(spark, dates.parse_date, cases | dict.fromkeys(malformed))


def test_fiscal_year_starts_in_july_by_default(spark):
    def build_fiscal_periods(day):
        day = day.cast("date")
        return F.struct(
            dates.fiscal_year(day),
            dates.fiscal_quarter(day),
            dates.fiscal_year(day, start_month=10),
        )

    cases = {
        "2013-06-30": ("2012-2013", 4, "2012-2013"),
        "2013-07-01": ("2013-2014", 1, "2012-2013"),
    }
    assert_maps(spark, build_fiscal_periods, cases)


def test_plausible_purchase_range_ends_on_february_28_after_leap_day(spark):
    cases = {
        "2013-02-28": False,
        "2013-03-01": True,
        "2000-01-01": False,
        "1999-12-31": True,
        None: False,
    }
    assert_maps(
        spark,
        lambda day: dates.is_implausible_purchase(
            day.cast("date"), F.lit(date(2012, 2, 29))
        ),
        cases,
    )


def test_mojibake_repair_decodes_up_to_five_layers_and_preserves_valid_text(spark):
    # The corrupted strings are synthetic test data.
    cases = {
        make_mojibake("17” café®", layers): ("17” café®", layers) for layers in range(6)
    }
    cases |= {
        make_mojibake("café", 6): (make_mojibake("café"), 5),
        make_mojibake("bâton"): ("bâton", 1),
    }
    cases |= {
        unchanged: (unchanged, 0) for unchanged in ["bâton", "cut off Â", "€ Ã©", ""]
    }
    assert_maps(spark, text.repair_outcome, cases)


@few_examples
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="ÃÂâ")), min_size=10
    ),
    st.integers(1, 5),
)
def test_mojibake_repair_round_trip(spark, suffixes, layers):
    assert_maps(
        spark,
        text.repair_mojibake,
        {make_mojibake(f"é{suffix}", layers): f"é{suffix}" for suffix in suffixes},
    )


def test_whitespace_is_collapsed_and_blank_strings_become_null(spark):
    cases = {
        "\nfoo \t\x0b\x0c bar\r\n": "foo bar",
        "\n": None,
        "": None,
        None: None,
        "\xa0a\xa0": "\xa0a\xa0",
    }
    assert_maps(spark, text.collapse_whitespace, cases)


def test_padding_includes_unicode_whitespace(spark):
    values = [" a", "a\n", "a\nb\x85", "\xa0a", "a\u3000", "a b", "a\nb", "", " "]
    assert_maps(
        spark, text.is_padded, {value: value != value.strip() for value in values}
    )
    assert_maps(spark, text.strip_padding, {value: value.strip() for value in values})


def test_display_safe_escapes_and_truncates_text(spark):
    cases = {
        "a\r\nb|c": "a\\r\\nb\\|c",
        "😀" * 60: "😀" * 60,
        "😀" * 61: "😀" * 59 + "…",
    }
    assert_maps(spark, text.display_safe, cases)


def test_extracts_zip5_and_flags_foreign_zip_codes(spark):
    cases = {
        "12345": ("12345", False),
        "12345-6789": ("12345", False),
        "123456789": ("12345", True),
        "12345\n": ("12345", True),
        "1234": (None, True),
        "": (None, True),
        None: (None, False),
    }
    assert_maps(
        spark,
        lambda code: F.struct(addresses.zip5(code), addresses.is_foreign_zip(code)),
        cases,
    )


def test_parses_zip_and_coordinates_from_location(spark):
    cases = {
        "12345\n(34.052235, -118.5)": (
            "12345",
            Decimal("34.052235"),
            Decimal("-118.5"),
        ),
        " \n(1, 2, 3)\nmore": (None, 1, 2),
        "12345\n(1 2)": ("12345", None, None),
        "12345": ("12345", None, None),
        None: (None, None, None),
    }
    assert_maps(
        spark,
        lambda location: F.struct(
            addresses.location_zip(location), *addresses.parse_coordinates(location)
        ),
        cases,
    )


def test_only_full_codes_have_a_hierarchy(spark):
    cases = {
        "43211507": ["43000000", "43210000", "43211500"],
        "432115": [None] * 3,
        "43211507\n": [None] * 3,
    }
    assert_maps(
        spark,
        lambda code: F.array(
            *(codes.ancestor_code(code, level) for level in codes.LEVEL_DIGITS)
        ),
        cases,
    )


def test_listed_codes_removes_only_duplicates_and_blanks(spark):
    assert_maps(
        spark,
        codes.listed_codes,
        {" 1 \n\n \n1\n2\r\na b\n": ["1", "2\r", "a b"], "": [], None: None},
    )


def test_fingerprint_distinguishes_null_from_empty_and_respects_column_boundaries(
    spark,
):
    pairs = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("", "")]
    pairs += [("\xfe", ""), ("a\xff", "b"), ("a", "\xffb")]
    df = spark.createDataFrame(pairs * 2, "`a.x` string, b string")
    assert df.select(fingerprint("a.x", "b")).distinct().count() == len(pairs)


@few_examples
@given(
    st.lists(
        st.lists(st.none() | st.text('a ,"\r\n\\é'), min_size=1, max_size=4),
        min_size=20,
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parsing_round_trip(spark, records, line_ending):
    serialized = "".join(csv_record(values) + line_ending for values in records)
    assert len(list(csv.reader(io.StringIO(serialized, newline="")))) == len(records)
    actual = apply_column_function(
        spark,
        lambda col: F.transform(csv_text.split_records(col), csv_text.split_fields),
        [serialized],
    )
    assert actual == [records]


def test_csv_field_with_many_quotes_does_not_cause_stack_overflow(spark):
    value = 'a"\n' * 100_000
    fields = apply_column_function(
        spark,
        lambda col: csv_text.split_fields(csv_text.split_records(col)[0]),
        [csv_record([value])],
    )
    assert fields == [[value]]
