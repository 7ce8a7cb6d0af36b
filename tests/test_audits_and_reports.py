"""Edge case tests for audits and reports, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

from tallyhouse.audits import lines as line_audits
from tallyhouse.audits import suppliers as supplier_audits
from tallyhouse.maintenance.dimensions import build_qualification_history
from tallyhouse.plans import views
from tallyhouse.plans.marts import select_fact_lines
from tallyhouse.profiling import columns, vintages
from tallyhouse.reports import commodities, departments
from tests.support import line, rows, staged_frame


def lines(spark, *raw):
    return select_fact_lines(staged_frame(spark, *raw))


def test_credit_matches_latest_charge_on_or_before_its_date(spark):
    transactions = [(10, 1), (10, 3), (-10, 3), (10, 3), (10, 9), (-10, 5), (-11, 5)]
    raw = (line(price, creation_date=f"8/{day}/2014") for price, day in transactions)
    result_df = line_audits.match_credits(lines(spark, *raw))
    assert rows(result_df) == [(3, -10, 4, 0), (6, -10, 4, 2), (7, -11, None, None)]


def test_split_purchases_sums_small_orders_over_seven_day_window(spark):
    orders = [("a", 1, 3000), ("b", 7, 2000), ("c", 8, 2999), ("d", 8, 5000)]
    raw = (
        line(price, purchase_order_number=number, creation_date=f"8/{day}/2014")
        for number, day, price in orders
    )
    result_df = line_audits.find_split_purchases(lines(spark, *raw))
    assert rows(result_df) == [
        ("Parks", "10", date(2014, 8, 1), date(2014, 8, 7), 2, 5000)
    ]


def test_equal_prices_have_no_outliers(spark):
    assert line_audits.find_price_outliers(
        staged_frame(spark, line(), line())
    ).isEmpty()


def test_entity_resolution_links_names_transitively_and_ignores_empty_names(spark):
    suppliers = [
        ("3", "Elm"),
        ("2", "E.L.M."),
        ("2", "Ash"),
        ("1", "ash!"),
        ("4", "..."),
        ("5", "?"),
        ("", "Elm"),
    ]
    staged_df = staged_frame(
        spark,
        *(line(supplier_code=code, supplier_name=name) for code, name in suppliers),
    )
    linked_rows = [(code, "1", 3, 40) for code in "123"]
    assert rows(supplier_audits.resolve_supplier_entities(staged_df)) == [
        *linked_rows,
        ("4", "4", 1, 10),
        ("5", "5", 1, 10),
    ]


def test_spend_shares_are_null_when_net_spend_is_zero(spark):
    result_df = views.spend_by_acquisition_method(
        lines(spark, line(5), line(-5, acquisition_method=""))
    )
    assert result_df.collect() == [("Open Tender", 5, 1, None), ("", -5, 1, None)]


def test_allocated_spend_rounds_half_away_from_zero(spark):
    titles_df = spark.createDataFrame(
        [("1", "One")], "unspsc_code string, commodity_title string"
    )
    result_df = commodities.spend_by_listed_code(
        lines(spark, line("-0.000001", classification_codes="1\n2")), titles_df
    )
    expected_spend = Decimal("-0.000001")
    assert rows(result_df, "commodity_title", "allocated_spend") == [
        (None, expected_spend),
        ("One", expected_spend),
    ]


def test_long_code_list_yields_each_pair_once(spark):
    codes = [f"{number:03}" for number in range(130)]
    result_df = commodities.count_code_pairs(
        lines(spark, *[line(classification_codes="\n".join(codes[::-1]))] * 2)
    )
    assert rows(result_df) == [
        (a, b, 2, 2, 2, 1.0) for a in codes for b in codes if a < b
    ]


def test_ytd_resets_in_july_and_yoy_growth_uses_absolute_prior_spend(spark):
    raw = [
        line(-4, creation_date="6/1/2013"),
        line(1, creation_date="7/31/2013"),
        line(2, creation_date="6/30/2014"),
    ]
    months = rows(departments.monthly_trend(lines(spark, *raw)).drop("department_name"))
    assert len(months) == 36
    assert months[23:25] == [
        (date(2014, 6, 1), 1, 2, 3, -4, 1.5),
        (date(2014, 7, 1), 0, 0, 0, 1, -1.0),
    ]


def test_reverted_qualification_creates_new_version(spark):
    observations = [(1, None), (2, "SB"), (2, None), (4, ""), (6, None)]
    raw = (
        line(creation_date=f"8/{day}/2014", supplier_qualifications=value)
        for day, value in observations
    )
    history_df = build_qualification_history(staged_frame(spark, *raw))
    assert rows(
        history_df, "version_number", "supplier_qualifications", "valid_to"
    ) == [
        (1, None, date(2014, 8, 4)),
        (2, "", date(2014, 8, 6)),
        (3, None, None),
    ]


def test_profiles_arbitrary_text_tables_and_detects_money_columns_by_name(spark):
    records = [
        ("a", "$1,234.56"),
        ("b", "($7.00)"),
        ("a", " 5"),
        (None, "($1)\n"),
        ("$", None),
    ]
    df = spark.createDataFrame(records, "`note.text` string, `List Price` string")
    counts_df = columns.count_cell_values(df, columns.text_columns(df))
    assert rows(columns.profile(counts_df))[1] == ("note.text", 4, 1, 20.0, 3, "$", "b")
    assert rows(columns.top_values(counts_df, limit=1))[1] == (
        "note.text",
        1,
        "a",
        2,
        "a",
    )
    assert rows(columns.count_anomalies(counts_df)) == [
        ("List Price", 2, 1, 0, 3, 2),
        ("note.text", 0, 0, 0, None, None),
    ]


def test_drift_is_zero_for_equal_distributions_and_null_for_empty_input(spark):
    old_df = spark.createDataFrame(
        [("a", "x"), ("b", "x"), (None, "x")], ["same", "changed"]
    )
    new_df = old_df.union(old_df).union(old_df).replace("x", "y")
    assert rows(
        vintages.column_drift(old_df, new_df, old_df.columns), "column_name", "drift"
    ) == [("changed", 1), ("same", 0)]
    assert rows(
        vintages.column_drift(old_df, new_df.filter("false"), ["same"]),
        "lost_values",
        "drift",
    ) == [(2, None)]
