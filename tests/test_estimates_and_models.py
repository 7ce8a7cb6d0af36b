"""Test approximate jobs against their error bounds and ML models against quality thresholds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from tallyhouse.definitions import build_query
from tallyhouse.models import jobs as models
from tallyhouse.models.markets import cluster_suppliers
from tallyhouse.models.prices import predict_unit_prices
from tallyhouse.models.segments import predict_segments
from tallyhouse.plans.marts import select_fact_lines
from tallyhouse.profiling import jobs as profiling
from tallyhouse.profiling.sketches import estimate_cardinality, find_frequent_values
from tallyhouse.reports import jobs as reports
from tallyhouse.reports.estimates import estimate_price_percentiles
from tests.support import database, line, rows, staged_frame


def query_exact(data_dir, columns, definition, clauses=""):
    return (
        database(data_dir)
        .execute(f"SELECT {columns} FROM ({build_query(definition)}) {clauses}")
        .fetchall()
    )


def test_distinct_estimates_are_within_five_percent(spark, sample_dir):
    expected = query_exact(
        sample_dir,
        "column_name, non_null, distinct_count",
        "column_profile",
        "ORDER BY 1",
    )
    estimates = rows(profiling.approx_column_distinct(spark, sample_dir))
    for actual, (name, non_null_count, distinct_count) in zip(
        estimates, expected, strict=True
    ):
        assert (
            actual[:2] == (name, non_null_count)
            and abs(actual[2] - distinct_count) <= 0.05 * distinct_count
        )


def test_frequent_values_are_complete_and_within_error_bounds(spark, sample_dir):
    columns = (
        "column_name, value, count(*), sum(count(*)) OVER (PARTITION BY column_name)"
    )
    reported = profiling.approx_frequent_values(spark, sample_dir).collect()
    actual = {(name, value): counts for name, value, *counts in reported}
    for name, value, count, total in query_exact(
        sample_dir, columns, "raw_cells", "WHERE value NOT NULL GROUP BY 1, 2"
    ):
        if (name, value) in actual:
            estimate, non_null_count = actual.pop((name, value))
            assert non_null_count == total and count >= 0.005 * total >= abs(
                estimate - count
            )
        else:
            assert count < 0.01 * total
    assert not actual


def test_sketches_count_empty_strings_in_sparse_columns(spark):
    sparse_expr = "CASE WHEN id % 10000 = 0 THEN '' WHEN id % 100 = 0 THEN string(id) END AS sparse"
    df = spark.range(2_000_000).selectExpr(
        sparse_expr, "string(NULL) AS blank", "'' AS empty"
    )
    actual = rows(find_frequent_values(df, df.columns))
    assert [row[:2] for row in actual] == [("empty", ""), ("sparse", "")] and abs(
        actual[1][2] - 200
    ) <= 100
    assert rows(estimate_cardinality(df, ["blank", "empty"])) == [
        ("blank", 0, 0),
        ("empty", 2_000_000, 1),
    ]


def test_price_percentiles_are_observed_values_within_rank_error(spark, sample_dir):
    prices = defaultdict(list)
    sorted_rows = query_exact(
        sample_dir,
        "year_created, total_price",
        "dated_lines",
        "WHERE total_price NOT NULL ORDER BY 2",
    )
    for year, price in sorted_rows:
        prices[year].append(price)
        prices["all"].append(price)
    actual = rows(reports.approx_price_percentiles(spark, sample_dir))
    assert len(actual) == 4 * len(prices)
    for period, per_mille, count, estimate in actual:
        assert count == len(prices[period]) and estimate in prices[period]
        assert (
            bisect_left(prices[period], estimate)
            <= (per_mille / 1000 + 0.0001) * count + 1
        )
        assert (
            bisect_right(prices[period], estimate)
            >= (per_mille / 1000 - 0.0001) * count - 1
        )


def test_percentiles_preserve_decimal_precision(spark):
    price = Decimal("98765432109876.543211")
    lines_df = staged_frame(
        spark, line(price), line(total_price=None, creation_date="1/1/2001")
    )
    assert rows(estimate_price_percentiles(lines_df, [500])) == [
        ("2014-2015", 500, 1, price),
        ("all", 500, 1, price),
    ]


def test_order_estimates_are_within_eight_percent(spark, sample_dir):
    columns = "department_name, unnest([quarter_label, fiscal_year, 'all']), purchase_order_number, supplier_code"
    lines_by_group = defaultdict(list)
    for department, period, *keys in query_exact(
        sample_dir, columns, "star_lines", "WHERE date_key NOT NULL"
    ):
        lines_by_group[department, period].append(keys)
    for department, period, line_count, *estimates in reports.approx_order_counts(
        spark, sample_dir
    ).collect():
        lines = lines_by_group.pop((department, period))
        assert line_count == len(lines)
        for estimate, values in zip(estimates, zip(*lines)):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.08)
    assert not lines_by_group


def test_segment_classifier_meets_accuracy_threshold_on_test_set(spark, sample_dir):
    predictions = models.segment_classifier(spark, sample_dir).collect()
    assert [(len(predictions),)] == query_exact(
        sample_dir, "count(*)", "staging_purchase_orders"
    )
    assert {row.predicted_segment for row in predictions} <= {
        row.actual_segment for row in predictions if row.row_role == "train"
    }
    assert (
        mean(
            row.predicted_segment == row.actual_segment
            for row in predictions
            if row.row_role == "test"
        )
        >= 0.7
    )


def test_segment_classifier_fits_only_on_training_set_text(spark):
    pen_fields = {"item_description": None, "normalized_unspsc": "44121701"}
    lines = [line(), line(), line(item_name="blue pen", **pen_fields)]
    lines.append(line(item_name=None, **pen_fields | {"normalized_unspsc": "44"}))
    lines.append(
        line(item_name="BLUE PEN", **pen_fields | {"normalized_unspsc": "99000000"})
    )
    assert rows(predict_segments(staged_frame(spark, *lines)))[2:] == [
        (3, "train", "44000000", "44000000"),
        (4, "unlabeled", None, "27000000"),
        (5, "test", "99000000", "44000000"),
    ]
    assert rows(predict_segments(staged_frame(spark, lines[3]))) == [
        (1, "unlabeled", None, None)
    ]
    no_text_df = staged_frame(spark, line(item_name=None, **pen_fields))
    assert rows(predict_segments(no_text_df)) == [(1, "train", "44000000", "44000000")]


def test_price_model_beats_median_baseline_on_test_set(spark, sample_dir):
    predictions = models.unit_price_model(spark, sample_dir).collect()
    assert [(len(predictions),)] == query_exact(
        sample_dir, "count(*)", "staging_purchase_orders", "WHERE unit_price > 0"
    )
    median_price = median(
        row.unit_price for row in predictions if row.row_role == "train"
    )
    test_rows = [row for row in predictions if row.row_role == "test"]
    error = mean(abs(math.log(row.price_ratio)) for row in test_rows)
    assert error <= 0.4 * mean(
        abs(math.log(row.unit_price / median_price)) for row in test_rows
    )


def test_price_model_excludes_test_rows_from_training_and_scores_unseen_codes(spark):
    unseen = line(10**13, normalized_unspsc="99999999", quantity=None)
    lines = [
        line(4, quantity="0"),
        line(4, normalized_unspsc=None),
        line(4, quantity="9" * 14),
        line(0),
        unseen,
    ]
    actual = rows(
        predict_unit_prices(staged_frame(spark, *lines)), "raw_row_id", "expected_price"
    )
    assert actual == [(row_id, pytest.approx(4)) for row_id in (1, 2, 3, 5)]
    assert rows(predict_unit_prices(staged_frame(spark, *[line(0)] * 4, line(3)))) == [
        (5, "test", 3, None, None)
    ]


def test_supplier_clusters_reduce_variance_and_report_centroid_distances(
    spark, sample_dir
):
    segment_counts = defaultdict(Counter)
    where_clause = "WHERE supplier_code NOT NULL AND unspsc_code SIMILAR TO '[0-9]{8}'"
    for supplier, segment in query_exact(
        sample_dir, "supplier_code, unspsc_code[:2]", "star_lines", where_clause
    ):
        segment_counts[supplier][int(segment)] += 1
    actual = models.supplier_clusters(spark, sample_dir).collect()
    assert sorted(row.supplier_code for row in actual) == sorted(segment_counts)
    counts = np.array(
        [
            [segment_counts[row.supplier_code][segment] for segment in range(100)]
            for row in actual
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row.cluster_id for row in actual])
    assert set(cluster_ids) <= set(range(8))
    for row, line_counts, profile in zip(actual, counts, profiles):
        assert (row.line_count, row.main_segment) == (
            line_counts.sum(),
            f"{line_counts.argmax():02}000000",
        )
        centroid = profiles[cluster_ids == row.cluster_id].mean(axis=0)
        assert row.centre_distance == pytest.approx(
            np.linalg.norm(profile - centroid), abs=1e-9
        )
    assert (
        sum(row.centre_distance**2 for row in actual)
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_suppliers_with_identical_profiles_form_one_cluster(spark):
    lines_df = select_fact_lines(
        staged_frame(spark, line(), line(supplier_code="11"), line(supplier_code=None))
    )
    assert rows(cluster_suppliers(lines_df)) == [
        ("10", 1, "27000000", 0, 0.0),
        ("11", 1, "27000000", 0, 0.0),
    ]
