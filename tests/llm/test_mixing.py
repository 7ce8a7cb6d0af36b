from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import source_mix
from tallyhouse.llm.mixing import mix_sources, repeat_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    prose,
    write_corpus,
)
from tests.support import rows


def mix(df, **options):
    return mix_sources(df, F.col("size"), F.col("quality"), **options)


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: scale * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_source_totals_approximate_redistributed_targets(spark, tmp_path, as_if_large):
    counts = {
        "Z": 400,
        "a": 2,
        "b": 50,
        "é": 90,
        "\uffff": 120,
        "\U0001f600": 30,
        "": 60,
        None: 70,
    }
    texts = [
        (prose(n, 1, 5 + n % 40), source)
        for source, count in counts.items()
        for n in range(count)
    ]
    texts += [(text, "Z") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    records = [(n, text, None, source) for n, (text, source) in enumerate(texts)]
    result = source_mix(spark, write_corpus(tmp_path, documents=records))
    by_source = defaultdict(list)
    assert_no_python_udfs(result)
    for row in result.collect():
        assert (
            row.size == len((texts[row.doc_id][0] or "").encode().split())
            and row.taken <= 3 * row.size
        )
        by_source[row.source].append(row)

    assert sum(map(len, by_source.values())) == len(texts)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in redistribute_targets(sizes).items():
        source_rows = by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies - target // (sizes[source] or 1) for row in source_rows} <= {
            0,
            1,
        }


def test_sampling_is_proportional_to_quality_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'web' AS source", "1 AS size", "id % 3 * 1.5 AS quality"
    )
    first, second = (
        rows(
            mix(df.repartition(num_partitions), share=0.05).filter("copies > 0"),
            "doc_id",
        )
        for num_partitions in (2, 7)
    )
    counts = Counter(doc_id % 3 for (doc_id,) in first)
    assert (
        first == second
        and len(first) == 1500
        and counts[0] == 0
        and counts[2] / counts[1] == pytest.approx(2, rel=0.15)
    )


def test_short_documents_fill_target_when_long_ones_do_not_fit(spark):
    size_expr = "if(id % 5 = 0, 20000, 7 + id % 4) AS size"
    df = spark.range(2400).selectExpr(
        "id AS doc_id", "string(id % 12) AS source", size_expr, "1 AS quality"
    )
    totals = mix(df, share=0.0005).groupBy("source", "target").sum("taken").collect()
    assert len(totals) == 12 and all(
        200 < target < 700 and abs(taken - target) <= 5 for _, target, taken in totals
    )


def test_single_document_is_sampled_if_most_of_it_fits_target(spark):
    df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS source", "100 AS size", "1 AS quality"
    )
    assert rows(mix(df, share=0.8), "doc_id", "copies") == [(0, 0), (1, 1), (2, 1)]


def test_handles_custom_weights_duplicate_rows_and_column_name_collisions(spark):
    records = [
        (1, "a", 10, None),
        (1, "a", 10, None),
        (2, "b", 10, float("nan")),
        (3, "c", 30, -1.0),
        (None, "b", None, 1.0),
    ]
    df = spark.createDataFrame(
        records, "doc_id long, source string, size long, quality double"
    )
    df = df.withColumns({"target": F.lit("old"), "weight": F.lit("mine")})

    def add_weights(sources):
        return sources.withColumn(
            "weight", F.expr("CASE source WHEN 'a' THEN 2 WHEN 'b' THEN 1 END")
        )

    mixed = repeat_rows(mix(df, weigh=add_weights)).filter("weight = 'mine'")
    assert Counter(rows(mixed, "doc_id", "target")) == {
        (1, 40.0): 4,
        (2, 20.0): 2,
        (None, 20.0): 2,
    }
