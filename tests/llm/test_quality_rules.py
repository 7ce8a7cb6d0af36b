import re
from collections import Counter
from string import punctuation

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import quality_verdicts
from tallyhouse.llm.quality_rules import (
    fit_log_ratios,
    fit_log_ratios_by_id,
    apply_quality_rules,
    ngram_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    clutter,
    documents,
    get_physical_plan,
    prose,
    read,
    words,
    write_corpus,
)
from tests.support import rows

MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile("[^ \t-\r]+")


def measures(doc_id, text):
    text = text or ""
    tokens = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        tokens
    ) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force_on_edge_cases(spark):
    half_repeated = " ".join(words(1, 15) * 2 + words(2, 30))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c d a b c",
        "x\n \nx\r\nx\n \n<#>",
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    texts += ["ab c d a bc d", "go " * 100_000, prose(0, 5_000)]
    df = documents(spark, texts).withColumns(
        {name: F.lit("mine") for name in ("words", "row", "kept", "a.b")}
    )
    scored_df = apply_quality_rules(df.union(df), [0.0])
    assert rows(scored_df, *MEASURES) == sorted(
        [measures(*document) for document in enumerate(texts)] * 2
    )
    assert scored_df.filter(
        "kept = base_failed OR words <> 'mine' OR row <> `a.b`"
    ).isEmpty()


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    candidates_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    buckets_df = candidates_df.groupBy(F.hash("word", F.lit("b"), F.lit("c"))).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = buckets_df.filter(F.size("words") == 2).first().words
    df = documents(
        spark, [f"{word_a} b c {word_b} b c", f"{word_a} b c {word_b} b c {word_a} b c"]
    )
    assert rows(apply_quality_rules(df, [0.0]), "doc_id", "n_repeat_words") == [
        (0, 0),
        (1, 6),
    ]


def test_ngram_tokens_splits_words_and_punctuation_runs(spark):
    escaped_punctuation = re.escape(punctuation)
    token_pattern = re.compile(
        f"[^\0- {escaped_punctuation}]+|[{escaped_punctuation}]+"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a$1b \\$ c!!\x01d",
        "«é»—x",
        "a".join(map(chr, range(200))),
        clutter(1),
    ]
    actual = (
        documents(spark, texts)
        .select("doc_id", ngram_tokens(F.col("text")))
        .orderBy("doc_id")
        .collect()
    )
    assert [tokens for _, tokens in actual] == [
        token_pattern.findall(text or "") for text in texts
    ]


def test_rejects_out_of_distribution_texts_regardless_of_length(spark):
    trusted_df = documents(spark, [prose(seed) for seed in range(200)])
    corpus_df = trusted_df.union(
        documents(spark, [clutter(seed) for seed in range(60)])
    )
    held_out_df = documents(
        spark,
        [prose(900), prose(901, 600), clutter(902), clutter(905, 600), prose(903, 1)],
    )
    scored_rows = (
        apply_quality_rules(held_out_df, fit_log_ratios(trusted_df, corpus_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True, True, False, False, False]
    assert scored_rows[2].log_ratio == pytest.approx(scored_rows[3].log_ratio, rel=0.2)


def test_threshold_is_inclusive_and_empty_trusted_set_gives_zero_log_ratios(spark):
    df = documents(spark, [prose(1)])
    assert [
        apply_quality_rules(df, [-0.25], threshold).first().kept
        for threshold in (-0.25, -0.24)
    ] == [True, False]
    assert set(fit_log_ratios(df.limit(0), df, buckets=16)) == {0.0}


@pytest.mark.parametrize("broadcasts", [True, False])
def test_fitting_by_id_matches_fitting_by_text(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("as_if_large")
    corpus_df = documents(spark, [prose(0), None, prose(2), clutter(3), prose(4)])
    corpus_df = corpus_df.union(
        corpus_df.withColumn("doc_id", F.nullif("doc_id", F.lit(2)))
    )
    ids_df = spark.createDataFrame(
        [(0,), (0,), (1,), (2,), (99,), (None,)], "doc_id bigint"
    )
    expected = fit_log_ratios(corpus_df.filter("doc_id <= 2"), corpus_df, buckets=64)
    assert fit_log_ratios_by_id(ids_df, corpus_df, buckets=64) == expected and any(
        expected
    )
    assert set(
        fit_log_ratios_by_id(ids_df.filter("doc_id < 0"), corpus_df, buckets=64)
    ) == {0.0}
    assert set(fit_log_ratios_by_id(ids_df, corpus_df.limit(0), buckets=64)) == {0.0}


def test_quality_verdicts_fits_on_all_documents_labelled_good(spark, tmp_path):
    ids = range(25_000)
    data_dir = write_corpus(
        tmp_path, documents=[(n, f"word{n}") for n in ids], labels=[(n, 1) for n in ids]
    )
    # When all documents are trusted, the trusted and corpus distributions are identical.
    assert rows(quality_verdicts(spark, data_dir).select("log_ratio").distinct()) == [
        (0.0,)
    ]


def test_quality_verdicts_keeps_good_documents_without_udfs_or_shuffle(
    spark, sample_dir
):
    scored_df = quality_verdicts(spark, sample_dir)
    assert rows(scored_df, *MEASURES) == sorted(
        measures(row["doc_id"], row["text"]) for row in read(sample_dir, "documents")
    )
    kept_by_id = dict(rows(scored_df.filter("NOT base_failed"), "doc_id", "kept"))
    label_matches = [
        kept_by_id[row["doc_id"]] == row["quality"]
        for row in read(sample_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
    assert_no_python_udfs(scored_df)
    assert "Exchange" not in get_physical_plan(scored_df)
    # The text is split once into words and once into tokens; keys and candidate repeated n-grams are each sorted once.
    assert [
        get_physical_plan(scored_df.filter("kept")).count(op)
        for op in ("array_remove", "sort_array")
    ] == [2, 2]
