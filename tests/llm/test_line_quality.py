from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import quality_scores
from tallyhouse.llm.line_quality import fit_line_model, forward_backward, score_quality
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, clutter, documents, labels, prose


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(seed) if seed % 2 else clutter(seed) for seed in range(120)]
    return fit_line_model(
        documents(spark, texts), labels(spark, [seed % 2 for seed in range(120)])
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 6, 9])
    emissions = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    marginals = np.zeros(9)
    expected_counts = np.zeros((2, 2))
    for start, end in pairwise(bounds):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals[start:end] = weights @ paths / weights.sum()
        np.add.at(
            expected_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    result = forward_backward(emissions, transitions, bounds)
    assert np.allclose(result[0], marginals) and np.allclose(result[1], expected_counts)


def test_mixed_text_is_classified_per_line_and_weighted_by_length(spark, model):
    text = "\n".join([prose(500, 4), clutter(501, 3), prose(502, 4)])
    row = score_quality(documents(spark, [text]), model).first()
    assert row.good_lines == [True] * 4 + [False] * 3 + [True] * 4
    assert row.score == pytest.approx(
        np.average(
            row.line_scores, weights=[len(line) + 1 for line in text.split("\n")]
        )
    )


def test_blank_line_takes_label_of_adjacent_lines(spark, model):
    texts = [
        f"{make_text(1, 1)}\n\n{make_text(2, 1)}" for make_text in (prose, clutter)
    ]
    assert [
        row.good_lines[1]
        for row in score_quality(documents(spark, texts), model).collect()
    ] == [True, False]


def test_edge_case_rows_are_scored_without_shuffle(spark, model):
    df = documents(
        spark, [*EDGE_CASE_TEXTS, prose(0, 2) + "\n" + clutter(0, 20_000)]
    ).withColumn("score", F.lit("old"))
    scored = score_quality(df.union(df), model)
    scores = [row.score for row in scored.select("score").collect()]
    assert (
        scores[:2] == [0.5, 0.5]
        and scores[-1] < 0.05
        and all(0 <= score <= 1 for score in scores)
    )
    assert scores[: len(scores) // 2] == scores[
        len(scores) // 2 :
    ] and "Exchange" not in support.get_physical_plan(scored)


def test_held_out_documents_are_predicted_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = quality_scores(spark, sample_dir).collect()
    assert support.held_out_accuracy(scored, sample_dir, "quality") > 0.95
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scored
    )

    held_out_ids = {row.doc_id for row in scored if row.held_out}
    flipped = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in support.read(sample_dir, "labels")
    ]
    texts = [
        (row["doc_id"], row["text"]) for row in support.read(sample_dir, "documents")
    ]
    assert (
        quality_scores(
            spark, support.write_corpus(tmp_path, documents=texts, labels=flipped)
        ).collect()
        == scored
    )
