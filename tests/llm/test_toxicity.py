import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import toxicity_scores
from tallyhouse.llm.text_cnn import (
    POOL_TOP_K,
    compute_gradients,
    hash_words,
    max_pool,
    train_cnn,
)
from tallyhouse.llm.toxicity import calibrate_thresholds, drop_toxic, classify_toxicity
from tallyhouse.llm.training import LabelledTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    held_out_accuracy,
    labels,
    prose,
)
from tests.support import rows

# Made-up words used as placeholders for insults.
INSULTS = ("zorblat", "quinch", "yaxxel")


def make_toxic_text(seed):
    return prose(seed).replace(" ", f" {INSULTS[seed % 3]} ", 1)


def sample(texts, targets):
    return LabelledTexts(pa.array(texts), np.array(targets))


@pytest.fixture(scope="module")
def model():
    targets = [int(seed % 4 == 0) for seed in range(240)]
    return train_cnn(
        sample(
            [
                make_toxic_text(seed) if target else prose(seed)
                for seed, target in enumerate(targets)
            ],
            targets,
        )
    )


def test_gradients_match_finite_differences():
    texts = [prose(seed, 1) for seed in range(12)]
    model = train_cnn(sample(texts, [0, 1] * 6))
    # Large weights keep the finite-difference step away from the non-differentiable points of max pooling and ReLU.
    model.embeddings[:-1] = np.random.default_rng(0).normal(
        0, 0.5, model.embeddings[:-1].shape
    )
    model.layers["filter_bias"][:] = 0.1
    encoded = model.encode(*hash_words(pa.array(texts)))
    targets = np.array([1, 1, 0] * 4)

    def numerical_gradient(weights, index):
        losses, original = [], weights[index].copy()
        for step in (1e-3, -1e-3):
            weights[index] = original + step
            losses.append(
                -np.log(np.abs(1 - targets - model.predict(pa.array(texts)))).mean()
            )
        weights[index] = original
        return (losses[0] - losses[1]) / 2e-3

    layer_gradients, window_rows, embedding_gradients = compute_gradients(
        model, *encoded, targets
    )
    for name, gradient in layer_gradients.items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert numerical_gradient(model.layers[name], index) == pytest.approx(
            gradient[index], rel=0.01
        )
    row = window_rows.max()
    row_gradient = sum(
        embedding_gradients[row_indices == row].sum(axis=0)
        for row_indices in window_rows
    )
    assert numerical_gradient(model.embeddings, (row, 0)) == pytest.approx(
        row_gradient[0], rel=0.01, abs=1e-3
    )


def test_max_pool_returns_top_k_activations_per_text_including_ties():
    activations = np.random.default_rng(0).integers(-3, 4, (5, 40)).astype(np.float32)
    offsets = np.array([0, POOL_TOP_K, 20, 40])
    pooled, indices = max_pool(activations.copy(), offsets)
    assert np.array_equal(
        pooled,
        [
            -np.sort(-segment)[:, :POOL_TOP_K]
            for segment in np.split(activations, offsets[1:-1], axis=1)
        ],
    )
    assert (activations[np.arange(5)[:, None], indices] == pooled).all() and np.diff(
        np.sort(indices)
    ).all()


def test_distinguishes_isolated_from_repeated_profanity():
    def make_profane_text(seed, count):
        return prose(seed).replace("\n", " blarg\n", count)

    targets = [int(seed % 4 == 0) for seed in range(500)]
    texts = [make_profane_text(seed, (3, 1, 0, 0)[seed % 4]) for seed in range(500)]
    model = train_cnn(sample(texts[:400], targets[:400]))
    assert np.mean((model.predict(pa.array(texts[400:])) > 0.5) == targets[400:]) > 0.95


def test_detects_single_insult_anywhere_in_long_text(model):
    long_text = prose(1000, 10_000)
    scores = model.predict(
        pa.array(
            [
                long_text,
                f"{long_text} ZORBLAT!",
                f"“Quinch” {long_text}",
                prose(1001),
                make_toxic_text(1002),
            ]
        )
    )
    assert (scores > 0.7).tolist() == [False, True, True, False, True]


def test_scores_are_independent_of_batching(model):
    texts = [*EDGE_CASE_TEXTS, "quinch", "", prose(3), "yaxxel"]
    unbatched_scores = [
        model.predict(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.predict(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-6)


def test_wider_filters_learn_word_order():
    texts = [
        f"{prose(seed, 1, 3)} {'grum dax' if seed % 2 else 'dax grum'} {prose(-seed, 1, 3)}"
        for seed in range(500)
    ]
    model = train_cnn(sample(texts[:400], [0, 1] * 200))
    assert (
        np.mean((model.predict(pa.array(texts[400:])) > 0.5) == [False, True] * 50)
        > 0.95
    )


def test_calibrates_optimal_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.305),
        "high": (0.805, 0.95),
        "wide": (0.0, 1.0),
        None: (0.605, 0.9),
    }
    scored_rows = [
        (lang, score, label)
        for lang, pair in scores_by_lang.items()
        for label, score in enumerate(pair)
    ] * 5
    scored_rows += [
        ("rare", 0.1, 0),
        ("rare", 0.2, 1),
        ("low", 0.9, None),
        ("low", 0.05, 1),
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(scored_rows)],
        "doc_id long, lang string, score double, label int",
    )
    assert rows(calibrate_thresholds(df, df)) == [
        (None, 0.61),
        ("high", 0.81),
        ("low", 0.3),
        ("wide", 0.5),
    ]


def test_drops_only_toxic_rows_and_preserves_columns(spark, model, as_if_large):
    df = documents(
        spark, [make_toxic_text(700), prose(701), *EDGE_CASE_TEXTS]
    ).withColumn("score", F.lit("mine"))
    filtered_df = drop_toxic(df.union(df), labels(spark, []), model)
    assert filtered_df.columns == df.columns
    assert rows(filtered_df, "doc_id", "score") == sorted(
        [(n, "mine") for n in range(1, len(EDGE_CASE_TEXTS) + 2)] * 2
    )


def test_rejects_no_documents_without_labels(spark):
    assert (
        rows(
            classify_toxicity(
                documents(spark, [make_toxic_text(1), None]), labels(spark, [])
            ),
            "rejected",
        )
        == [(False,)] * 2
    )


def test_toxicity_scores_meets_minimum_held_out_accuracy(spark, sample_dir):
    assert (
        held_out_accuracy(
            toxicity_scores(spark, sample_dir).collect(), sample_dir, "toxic"
        )
        > 0.8
    )
