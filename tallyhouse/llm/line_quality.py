"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score is a linear function of its own features and those of the
previous and next lines, and transition scores link adjacent labels. The forward-backward algorithm gives each line's
probability of being good. The document score is the mean of these probabilities, weighted by line length.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    IS_WORD_BYTE,
    lengths_to_offsets,
    build_byte_mask,
    hash_spans,
    offsets_to_segment_ids,
    find_runs,
    iter_text_slices,
    concat_text_bytes,
)
from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.llm.training import (
    Adam,
    LabelledTexts,
    collect_labelled_sample,
    sigmoid,
)

# Character classes whose proportions are used as line features. Two extra classes cover non-ASCII and all other bytes.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\r\n",
    ".,;:",
    "!?",
    "\"'()[]{}",
    "|/\\_-",
    "#*$%&<>=+@^~`",
)
_BYTE_TO_CHAR_CLASS = np.argmax(
    [
        *(build_byte_mask(chars.encode()) for chars in _CHAR_CLASSES),
        np.arange(256) > 127,
        np.ones(256),
    ],
    axis=0,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_ENDS_SENTENCE = build_byte_mask(b".!?\"'")
_NUM_FEATURES = _NUM_CHAR_CLASSES + 7

_STEPS = 150
_RATE = 0.15
_PENALTY = 0.03
_LEAST_SPREAD = 0.1

# Labels are document-level, so the state never changes within a document. Concatenating every fifth document with the
# next adds state changes to the training data.
_SPLICE_INTERVAL = 5

# Adjacent lines nearly always share a label. Downweight neighbour features so they resolve ambiguous lines without
# overriding confident predictions.
_NEIGHBOUR_SCALE = 0.25


@dataclass(frozen=True)
class LineFeatures:
    """Per-line feature vectors and lengths for a batch of texts, with the line offsets that delimit each text."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return pd.Series(hashes + group_ids.astype(np.uint64)).duplicated().to_numpy()


def _extract_slice_features(texts: pa.Array) -> LineFeatures:
    data, text_offsets = concat_text_bytes(texts)
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    lengths = np.diff(line_offsets)
    bounds = np.searchsorted(line_offsets, text_offsets)
    char_class_counts = np.bincount(
        offsets_to_segment_ids(line_offsets) * _NUM_CHAR_CLASSES
        + _BYTE_TO_CHAR_CLASS[data],
        minlength=len(lengths) * _NUM_CHAR_CLASSES,
    )

    starts, ends = find_runs(IS_WORD_BYTE[data])
    word_hashes = hash_spans(data, starts, ends)
    word_bounds = np.searchsorted(starts, line_offsets)
    word_line_ids = offsets_to_segment_ids(word_bounds)
    word_counts = np.diff(word_bounds)
    repeats_previous_word = (word_hashes == np.roll(word_hashes, 1)) & (
        np.diff(word_line_ids, prepend=-1) == 0
    )
    last_bytes = np.append(data[ends - 1], 0)[word_bounds[1:] - 1]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_line_ids, values, len(lengths)) / np.maximum(
            word_counts, 1
        )

    columns = [
        np.ones(len(lengths)),
        np.sqrt(char_class_counts.reshape(-1, _NUM_CHAR_CLASSES) / lengths[:, None]),
        np.minimum(np.log(lengths) / 6, 1),
        np.minimum(mean_over_words(ends - starts) / 12, 1),
        mean_over_words(repeats_previous_word),
        mean_over_words(_flag_duplicates(word_hashes, word_line_ids)),
        _ENDS_SENTENCE[last_bytes] & (word_counts > 0),
        _flag_duplicates(
            hash_spans(word_hashes, word_bounds[:-1], word_bounds[1:]),
            offsets_to_segment_ids(bounds),
        )
        & (word_counts > 0),
    ]
    features = np.column_stack(columns) * (word_counts > 0)[:, None]
    return LineFeatures(features.astype(np.float32), lengths, bounds)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split one or more texts on newlines and extract per-line features. Lengths are in bytes, including the newline.

    Blank lines have all-zero features, so their state is inferred from neighbouring lines.
    """
    batches = [
        _extract_slice_features(text_slice) for text_slice in iter_text_slices(texts)
    ]
    return LineFeatures(
        np.concatenate([batch.features for batch in batches]),
        np.concatenate([batch.lengths for batch in batches]),
        lengths_to_offsets(
            np.concatenate([np.diff(batch.bounds) for batch in batches])
        ),
    )


def _add_neighbour_features(lines: LineFeatures) -> np.ndarray:
    """Append the scaled features of the previous and next lines to each line, zero-padded at text boundaries."""
    prev_features = np.roll(lines.features, 1, axis=0)
    next_features = np.roll(lines.features, -1, axis=0)
    prev_features[lines.bounds[:-1]] = next_features[lines.bounds[1:] - 1] = 0
    return np.hstack(
        [
            lines.features,
            _NEIGHBOUR_SCALE * prev_features,
            _NEIGHBOUR_SCALE * next_features,
        ]
    )


def _compute_messages(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray, step: int
) -> np.ndarray:
    """Compute each line's log-odds of being good from all preceding lines, or all following lines if ``step`` is -1.

    The computation is vectorized across chains and advances one line per iteration.
    """
    (bad_bad, bad_good), (good_bad, good_good) = (
        transitions if step > 0 else transitions.T
    )
    order = np.argsort(-np.diff(bounds))
    lengths = np.diff(bounds)[order]
    positions = (bounds[:-1] if step > 0 else bounds[1:] - 1)[order]
    messages = np.zeros(len(emissions))
    for num_active in np.searchsorted(-lengths, -np.arange(1, lengths[0])):
        positions = positions[:num_active]
        log_odds = messages[positions] + emissions[positions]
        positions = positions + step
        messages[positions] = np.logaddexp(
            log_odds + good_good, bad_good
        ) - np.logaddexp(log_odds + good_bad, bad_bad)
    return messages


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good and the expected counts of the four transitions.

    ``emissions`` is each line's score for good relative to bad. ``transitions[a, b]`` scores state b following state a.
    """
    forward, backward = (
        _compute_messages(emissions, transitions, bounds, step) + emissions
        for step in (1, -1)
    )
    successors = np.delete(np.arange(len(emissions)), bounds[:-1])
    pair_scores = np.tile(transitions[:, :, None], len(successors))
    pair_scores[1, :] += forward[successors - 1]
    pair_scores[:, 1] += backward[successors]
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
    return sigmoid(forward + backward - emissions), (
        pair_scores / pair_scores.sum(axis=(0, 1))
    ).sum(axis=2)


@dataclass(frozen=True)
class LineModel:
    """CRF feature weights for a line and its two neighbours, and transition scores between bad (0) and good (1)."""

    weights: np.ndarray
    transitions: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's quality score and per-line probabilities."""
        lines = extract_line_features(texts)
        good_probs, _ = forward_backward(
            _add_neighbour_features(lines) @ self.weights,
            self.transitions,
            lines.bounds,
        )
        text_starts = lines.bounds[:-1]
        score = np.add.reduceat(
            good_probs * lines.lengths, text_starts
        ) / np.add.reduceat(lines.lengths, text_starts)
        line_scores = pa.ListArray.from_arrays(
            lines.bounds.astype(np.int32), good_probs
        )
        return pa.StructArray.from_arrays(
            [pa.array(score.clip(0, 1)), line_scores], ["score", "line_scores"]
        )


def _fit_standardiser(features: np.ndarray) -> np.ndarray:
    """Fit a matrix that centres and scales all features except the first, a bias term that is 1 for non-blank lines."""
    matrix = np.eye(_NUM_FEATURES, dtype=np.float32)
    matrix[0, 1:] = -features[:, 1:].mean(axis=0)
    matrix[:, 1:] /= np.maximum(features[:, 1:].std(axis=0), _LEAST_SPREAD)
    return matrix


def train_line_model(sample: LabelledTexts, max_lines: int = 200_000) -> LineModel:
    """Train the CRF by maximizing the L2-regularized likelihood, with each line inheriting its document's label.

    Texts are taken from the start of the sample up to a total of ``max_lines`` lines.
    """
    model = LineModel(np.zeros(3 * _NUM_FEATURES, np.float32), np.zeros((2, 2)))
    line_counts = pc.count_substring(sample.texts, "\n").to_numpy() + 1
    within_limit = line_counts <= max_lines
    within_limit &= np.cumsum(line_counts * within_limit) <= max_lines
    if not within_limit.any():
        return model
    lines = extract_line_features(sample.texts.filter(within_limit))
    states = np.repeat(sample.labels[within_limit], np.diff(lines.bounds))
    chain_bounds = np.delete(lines.bounds, np.s_[1:-1:_SPLICE_INTERVAL])
    scaler = _fit_standardiser(lines.features)
    features = _add_neighbour_features(
        LineFeatures(lines.features @ scaler, lines.lengths, chain_bounds)
    )
    successors = np.delete(np.arange(len(states)), chain_bounds[:-1])
    observed = np.bincount(
        2 * states[successors - 1] + states[successors], minlength=4
    ).reshape(2, 2)

    optimizer = Adam(vars(model), _RATE)
    for _ in range(_STEPS):
        good_probs, expected = forward_backward(
            features @ model.weights, model.transitions, chain_bounds
        )
        gradients = {
            "weights": (good_probs - states).astype(np.float32) @ features,
            "transitions": expected - observed,
        }
        optimizer.step(
            {
                name: gradient + _PENALTY * getattr(model, name)
                for name, gradient in gradients.items()
            }
        )
    return LineModel(
        (model.weights.reshape(3, -1) @ scaler.T).ravel(), model.transitions
    )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 1500,
    max_bytes: int = 12_000_000,
) -> LineModel:
    """Fit the CRF on at most ``max_per_label`` documents per label (1 is good) and ``max_bytes`` of their text.

    If there are no labelled documents, the model assigns every line a probability of 0.5.
    """
    return train_line_model(
        collect_labelled_sample(documents, labels, max_per_label, max_bytes)
    )


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add or replace the ``score``, ``line_scores`` and ``good_lines`` columns without a shuffle.

    Null and empty texts are treated as one blank line and score 0.5. Duplicate rows are kept and get the same scores.
    """

    @F.arrow_udf("struct<score: double, line_scores: array<double>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return model.judge(texts)

    configure_arrow_batch_size(documents.sparkSession)
    prediction = score_texts("text")
    scored = documents.withColumns(
        {"score": prediction["score"], "line_scores": prediction["line_scores"]}
    )
    return scored.withColumn(
        "good_lines", F.transform("line_scores", lambda line_score: line_score >= 0.5)
    )
