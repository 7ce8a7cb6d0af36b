"""Shared training utilities: bounded, deterministic sampling and an optimizer."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint


class LabelledTexts(NamedTuple):
    """Untruncated texts and their binary labels, in a deterministic pseudo-random order."""

    texts: pa.Array
    labels: np.ndarray


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of a narrow DataFrame by ``doc_id`` hash, independent of partitioning.

    Pre-filters to roughly the lowest ``2 * limit`` hashes before sorting; otherwise every task would send ``limit`` rows.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / (1 << 53)
    return (
        df.filter(hash_fraction * df.count() < 2 * limit + 100)
        .orderBy(hash_fraction, "doc_id")
        .limit(limit)
    )


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int
) -> LabelledTexts:
    """Collect up to ``max_per_label`` texts per label, capped at ``max_bytes`` of text in total.

    ``labels`` has ``doc_id`` and ``label`` columns; values other than 0 and 1 are ignored. Rows are deduplicated by
    text and label. Texts that exceed the remaining byte budget are skipped, never truncated.
    """
    doc_labels = labels.select("doc_id", F.col("label").cast("int"))
    negatives, positives = (
        sample_by_hash(doc_labels.filter(F.col("label") == label), max_per_label)
        for label in (0, 1)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    texts = sampled_docs.select(
        F.coalesce("text", F.lit("")).alias("text"), "label"
    ).distinct()
    texts = checkpoint(texts.withColumn("key", F.xxhash64("text", "label")))

    selected_keys, remaining_bytes = [], max_bytes
    for key, size in sorted(texts.select("key", F.octet_length("text")).collect()):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys = documents.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample = texts.join(F.broadcast(keys), "key", "left_semi").toArrow().sort_by("key")
    return LabelledTexts(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the named parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimization step using the given gradients."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._parameters[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
