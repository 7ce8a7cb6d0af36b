"""A convolutional text classifier in NumPy (Kim, 2014): hashed word embeddings, filters, max pooling, one output.

A word's vector is the sum of the embeddings of its own hash bucket and those of two of its prefixes, so that
inflected forms share parameters. There are 2**32 buckets, of which only those seen in training are stored, so hash
collisions between a rare benign word and a toxic one are negligible.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    build_byte_mask,
    hash_spans,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
    iter_text_slices,
    concat_text_bytes,
)
from tallyhouse.llm.shingles import MinHash
from tallyhouse.llm.training import Adam, LabelledTexts, sigmoid

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
EMBEDDING_DIM = 8
PREFIX_BYTES = (4, 6)

# Activations kept per filter by k-max pooling (Kalchbrenner et al., 2014). With k = 1, a single word that resembles
# an insult would carry as much weight as several insults.
POOL_TOP_K = 3

# At most this many buckets are stored, which bounds the model at about 5 MB.
MAX_BUCKETS = 1 << 17

_STEPS = 400
_BATCH = 32
_RATE = 0.003
_EMBEDDING_RATE = 0.3
_DECAY = 1e-4

# Initialisation priors: the fraction of buckets that indicate the positive class, how often such a bucket occurs in
# negative texts relative to an ordinary bucket, and the weight of a prefix relative to a whole word.
_PRIOR, _LEAK, _PREFIX_TRUST = 1e-4, 0.03, 0.2

_WORD_BATCH_SIZE = 1 << 14
_MAX_KERNEL_OFFSET = max(KERNEL_WIDTHS) - 1
_PADDING_LENGTH = max(_MAX_KERNEL_OFFSET, POOL_TOP_K)

# Mask of the positions each filter uses within the widest kernel window.
_KERNEL_MASK = (
    np.arange(max(KERNEL_WIDTHS)) < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)

_IS_LETTER = build_byte_mask(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256))
)
# The Latin-1, general and CJK punctuation blocks.
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the lowercased words, and each text's word offsets.

    There is one row for whole words and one per prefix length. A bucket's two lowest bits hold its row index.
    """
    data, text_offsets = concat_text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " ")
    )
    starts, ends = find_runs(_IS_LETTER[data])
    hashes = hash_spans(
        data,
        starts,
        np.stack([ends, *(np.minimum(ends, starts + size) for size in PREFIX_BYTES)]),
    )
    buckets = (
        hashes.astype(np.uint32) << 2 | np.arange(len(hashes), dtype=np.uint32)[:, None]
    )
    return buckets, np.searchsorted(starts, text_offsets)


def max_pool(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k activations and their positions, both shaped (texts, filters, ``POOL_TOP_K``).

    Modifies ``activations`` in place.
    """
    filter_ids = np.arange(len(activations))
    pooled = []
    positions = []
    for _ in range(POOL_TOP_K):
        argmax = np.stack(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        pooled.append(activations[filter_ids, argmax])
        positions.append(argmax)
        activations[filter_ids, argmax] = -np.inf
    return np.stack(pooled, axis=-1), np.stack(positions, axis=-1)


@dataclass(frozen=True)
class TextCnn:
    """Bucket vocabulary, embeddings and layer weights. Out-of-vocabulary buckets map to a final all-zero embedding."""

    buckets: pd.Index
    embeddings: np.ndarray
    layers: dict[str, np.ndarray]

    def encode(
        self, buckets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices and padded offsets. Each text is padded so that no window overlaps the next."""
        padded = offsets + _PADDING_LENGTH * np.arange(len(offsets))
        ids = np.full((len(buckets), padded[-1]), -1, np.int32)
        ids[:, concat_ranges(padded[:-1], np.diff(offsets))] = self.buckets.get_indexer(
            buckets.ravel()
        ).reshape(buckets.shape)
        return ids, padded

    def embed(self, ids: np.ndarray) -> np.ndarray:
        """Sum the word and prefix embeddings of each encoded word."""
        return sum(self.embeddings.take(row, axis=0) for row in ids)

    def convolve(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each filter's activation for the window starting at each word. Windows starting on padding give 0."""
        activations = np.zeros((len(_KERNEL_MASK), ids.shape[1]), np.float32)
        for start in range(0, ids.shape[1], _WORD_BATCH_SIZE):
            vectors = self.embed(
                ids[:, start : start + _WORD_BATCH_SIZE + _MAX_KERNEL_OFFSET]
            )
            for position in range(_MAX_KERNEL_OFFSET + 1):
                contribution = (
                    self.layers["filters"][:, position]
                    @ vectors[position : position + _WORD_BATCH_SIZE].T
                )
                activations[:, start : start + contribution.shape[1]] += contribution
        activations[:, offsets[1:, None] - np.arange(1, _PADDING_LENGTH + 1)] = 0
        return activations

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden layer and the probability of label 1 from each text's pooled activations."""
        hidden = np.maximum(pooled + self.layers["filter_bias"][:, None], 0)
        logits = (
            np.tensordot(hidden.astype(np.float64), self.layers["output"])
            + self.layers["output_bias"]
        )
        return hidden, sigmoid(logits)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each full text. Requires at least one text."""
        scores = []
        for batch in iter_text_slices(texts):
            ids, offsets = self.encode(*hash_words(batch))
            pooled, _ = max_pool(self.convolve(ids, offsets), offsets)
            scores.append(self.classify(pooled)[1])
        return np.concatenate(scores)


def compute_gradients(
    model: TextCnn, ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss.

    Return the layer gradients, the embedding indices of the words in the pooled windows, and those words' gradients.
    """
    pooled, positions = max_pool(model.convolve(ids, offsets), offsets)
    hidden, predicted = model.classify(pooled)
    window_ids = ids[
        :,
        np.minimum(
            positions[..., None] + np.arange(_MAX_KERNEL_OFFSET + 1),
            offsets[1:, None, None, None] - 1,
        ),
    ]

    logit_grads = (predicted - labels) / len(labels)
    pooled_grads = logit_grads[:, None, None] * model.layers["output"] * (hidden > 0)
    layer_grads = {
        "filters": np.einsum("tfm,tfmpd->fpd", pooled_grads, model.embed(window_ids))
        * _KERNEL_MASK[..., None],
        "filter_bias": pooled_grads.sum(axis=(0, 2)),
        "output": np.tensordot(logit_grads, hidden, 1),
        "output_bias": logit_grads.sum(keepdims=True),
    }
    return (
        layer_grads,
        window_ids,
        pooled_grads[..., None, None] * model.layers["filters"][:, None],
    )


def _count_document_frequencies(
    hashed: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> pd.DataFrame:
    """Count the total (``texts``) and ``positive`` documents containing each of the most frequent buckets."""
    bucket_batches = []
    positive_masks = []
    doc_offset = 0
    for buckets, offsets in hashed:
        pairs = pd.unique(
            (((offsets_to_segment_ids(offsets) + doc_offset) << 32) | buckets).ravel()
        )
        bucket_batches.append(pairs.astype(np.uint32))
        positive_masks.append(labels[pairs >> 32] == 1)
        doc_offset += len(offsets) - 1
    buckets, doc_counts = np.unique(np.concatenate(bucket_batches), return_counts=True)
    top_indices = np.argsort(-doc_counts, kind="stable")[
        : min(MAX_BUCKETS, np.count_nonzero(doc_counts > 1))
    ]
    vocabulary = pd.Index(buckets[top_indices])
    positive_counts = np.zeros(len(top_indices) + 1, np.int64)
    for batch, is_positive in zip(bucket_batches, positive_masks):
        np.add.at(positive_counts, vocabulary.get_indexer(batch[is_positive]), 1)
    return pd.DataFrame(
        {"texts": doc_counts[top_indices], "positive": positive_counts[:-1]}, vocabulary
    )


def _marker_probability(counts: pd.DataFrame) -> np.ndarray:
    """Estimate the probability that each bucket indicates the positive class rather than being label-independent."""
    positive = counts["positive"].to_numpy()
    negative = (counts["texts"] - counts["positive"]).to_numpy()
    base_rate = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    return sigmoid(
        np.log(_PRIOR)
        + positive * np.log((1 - _LEAK * (1 - base_rate)) / base_rate)
        + negative * np.log(_LEAK)
    )


def _init_model(counts: pd.DataFrame, rng: np.random.Generator) -> TextCnn:
    """Initialise weights randomly, except for a count-based embedding dimension and one filter per width that reads it.

    Max pooling routes the gradient to one window of a text. With purely random initialisation, that is almost never
    the toxic window among thousands, and the network memorises the training texts instead.
    """
    embeddings = rng.normal(0, 0.02, (len(counts) + 1, EMBEDDING_DIM))
    embeddings[:-1, 0] = _marker_probability(counts) * np.where(
        counts.index % 4 == 0, 1, _PREFIX_TRUST
    )
    embeddings[-1] = 0
    filters = (
        rng.normal(0, 0.1, (*_KERNEL_MASK.shape, EMBEDDING_DIM))
        * _KERNEL_MASK[..., None]
    )
    output = rng.normal(0, 0.1, (len(_KERNEL_MASK), POOL_TOP_K))
    filters[::FILTERS_PER_WIDTH, 0, 0], output[::FILTERS_PER_WIDTH] = 1, 2
    layers = {
        "filters": filters,
        "filter_bias": np.zeros(len(_KERNEL_MASK)),
        "output": output,
        "output_bias": [-4],
    }
    layers = {name: np.array(values, np.float32) for name, values in layers.items()}
    return TextCnn(counts.index, embeddings.astype(np.float32), layers)


def _deduplicate_sample(sample: LabelledTexts) -> LabelledTexts:
    """Deduplicate texts by label and their two smallest shingle hashes.

    Otherwise, every rare word in a duplicated text would appear to be a class indicator.
    """
    keys = [
        shingles[:2].tobytes()
        for batch in iter_text_slices(sample.texts)
        for shingles in MinHash().shingle_sets(batch)
    ]
    is_first = (
        ~pd.DataFrame({"lowest": keys, "label": sample.labels}).duplicated().to_numpy()
    )
    return LabelledTexts(sample.texts.filter(is_first), sample.labels[is_first])


def train_cnn(sample: LabelledTexts, seed: int = 0) -> TextCnn:
    """Jointly train the embeddings, filters and output layer by backpropagation on mini-batches of full texts.

    An empty sample gives a model that scores every text near 0.
    """
    rng = np.random.default_rng(seed)
    if not len(sample.labels):
        return _init_model(
            pd.DataFrame({"texts": [], "positive": []}, np.array([], np.uint32)), rng
        )
    sample = _deduplicate_sample(sample)
    hashed = [hash_words(chunk) for chunk in iter_text_slices(sample.texts)]
    pa.default_memory_pool().release_unused()
    model = _init_model(_count_document_frequencies(hashed, sample.labels), rng)
    encoded = []
    while hashed:
        ids, offsets = model.encode(*hashed.pop(0))
        encoded += np.split(ids, offsets[1:-1], axis=1)

    optimiser = Adam(model.layers, _RATE)
    for _ in range(_STEPS):
        batch = rng.choice(len(encoded), min(_BATCH, len(encoded)), replace=False)
        texts = [encoded[i] for i in batch]
        offsets = lengths_to_offsets([text.shape[1] for text in texts])
        layer_grads, window_ids, word_grads = compute_gradients(
            model, np.hstack(texts), offsets, sample.labels[batch]
        )
        optimiser.step(
            {
                name: gradient + _DECAY * model.layers[name]
                for name, gradient in layer_grads.items()
            }
        )
        for ids in window_ids:
            np.subtract.at(
                model.embeddings, ids, (_EMBEDDING_RATE * word_grads).astype(np.float32)
            )
        model.embeddings[-1] = 0
    return model
