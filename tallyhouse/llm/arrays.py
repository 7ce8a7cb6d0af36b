"""Vectorized NumPy helpers for finding and hashing words across many documents without a Python loop."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word delimiters and the corresponding regex for a single word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use tens of bytes per byte of text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
_SPAN_BATCH_SIZE = 1 << 17


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


IS_WORD_BYTE = ~build_byte_mask(WHITE_SPACE)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes. Texts are never split, so a slice may be larger."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def concat_text_bytes(
    texts: pa.Array, terminator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the concatenated UTF-8 bytes and offsets. Nulls count as empty."""
    filled = texts.cast(pa.string()).fill_null("")
    terminated = pc.binary_join_element_wise(filled, "", terminator)
    _, offsets_buffer, data_buffer = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]`` using prefix sums.

    ``starts`` must be in ascending order. ``ends`` may have multiple rows, to hash spans of different lengths from
    the same start positions.
    """
    hashes = np.empty(ends.shape, np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        low = starts[batch] - starts[batch_start]
        high = ends[..., batch] - starts[batch_start]
        size = int(high.max())
        powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            values[starts[batch_start] : starts[batch_start] + size] * powers[:size],
            out=prefix_sums[1:],
        )
        inverse_powers = powers[size - low] * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
        hashes[..., batch] = (prefix_sums[high] - prefix_sums[low]) * inverse_powers + (
            high - low
        ).astype(np.uint64)
    return mix64(hashes)
