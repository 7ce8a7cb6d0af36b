"""Tokenize documents and split them into chunks that fit a context window."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_slices,
    concat_text_bytes,
)
from tallyhouse.llm.batches import configure_arrow_batch_size

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 21

# Regex that the byte-level pre-tokenizer uses to split text.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimits words encoded in one batch. Safe because no word contains a space between two visible characters.
_SEPARATOR = "< >"

# Rank-based merging is quadratic in word length, so longer words fall back to TextEncoder.
_MAX_WORD_LENGTH = 10_000


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the merge ranks of a plain byte-level BPE whose token ids are in merge order, or None otherwise."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("end_of_word_suffix"),
    )
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    is_ordered = (np.diff([model["vocab"][token] for token in merged_tokens]) > 0).all()
    if not is_ordered or not all(token["special"] for token in added_tokens):
        return None
    alphabet = _byte_alphabet()
    return {
        bytes(map(alphabet.get, token)): model["vocab"][token]
        for token in (*alphabet, *merged_tokens)
    }


class TextEncoder:
    """General-purpose encoder that applies any ``tokenizers`` tokenizer to one text at a time."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        encodings = (
            self._tokenizer.encode(text.as_py() or "", add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))


class WordEncoder:
    """Much faster equivalent of ``TextEncoder`` for plain byte-level BPE. Encodes each distinct word once per slice."""

    def __init__(self, ranks: dict[bytes, int], tokenizer_json: str):
        self._definition = tokenizer_json
        self._general = None
        self._separator_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._separator_id},
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        is_long = pc.binary_length(words).to_numpy() > _MAX_WORD_LENGTH
        if not is_long.any():
            return self._merge(words)
        self._general = self._general or TextEncoder(self._definition)
        ids, offsets = self._general.encode(words.filter(is_long))
        encoded_parts = [
            self._merge(pc.if_else(is_long, "", words)),
            pa.LargeListArray.from_arrays(offsets, ids),
        ]
        indices = np.where(
            is_long, len(words) + np.cumsum(is_long) - 1, np.arange(len(words))
        )
        return pa.concat_arrays(encoded_parts).take(indices)

    def _merge(self, words: pa.Array) -> pa.LargeListArray:
        joined = str(concat_text_bytes(words, terminator=_SEPARATOR)[0], "utf-8")
        ids = self._encoding.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        )
        word_ends = np.flatnonzero(ids == self._separator_id)
        return pa.LargeListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        data, text_offsets = concat_text_bytes(texts, terminator="")
        if not len(data):
            return np.empty(0, ID_TYPE), text_offsets
        # A space next to a visible ASCII character always starts a token; other adjacent bytes may be whitespace.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        word_dict = pc.dictionary_encode(words)
        encoded = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


def encoder_factory(tokenizer_path: str) -> Callable[[], TextEncoder | WordEncoder]:
    """Read a ``tokenizers`` file and return a serializable factory for the fastest compatible encoder."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    ranks = _extract_merge_ranks(tokenizer_json)
    return (
        partial(WordEncoder, ranks, tokenizer_json)
        if ranks
        else partial(TextEncoder, tokenizer_json)
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Split each document into chunks of ``window`` tokens. The last chunk may be shorter."""
    doc_lengths = np.diff(doc_offsets)
    chunk_counts = -(-doc_lengths // window)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    chunk_offsets = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
    buffers = [
        None,
        pa.py_buffer((chunk_offsets * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    columns = {
        "start": starts,
        "length": np.diff(chunk_offsets),
        "doc_tokens": doc_lengths[doc_indices],
    }
    packed_ids = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": packed_ids}
    )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, window: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split every ``window`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, with ``ids`` packed as little-endian uint32. Null or empty
    text yields only ``eos_id``, and special-token strings are encoded as ordinary text. Duplicate rows are each
    tokenized; other columns are ignored. The tokenizer file is read once and sent to the executors. Does not shuffle.
    """
    make_encoder = encoder_factory(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    offsets,
                    window,
                )
                row_offset += len(texts)
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
