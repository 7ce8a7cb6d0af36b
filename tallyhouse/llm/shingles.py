"""Word shingling, MinHash signatures, and near-duplicate detection within a single task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    IS_WORD_BYTE,
    lengths_to_offsets,
    hash_spans,
    mix64,
    concat_ranges,
    find_runs,
    iter_text_slices,
    concat_text_bytes,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH near-duplicate detection with a configurable similarity threshold and false negative rate.

    Two texts are near-duplicates if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``.
    A pair at the threshold shares no band with probability below ``miss_rate``; more similar pairs far less often.
    """

    percent: int = 80
    words: int = 5
    hashes: int = 256
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self._misses(1) > self.miss_rate:
            raise ValueError(
                f"{self.hashes} hashes cannot find a similarity of {self.percent} % that surely"
            )

    def _misses(self, band_size: int) -> float:
        return (1 - (self.percent / 100) ** band_size) ** (self.hashes // band_size)

    @property
    def rows(self) -> int:
        """Rows per LSH band: as many as ``miss_rate`` allows, since longer bands produce fewer false positives."""
        return max(
            band_size
            for band_size in range(1, self.hashes + 1)
            if self._misses(band_size) <= self.miss_rate
        )

    @property
    def least_agreement(self) -> float:
        """Matching signature values required for an exact comparison: five standard deviations below the threshold."""
        threshold = self.percent / 100
        return (
            self.hashes * threshold
            - 5 * (self.hashes * threshold * (1 - threshold)) ** 0.5
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than the shingle size yields one shingle of all its words. Null or wordless texts yield none.
        """
        sets = []
        for batch in iter_text_slices(texts):
            data, text_offsets = concat_text_bytes(pc.ascii_lower(batch))
            starts, ends = find_runs(IS_WORD_BYTE[data])
            word_offsets = np.searchsorted(starts, text_offsets)
            widths = np.minimum(np.diff(word_offsets), self.words)
            counts = np.diff(word_offsets) - widths + (widths > 0)
            first_words = concat_ranges(word_offsets[:-1], counts)
            shingles = hash_spans(
                hash_spans(data, starts, ends),
                first_words,
                first_words + np.repeat(widths, counts),
            )
            sets += [
                _distinct(shingles[start:end])
                for start, end in pairwise(lengths_to_offsets(counts))
            ]
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute b-bit MinHash signatures (Li and Koenig, 2010), one byte per multiply-add-shift hash function."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        keys = np.concatenate(sets) >> np.uint64(32)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.hashes, 2), dtype=np.uint64
        )
        min_hashes = np.zeros((self.hashes, len(sets)), np.uint64)
        hash_values = np.empty_like(keys)
        for row, (multiplier, addend) in zip(min_hashes, hash_params):
            np.add(
                np.multiply(keys, multiplier, out=hash_values), addend, out=hash_values
            )
            row[sizes > 0] = np.minimum.reduceat(hash_values, starts)
        return mix64(min_hashes.T >> np.uint64(32)).astype(np.uint8)

    def spanning_links(
        self, texts: pa.Array, signatures: np.ndarray, groups: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest connecting the ``groups`` that share a near-duplicate pair.

        Candidates are filtered by signature, then verified on the full sets. Already connected pairs are skipped.
        """
        sets = self.shingle_sets(texts)
        sizes, groups, edges = (
            np.array([len(shingle_set) for shingle_set in sets]),
            groups.copy(),
            [],
        )
        encoded = pc.dictionary_encode(np.concatenate(sets))
        shingle_ids = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(sizes)
        # Shingles unique to one text cannot overlap. This upper bound prunes most variations of the same template.
        max_overlap = np.add.reduceat(
            np.bincount(shingle_ids)[shingle_ids] > 1, offsets[:-1], dtype=np.int64
        )
        in_current_text = np.zeros(len(encoded.dictionary), bool)

        def meets_threshold(
            i: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[i] + sizes[candidates] - overlap
            )

        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
            candidates = candidates[
                meets_threshold(
                    i, candidates, np.minimum(max_overlap[i], max_overlap[candidates])
                )
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1)
                >= self.least_agreement
            ]
            if not len(candidates):
                continue
            current_shingles = shingle_ids[offsets[i] : offsets[i + 1]]
            in_current_text[current_shingles] = True
            matches = in_current_text[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current_text[current_shingles] = False
            overlap = np.add.reduceat(
                matches, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_groups = np.unique(
                groups[candidates[meets_threshold(i, candidates, overlap)]]
            )
            edges += [(int(groups[i]), int(group)) for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[i]
        return edges


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
