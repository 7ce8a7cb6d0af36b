"""Locality-sensitive hashing (LSH) of unit vectors with E8, the densest 8-dimensional lattice (Jegou et al., 2008)."""

from dataclasses import dataclass
from itertools import product

import numpy as np

from tallyhouse.llm.arrays import mix64

# The 240 shortest vectors of E8: the offsets from a lattice point to its adjacent Voronoi cells.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if point.count(0) == 6]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest error in the opposite direction."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1)[..., None]
    return rounded + is_max_error * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, error
    )


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each vector along the last axis (Conway and Sloane, 1982).

    E8 is the union of D8 (integer points with an even sum) and its coset shifted by 0.5 in every coordinate.
    """
    d8 = _nearest_with_even_sum(points)
    shifted_d8 = _nearest_with_even_sum(points - 0.5) + 0.5
    is_d8_nearer = np.square(points - d8).sum(axis=-1) <= np.square(
        points - shifted_d8
    ).sum(axis=-1)
    return np.where(is_d8_nearer[..., None], d8, shifted_d8)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so dot products are exact and cells are deterministic across batches and machines."""
    return np.rint(values * (1 << 18)) / (1 << 18)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH for cosine similarity, based on the E8 lattice.

    Each of the ``tables`` hash tables projects a unit vector to ``8 * blocks`` coordinates and decodes them to a cell.
    The ``probes`` neighbouring cells with the nearest boundaries are also probed. ``blur`` is the per-coordinate
    distance between the projections of a pair at the ``cosine`` threshold. With the defaults, such a pair collides in
    half of the tables, giving 99.9% recall, while 0.3% of unrelated pairs collide. More blocks sharply reduce this
    false positive rate but require more tables for the same recall.
    """

    cosine: float = 0.93
    tables: int = 10
    blocks: int = 2
    probes: int = 2
    blur: float = 0.15
    seed: int = 0

    def __post_init__(self):
        if not -1 < self.cosine < 1:
            raise ValueError("the cosine must lie strictly between -1 and 1")

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's home cell key and probe cell keys, with shape (vectors, tables, 1 + probes)."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        scale = self.blur / np.sqrt(2 - 2 * self.cosine)
        axes = np.hstack(
            [self._axes(rng, vectors.shape[1]) for _ in range(self.tables)]
        )
        points = (_quantize(vectors) @ _quantize(scale * axes)).reshape(
            -1, *shape
        ) + _quantize(rng.uniform(0, 2, shape))
        centroids = nearest_lattice_points(points)

        # Keys are linear in the lattice point, so a neighbour's key is the home key plus a root vector's key.
        coefficients = rng.integers(1 << 63, size=shape)
        table_salts = rng.integers(1 << 63, size=self.tables)
        home_keys = ((2 * centroids).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        ) + table_salts
        root_keys = (coefficients @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )
        keys = np.repeat(home_keys[..., None], 1 + self.probes, axis=2)
        for table in range(self.tables):
            proximity = (
                (points[:, table] - centroids[:, table]).reshape(-1, 8) @ E8_ROOTS.T
            ).reshape(len(vectors), -1)
            for probe in range(1, 1 + self.probes):
                root_indices = proximity.argmax(axis=1)
                keys[:, table, probe] += root_keys[table, root_indices]
                proximity[np.arange(len(vectors)), root_indices] = -np.inf
        return mix64(keys.view(np.uint64)).view(np.int64)

    def _axes(self, rng: np.random.Generator, dimensions: int) -> np.ndarray:
        """Sample random projection axes, orthogonal if dimensions allow, that give unit vectors a variance of 1."""
        size = max(dimensions, 8 * self.blocks)
        return np.linalg.qr(rng.normal(size=(size, 8 * self.blocks)))[0][
            :dimensions
        ] * np.sqrt(size)
