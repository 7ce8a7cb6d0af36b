"""Compute a sequence packing plan from a histogram of piece lengths (Krell et al., 2021).

The cost depends on the window size, not the corpus size. Lengths are rounded up into a few hundred size bins, all
combinations that fill the window are enumerated up to a maximum depth, and non-negative least squares determines the
repeat count for each. The counts are rounded, and any remaining pieces are packed greedily by exact length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# (exact piece lengths in a sequence, number of sequences with that layout)
Layout = tuple[tuple[int, ...], int]


def iter_packing_combinations(
    total: int, depth: int, min_size: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every non-decreasing combination of at most ``depth`` sizes that sum to ``total``."""
    yield (total,)
    if depth > 1:
        for first in range(min_size, total // 2 + 1):
            yield from (
                (first, *rest)
                for rest in iter_packing_combinations(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0 using the Lawson-Hanson active-set method.

    The solution has no more nonzero entries than the matrix has rows, so rounding introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, np.int64)
    tolerance = 1e-7 * max(np.abs(target).max(), 1)
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while len(active):
            columns = matrix[:, active]
            current = solution[active]
            trial = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (trial > 0).all():
                solution[active] = trial
                break
            step_sizes = np.where(
                trial <= 0, current / np.maximum(current - trial, 1e-300), np.inf
            )
            solution[active] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[active[step_sizes.argmin()]] = 0
            active = active[solution[active] > 0]
    return solution


def solve_repeat_counts(
    histogram: np.ndarray, depth: int
) -> dict[tuple[int, ...], int]:
    """Return rounded repeat counts by packing combination. ``histogram[n]`` counts the pieces of size ``n + 1``."""
    available_sizes = set(np.flatnonzero(histogram) + 1)
    combinations = list(
        filter(
            available_sizes.issuperset, iter_packing_combinations(len(histogram), depth)
        )
    )
    if not combinations:
        return {}
    matrix = np.zeros((len(histogram), len(combinations)), order="F")
    for column, sizes in enumerate(combinations):
        np.add.at(matrix[:, column], np.subtract(sizes, 1), 1)
    counts = np.rint(non_negative_least_squares(matrix, histogram.astype(np.float64)))
    return {
        combinations[column]: int(counts[column]) for column in np.flatnonzero(counts)
    }


def _fill_slots(
    sizes: tuple[int, ...], count: int, bins: dict[int, Counter]
) -> list[Layout]:
    """Assign exact lengths to up to ``count`` sequences of these sizes, consuming the pieces available in ``bins``."""
    count = min(count, *(bins[size].total() // sizes.count(size) for size in sizes))
    layouts = [((), count)]
    for size in sizes:
        extended_layouts = []
        for lengths, remaining in layouts:
            while remaining:
                length = max(bins[size])
                num_assigned = min(remaining, bins[size][length])
                bins[size] -= Counter({length: num_assigned})
                extended_layouts.append(((*lengths, length), num_assigned))
                remaining -= num_assigned
        layouts = extended_layouts
    return layouts


def _pack_best_fit(
    layouts: list[Layout], remaining_counts: Counter, window: int
) -> list[Layout]:
    """Pack the remaining pieces using best-fit decreasing, starting a new sequence when none has enough space."""
    by_free_space = defaultdict(list)
    for lengths, count in layouts:
        by_free_space[window - sum(lengths)].append((lengths, count))
    for length, remaining in sorted(remaining_counts.items(), reverse=True):
        while remaining:
            free_space = next(
                (space for space in range(length, window) if by_free_space.get(space)),
                window,
            )
            lengths, count = (
                by_free_space[free_space].pop()
                if free_space < window
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(count, remaining // per_sequence)
            if num_sequences < count and lengths:
                by_free_space[free_space].append((lengths, count - num_sequences))
            by_free_space[free_space - per_sequence * length].append(
                (lengths + (length,) * per_sequence, num_sequences)
            )
            remaining -= per_sequence * num_sequences
    return [
        layout
        for free_space in sorted(by_free_space)
        for layout in by_free_space[free_space]
    ]


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int = 3, max_sizes: int = 256
) -> list[Layout]:
    """Return layouts, fullest first, that pack exactly the pieces in ``histogram`` (a mapping of length to count)."""
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"every piece must have 1 to {window} tokens")
    num_bins = min(window, max_sizes)
    bins = defaultdict(Counter)
    for length, count in histogram.items():
        bins[-(-length * num_bins // window)][length] = count
    counts = solve_repeat_counts(
        np.array([bins[size].total() for size in range(1, num_bins + 1)]), depth
    )
    layouts = [
        layout
        for combination, count in counts.items()
        for layout in _fill_slots(combination, count, bins)
    ]
    return _pack_best_fit(layouts, sum(bins.values(), Counter()), window)
