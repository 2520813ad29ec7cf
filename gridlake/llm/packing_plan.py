"""Build a sequence packing plan from a histogram of piece lengths.

Implements non-negative least squares histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). The cost depends on the window size, not the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Layout:
    """A packing pattern used by `repeats` sequences. `copies` maps piece length to piece count."""

    copies: Counter[int]
    repeats: int

    @property
    def tokens(self) -> int:
        """The number of non-padding tokens in one sequence with this layout."""
        return sum(length * count for length, count in self.copies.items())


def plan_layouts(
    histogram: Mapping[int, int], window: int, depth: int, bins: int
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece counted in `histogram`.

    Lengths are rounded up to one of `bins` sizes. All combinations of at most `depth` sizes that
    fill the window are enumerated, and their repeat counts are fitted to the histogram and rounded.
    Any remaining pieces are packed greedily by their actual length.
    """
    bins = min(bins, window)
    lengths_by_size: list[list[int]] = [[] for _ in range(bins + 1)]
    for length in sorted(histogram, reverse=True):
        lengths_by_size[-(-length * bins // window)].append(length)
    demand = np.array(
        [sum(histogram[n] for n in lengths) for lengths in lengths_by_size], float
    )
    combinations = np.array(list(iter_exact_fit_combinations(bins, depth)))
    repeats = np.rint(fit_repeats(combinations, demand)).astype(np.int64)

    remaining = Counter(histogram)
    layouts = []
    for index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        lengths_by_slot = [
            lengths_by_size[size] for size in combinations[index] if size
        ]
        layouts.extend(_take_pieces(lengths_by_slot, int(repeats[index]), remaining))
    return _pack_best_fit(layouts, +remaining, window)


def iter_exact_fit_combinations(
    total: int, depth: int, min_size: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield all non-decreasing tuples of `depth` sizes that sum to `total`; 0 is an unused slot."""
    if depth == 1:
        yield (total,)
        return
    for size in range(min_size, total // depth + 1):
        for rest in iter_exact_fit_combinations(total - size, depth - 1, size):
            yield size, *rest


def fit_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the per-size `demand` using non-negative least squares (NNLS).

    The Lawson-Hanson active set method selects no more combinations than there are sizes, so
    rounding the counts introduces little error.
    """
    active = np.empty(0, dtype=np.int64)
    counts = np.empty(0)
    packing_matrix = np.empty((0, len(demand)))
    for _ in range(10 * len(demand)):
        residual = demand - counts @ packing_matrix
        gains = sum(residual[sizes] for sizes in combinations.T)
        gains[active] = 0
        best_index = gains.argmax()
        if gains[best_index] <= _TOLERANCE * demand.max():
            break
        size_counts = np.bincount(
            combinations[best_index], combinations[best_index] > 0, len(demand)
        )
        active = np.append(active, best_index)
        counts = np.append(counts, 0)
        packing_matrix = np.vstack([packing_matrix, size_counts])
        while (
            (
                unconstrained := np.linalg.solve(
                    packing_matrix @ packing_matrix.T, packing_matrix @ demand
                )
            )
            < 0
        ).any():
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = counts[infeasible] / (
                counts[infeasible] - unconstrained[infeasible]
            )
            counts = np.maximum(0, counts + step_sizes.min() * (unconstrained - counts))
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            counts = counts[keep_mask]
            packing_matrix = packing_matrix[keep_mask]
        counts = unconstrained
    return np.bincount(active, counts, len(combinations))


def _take_pieces(
    lengths_by_slot: list[list[int]], repeats: int, remaining: Counter[int]
) -> Iterator[Layout]:
    """Fill up to `repeats` sequences, taking the longest available piece for each slot.

    Updates `remaining` in place and stops as soon as a slot cannot be filled.
    """
    while repeats:
        copies: Counter[int] = Counter()
        for lengths in lengths_by_slot:
            length = next((n for n in lengths if remaining[n] > copies[n]), None)
            if length is None:
                return
            copies[length] += 1
        num_sequences = min(
            repeats, *(remaining[n] // count for n, count in copies.items())
        )
        remaining.subtract({n: count * num_sequences for n, count in copies.items()})
        repeats -= num_sequences
        yield Layout(copies, num_sequences)


def _pack_best_fit(
    layouts: list[Layout], remaining: Counter[int], window: int
) -> list[Layout]:
    """Pack the `remaining` pieces using best-fit decreasing, adding new sequences as needed."""

    def get_free_space(layout: Layout) -> int:
        return window - layout.tokens

    layouts = sorted(layouts, key=get_free_space)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(layouts, length, key=get_free_space)
            target = (
                layouts.pop(best_fit_index)
                if best_fit_index < len(layouts)
                else Layout(Counter(), count)
            )
            copies = min(get_free_space(target) // length, count)
            num_sequences = min(target.repeats, count // copies)
            insort(
                layouts,
                Layout(target.copies + Counter({length: copies}), num_sequences),
                key=get_free_space,
            )
            if target.copies and target.repeats > num_sequences:
                insort(
                    layouts,
                    Layout(target.copies, target.repeats - num_sequences),
                    key=get_free_space,
                )
            count -= copies * num_sequences
    return layouts
