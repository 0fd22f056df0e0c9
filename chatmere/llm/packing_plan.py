"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Sequences with the same item lengths share one layout, so the running time and the size of the plan
depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise
from operator import attrgetter

import numpy as np

# An item is large if at most this many items of its length fit in a sequence.
LARGE_PER_SEQUENCE = 3
ROUNDING_GROUPS = 256
# Column generation stops once the solution is provably within this fraction of the optimum.
OPTIMALITY_GAP = 1e-4
PIVOTS_PER_SIZE = 20
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SequenceLayout:
    """A layout shared by `count` sequences: (length, repeats) `runs` and the remaining capacity, `room`."""

    runs: tuple[tuple[int, int], ...]
    room: int
    count: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, groups: int = ROUNDING_GROUPS
) -> list[SequenceLayout]:
    """Return layouts with exactly one slot per item, given the item count for each length."""
    large_histogram = {
        length: count
        for length, count in histogram.items()
        if capacity // length <= LARGE_PER_SEQUENCE and length < capacity
    }
    layouts = (
        list(_pack_large(large_histogram, capacity, groups)) if large_histogram else []
    )
    remaining = Counter(histogram)
    for layout in layouts:
        remaining.subtract(
            {length: repeats * layout.count for length, repeats in layout.runs}
        )
    return _pack_best_fit_decreasing(layouts, +remaining, capacity)


def _pack_large(
    histogram: Mapping[int, int], capacity: int, groups: int
) -> Iterator[SequenceLayout]:
    """Sort items into equal-sized groups, pack them at each group's maximum length, then restore lengths."""
    lengths = np.array(sorted(histogram, reverse=True))
    end_ranks = np.cumsum([histogram[length] for length in lengths])
    group_starts = np.arange(0, end_ranks[-1], -(-end_ranks[-1] // groups))
    rounded = lengths[np.searchsorted(end_ranks, group_starts, "right")]
    is_new_size = np.diff(rounded, prepend=0) != 0
    sizes = rounded[is_new_size]
    next_rank = group_starts[is_new_size]
    for configuration, count in _solve_cutting_stock(
        sizes, np.diff(next_rank, append=end_ranks[-1]), capacity
    ):
        first_ranks = []
        for size_idx in np.repeat(np.arange(len(sizes)), configuration):
            first_ranks.append(next_rank[size_idx])
            next_rank[size_idx] += count
        splits = np.subtract.outer(end_ranks, first_ranks)
        for start, stop in pairwise(
            sorted({0, count, *splits[(splits > 0) & (splits < count)].tolist()})
        ):
            item_lengths = lengths[
                np.searchsorted(end_ranks, np.add(first_ranks, start), "right")
            ].tolist()
            yield SequenceLayout(
                tuple(Counter(item_lengths).items()),
                capacity - sum(item_lengths),
                stop - start,
            )


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, count) pairs found by column generation (Gilmore and Gomory, 1961).

    Fractional counts are rounded down, which leaves a few items of each size for best-fit packing.
    """
    max_repeats = capacity // sizes
    basis = np.diag(max_repeats)
    inverse = np.diag(1 / max_repeats)
    solution = demand / max_repeats
    lower_bound = 0.0
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        lower_bound = max(
            lower_bound,
            solution.sum() / (prices * entering).sum(),
            (sizes * demand).sum() / capacity,
        )
        if solution.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 0.5):
            break
        direction = (inverse[:, entering > 0] * entering[entering > 0]).sum(axis=1)
        candidates = np.flatnonzero(direction > TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= direction[:, None] * pivot
        solution = np.maximum(solution - direction * step, 0)
        inverse[leaving], solution[leaving], basis[:, leaving] = pivot, step, entering
    selected, remaining = [], demand.copy()
    for configuration, fractional_count in zip(basis.T, solution):
        is_used = configuration > 0
        if (
            count := int(
                min(
                    fractional_count + 1e-6,
                    *(remaining[is_used] // configuration[is_used]),
                )
            )
        ) > 0:
            selected.append((configuration, count))
            remaining -= count * configuration
    return selected


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the count per size that maximises total price within capacity."""
    best_values = np.zeros(capacity + 1)
    for item, price in zip(sizes.tolist(), prices.tolist()):
        for start in range(item, capacity + 1, item):
            block = best_values[start : start + item]
            np.maximum(
                block,
                best_values[start - item : start - item + len(block)] + price,
                out=block,
            )
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while best_values[remaining] > TOLERANCE:
        candidates = np.flatnonzero(sizes <= remaining)
        item = candidates[
            np.argmax(prices[candidates] + best_values[remaining - sizes[candidates]])
        ]
        configuration[item] += 1
        remaining -= sizes[item]
    return configuration


def _pack_best_fit_decreasing(
    layouts: list[SequenceLayout], histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Place each item, longest first, in the tightest sequence that fits it, or else in a new sequence."""
    sort_key = attrgetter("room")
    layouts = sorted(layouts, key=sort_key)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(layouts, length, key=sort_key)
            best_fit = (
                layouts.pop(idx)
                if idx < len(layouts)
                else SequenceLayout((), capacity, remaining)
            )
            repeats = min(best_fit.room // length, remaining)
            n_filled = min(best_fit.count, remaining // repeats)
            runs = (*best_fit.runs, (length, repeats))
            insort(
                layouts,
                SequenceLayout(runs, best_fit.room - length * repeats, n_filled),
                key=sort_key,
            )
            if best_fit.runs and n_filled < best_fit.count:
                insort(
                    layouts,
                    replace(best_fit, count=best_fit.count - n_filled),
                    key=sort_key,
                )
            remaining -= repeats * n_filled
    return layouts
