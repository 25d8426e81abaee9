"""One-dimensional cutting stock by column generation (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the cost depends on the capacity and not on the number of
items. A pattern specifies how many items of each size share a bin. The linear program chooses how often
to use each pattern, and an unbounded knapsack over its dual prices generates improving patterns.
"""

from collections import Counter
from collections.abc import Mapping
from math import ceil
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 3
_PIVOTS_PER_PRICING = 64


class LpRelaxation(NamedTuple):
    """An LP solution: one pattern per row, their fractional usage counts, and a lower bound on the number of bins."""

    patterns: np.ndarray
    uses: np.ndarray
    lower_bound: float


def plan_with_cuts(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> tuple[Counter[tuple[int, ...]], dict[int, tuple[int, ...]]]:
    """Return a packing plan and a mapping from each split size to its parts.

    Unused capacity is at most the fraction `max_waste`, plus part of one bin. Items are split only if needed:
    the most wasteful sizes are split at a half, a quarter, ... of the capacity, since those parts pack
    together into full bins, and the resulting histogram is planned again.
    """
    if not 0 <= max_waste < 1:
        raise ValueError(
            f"The share left empty must be at least 0 and below 1, not {max_waste}."
        )
    max_bins = ceil(
        sum(size * count for size, count in histogram.items())
        / (capacity * (1 - max_waste))
    )
    plan = plan_bins(histogram, capacity)
    parts = {size: (size,) for size in histogram}
    while plan.total() > max_bins and (
        wasteful_sizes := _find_wasteful_sizes(plan, capacity)
    ):
        splits, demand = {
            size: _cut_in_two(size, capacity) for size in wasteful_sizes
        }, Counter()
        for size, count in histogram.items():
            parts[size] = tuple(
                subpart for part in parts[size] for subpart in splits.get(part, [part])
            )
            for part in parts[size]:
                demand[part] += count
        plan = plan_bins(demand, capacity)
    return plan, {
        size: part_sizes for size, part_sizes in parts.items() if len(part_sizes) > 1
    }


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[tuple[int, ...]]:
    """Return the number of bins per tuple of sizes, so that every item in the histogram is packed exactly once."""
    plan = Counter()
    if not histogram:
        return plan
    sizes, remaining = map(np.array, zip(*sorted(histogram.items())))
    patterns, uses, _ = solve_relaxation(sizes, remaining, capacity)

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        if n_bins := min(
            max_bins, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            remaining[:] -= n_bins * pattern
            plan[tuple(np.repeat(sizes, pattern)[::-1].tolist())] += n_bins

    floored_uses = np.floor(uses + 1e-6)
    for pattern, n_bins in zip(patterns, floored_uses):
        allocate_bins(pattern, int(n_bins))
    for idx in np.argsort(floored_uses - uses, kind="stable"):
        allocate_bins(patterns[idx], int(uses[idx] - floored_uses[idx] >= 0.5))
    while remaining.any():
        allocate_bins(
            _pack_largest_first(sizes, remaining, capacity), int(remaining.max())
        )
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-4
) -> LpRelaxation:
    """Run the revised simplex method until the relative optimality gap is at most `gap`.

    `sizes` must be sorted ascending. Every iterate is feasible, so the pivot limit can only cost a little padding.
    """
    basis, uses = _greedy_basis(sizes, demand, capacity)
    basis_inv = np.linalg.inv(basis.T)
    lower_bound = float(sizes @ demand) / capacity
    pivots_left = _PIVOTS_PER_SIZE * len(sizes) + _PIVOTS_PER_PRICING
    while pivots_left > 0:
        prices = basis_inv.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity)
        column_values = columns @ prices
        # Scaling the prices so that no pattern's value exceeds 1 makes them dual feasible (Farley, 1990).
        lower_bound = max(
            lower_bound, float(prices @ demand) / max(column_values.max(), 1)
        )
        if uses.sum() <= lower_bound * (1 + gap) or column_values.max() <= 1 + _EPSILON:
            break
        columns = columns[
            np.argsort(-column_values, kind="stable")[: 4 * _PIVOTS_PER_PRICING]
        ].astype(float)
        for _ in range(_PIVOTS_PER_PRICING):
            pivots_left -= 1
            entering = columns[np.argmax(columns @ prices)]
            if (gain := entering @ prices - 1) <= _EPSILON:
                break
            leaving = _pivot(basis_inv, uses, entering)
            basis[leaving] = entering
            prices -= gain * basis_inv[leaving]
    return LpRelaxation(basis, uses, lower_bound)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using the unbounded knapsack recurrence."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), int)
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for cap in range(sizes[0], capacity + 1):
        candidate_values = (
            best_values[cap - sizes[: n_fitting[cap]]] + prices[: n_fitting[cap]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[cap], patterns[cap] = (
                candidate_values[best_idx],
                patterns[cap - sizes[best_idx]],
            )
            patterns[cap, best_idx] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=int)


def _find_wasteful_sizes(plan: Counter[tuple[int, ...]], capacity: int) -> list[int]:
    """Return the fewest sizes that account for half the waste, attributing each bin's waste to its largest item."""
    waste_by_size = Counter()
    for pattern, n_bins in plan.items():
        if pattern[0] > 1:
            waste_by_size[pattern[0]] += n_bins * (capacity - sum(pattern))
    sizes = []
    remaining_waste = waste_by_size.total() / 2
    for size, waste in waste_by_size.most_common():
        if remaining_waste > 0:
            sizes.append(size)
            remaining_waste -= waste
    return sizes


def _cut_in_two(size: int, capacity: int) -> tuple[int, int]:
    first_part = capacity
    while first_part >= size:
        first_part //= 2
    return first_part, size - first_part


def _pivot(basis_inv: np.ndarray, uses: np.ndarray, entering: np.ndarray) -> int:
    """Pivot a pattern into the basis, updating `basis_inv` and `uses` in place, and return the leaving index."""
    nonzero = np.flatnonzero(entering)
    direction = basis_inv[:, nonzero] @ entering[nonzero]
    candidates = np.flatnonzero(direction > 1e-7)
    # Adding epsilon breaks ties between unused patterns in favour of the largest, most stable pivot.
    leaving = candidates[
        np.argmin((uses[candidates] + _EPSILON) / direction[candidates])
    ]
    step = uses[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(uses - step * direction, 0, out=uses)
    uses[leaving], basis_inv[leaving] = step, pivot_row
    return leaving


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis. Each pattern exhausts the demand for one size, so the basis is triangular."""
    basis = np.zeros((len(sizes), len(sizes)), int)
    uses = np.zeros(len(sizes))
    remaining = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    for _ in sizes:
        pattern = _pack_largest_first(
            sizes, np.maximum(remaining, 1).astype(int) * is_active, capacity
        )
        nonzero = np.flatnonzero(pattern)
        limiting = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
        basis[limiting], uses[limiting], is_active[limiting] = (
            pattern,
            remaining[limiting] / pattern[limiting],
            False,
        )
        remaining = np.maximum(remaining - uses[limiting] * pattern, 0)
    return basis, uses


def _pack_largest_first(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), int)
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (pattern < available))
    ):
        largest = candidates[-1]
        pattern[largest] = min(available[largest], free_capacity // sizes[largest])
        free_capacity -= pattern[largest] * sizes[largest]
    return pattern
