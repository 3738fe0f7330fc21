"""Cutting-stock solver for a histogram of lengths (Gilmore and Gomory, 1961).

A *pattern* gives the number of pieces of each length packed into one sequence. The problem size
depends only on the sequence length, not on the number of pieces.
"""

from collections.abc import Mapping

import numpy as np

type Plan = list[tuple[dict[int, int], int]]

_TOLERANCE = 1e-7
# The linear program is considered solved once its optimality gap is within these tolerances.
_RELATIVE_GAP = 5e-4
_ABSOLUTE_GAP = 0.25
_INITIAL_TRUST_RADIUS = 1 / 32


def build_length_classes(
    histogram: Mapping[int, int], max_classes: int
) -> dict[int, int]:
    """Round lengths up into at most ``max_classes`` buckets, greedily minimizing wasted tokens."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    while len(lengths) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_index + 1] += counts[merge_index]
        lengths, counts = np.delete(lengths, merge_index), np.delete(
            counts, merge_index
        )
    return dict(zip(lengths.tolist(), counts.tolist()))


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return (pattern, sequence count) pairs that cover every piece exactly once.

    The LP relaxation's solution is rounded down, then rounded up where enough demand remains. The
    residual problem is solved again in the same way.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[length] for length in lengths], np.int64)
    plan: Plan = []

    def add_pattern(pattern: np.ndarray, max_count: int) -> None:
        nonzero = np.flatnonzero(pattern)
        if count := min(max_count, int((demand[nonzero] // pattern[nonzero]).min())):
            demand[nonzero] -= count * pattern[nonzero]
            plan.append(
                (dict(zip(lengths[nonzero].tolist(), pattern[nonzero].tolist())), count)
            )

    while demand.any():
        lengths, demand, prev_plan_size = (
            lengths[demand > 0],
            demand[demand > 0],
            len(plan),
        )
        patterns, usage = solve_relaxation(lengths, demand, capacity)
        fractional_parts, integer_parts = np.modf(usage + _TOLERANCE)
        for pattern, integer_part in zip(patterns, integer_parts):
            add_pattern(pattern, int(integer_part))
        for index in np.argsort(-fractional_parts, kind="stable"):
            if fractional_parts[index] >= 0.3:
                add_pattern(patterns[index], 1)
        if len(plan) == prev_plan_size:
            add_pattern(
                _refill_pattern(patterns[usage.argmax()], lengths, demand, capacity), 1
            )
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (one per row) and their fractional usage.

    Minimizes the number of sequences needed to meet demand with the revised simplex method,
    starting from a basis of single-length patterns. ``find_best_patterns`` generates the entering
    columns. Early dual prices oscillate, so they are smoothed towards prices proportional to
    length. The weight on the duals increases whenever pricing finds no improving column.
    """
    basis = np.diag(capacity // lengths)
    basis_inv = np.diag(1 / (capacity // lengths))
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    usage = basis_inv @ (
        demand + np.random.default_rng(0).uniform(0, 1e-4, len(demand))
    )
    lower_bound = lengths @ demand / capacity
    stability_center = lengths / capacity
    dual_weight = _INITIAL_TRUST_RADIUS
    while True:
        duals = basis_inv.sum(axis=0)
        smoothed_duals = dual_weight * duals + (1 - dual_weight) * stability_center
        columns = find_best_patterns(lengths, smoothed_duals, capacity)
        lower_bound = max(
            lower_bound, smoothed_duals @ demand / (columns @ smoothed_duals).max()
        )
        if usage.sum() - lower_bound <= max(_ABSOLUTE_GAP, _RELATIVE_GAP * lower_bound):
            return basis, np.maximum(basis_inv @ demand, 0)
        column_values = columns @ duals
        if column_values.max() <= 1 + _RELATIVE_GAP / 10:
            dual_weight = min(1.0, 2 * dual_weight)
            continue
        # Once the best reduced cost has mostly vanished, generating new columns is more effective.
        reprice_threshold = 1 + (column_values.max() - 1) / 4
        while column_values.max() > reprice_threshold:
            entering = columns[column_values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            candidates = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            usage -= step * direction
            duals -= (direction.sum() - 1) * pivot_row
            basis[leaving], basis_inv[leaving], usage[leaving] = (
                entering,
                pivot_row,
                step,
            )
            column_values = columns @ duals


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using one knapsack DP table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (length, price) in enumerate(zip(lengths.tolist(), prices.tolist())):
        if price <= best_value[length]:
            continue
        # Binary splitting: trying 1, 2, 4... copies in turn covers every possible count.
        while length <= capacity:
            candidate_value = best_value[:-length] + price
            last_item[length:][candidate_value > best_value[length:]] = item
            np.maximum(best_value[length:], candidate_value, out=best_value[length:])
            length, price = 2 * length, 2 * price
    patterns = np.eye(len(lengths))
    remaining = capacity - lengths
    while (unfinished := np.flatnonzero(last_item[remaining] >= 0)).size:
        items = last_item[remaining[unfinished]]
        patterns[unfinished, items] += 1
        remaining[unfinished] -= lengths[items]
    return patterns


def _refill_pattern(
    pattern: np.ndarray, lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Cap the pattern at the remaining demand, then fill it with the longest pieces that fit."""
    pattern = np.minimum(pattern, demand)
    for item in reversed(range(len(lengths))):
        remaining = capacity - pattern @ lengths
        pattern[item] += min(demand[item] - pattern[item], remaining // lengths[item])
    return pattern
