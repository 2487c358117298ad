"""Select how many items of each length to take so that their total length meets a budget."""

import numpy as np

# Budget reserved for the knapsack solver. Larger reserves are tried only if the budget is not met exactly.
RESERVES = (1 << 10, 1 << 14, 1 << 18)


def select_within_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the `counts` items of each length to select. Lengths must be distinct and ascending.

    Most of the budget is allocated proportionally, which preserves the length distribution and keeps the
    dynamic programming table small. The knapsack solver then gets as close to the remainder as possible.
    """
    solutions = []
    for reserve in RESERVES:
        selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        selected += solve_bounded_knapsack(
            lengths, counts - selected, budget - int(selected @ lengths), seed
        )
        solutions.append(selected)
        if selected @ lengths == budget or reserve >= budget:
            break
    return min(solutions, key=lambda solution: abs(solution @ lengths - budget))


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the item counts whose total length is closest to the budget, preferring the lower total on ties."""
    limit = 2 * budget
    reachable = np.zeros(limit + 1, bool)
    last_bundle = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    bundles = _binary_split_counts(lengths, counts, limit, seed)
    for bundle_idx, (length_idx, n_items) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = n_items * lengths[length_idx]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    selected = np.zeros(len(lengths), np.int64)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        length_idx, n_items = bundles[last_bundle[total]]
        selected[length_idx] += n_items
        total -= n_items * lengths[length_idx]
    return selected


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, limit: int, seed: int
) -> list[tuple[int, int]]:
    """Split counts into (length_idx, n_items) bundles of 1, 2, 4, ... items, which can sum to any count.

    Lengths are shuffled so that none is favoured.
    """
    bundles = []
    for length_idx in (
        np.random.default_rng(seed).permutation(np.flatnonzero(lengths)).tolist()
    ):
        remaining = int(min(counts[length_idx], limit // lengths[length_idx]))
        n_items = 1
        while remaining > 0:
            bundles.append((length_idx, min(n_items, remaining)))
            remaining = remaining - n_items
            n_items = 2 * n_items
    return bundles


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate counts proportionally within the budget, carrying rounding remainders to the next shorter length."""
    total = int(lengths @ counts)
    cumulative = 0
    allocated = 0
    selected = np.zeros(len(lengths), np.int64)
    for length_idx in np.flatnonzero(lengths)[::-1].tolist():
        length = int(lengths[length_idx])
        count = int(counts[length_idx])
        cumulative += length * count
        selected[length_idx] = n_items = min(
            count, (cumulative * budget // total - allocated) // length
        )
        allocated += n_items * length
    return selected
