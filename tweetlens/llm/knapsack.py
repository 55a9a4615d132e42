"""Compute how many documents of each length fill a budget, using only a histogram of document lengths."""

import numpy as np

# The portion of the budget solved by dynamic programming. It bounds the DP table size, not the documents considered.
EXACT_SPAN = 1 << 16


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within ``budget``, carrying rounding remainders to shorter lengths."""
    allocation = np.zeros_like(counts)
    total = int(lengths @ counts)
    cumulative_length = allocated_length = 0
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(counts[i])
        cumulative_length += length * count
        allocation[i] = min(
            count, (cumulative_length * budget // total - allocated_length) // length
        )
        allocated_length += length * int(allocation[i])
    return allocation


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> list[tuple[int, int]]:
    """Split counts into (length index, size) items of size 1, 2, 4, ..., which can combine into any feasible count."""
    items = []
    for i, remaining in enumerate(np.minimum(counts, budget // lengths).tolist()):
        size = 1
        while remaining:
            items.append((i, min(size, remaining)))
            remaining -= min(size, remaining)
            size *= 2
    return items


def bounded_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many of each length to select, up to its count, to maximize the total within ``budget``.

    Items are tried in a seeded random order until the budget is met exactly, to avoid bias toward any length.
    """
    allocation = np.zeros_like(counts)
    items = _binary_split_counts(lengths, counts, budget)
    if not items:
        return allocation
    feasible_indices = [i for i, _ in items]
    if 2 * lengths[feasible_indices].min() > budget:
        allocation[max(feasible_indices, key=lengths.__getitem__)] = 1
        return allocation

    reachable = np.zeros(budget + 1, bool)
    backpointers = np.zeros(budget + 1, np.int64)
    reachable[0] = True
    for item_index in np.random.default_rng(seed).permutation(len(items)):
        i, size = items[item_index]
        weight = int(lengths[i]) * size
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, item_index
        if reachable[budget]:
            break

    total = np.flatnonzero(reachable)[-1]
    while total:
        i, size = items[backpointers[total]]
        allocation[i] += size
        total -= lengths[i] * size
    return allocation


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select, up to ``counts``, to add up to ``budget``.

    If there is no exact fit, use the best total below the budget, or add one more document if that comes closer.
    """
    allocation = _allocate_proportionally(lengths, counts, max(0, budget - EXACT_SPAN))
    allocation += bounded_subset_sum(
        lengths, counts - allocation, budget - int(lengths @ allocation), seed
    )
    available_indices = np.flatnonzero(allocation < counts)
    if len(available_indices):
        shortest_index = available_indices[lengths[available_indices].argmin()]
        allocation[shortest_index] += lengths[shortest_index] < 2 * (
            budget - lengths @ allocation
        )
    return allocation
