"""Bin packing for one shard: best-fit decreasing followed by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack each item, largest first, into the bin where it leaves the least free space."""
    bins: list[Bin] = []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(free_spaces, size)
        if idx == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[idx]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        target_bin.append(size)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(target_bin)
    return bins


def refine_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until the sum of squared loads stops increasing.

    A swap exchanges up to two items of one bin for one or two of another. Increasing the objective
    shifts load from emptier bins to fuller ones, and bins that become empty are dropped.
    """
    bins = [list(items) for items in bins]
    underfull = bins
    while True:
        underfull = [items for items in underfull if 0 < sum(items) < capacity]
        underfull.sort(key=sum, reverse=True)
        if len(underfull) < 2 or not _run_swap_pass(underfull, capacity):
            return [items for items in bins if items]


def _swap_candidates(items: Bin) -> list[tuple[int, ...]]:
    """Return the distinct combinations of at most two item sizes in a bin."""
    counts = Counter(items)
    same_size_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [(), *combinations(counts, 1), *combinations(counts, 2), *same_size_pairs]


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply the best swap for each bin, fullest first, and return whether any swap was made."""
    candidates = [
        (bin_id, subset)
        for bin_id, items in enumerate(bins)
        for subset in _swap_candidates(items)
    ]
    candidates.sort(key=lambda candidate: sum(candidate[1]))
    bin_ids = np.array([bin_id for bin_id, _ in candidates])
    weights = np.array([sum(subset) for _, subset in candidates])
    loads = np.array([sum(items) for items in bins])[bin_ids]
    remaining_loads = loads - weights
    # An incoming subset must be heavier than the outgoing one and still fit. The objective rises
    # by 2 * (weight gained) * (this bin's remaining load - the other bin's remaining load).
    lows = np.searchsorted(weights, weights, side="right")
    highs = np.searchsorted(weights, capacity - remaining_loads, side="right")
    min_remaining_loads = np.minimum.reduceat(
        np.append(remaining_loads, 0), np.stack([lows, highs], 1).ravel()
    )[::2]
    outgoing_by_bin = defaultdict(list)
    for out_idx in np.flatnonzero(
        (lows < highs) & (min_remaining_loads < remaining_loads)
    ).tolist():
        outgoing_by_bin[candidates[out_idx][0]].append(out_idx)

    is_available = np.ones(len(bins), bool)
    for bin_id in sorted(outgoing_by_bin):
        if not is_available[bin_id]:
            continue
        # A bin cannot swap with itself, or with one whose candidates are stale after a swap.
        best_gain, best_swap, is_available[bin_id] = 0, None, False
        for out_idx in outgoing_by_bin[bin_id]:
            feasible = slice(lows[out_idx], highs[out_idx])
            gains = (weights[feasible] - weights[out_idx]) * (
                remaining_loads[out_idx] - remaining_loads[feasible]
            )
            gains *= is_available[bin_ids[feasible]]
            if gains[idx := gains.argmax()] > best_gain:
                best_gain = gains[idx]
                best_swap = (candidates[out_idx], candidates[feasible.start + idx])
        if best_swap is None:
            is_available[bin_id] = True
            continue
        for (source, subset), (target, _) in (best_swap, best_swap[::-1]):
            is_available[source] = False
            for size in subset:
                bins[source].remove(size)
                bins[target].append(size)
    return not is_available.all()
