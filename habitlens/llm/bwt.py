"""Build the suffix array and bounded longest common prefix (LCP) array of one text block."""

from __future__ import annotations

import numpy as np

from habitlens.llm.arrays import concat_ranges

# Two ranks and a position are packed into one 64-bit sort key, which limits the block length.
_RANK_BITS = 21
MAX_SYMBOLS = 1 << _RANK_BITS
_INITIAL_DEPTH = 4


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the rotations of ``symbols`` (each below 2**21) by at least ``depth`` leading symbols.

    Uses prefix doubling: each pass sorts only the rotations that are still tied with a neighbour.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols, not {size}")
    keys = np.zeros(size, np.int64)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = min(_INITIAL_DEPTH, 2 * _RANK_BITS // symbol_bits)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | np.roll(symbols, -shift)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    rows, starts = np.arange(size), np.arange(size)
    while len(rows):
        packed = np.sort(keys << _RANK_BITS | starts)
        keys = packed >> _RANK_BITS
        starts = packed & (MAX_SYMBOLS - 1)
        order[rows] = starts
        if prefix_length >= depth:
            break
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate(rows * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = rank[starts] << _RANK_BITS | rank.take(
            starts + prefix_length, mode="wrap"
        )
        prefix_length *= 2
    return order


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each row's LCP with the previous row from a Burrows-Wheeler transform.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). The queue holds
    the row intervals for prefixes of the current length. Extending a prefix backwards by one
    symbol gives a new interval, and if the row after it has no LCP yet, its LCP is the current
    length. Values are therefore assigned in increasing order, and the search stops at ``max_lcp``:
    unvisited rows share at least that many symbols and are capped at that value.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    # For each row: its LF mapping (the row of the rotation starting one symbol earlier), and the
    # previous and next rows with the same BWT symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.concatenate(
        [[-1], np.where(is_same_symbol, symbol_order[:-1], -1)]
    )
    next_occurrence[symbol_order] = np.concatenate(
        [np.where(is_same_symbol, symbol_order[1:], size), [size]]
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        if not len(starts):
            break
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last occurrences bound its extended interval. These intervals are
        # disjoint, so sorting their starts and ends separately pairs them up.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < starts.repeat(widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= ends.repeat(widths)]]) + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
    return lcp[:size]
