"""Align two tokenizations of the same bytes by galloping intersection of their end offsets (Bentley and Yao, 1976).

The search is vectorized across many pairs of lists, so each step is a single array operation.
"""

from dataclasses import dataclass

import numpy as np

from clicksieve.llm.arrays import expand_ranges, lengths_to_offsets

# Start a new cursor after this many end offsets in a probe list, to bound the number of sequential steps.
ENDS_PER_CURSOR = 64


def galloping_search(
    values: np.ndarray,
    cursors: np.ndarray,
    last_indices: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index at or after each cursor whose value is at least the target.

    Values must be ascending in each searched range and reach the target by ``last_indices``.
    The stride doubles until it overshoots, followed by a binary search, so advancing by ``d`` takes ``2 log d`` probes.
    """
    low, high = cursors.copy(), cursors.copy()
    below_target = np.flatnonzero(values[high] < targets)
    stride = 1
    while len(below_target):
        low[below_target] = high[below_target] + 1
        high[below_target] = np.minimum(
            high[below_target] + stride, last_indices[below_target]
        )
        below_target = below_target[values[high[below_target]] < targets[below_target]]
        stride = 2 * stride
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        search_left = values[mid] >= targets[active]
        high[active[search_left]], low[active[~search_left]] = (
            mid[search_left],
            mid[~search_left] + 1,
        )
        active = active[low[active] < high[active]]
    return low


@dataclass(frozen=True)
class TokenPairs:
    """Pairs of global token indices from tokenizations A and B, with the number of pairs per text."""

    a: np.ndarray
    b: np.ndarray
    per_text: np.ndarray


def intersect_token_spans(
    a_ends: np.ndarray, a_counts: np.ndarray, b_ends: np.ndarray, b_counts: np.ndarray
) -> tuple[TokenPairs, TokenPairs]:
    """Return the last token pair of each aligned group and all overlapping token pairs, both in text order.

    Each side provides its ascending token end offsets, concatenated across texts, and its token count per text.
    Both must cover the same bytes. For each text, the shorter list probes the longer one. A shared end offset
    closes a group, and a probe token overlaps all tokens between the rank of its start and the rank of its end.
    """
    ends = np.concatenate([a_ends, b_ends])
    a_is_probe = a_counts <= b_counts
    a_starts = lengths_to_offsets(a_counts)[:-1]
    b_starts = lengths_to_offsets(b_counts)[:-1] + len(a_ends)
    probe_counts = np.minimum(a_counts, b_counts)
    search_starts = np.where(a_is_probe, b_starts, a_starts)
    last_indices = search_starts + np.maximum(a_counts, b_counts) - 1
    text_ids = np.repeat(np.arange(len(probe_counts)), probe_counts)
    positions = expand_ranges(np.zeros_like(probe_counts), probe_counts)
    probe_indices = np.where(a_is_probe, a_starts, b_starts)[text_ids] + positions

    ranks = np.empty_like(probe_indices)
    active = np.flatnonzero(positions % ENDS_PER_CURSOR == 0)
    cursors = search_starts[text_ids[active]]
    reuses_cursor = np.append(positions % ENDS_PER_CURSOR > 0, False)
    while len(active):
        ranks[active] = galloping_search(
            ends, cursors, last_indices[text_ids[active]], ends[probe_indices[active]]
        )
        active = active[reuses_cursor[active + 1]] + 1
        cursors = ranks[active - 1]

    def build_pairs(selected: np.ndarray, matches: np.ndarray) -> TokenPairs:
        a = np.minimum(probe_indices[selected], matches)
        b = np.maximum(probe_indices[selected], matches) - len(a_ends)
        return TokenPairs(
            a, b, np.bincount(text_ids[selected], minlength=len(probe_counts))
        )

    is_shared_end = ends[ranks] == ends[probe_indices]
    overlap_starts = np.where(
        positions == 0, search_starts[text_ids], np.roll(ranks + is_shared_end, 1)
    )
    overlap_counts = ranks - overlap_starts + 1
    overlaps = build_pairs(
        np.repeat(np.arange(len(probe_indices)), overlap_counts),
        expand_ranges(overlap_starts, overlap_counts),
    )
    return build_pairs(np.flatnonzero(is_shared_end), ranks[is_shared_end]), overlaps
