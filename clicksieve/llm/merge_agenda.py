"""Priority-queue BPE merging with BPE-dropout (Provilkov, Emelianenko and Voita, 2020).

Each queue pops its best-ranked candidate, breaking ties by leftmost position. A keyed hash of the candidate decides
whether it is dropped; otherwise it is merged, and the pairs that the new piece forms with its neighbors are enqueued.
Text is split into segments that no merge can span, so the queues of many segments can be processed in lockstep.
"""

import heapq
from functools import cached_property

import numpy as np

from clicksieve.llm.arrays import mix64
from clicksieve.llm.pieces import Vocabulary

ABSORBED = -2

# Segments are bucketed by these maximum lengths, with one queue table per bucket. Longer ones (rare) each use a heap.
TABLE_HEIGHTS = (3, 5, 7, 9, 12, 16, 24, 48, 128)

# Table cells are bit-packed to sort by rank, then by position in the segment. The low bits hold the merge id.
_RANK_SHIFT, _PLACE_SHIFT = 40, 32
_NO_CANDIDATE = np.iinfo(np.int64).max


class Symbols:
    """A linked list of pieces. A merged piece is stored at its first character; the rest are marked ``ABSORBED``."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        ids: np.ndarray,
        hash_keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.ids = ids
        self._vocabulary = vocabulary
        self._keys = hash_keys
        self._threshold = round(dropout * 2**32)
        self._next = np.arange(1, len(ids) + 2)
        self._previous = self._next - 2
        merge_ids = np.arange(len(vocabulary.rank))
        self._cells = np.append(
            vocabulary.rank << _RANK_SHIFT | merge_ids, _NO_CANDIDATE
        )

    def merge_segments(self, starts: np.ndarray) -> None:
        """Apply merges within each segment, given the start offsets of all segments."""
        lengths = np.diff(starts, append=len(self.ids))
        min_length = 2
        for height in TABLE_HEIGHTS:
            in_bucket = (lengths >= min_length) & (lengths <= height)
            self._merge_in_step(starts[in_bucket], lengths[in_bucket], height)
            min_length = height + 1
        for start, length in zip(
            starts[lengths >= min_length].tolist(),
            lengths[lengths >= min_length].tolist(),
        ):
            self._merge_by_heap(start, start + length)

    def _survive(
        self, positions: np.ndarray | int, merge_ids: np.ndarray | np.int64
    ) -> np.ndarray:
        return (
            mix64(self._keys[positions] + merge_ids.view(np.uint64)) >> 32
            >= self._threshold
        )

    def _join(self, positions: np.ndarray, merge_ids: np.ndarray) -> None:
        absorbed = self._next[positions]
        successors = self._next[absorbed]
        self.ids[positions], self.ids[absorbed] = (
            self._vocabulary.merged[merge_ids],
            ABSORBED,
        )
        self._next[positions], self._previous[successors] = successors, positions

    def _candidates(self, positions: np.ndarray) -> np.ndarray:
        return self._vocabulary.find_merges(
            self.ids[positions], self.ids[self._next[positions]]
        )

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, height: int
    ) -> None:
        """Merge segments in lockstep, with one queue per table column. Each step pops every column's best candidate."""
        queues = np.full((height, len(starts)), _NO_CANDIDATE)
        cells, width = queues.reshape(-1), len(starts)

        def enqueue(
            positions: np.ndarray, rows: np.ndarray, columns: np.ndarray
        ) -> None:
            cells[rows * width + columns] = (
                self._cells[self._candidates(positions)] | rows << _PLACE_SHIFT
            )

        rows, columns = np.nonzero(np.arange(1, height + 1)[:, None] < lengths)
        enqueue(starts[columns] + rows, rows, columns)
        while len(
            columns := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ):
            best = best[columns]
            rows, merge_ids = best >> _PLACE_SHIFT & 0xFF, best & 0xFFFFFFFF
            cells[rows * width + columns] = _NO_CANDIDATE
            positions = starts[columns] + rows
            accepted = np.flatnonzero(self._survive(positions, merge_ids))
            columns, positions = columns[accepted], positions[accepted]
            segment_starts = starts[columns]
            cells[(self._next[positions] - segment_starts) * width + columns] = (
                _NO_CANDIDATE
            )
            self._join(positions, merge_ids[accepted])
            has_left = positions > segment_starts
            has_right = self._next[positions] < segment_starts + lengths[columns]
            for pair_starts, valid in (
                (self._previous[positions], has_left),
                (positions, has_right),
            ):
                valid = np.flatnonzero(valid)
                pair_starts = pair_starts[valid]
                enqueue(
                    pair_starts, pair_starts - segment_starts[valid], columns[valid]
                )

    @cached_property
    def _merge_of_pair(self) -> dict[int, int]:
        return {
            pair: merge_id
            for merge_id, pair in enumerate(self._vocabulary.merges.tolist())
        }

    def _merge_by_heap(self, start: int, stop: int) -> None:
        """Merge one segment, a candidate at a time. Uses memoryviews, whose item access is much faster than NumPy's."""
        vocabulary = self._vocabulary
        merge_id_by_pair = self._merge_of_pair
        n_positions = len(self.ids)
        ids, next_pos, prev_pos = map(
            memoryview, (self.ids, self._next, self._previous)
        )
        ranks, merged_pieces = map(memoryview, (vocabulary.rank, vocabulary.merged))

        def find_merge(pos: int) -> int | None:
            in_bounds = start <= pos and next_pos[pos] < stop
            return (
                merge_id_by_pair.get(ids[pos] * vocabulary.size + ids[next_pos[pos]])
                if in_bounds
                else None
            )

        def enqueue(pos: int) -> None:
            if (merge_id := find_merge(pos)) is not None:
                heapq.heappush(heap, ranks[merge_id] * n_positions + pos)

        heap: list[int] = []
        for pos in range(start, stop):
            enqueue(pos)
        with np.errstate(over="ignore"):
            while heap:
                queued_rank, pos = divmod(heapq.heappop(heap), n_positions)
                merge_id = find_merge(pos)
                if (
                    merge_id is not None
                    and ranks[merge_id] == queued_rank
                    and self._survive(pos, np.int64(merge_id))
                ):
                    absorbed = next_pos[pos]
                    ids[pos], ids[absorbed] = merged_pieces[merge_id], ABSORBED
                    next_pos[pos], prev_pos[next_pos[absorbed]] = (
                        next_pos[absorbed],
                        pos,
                    )
                    enqueue(prev_pos[pos])
                    enqueue(pos)
