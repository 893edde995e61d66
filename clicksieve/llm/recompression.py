"""Recompression of word sequences (Jeż, 2015), producing symbols used to detect repeated substrings.

Each round replaces every run of a symbol with a new symbol, then partitions the alphabet into left and right symbols
and replaces every left-right pair. A symbol is identified by a 128-bit hash of its children, and its side is derived
from that hash, so all tasks agree on both without sharing a dictionary. Equal substrings therefore compress to the
same symbols wherever they occur, except at their boundaries, where a symbol may merge with the surrounding context.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from clicksieve.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)

# An anchor is an n-gram of this many consecutive interior symbols.
ANCHOR_SYMBOLS = 4

# Minimum length, in multiples of the window size, for a symbol to be emitted as evidence of a long repeat.
LONG_SYMBOL_WINDOWS = 3


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_GAMMA + right)


@dataclass(frozen=True)
class Level:
    """The symbols of a batch of texts at one recompression level.

    For each symbol, ``names`` holds its hash as two 64-bit halves, ``starts`` its word offset, and ``opens_text``
    whether it is the first symbol of a text.
    """

    names: np.ndarray
    starts: np.ndarray
    opens_text: np.ndarray

    def grouped(
        self, is_group_start: np.ndarray, right_hashes: np.ndarray | None
    ) -> "Level":
        """Merge each group of symbols into one.

        A merged symbol combines the hash of the group's first symbol with the second symbol's entry in
        ``right_hashes``, or with the run length if ``right_hashes`` is None.
        """
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(is_group_start))
        merged = np.flatnonzero(sizes > 1)
        hashes = self.names.take(group_starts, axis=0)
        right = (
            sizes[merged, None].view(np.uint64)
            if right_hashes is None
            else right_hashes.take(group_starts[merged] + 1, axis=0)
        )
        hashes[merged] = _hash_pairs(hashes.take(merged, axis=0), right)
        return Level(hashes, self.starts[group_starts], self.opens_text[group_starts])


@dataclass(frozen=True)
class RecompressionStep:
    """The result of one run or pair replacement.

    ``opens`` marks the input symbols that start an output symbol. ``loose_left`` and ``loose_right`` mark those that
    could merge with their left or right neighbor.
    """

    level: Level
    opens: np.ndarray
    loose_left: np.ndarray
    loose_right: np.ndarray


@dataclass(frozen=True)
class HashedRanges:
    """Hashes (``names``), each covering ``count`` consecutive windows starting at word offset ``first``."""

    names: np.ndarray
    first: np.ndarray
    count: np.ndarray


def hash_words(texts: Sequence[bytes]) -> tuple[Level, np.ndarray]:
    """Return the base level of word hashes and each text's word offset, ending with the total word count."""
    text_digests = [
        b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts
    ]
    offsets = lengths_to_offsets([len(digests) // 16 for digests in text_digests])
    is_text_start = np.zeros(offsets[-1] + 1, bool)
    is_text_start[offsets] = True
    hashes = np.frombuffer(b"".join(text_digests), np.uint64).reshape(-1, 2)
    return Level(hashes, np.arange(offsets[-1]), is_text_start[:-1]), offsets


def recompress(level: Level) -> Iterator[RecompressionStep]:
    """Yield alternating run and pair replacements indefinitely. Each round leaves about 75% of the symbols."""
    for round_no in itertools.count(1):
        is_group_start = level.opens_text | run_start_mask(*level.names.T)
        can_merge = np.ones(len(is_group_start), bool)
        level = level if is_group_start.all() else level.grouped(is_group_start, None)
        yield RecompressionStep(level, is_group_start, can_merge, can_merge)

        is_right = mix64(level.names[:, 0] + round_no) >> 63 == 1
        is_group_start = level.opens_text | ~is_right
        is_group_start[1:] |= is_right[:-1]
        level = level.grouped(is_group_start, level.names)
        yield RecompressionStep(level, is_group_start, is_right, ~is_right)


def max_anchor_rounds(window: int) -> int:
    """Return the maximum number of rounds expected to leave a window with several candidate anchors."""
    rounds, interior_size = 0, window
    while (interior_size := 0.75 * (interior_size - 3)) >= ANCHOR_SYMBOLS + 3:
        rounds += 1
    return rounds


def _select_anchors(
    level: Level, windows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> HashedRanges:
    """Select each window's anchor: the minimum-hash n-gram among its interior symbols ``low`` to ``high``."""
    ngram_hashes = level.names[:, 0]
    for shift in range(1, ANCHOR_SYMBOLS):
        ngram_hashes = _hash_pairs(ngram_hashes[:-1], level.names[shift:, 0])
    last = high - (ANCHOR_SYMBOLS - 1)
    # Each key packs the upper 32 bits of an n-gram's hash with its position, so ties go to the leftmost n-gram.
    keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    min_keys = np.zeros(len(windows), np.uint64)
    span = 1
    # Sparse-table range minimum: keys[i] is the minimum of ``span`` keys, so two overlapping lookups cover any range.
    while len(active := np.flatnonzero(last - low >= span - 1)):
        min_keys[active] = np.minimum(
            keys[low[active]], keys[last[active] - (span - 1)]
        )
        keys = np.minimum(keys[:-span], keys[span:])
        span = 2 * span
    run_starts = np.flatnonzero(
        run_start_mask(min_keys, windows - np.arange(len(windows)))
    )
    hashes = np.column_stack(
        [
            ngram_hashes[min_keys[run_starts] & 0xFFFFFFFF],
            np.zeros(len(run_starts), np.uint64),
        ]
    )
    return HashedRanges(
        hashes, windows[run_starts], np.diff(run_starts, append=len(windows))
    )


def find_symbols(
    words: Level, offsets: np.ndarray, window: int
) -> tuple[HashedRanges, np.ndarray, HashedRanges]:
    """Fully recompress texts and return the window anchors, the unanchored windows and the long symbols.

    A window's interior consists of the symbols determined by its own words, regardless of context. Equal windows
    therefore either share an anchor or are all unanchored.
    """
    all_windows = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    windows = all_windows
    low = all_windows
    high = all_windows + window - 1
    level, steps = words, recompress(words)
    for step in itertools.islice(steps, 2 * max_anchor_rounds(window)):
        level = step.level
        parents = np.cumsum(step.opens) - 1
        low = (parents + step.loose_left)[low]
        high = (parents - step.loose_right)[high]
        if not (has_interior := low <= high).all():
            windows = windows[has_interior]
            low = low[has_interior]
            high = high[has_interior]
    has_anchor = high - low + 1 >= ANCHOR_SYMBOLS
    anchors = _select_anchors(
        level, windows[has_anchor], low[has_anchor], high[has_anchor]
    )
    unanchored = all_windows[~np.isin(all_windows, windows[has_anchor], kind="table")]

    long_symbols = [(level.names[:0], level.starts[:0], level.starts[:0])]
    num_texts = np.count_nonzero(words.opens_text)
    while len(level.starts) > num_texts:
        step = next(steps)
        level = step.level
        is_merged = np.diff(np.flatnonzero(step.opens), append=len(step.opens)) > 1
        lengths = np.diff(level.starts, append=offsets[-1])
        long_indices = np.flatnonzero(
            is_merged & (lengths >= LONG_SYMBOL_WINDOWS * window)
        )
        long_symbols.append(
            (
                level.names[long_indices],
                level.starts[long_indices],
                lengths[long_indices] - window + 1,
            )
        )
    return anchors, unanchored, HashedRanges(*map(np.concatenate, zip(*long_symbols)))


def hash_windows(words: Level, windows: np.ndarray, window: int) -> HashedRanges:
    """Hash entire windows by combining their word hashes from left to right."""
    hashes = words.names.take(windows, axis=0)
    for shift in range(1, window):
        hashes = _hash_pairs(hashes, words.names.take(windows + shift, axis=0))
    return HashedRanges(hashes, windows, np.ones_like(windows))
