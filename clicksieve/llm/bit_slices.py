"""Hamming distances on bit-sliced fingerprints. Each word operation compares a probe with a block of 64 candidates."""

import numpy as np

from clicksieve.llm.arrays import bounded_slices, expand_ranges

LANES = 64

# Number of probe-to-block comparisons processed at a time.
_COMPARISONS_PER_BATCH = 1 << 15
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``j`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + j``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the comparison and lane indices of all matches within Hamming distance ``radius``.

    Each probe is compared with the lanes of its block selected by ``masks``. The 64 distances of a comparison are
    bit-sliced counters, one word per binary digit, initialized to overflow when they exceed the radius. A carry-save
    adder accumulates two planes at a time, and a comparison is pruned as soon as all its lanes have overflowed.
    """
    num_digits = max(1, radius.bit_length())
    initial_count = 2**num_digits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (initial_count >> digit & 1))
        for digit in range(num_digits)
    ]
    comparisons = np.arange(len(probes))
    for bit in range(0, 64, 2):
        first, second = (
            planes[plane][blocks] ^ ((probes >> plane) & 1) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        half_sum = counters[0] ^ first
        counters[0], carry = half_sum ^ second, (counters[0] & first) | (
            half_sum & second
        )
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        masks = masks & ~carry
        if not masks.all():
            active = np.flatnonzero(masks)
            comparisons, probes, blocks, masks = (
                comparisons[active],
                probes[active],
                blocks[active],
                masks[active],
            )
            counters = [counter[active] for counter in counters]
        if not len(masks):
            break
    match_rows, match_lanes = np.nonzero(unpack_bits(masks))
    return comparisons[match_rows], match_lanes


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the sets connected by each pair. The root of a set is its lowest index."""
    while np.any((pair_roots := roots[pairs])[0] != pair_roots[1]):
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def find_bucket_roots(
    fingerprints: np.ndarray, is_bucket_start: np.ndarray, radius: int
) -> np.ndarray:
    """Map each fingerprint to the first in its connected component, linking those within ``radius`` in each bucket.

    The fingerprints must be grouped by bucket.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_start = np.maximum.accumulate(np.where(is_bucket_start, indices, 0))
    block_counts = np.where(
        is_bucket_start, 0, (indices - 1) // LANES - bucket_start // LANES + 1
    )
    roots = indices.copy()
    for batch in bounded_slices(block_counts, _COMPARISONS_PER_BATCH):
        probes = np.repeat(indices[batch], block_counts[batch])
        blocks = expand_ranges(bucket_start[batch] // LANES, block_counts[batch])
        before_probe = _LOW_LANE_MASKS[np.clip(probes - LANES * blocks, 0, LANES)]
        before_bucket = _LOW_LANE_MASKS[
            np.clip(bucket_start[probes] - LANES * blocks, 0, LANES)
        ]
        hits, lanes = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, before_probe & ~before_bucket, radius
        )
        roots = _union_pairs(
            roots, np.stack([probes[hits], LANES * blocks[hits] + lanes])
        )
    return fingerprints[roots]
