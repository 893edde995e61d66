"""Tests for SimHash, bit-sliced Hamming search and connected components against an all-pairs Python reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from clicksieve.llm import simhash
from clicksieve.llm.bit_slices import to_bit_planes, find_lanes_within_radius
from clicksieve.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.corpora import make_documents, random_text, collect_documents


def _reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _pairs_within_radius(values, radius):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def _random_walk(seed, count, max_flips):
    rng, value, values = random.Random(seed), 0, set()
    while len(values) < count:
        for _ in range(rng.randint(1, max_flips)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    return sorted(values)


@pytest.fixture(scope="module")
def variants(corpus):
    """Return the corpus plus near-duplicates of one text, the expected rows, and the components by fingerprint."""
    rows = corpus + [
        (30_000 + i, f"{random_text(7, 400)} {random_text(i, i % 7)}", "a")
        for i in range(120)
    ]
    fingerprints = [_reference_simhash(text) for _, text, _ in rows]
    components = _connected_components(
        fingerprints, _pairs_within_radius(set(fingerprints), 2)
    )
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _, _), value in zip(rows, fingerprints)
    ]

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    return (
        rows,
        [
            (doc_id, f"{value:016x}", get_component_id(value))
            for doc_id, value in doc_fingerprints
        ],
        components,
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 15])
def test_bit_sliced_counters_match_popcount(radius):
    values = np.array(_random_walk(radius, 128, 3), np.uint64)
    probes = np.repeat(values, 2)
    blocks = np.tile([0, 1], 128)
    probe_indices, lanes = find_lanes_within_radius(
        to_bit_planes(values),
        probes,
        blocks,
        np.full(256, 2**64 - 1, np.uint64),
        radius,
    )
    pairs = zip(
        probes[probe_indices].tolist(),
        values[64 * blocks[probe_indices] + lanes].tolist(),
    )
    assert sorted(pairs) == _pairs_within_radius(values.tolist(), radius)


def test_splitting_skewed_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", 70)
    dense_values = random.Random(1).sample(range(2**15), 500)
    values = list(
        {value - 2**63 for value in _random_walk(2, 500, 3)} | set(dense_values)
    )
    edges = build_fingerprint_edges(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint"), 2
    ).collect()
    assert _connected_components(values, edges) == _connected_components(
        values, _pairs_within_radius(values, 2)
    )


def test_document_components_match_reference(spark, variants, either_join):
    rows, expected, _ = variants
    assert Counter(
        map(tuple, find_near_duplicates(make_documents(spark, rows)).collect())
    ) == Counter(expected)
    assert (
        len(
            {
                value
                for doc_id, value, component_id in expected
                if component_id == 30_000
            }
        )
        > 10
    )


def test_dedup_keeps_exactly_one_row_per_component(spark, variants):
    rows, expected, components = variants
    component_by_row = {
        row: (components[int(value, 16)], component_id)
        for row, (_, value, component_id) in zip(rows, expected)
    }
    deduplicated = collect_documents(drop_near_duplicates(make_documents(spark, rows)))
    assert Counter(
        (component_by_row[row][0], row[0]) for row in deduplicated
    ) == Counter(set(component_by_row.values()))


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
