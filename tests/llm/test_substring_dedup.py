"""Tests for recompression-based substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import pytest
import xxhash

from clicksieve.llm import queries, substring_dedup, text
from clicksieve.llm.recompression import find_symbols, hash_words
from clicksieve.llm.substring_dedup import remove_repeats
from tests.llm.corpora import make_documents, random_text
from tests.support import read_records


def _reference_dedup(rows, window):
    """Return a Counter of each row's (doc ID, deduplicated text, original word count, removed word positions)."""

    def sort_key(document):
        doc_id, text_bytes = document
        return (
            doc_id is None,
            doc_id or 0,
            xxhash.xxh64_intdigest(text_bytes, 42) ^ 2**63,
        )

    rows = [(doc_id, (doc_text or "").encode()) for doc_id, doc_text, *_ in rows]
    seen, results = set(), {}
    for document in sorted(set(rows), key=sort_key):
        words, removed = document[1].split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).decode()
        results[document] = document[0], kept_text, len(words), frozenset(removed)
    return Counter(results[document] for document in rows)


def _run_dedup(spark, rows, window):
    results = Counter()
    for row in remove_repeats(make_documents(spark, rows), window).collect():
        removed = frozenset(
            pos for start, length in row.removed for pos in range(start, start + length)
        )
        assert row.n_removed == len(removed)
        results[row.doc_id, row.kept_text, row.n_words, removed] += 1
    return results


def _make_overlapping_texts(seed, window):
    """Generate small-vocabulary texts with runs, periodic repeats and roughly window-sized slices of one passage."""
    rng = random.Random(seed)
    passage = random_text(seed, 30 * window).split()

    def make_segment():
        start = rng.randrange(len(passage))
        length = rng.choice([window - 1, window, window + 1, 5 * window])
        pattern = random_text(rng.randrange(5), rng.randint(1, 4), 3).split()
        filler = random_text(
            rng.random(), rng.randrange(2 * window), rng.choice([2, 3, 5000])
        ).split()
        return rng.choice(
            [
                passage[start : start + length],
                pattern * rng.randrange(2 * window),
                filler,
                filler,
            ]
        )

    return [
        (doc_id, " ".join(word for _ in range(6) for word in make_segment()))
        for doc_id in rng.sample(range(999), 200)
    ]


def test_repeated_passages_matches_reference(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            num_words,
            len(removed),
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )
        for doc_id, kept_text, num_words, removed in _reference_dedup(rows, 20)
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, medium_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows_and_high_frequency_passage(spark, corpus):
    rows = corpus + [
        (500 + i, f"{random_text(100 + i, 30)}\n{random_text(9, 90)} end")
        for i in range(300)
    ]
    assert _run_dedup(spark, rows, 20) == _reference_dedup(rows, 20)


@pytest.mark.parametrize("window", [1, 8, 20, 50])
def test_handles_runs_periodic_text_and_repeats_near_window_size(
    spark, monkeypatch, window
):
    monkeypatch.setattr(text, "SLICE_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "SEND_ENTRIES", 200)
    rows = _make_overlapping_texts(window, window)
    assert _run_dedup(spark, rows, window) == _reference_dedup(rows, window)


def test_handles_many_buckets_per_partition(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "MAX_PARTITIONS", 3)
    rows = _make_overlapping_texts(3, 20)
    assert _run_dedup(spark, rows, 20) == _reference_dedup(rows, 20)


def test_deduplicates_single_windows_that_occur_exactly_twice(spark):
    rows = []
    for case in range(1, 400):
        shared_text, pattern = (
            random_text(case, 20),
            random_text(1000 + case, 1 + case % 12).split(),
        )
        rows += [
            (
                3 * case + i,
                f"{random_text(2000 + 2 * case + i, case % 9)} {shared_text} end{i}",
            )
            for i in (0, 1)
        ]
        rows.append((3 * case + 2, " ".join((pattern * 21)[: 20 + len(pattern)])))
    assert _run_dedup(spark, rows, 20) == _reference_dedup(rows, 20)


def test_interior_symbols_are_independent_of_surrounding_text():
    texts = [
        f"{random_text(seed, 7 * seed)} {random_text(0, 2000)} {random_text(-seed - 9, 11)}".encode()
        for seed in (1, 2)
    ]
    (anchors, _, left_symbols), (_, _, right_symbols) = (
        find_symbols(*hash_words([text_bytes]), 20) for text_bytes in texts
    )
    shared_names = set(map(bytes, left_symbols.names)) & set(
        map(bytes, right_symbols.names)
    )
    assert len(shared_names) > len(left_symbols.names) / 2
    assert len(anchors.first) < 2000 / 3


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert _run_dedup(spark, rows, 20) == _reference_dedup(rows, 20)
