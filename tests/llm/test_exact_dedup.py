"""Test tree-merge deduplication against a dict-based reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicksieve.llm import exact_dedup
from clicksieve.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from clicksieve.llm.rows import row_key
from tests.llm.corpora import make_documents, collect_documents


def _normalize_text(text):
    return (text or "").encode().lower()


def _reference_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[_normalize_text(text)].append(doc_id)
    return Counter(
        (doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for keep_id in [
            select_id((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id in ids
    )


def test_groups_duplicates_with_hot_key_and_edge_cases(spark, corpus, either_join):
    rows = corpus + [(20_000 + i, "The SAME text", "a") for i in range(150)]
    result_df = find_exact_duplicates(make_documents(spark, rows, 7), keep_largest=True)
    assert Counter(map(tuple, result_df.collect())) == _reference_dedup(rows, max)


def test_deep_binary_tree_keeps_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "NODE_ENTRIES", 100)
    rows = [(doc_id, f"text {doc_id % 1100}") for doc_id in range(3000)]
    result_df = find_exact_duplicates(make_documents(spark, rows, 11), fan_in=2)
    assert Counter(map(tuple, result_df.collect())) == _reference_dedup(rows, min)


def test_keeps_exactly_one_row_per_text(spark, corpus, either_join):
    actual = collect_documents(
        drop_exact_duplicates(make_documents(spark, corpus), keep_largest=True)
    )
    assert set(actual) <= set(corpus)
    expected = {
        (keep_id, digest) for _, keep_id, _, _, digest in _reference_dedup(corpus, max)
    }
    assert Counter(
        (doc_id, hashlib.sha256(_normalize_text(text)).hexdigest())
        for doc_id, text, _ in actual
    ) == Counter(expected)


def test_merge_detects_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(bytes(32)))
    with pytest.raises(Exception, match="DigestCollisionError"):
        find_exact_duplicates(
            make_documents(spark, [(1, "a"), (2, "b"), (3, "c")]), compare_texts=False
        )


def test_text_comparison_detects_digest_collisions(spark):
    df = make_documents(spark, [(1, "a"), (2, "b")])
    single_group_df = df.select(
        row_key().alias("row_key"),
        F.lit(b"x").alias("digest"),
        F.lit(2).alias("group_size"),
    )
    with pytest.raises(DigestCollisionError):
        exact_dedup._verify_group_texts(df, F.col("text"), single_group_df)


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
    assert collect_documents(drop_exact_duplicates(make_documents(spark, []))) == []
