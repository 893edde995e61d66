"""Test that collocations match brute-force n-gram counts regardless of chunk boundaries."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import zip_longest

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicksieve.llm import collocations
from clicksieve.llm.collocations import (
    build_chunk_dictionary,
    split_score,
    find_collocations,
)
from clicksieve.llm.prefix_free import count_chunk_phrases, parse_chunks
from tests.llm.corpora import make_documents, random_text

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _reference_counts(texts, max_words):
    counts = Counter()
    for segment in re.split(
        "[.,;:!?\n-\r]", "\n".join(texts).translate(ASCII_LOWERCASE_TABLE)
    ):
        words = re.findall("[^ \t]+", segment)
        for start in range(len(words)):
            counts.update(
                tuple(words[start:stop])
                for stop in range(start, min(start + max_words, len(words)) + 1)
            )
    return counts


def _reference_collocations(rows, max_words, min_count, top_k):
    texts_by_language = defaultdict(list)
    expected = []
    for _, text, language in rows:
        texts_by_language["und" if language is None else language].append(text or "")
    for language, texts in texts_by_language.items():
        freq = _reference_counts(texts, max_words)
        candidates = [
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        ]
        subphrases = (
            (w, w[i:j])
            for w in candidates
            for i in range(len(w))
            for j in range(i + 2, len(w) + 1)
        )
        nested = {
            sub
            for phrase, sub in subphrases
            if sub != phrase and 100 * freq[phrase] >= 50 * freq[sub]
        }
        scored_rows = []
        for words in set(candidates) - nested:
            score, k = min(
                (10**6 * freq[words] ** 2 // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            scored_rows.append(
                (
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    freq[()],
                    score,
                )
            )
        scored_rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [
            (language, rank, *row)
            for rank, row in enumerate(scored_rows[:top_k], start=1)
        ]
    return sorted(expected)


def _make_documents_with_lang(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("chunk", "phrase", "count", "rank", "score"), F.lit("taken")
    )
    return (
        make_documents(spark, rows)
        .withColumnRenamed("source", "lang")
        .withColumns(conflicting_columns)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abAé    \t.\r", max_size=60), min_size=1, max_size=6),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_weighted_chunk_counts_match_full_text_counts(texts, overlap, modulus):
    chunks = Counter(
        parse_chunks(pa.array(texts * 2), overlap, modulus).flatten().to_pylist()
    )
    assert not any(
        chunk != other and other.startswith(chunk)
        for chunk in chunks
        for other in chunks
    )
    actual = Counter()
    if chunks:
        dictionary = pa.record_batch(
            {
                "lang": ["x"] * len(chunks),
                "chunk": [*chunks],
                "frequency": [*chunks.values()],
            }
        )
        for block in count_chunk_phrases(dictionary, overlap, buckets=3).to_pylist():
            actual.update(
                dict(
                    zip_longest(
                        block["phrases"].split("\n"), block["counts"], fillvalue=1
                    )
                )
            )
    assert actual == {
        " ".join(words): count
        for words, count in _reference_counts(texts * 2, overlap + 1).items()
    }


def test_shared_passage_is_deduplicated_at_any_offset(spark):
    passage = random_text(0, 2000)
    rows = [
        (n, f"{random_text(n, n)} {passage} {random_text(-n, 7)}", "en")
        for n in range(1, 41)
    ]
    chunks = build_chunk_dictionary(
        _make_documents_with_lang(spark, rows), overlap=2, modulus=16
    ).collect()
    assert sum(len(row.chunk) for row in chunks if row.frequency == 40) > 0.9 * len(
        passage
    )


@pytest.mark.parametrize("max_words, min_count, top", [(3, 10, 2000), (5, 2, 7)])
def test_collocations_match_brute_force(
    spark, corpus, monkeypatch, max_words, min_count, top
):
    monkeypatch.setattr(collocations, "HEATS_PER_HEAT", 20)
    rng = random.Random(1)
    ties = [
        (n, "￿ b. 😀 c. É d. x x x x; " + random_text(n, 30, vocabulary=4), "und")
        for n in range(12)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "", None])) for doc_id, text, _ in corpus
    ] + ties
    result_df = find_collocations(
        _make_documents_with_lang(spark, rows), max_words, min_count, top=top
    )
    assert sorted(result_df.collect()) == _reference_collocations(
        rows, max_words, min_count, top
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    left_count = 10**15 + 2
    right_count = 10**15 + 1
    assert (
        spark.range(1)
        .select(split_score(F.lit(phrase_count), F.lit(left_count), F.lit(right_count)))
        .first()[0]
        == 999_999
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .\t", "en")]], ids=["no_rows", "no_words"]
)
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert find_collocations(_make_documents_with_lang(spark, rows)).collect() == []
