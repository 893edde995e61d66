"""Test token alignment against a reference that tokenizes full texts and scans bytes without galloping search."""

import hashlib
import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicksieve.llm import alignment, queries, tokenizer_pair
from clicksieve.llm.alignment import OUTPUTS, align_tokens
from clicksieve.llm.galloping import galloping_search
from clicksieve.llm.pieces import default_model_path
from clicksieve.llm.tokenizer_pair import (
    DEFAULT_BYTE_LEVEL_MODEL,
    SegmentAligner,
    TokenizerPair,
)
from tests.llm.corpora import EDGE_CASE_ROWS, SCHEMA, make_documents, collect_documents

# Synthetic texts that exercise the tokenizers' edge cases.
EDGE_CASE_TEXTS = [
    "<|endoftext|> <s></s><unk> <0x41>",
    "it's  we'll   'd \n\n x   y   z　 ",
    "語語語😀\x00\x7f" * 300,
    "a" * 5000 + " " * 300,
    "one ▁ spoils all",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load(
        default_model_path(DEFAULT_BYTE_LEVEL_MODEL), default_model_path()
    )


@pytest.fixture(scope="module")
def aligner(pair):
    return SegmentAligner(pair)


@pytest.fixture(scope="module")
def plain_alignment():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        default_model_path(DEFAULT_BYTE_LEVEL_MODEL)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(model_file=default_model_path())

    def token_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(token_to_bytes, b_ids)) != f" {text}".encode():
            text, b_ids = None, []
        encoded = tokenizer_a.encode(
            f" {text}" if text else "", add_special_tokens=False
        )
        a_ids = encoded.ids
        a_index_by_byte = [i for i, token in enumerate(encoded.tokens) for _ in token]
        b_index_by_byte = [
            i for i, token_id in enumerate(b_ids) for _ in token_to_bytes(token_id)
        ]
        links = sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True)))
        groups = [
            (a, b)
            for (a, b), (c, d) in zip(links, [*links[1:], (-1, -1)])
            if a != c and b != d
        ]
        grouped_ids = [
            (a_ids[c + 1 : a + 1], b_ids[d + 1 : b + 1])
            for (c, d), (a, b) in zip([(-1, -1), *groups], groups)
        ]
        pair_counts = sorted(Counter((a_ids[a], b_ids[b]) for a, b in links).items())
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "groups": [{"a": a, "b": b} for a, b in groups],
            "links": [{"a": a, "b": b} for a, b in links],
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
            "notation": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in grouped_ids
            ),
            "pairs": [
                {"a_id": a, "b_id": b, "links": count} for (a, b), count in pair_counts
            ],
        }

    return align


@given(st.lists(st.integers(0, 3000), min_size=1, max_size=300, unique=True), st.data())
def test_galloping_search_matches_binary_search(values, data):
    values = np.sort(values)
    targets = np.array(data.draw(st.lists(st.integers(0, int(values[-1])), min_size=1)))
    expected = np.searchsorted(values, targets)
    cursors = np.array([data.draw(st.integers(0, int(index))) for index in expected])
    assert (
        galloping_search(
            values, cursors, np.full(len(targets), len(values) - 1), targets
        ).tolist()
        == expected.tolist()
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text("    \n\t\x1c\x85\xa0 'stl1.é語▁") | st.text(), min_size=1, max_size=5
    )
)
def test_cached_segment_alignment_matches_full_text_alignment(
    aligner, plain_alignment, texts
):
    assert alignment._align(aligner, OUTPUTS, pa.array(texts)).to_pylist() == list(
        map(plain_alignment, texts)
    )


def test_aligner_evicts_segments_when_cache_exceeds_limit(aligner, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "MAX_REMEMBERED_BYTES", 1000)
    aligner.look_up(pa.array([f" word{i}" for i in range(100)]))
    table, indices = aligner.look_up(pa.array([" word7", " other", " word7"]))
    assert len(table) < 15 and table["segment"].take(indices).to_pylist() == [
        " word7",
        " other",
        " word7",
    ]


def test_edge_case_rows_preserve_columns_and_include_all_outputs(
    spark, pair, plain_alignment
):
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 10_000] + [
        (1, text, "a") for text in EDGE_CASE_TEXTS
    ]
    aligned_df = align_tokens(
        make_documents(spark, rows).withColumn("links", F.lit("taken")), pair
    )
    assert Counter(collect_documents(aligned_df.drop(*OUTPUTS))) == Counter(rows)
    for row in aligned_df.select("text", *OUTPUTS).toArrow().to_pylist():
        assert row == {"text": row["text"], **plain_alignment(row["text"])}


@pytest.mark.parametrize(
    "broadcast_pairs", [alignment.MAX_BROADCAST_PAIRS, 50], ids=["broadcast", "joined"]
)
def test_report_matches_brute_force(
    spark, corpus, plain_alignment, tmp_path, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    pq.write_table(
        pa.table(list(zip(*corpus)), schema=SCHEMA), tmp_path / "documents.parquet"
    )
    alignments = [plain_alignment(text) for _, text, _ in corpus]
    counts = Counter(
        (p["a_id"], p["b_id"]) for result in alignments for p in result["pairs"]
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    expected = [
        (
            doc_id,
            *(result[name] for name in ("n_a", "n_b", "n_groups", "n_links")),
            sum(
                p["links"]
                for p in result["pairs"]
                if counts[p["a_id"], p["b_id"]] == max_counts[p["a_id"]]
            ),
            sum(p["links"] * counts[p["a_id"], p["b_id"]] for p in result["pairs"]),
            result["notation"]
            and hashlib.sha256(result["notation"].encode()).hexdigest(),
        )
        for (doc_id, _, _), result in zip(corpus, alignments)
    ]
    assert Counter(
        queries.token_alignment_report(spark, str(tmp_path)).collect()
    ) == Counter(expected)


def test_empty_table_returns_empty_report(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert queries.token_alignment_report(spark, str(tmp_path)).collect() == []


def test_rejects_non_byte_level_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(default_model_path(DEFAULT_BYTE_LEVEL_MODEL)).read_text("utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(tmp_path / "other.json", default_model_path())
