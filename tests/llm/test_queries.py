"""Tests for the output that the queries build from their underlying operators."""

import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clicksieve.llm import (
    licenses,
    mixing,
    queries,
    queries_sql,
    substring_dedup,
    tokenizing,
    toxicity,
)
from clicksieve.llm.pieces import Vocabulary, default_model_path
from tests.llm.corpora import SCHEMA, make_documents, random_text
from tests.support import assert_same_rows, run_sql


def _folder(path, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, path / "documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.top_collocations, queries_sql.TOP_COLLOCATIONS),
    ],
    ids=["copies", "neighbors", "collocations"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    assert_same_rows(query(spark, small_dir), run_sql(statement, small_dir))


def test_license_report_counts_tracked_phrases_in_suppressed_matches(spark, tmp_path):
    # Synthetic notices.
    rows = [
        (1, "Photos: CC BY-NC-SA. Code under the\nMIT License; cc by nc"),
        (2, None),
        (3, "All rights reserved."),
    ]
    assert sorted(queries.license_report(spark, _folder(tmp_path, rows)).collect()) == [
        (1, 13, 3, 1, 10, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.9),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 3, 0, None, None, "", "all-rights-reserved", 0.5),
    ]


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark, tmp_path):
    rows = [
        (1, random_text(1, 300), "Z"),
        (2, random_text(2, 100), "a"),
        (3, random_text(3, 10), "é"),
        (4, random_text(4, 420), None),
    ]
    mixed_df = queries.source_mix(spark, _folder(tmp_path, rows)).drop(
        "source", "pieces"
    )
    assert sorted(mixed_df.collect()) == [
        (1, 300, 300, 250.0, 250),
        (2, 100, 100, 300.0, 300),
        (3, 10, 10, 30.0, 30),
        (4, 420, 420, 250.0, 250),
    ]


def test_equal_size_documents_are_sharded_evenly(spark, tmp_path):
    sharded_df = queries.balanced_shards(
        spark, _folder(tmp_path, [(doc_id, "é") for doc_id in range(48)])
    )
    checksum = zlib.crc32("é".encode())
    assert sorted(sharded_df.collect()) == [
        (n, 10, checksum, "bytes", n // 2, n % 2, None) for n in range(48)
    ]


def test_archived_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    pages = {
        "page_id": [5, 3, 9, 8],
        "url": ["http://a.example", None, "", "x y"],
        "html": ["é", "é", "", None],
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    accent_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("é", "")
    )
    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == [
        (3, 2, accent_digest, "response", None),
        (5, 2, accent_digest, "revisit", 3),
        (8, 0, empty_digest, "response", None),
        (9, 0, empty_digest, "revisit", 8),
    ]


def test_tracked_phrases_match_literally_while_scan_normalizes_punctuation(
    spark, tmp_path
):
    # Synthetic notice.
    rows = [(1, "GPLv3+ or under the “MIT License”")]
    assert queries.license_report(spark, _folder(tmp_path, rows)).drop(
        "score"
    ).collect() == [(1, 6, 0, None, None, "", "gpl-3-or-later,mit")]


def test_dropout_tokens_decode_to_original_text(spark, tmp_path):
    rows = list(enumerate([random_text(1, 50), "é😀"]))
    decode = sentencepiece.SentencePieceProcessor(
        model_file=default_model_path()
    ).decode
    encoded_df = queries.dropout_tokens(spark, _folder(tmp_path, rows))
    assert (
        sorted((row.doc_id, decode(row.token_ids)) for row in encoded_df.collect())
        == rows
    )
    assert (
        tokenizing.decode_tokens(
            encoded_df.limit(0), Vocabulary.load(default_model_path())
        ).collect()
        == []
    )


def test_near_duplicate_component_id_is_min_doc_id(spark, tmp_path):
    rows = [
        (4, random_text(1, 3000)),
        (2, random_text(1, 3000) + " more"),
        (3, random_text(2, 3000)),
        (9, None),
        (8, " "),
    ]
    groups = queries.near_duplicate_groups(spark, _folder(tmp_path, rows)).collect()
    assert {row.doc_id: row.component_id for row in groups} == {
        4: 2,
        2: 2,
        3: 3,
        9: 8,
        8: 8,
    }


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: tokenizing.encode_documents(
            df, Vocabulary.load(default_model_path())
        ),
        lambda df: toxicity.score_toxicity(
            df, toxicity.ToxicityModel(np.array([1]), np.ones(1), -1.0)
        ),
        lambda df: mixing.select_blocks(
            df, F.col("source"), F.lit(9), F.col("doc_id"), queries.DEFAULT_MIX_CONFIG
        ),
        licenses.scan_licenses,
        lambda df: substring_dedup.remove_repeats(df, queries.REPEAT_WINDOW),
    ],
    ids=["tokens", "toxicity", "mixing", "licenses", "repeats"],
)
def test_output_columns_overwrite_conflicting_input_columns(spark, operator):
    df = make_documents(spark, [(1, "cc by nc. " * 20, "a")])
    expected_df = operator(df)
    conflicting_columns = {
        name: F.lit("taken") for name in expected_df.columns if name not in df.columns
    }
    assert (
        conflicting_columns
        and operator(df.withColumns(conflicting_columns)).first().asDict()
        == expected_df.first().asDict()
    )
