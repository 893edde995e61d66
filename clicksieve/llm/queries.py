"""Queries that run each corpus operator on the tables in a data directory, using the corpus pipeline's settings."""

import itertools
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import (
    alignment,
    collocations,
    exact_dedup,
    extraction,
    knn_join,
    licenses,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from clicksieve.llm.license_rules import Rule
from clicksieve.llm.pieces import Vocabulary, default_model_path
from clicksieve.llm.text import text_or_empty, word_count
from clicksieve.llm.tokenizer_pair import DEFAULT_BYTE_LEVEL_MODEL, TokenizerPair
from clicksieve.llm.tokenizing import encode_documents
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize, create_scratch_folder, scratch_scope
from clicksieve.sources.tables import require_columns, table_path

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
REPEAT_WINDOW = 20
MERGE_DROPOUT = 0.1
NUM_SHARDS = 24
QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBORS = 5

# Fixed placeholder, since the pages table has no capture timestamp.
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)

# Every match of these phrases is reported, even when a longer signature takes precedence.
TRACKED_PHRASE_RULES = (
    Rule("mit", ("mit",), "under the mit license", 0.9),
    Rule("apache-2", ("apache",), "apache license version 2", 0.9),
    Rule("cc-by-nc", ("nc",), "cc by nc", 0.9),
)


def cycling_weights(sources: Sequence[mixing.Source]) -> mixing.Weights:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return dict(zip(sources, itertools.cycle((1, 2, 3))))


DEFAULT_MIX_CONFIG = mixing.MixConfig(
    cycling_weights, share=1.0, max_epochs=3, block_tokens=256, shards=NUM_SHARDS
)


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns from a Parquet table in ``data_dir``, validating that they exist."""
    df = spark.read.parquet(
        files.require_path(spark, table_path(data_dir, table), f"table {table}")
    )
    require_columns(df, columns, table)
    return df.select(*columns)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", "doc_id", "text")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "pages", "page_id", "url", "html")


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% of document IDs by checksum."""
    train_labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic").filter(
        ~_is_holdout()
    )
    return toxicity.train_toxicity(_read_texts(spark, data_dir), train_labels)


def tokenize(documents: DataFrame) -> DataFrame:
    """Tokenize documents with the default model and BPE dropout.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless`` for each row.
    """
    vocabulary = Vocabulary.load(default_model_path())
    return encode_documents(
        documents.select("doc_id", "text"), vocabulary, MERGE_DROPOUT
    ).drop("text")


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs with BPE dropout and flag whether the text round-trips."""
    return tokenize(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "offending"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with source weights cycling through 1, 2, 3."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text", "source")
    size = word_count(text_or_empty()).alias("size")
    key = mixing.mix_sort_key().alias("key")
    doc_sizes = materialize(documents.select("doc_id", "source", size, key))
    selected = mixing.select_blocks(
        doc_sizes, F.col("source"), F.col("size"), F.col("key"), DEFAULT_MIX_CONFIG
    )
    return selected.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    embeddings = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id",
        knn_join.quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("vector"),
    )
    return knn_join.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBORS,
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and the count and positions of tracked phrase matches."""
    tracked_matches = licenses.scan_licenses(
        _read_texts(spark, data_dir), TRACKED_PHRASE_RULES, licenses.literal_words
    )
    base_columns = "n_words AS literal_words", "matches AS base", "score AS base_score"
    scanned = licenses.scan_licenses(
        tracked_matches.selectExpr("doc_id", "text", *base_columns)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        F.col("literal_words").alias("n_words"),
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "licenses")).alias("labels"),
        F.greatest("score", "base_score").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID among its near duplicates."""
    return simhash.find_near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with the same text, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(
        _read_texts(spark, data_dir), keep_largest=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus; return each document's removed word count and remaining text hash."""
    deduplicated = substring_dedup.remove_repeats(
        _read_texts(spark, data_dir), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are contiguous ``doc_id`` ranges of roughly equal byte size."""
    size = sharding.stored_size().alias("size")
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    doc_sizes = materialize(
        _read_texts(spark, data_dir).select("doc_id", size, checksum)
    )
    assignments = sharding.assign_shards(
        doc_sizes, F.col("size"), ["doc_id", "text_crc32"], NUM_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to whole-file gzip WARC archives, normalize them, and read each record back through the index."""
    records = warc.mark_revisits(_read_pages(spark, data_dir), min_revisit_bytes=0)
    seekable_dir = create_scratch_folder(spark, "warc")
    with scratch_scope():
        monolithic_dir = create_scratch_folder(spark, "monolithic-warc")
        warc.write_archives(records, monolithic_dir, CAPTURED_AT, level=1)
        if (
            failure := warc.normalize_archives(spark, monolithic_dir, seekable_dir)
            .filter("error IS NOT NULL")
            .first()
        ):
            raise RuntimeError(f"{failure.archive}: {failure.error}")
    loaded_records = warc.read_records(
        warc.read_index(spark, seekable_dir), seekable_dir
    )
    return loaded_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score."""
    return collocations.find_collocations(
        read_columns(spark, data_dir, "documents", "text", "lang")
    )


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the default tokenizers and report each document's alignment counts, link frequencies and group digest."""
    tokenizers = TokenizerPair.load(
        default_model_path(DEFAULT_BYTE_LEVEL_MODEL), default_model_path()
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links"
    aligned = alignment.align_tokens(
        _read_texts(spark, data_dir), tokenizers, [*count_columns, "notation", "pairs"]
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    materialized = files.write_table(
        aligned.select("doc_id", *count_columns, "pairs", digest),
        create_scratch_folder(spark, "alignment"),
    )
    scored = alignment.score_links(
        materialized, materialize(alignment.count_pairs(materialized))
    )
    return scored.select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, locating it by consensus across pages from the same host."""
    extracted = extraction.extract_main_text(_read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
