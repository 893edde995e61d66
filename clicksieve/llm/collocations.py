"""Collocation extraction: find phrases that occur far more often than their word frequencies would predict.

Texts are chunked by :mod:`prefix-free parsing <.prefix_free>`, and the chunks are deduplicated into a frequency
dictionary. Phrases are then counted once per distinct chunk, so duplicates and boilerplate add no counting work.
All counts are exact. Both aggregations combine on the map side and the scoring join is salted, which prevents skew
from frequent words, lines or languages.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.arrays import coalesce_batches
from clicksieve.llm.prefix_free import (
    PHRASE_BLOCKS_SCHEMA,
    count_chunk_phrases,
    parse_chunks,
)
from clicksieve.llm.rows import freeing_shuffles, get_shuffle_partitions
from clicksieve.llm.text import apply_in_slices, limit_arrow_batch_size, text_or_empty
from clicksieve.operators.joins import salted_join
from clicksieve.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# Dictionary bytes counted per batch, using about 30x as much memory. Larger batches pre-aggregate more phrases.
COUNT_BATCH_BYTES = 3 << 20
# Target bytes of input text per aggregation task. Once MAX_PARTITIONS is reached, Spark's aggregation spills to disk.
BUCKET_TEXT_BYTES = 6 << 20
MAX_PARTITIONS = 200_000

# Fan-in of the multi-stage top-k: each stage reduces the number of buckets by this factor.
HEATS_PER_HEAT = 32


def build_chunk_dictionary(
    documents: DataFrame, overlap: int, modulus: int
) -> DataFrame:
    """Return each distinct ``chunk`` per ``lang`` with its ``frequency`` across all parsed texts."""
    limit_arrow_batch_size(documents)
    text = F.make_valid_utf8(text_or_empty())
    chunks = apply_in_slices(
        lambda texts: parse_chunks(texts, overlap, modulus), "array<string>", text
    )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    parsed = documents.select(language.alias("lang"), F.explode(chunks).alias("chunk"))
    return parsed.groupBy("lang", "chunk").agg(F.count("*").alias("frequency"))


def count_phrases(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, modulus: int = 16
) -> DataFrame:
    """Count phrases of up to ``max_words`` words per language, keeping those with at least ``min_count`` occurrences.

    Returns ``lang``, ``phrase``, ``words`` and ``count``. Overlapping occurrences are all counted, and the empty phrase
    holds the language's total word count. About one in ``modulus`` words starts a chunk; this setting does not affect
    the result. Texts are preprocessed as in :func:`find_collocations`.
    """
    if max_words < 2 or min(min_count, modulus) < 1:
        raise ValueError(
            "max_words must be at least 2; min_count and modulus must be positive"
        )
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = min(
        max(
            get_shuffle_partitions(documents), math.ceil(text_bytes / BUCKET_TEXT_BYTES)
        ),
        MAX_PARTITIONS,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, COUNT_BATCH_BYTES):
            yield count_chunk_phrases(batch, max_words - 1, num_buckets)
        pa.default_memory_pool().release_unused()

    blocks = build_chunk_dictionary(documents, max_words - 1, modulus).mapInArrow(
        count_partition, PHRASE_BLOCKS_SCHEMA
    )
    exploded = blocks.repartitionById(num_buckets, "bucket").select(
        "*", F.posexplode(F.split("phrases", "\n"))
    )
    grouped = exploded.groupBy(
        "bucket",
        F.expr("languages[language_nos[pos]] AS lang"),
        F.col("col").alias("phrase"),
    )
    totals = grouped.agg(F.expr("sum(coalesce(get(counts, pos), 1)) AS count")).filter(
        F.col("count") >= min_count
    )
    return totals.select(
        "lang",
        "phrase",
        F.regexp_count("phrase", F.lit("[^ ]+")).alias("words"),
        "count",
    )


def split_score(whole: Column, left: Column, right: Column) -> Column:
    """Compute ``floor(SCORE_SCALE * whole * whole / (left * right))``. The result is exact for counts below 10**16."""
    whole, left, right = (
        count.cast("decimal(19, 0)") for count in (whole, left, right)
    )
    return F.call_function("div", whole * whole * SCORE_SCALE, left * right)


def _find_weakest_splits(counts: DataFrame, max_words: int) -> DataFrame:
    """Return each multi-word phrase's count ``a`` and the ``l``, ``r`` and ``score`` of its lowest-scoring split."""
    # A positive span selects a prefix of that many words; a negative span selects a suffix.
    spans = "explode(array_remove(sequence(1 - words, words - 1), 0)) AS span"
    parts = counts.filter("words > 1").selectExpr(
        "lang", "phrase", "words", "count AS a", spans
    )
    parts = parts.withColumns(
        {
            "part": F.expr("substring_index(phrase, ' ', span)"),
            "spread": F.hash("phrase"),
        }
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "count")
    joined = salted_join(parts, part_counts, ["lang", "part"], ["spread"], "inner")

    agg_exprs, splits = [F.max("a").alias("a")], []
    for split in range(1, max_words):
        for name, span in ((f"l{split}", split), (f"r{split}", split - F.col("words"))):
            agg_exprs.append(
                F.max(F.when(F.col("span") == span, F.col("count"))).alias(name)
            )
        left = F.col(f"l{split}")
        right = F.col(f"r{split}")
        score = split_score(F.col("a"), left, right).alias("score")
        splits.append(
            F.when(
                left.isNotNull(),
                F.struct(score, F.lit(split), left.alias("l"), right.alias("r")),
            )
        )
    weakest = (
        joined.groupBy("lang", "phrase")
        .agg(*agg_exprs)
        .withColumn("weakest", F.array_min(F.array(*splits)))
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _max_extension_counts(counts: DataFrame) -> DataFrame:
    """Per phrase, return the highest count of a ``longer`` phrase containing it. One-word extensions suffice."""
    subphrases = "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"
    nested = counts.filter("words > 2").selectExpr(
        "lang", f"explode({subphrases}) AS phrase", "count"
    )
    return nested.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def _top_phrases_per_language(scored: DataFrame, max_rows: int, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, in stages so no task sorts a whole language."""
    sort_cols = F.desc("score"), F.desc("a"), "phrase"
    num_buckets = math.ceil(max(max_rows, 1) / top)
    while True:
        num_buckets = math.ceil(num_buckets / HEATS_PER_HEAT)
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        ).orderBy(*sort_cols)
        scored = scored.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
        if num_buckets == 1:
            return scored


def find_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang`` with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lowercased (ASCII only), split into segments at punctuation and line breaks, and split into words at
    spaces and tabs. A candidate has 2 to ``max_words`` words and occurs ``a >= min_count`` times within segments. Its
    score is the lowest :func:`split_score` of its two-way splits, taking the first on a tie; ``l`` and ``r`` are the
    counts of that split's parts. A candidate is dropped if a longer phrase containing it has at least
    ``nested_percent`` percent of its count. ``n`` is the language's total word count. Score ties are broken by higher
    count, then by UTF-8 order.

    Null texts are treated as empty, null languages become ``und``, and invalid UTF-8 bytes become U+FFFD. Long texts
    are not truncated, and duplicate rows are counted separately. Only ``text`` and ``lang`` are read. Empty input
    returns no rows.
    """
    if top < 1:
        raise ValueError("top must be positive")
    with freeing_shuffles(documents):
        counts = materialize(count_phrases(documents, max_words, min_count))
    scored = _find_weakest_splits(counts, max_words).join(
        _max_extension_counts(counts), ["lang", "phrase"], "left"
    )
    non_nested = scored.filter(
        F.col("longer").isNull() | (100 * F.col("longer") < nested_percent * F.col("a"))
    )
    word_totals = counts.filter("words = 0").selectExpr("lang", "count AS n")
    ranked = _top_phrases_per_language(non_nested, counts.count(), top).join(
        word_totals, "lang"
    )
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )
