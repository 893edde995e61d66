"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Dropout exposes a model to many segmentations of the same words. It is derived from a hash of the seed, document,
position and merge, so task retries produce the same tokens and a new seed produces data for a new epoch.
Encoding and decoding are narrow projections: nothing is shuffled, and only the vocabulary is broadcast.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.random import DEFAULT_SEED, random_bits
from clicksieve.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from clicksieve.llm.merge_agenda import ABSORBED, Symbols
from clicksieve.llm.pieces import Vocabulary
from clicksieve.llm.rows import pack_rows, unpack_rows
from clicksieve.llm.text import apply_in_slices, limit_arrow_batch_size, text_or_empty

# Merge queues use about 100 bytes per character, so longer texts are processed in chunks of roughly this size.
CHUNK_CHARACTERS = 1 << 20

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def _apply_byte_fallback(
    vocabulary: Vocabulary, ids: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged tokens and their positions, with out-of-vocabulary characters encoded as byte tokens."""
    positions = np.flatnonzero(ids != ABSORBED)
    tokens = ids[positions]
    oov_code_points = code_points[positions[tokens < 0]]
    repeats = np.ones(len(tokens), np.int64)
    repeats[tokens < 0] += np.searchsorted(
        _UTF8_LENGTH_THRESHOLDS, oov_code_points, "right"
    )
    tokens = np.repeat(tokens, repeats)
    tokens[tokens < 0] = vocabulary.byte_ids[
        np.frombuffer(oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return tokens, np.repeat(positions, repeats)


def _find_chunk_boundaries(
    vocabulary: Vocabulary, code_points: np.ndarray
) -> Iterator[int]:
    """Yield a boundary about every ``CHUNK_CHARACTERS``. No merge crosses it, so splitting there changes no token."""
    for offset in range(CHUNK_CHARACTERS, len(code_points), CHUNK_CHARACTERS):
        window = code_points[offset - 1 : offset + CHUNK_CHARACTERS]
        yield from (
            offset + np.flatnonzero(~vocabulary.may_join(window[:-1], window[1:]))[:1]
        ).tolist()


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, keys: pa.Array, dropout: float
) -> pa.Array:
    prefixed_texts = [
        " " + text if text and vocabulary.adds_space else text
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
    all_code_points = np.frombuffer(
        "".join(prefixed_texts).encode("utf-32-le"), np.uint32
    )
    token_chunks = []
    token_counts = np.zeros(len(texts), np.int64)
    for start, stop in itertools.pairwise(
        [0, *_find_chunk_boundaries(vocabulary, all_code_points), len(all_code_points)]
    ):
        code_points = all_code_points[start:stop]
        local_offsets = np.clip(offsets, start, stop) - start
        lengths = np.diff(local_offsets)
        positions = expand_ranges(np.maximum(start - offsets[:-1], 0), lengths).view(
            np.uint64
        )
        position_keys = (
            np.repeat(keys.to_numpy().view(np.uint64), lengths)
            + positions * GOLDEN_GAMMA
        )

        is_segment_start = np.ones(len(code_points), bool)
        is_segment_start[1:] = ~vocabulary.may_join(code_points[:-1], code_points[1:])
        is_segment_start[local_offsets[:-1][lengths > 0]] = True
        symbols = Symbols(
            vocabulary, vocabulary.character_ids[code_points], position_keys, dropout
        )
        symbols.merge_segments(np.flatnonzero(is_segment_start))

        tokens, token_positions = _apply_byte_fallback(
            vocabulary, symbols.ids, code_points
        )
        token_chunks.append(tokens)
        token_counts += np.diff(np.searchsorted(token_positions, local_offsets))
    return list_array(np.concatenate(token_chunks), token_counts)


def _decode(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy().astype(np.int64)
    starts = vocabulary.spelling_offsets.take(ids, mode="clip")
    lengths = vocabulary.spelling_offsets.take(ids + 1, mode="clip") - starts
    text_bytes = vocabulary.spellings[expand_ranges(starts, lengths)].tobytes()
    offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
    ].tolist()
    prefix = b" " * vocabulary.adds_space
    texts = (
        text_bytes[start:stop].removeprefix(prefix)
        for start, stop in zip(offsets, offsets[1:])
    )
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _broadcast_vocabulary(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[], Vocabulary]:
    """Broadcast a vocabulary as plain arrays, so executors can deserialize it without this package."""
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return lambda: Vocabulary(**broadcast_fields.value)


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the tokens decode to exactly the original text).

    Each candidate merge is skipped with probability ``dropout``. At zero the ids match SentencePiece's, except that
    a literal U+2581 is encoded as bytes, because it would otherwise decode to a space. Null and empty texts have no
    tokens, and long texts are not truncated. Rows with the same text and id (including a null id) get the same
    tokens. Existing columns with an output column's name are overwritten. Empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    limit_arrow_batch_size(documents)
    get_vocabulary = _broadcast_vocabulary(documents, vocabulary)

    def encode_and_verify(texts: pa.Array, keys: pa.Array) -> pa.Array:
        token_ids = _encode(get_vocabulary(), texts, keys, dropout)
        return struct_array(
            token_ids=token_ids,
            returned=pc.equal(_decode(get_vocabulary(), token_ids), texts),
        )

    inputs = F.make_valid_utf8(text_or_empty()), random_bits(seed, "doc_id", "text")
    encoded = apply_in_slices(
        encode_and_verify, "token_ids array<int>, returned boolean", *inputs
    )
    encoded_df = pack_rows(
        documents, encoded=encoded, valid=F.is_valid_utf8(text_or_empty())
    ).select("*", "encoded.*")
    output_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "lossless": F.col("returned") & F.col("valid"),
    }
    return unpack_rows(
        encoded_df.withColumns(output_columns), "token_ids", *output_columns
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Null lists and null, special or out-of-vocabulary ids decode to the empty string. Invalid UTF-8 sequences become
    U+FFFD. Empty input gives empty output.
    """
    limit_arrow_batch_size(df)
    get_vocabulary = _broadcast_vocabulary(df, vocabulary)
    text = apply_in_slices(
        lambda token_ids: _decode(get_vocabulary(), token_ids),
        "string",
        F.col("token_ids"),
    )
    return df.withColumn("text", text)
