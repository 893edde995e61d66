"""Prefix-free parsing of word sequences (Boucher et al., 2019) and phrase counting over the resulting chunks.

Text is split into segments at phrase delimiters. A window of ``overlap`` words whose hash is a multiple of ``modulus``
is a *trigger*. A chunk spans from the start of one trigger to the end of the next, or to the segment boundary.
Chunking is therefore content-defined: a passage yields the same chunks wherever it occurs. Adjacent chunks share a
trigger, so every phrase of up to ``overlap + 1`` words is contained in a chunk.

Within a chunk, each word is followed by a space, or by a newline if it ends its segment.
"""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.arrays import (
    expand_ranges,
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    string_array,
    segment_sums,
)

# Characters that end a segment. Phrases never span them.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

# Each hash bucket's phrases are packed into one newline-delimited string, which shuffles far less data than one row
# per phrase. `language_nos` holds each phrase's index into the row's `languages`. `counts` covers only the leading
# phrases; the rest have an implicit count of 1.
PHRASE_BLOCKS_SCHEMA = "bucket int, phrases string, languages array<string>, language_nos array<int>, counts array<bigint>"

_SPACE, _END = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def _hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a cheap hash of each word. Used only for chunking and bucketing, so collisions do not affect counts."""
    return np.add.reduceat(_BYTE_HASHES[data], starts)


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word bytes in chunk format, the word offsets (including the end), and each word's text index."""
    raw, text_offsets = get_string_buffers(pc.binary_join_element_wise(texts, "", "\n"))
    data = np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = (data != _SPACE) & (data != _END)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    in_word[stops] = True
    word_bytes = data[in_word]
    word_offsets = lengths_to_offsets(stops - starts + 1)
    segment_ids = np.searchsorted(np.flatnonzero(data == _END), starts)
    word_bytes[word_offsets[1:] - 1] = np.where(
        np.diff(segment_ids, append=-1) == 0, _SPACE, _END
    )
    return word_bytes, word_offsets, np.searchsorted(text_offsets, starts, "right") - 1


def parse_chunks(texts: pa.Array, overlap: int, modulus: int) -> pa.ListArray:
    """Split each text into an ordered list of chunks, lowercasing ASCII letters."""
    word_bytes, word_offsets, text_indices = _normalize_words(texts)
    hashes = _hash_words(word_bytes, word_offsets[:-1])
    is_segment_end = word_bytes[word_offsets[1:] - 1] == _END
    is_segment_start = np.roll(is_segment_end, 1)
    window_hashes = np.zeros_like(hashes)
    is_interior = ~is_segment_start
    for offset in range(overlap):
        window_hashes = mix64(window_hashes + np.roll(hashes, -offset))
        is_interior &= ~np.roll(is_segment_end, -offset)
    starts = np.flatnonzero(
        is_segment_start | (is_interior & (window_hashes % modulus == 0))
    )
    stops = np.append(starts, len(hashes))[1:]
    stops += overlap * ~is_segment_end[stops - 1]
    lengths = word_offsets[stops] - word_offsets[starts]
    chunks = string_array(
        word_bytes[expand_ranges(word_offsets[starts], lengths)], lengths
    )
    return list_array(chunks, np.bincount(text_indices[starts], minlength=len(texts)))


def _iter_phrase_counts(
    chunk_batch: pa.RecordBatch, language_ids: np.ndarray, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per phrase length: distinct (``language``, ``phrase``) pairs with their ``hash`` and ``count``."""
    data, chunk_offsets = get_string_buffers(chunk_batch["chunk"])
    is_separator = (data == _SPACE) | (data == _END)
    separator_positions = np.flatnonzero(is_separator)
    word_lengths = np.diff(separator_positions, prepend=-1) - 1
    words = string_array(data[~is_separator], word_lengths).dictionary_encode()
    word_ids, (vocab_bytes, vocab_offsets) = (
        words.indices.to_numpy(),
        get_string_buffers(words.dictionary),
    )
    word_hashes = _hash_words(vocab_bytes, vocab_offsets[:-1])

    chunk_word_offsets = np.searchsorted(separator_positions, chunk_offsets)
    starts_per_chunk = np.diff(chunk_word_offsets) - overlap * (
        data[chunk_offsets[1:] - 1] == _SPACE
    )
    starts, chunk_ids = expand_ranges(
        chunk_word_offsets[:-1], starts_per_chunk
    ), np.repeat(np.arange(len(starts_per_chunk)), starts_per_chunk)
    phrase_ids = language_ids[chunk_ids]
    frequencies = chunk_batch["frequency"].to_numpy()
    for length in range(overlap + 2):
        if length:
            in_bounds = starts + length <= chunk_word_offsets[chunk_ids + 1]
            starts, chunk_ids = starts[in_bounds], chunk_ids[in_bounds]
            phrase_ids = (
                phrase_ids[in_bounds] * len(word_hashes) + word_ids[starts + length - 1]
            )
        phrase_ids, unique_keys = pd.factorize(phrase_ids)
        counts, representatives = np.zeros((2, len(unique_keys)), np.int64)
        np.add.at(counts, phrase_ids, frequencies[chunk_ids])
        representatives[phrase_ids] = np.arange(len(phrase_ids))

        word_ids_by_position = [
            word_ids[starts[representatives] + offset] for offset in range(length)
        ]
        hashes = np.zeros(len(unique_keys), np.uint64)
        for ids in word_ids_by_position:
            hashes = mix64(hashes + word_hashes[ids])
        phrase_words = [words.dictionary.take(ids) for ids in word_ids_by_position] or [
            pa.repeat("", len(unique_keys))
        ]
        phrases = pc.binary_join_element_wise(*phrase_words, " ")
        phrase_languages = language_ids[chunk_ids[representatives]]
        yield pa.record_batch(
            {
                "language": phrase_languages,
                "phrase": phrases,
                "hash": hashes,
                "count": counts,
            }
        )


def count_chunk_phrases(
    chunk_batch: pa.RecordBatch, overlap: int, buckets: int
) -> pa.RecordBatch:
    """Count phrases of up to ``overlap + 1`` words in a batch with columns ``lang``, ``chunk`` and ``frequency``.

    Occurrences are weighted by chunk frequency. Those starting in a trailing trigger are counted in the next chunk,
    which begins with the same words. The empty phrase is counted once per word. The output follows
    :data:`PHRASE_BLOCKS_SCHEMA`.
    """
    languages = chunk_batch["lang"].dictionary_encode()
    phrase_counts = pa.concat_batches(
        list(_iter_phrase_counts(chunk_batch, languages.indices.to_numpy(), overlap))
    )
    hashes, language_ids, counts = (
        phrase_counts[name].to_numpy() for name in ("hash", "language", "count")
    )
    bucket_ids = (hashes % buckets).astype(np.int32)
    order = np.lexsort([language_ids, counts == 1, bucket_ids])
    bucket_ids = bucket_ids[order]
    language_ids = language_ids[order]
    counts = counts[order]

    unique_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    is_run_start = run_start_mask(bucket_ids, language_ids)
    runs_per_bucket = segment_sums(is_run_start, bucket_sizes)
    language_indices = (
        np.cumsum(is_run_start)
        - 1
        - np.repeat(lengths_to_offsets(runs_per_bucket)[:-1], bucket_sizes)
    )
    return pa.record_batch(
        {
            "bucket": unique_buckets,
            "phrases": pc.binary_join(
                list_array(phrase_counts["phrase"].take(order), bucket_sizes), "\n"
            ),
            "languages": list_array(
                languages.dictionary.take(language_ids[is_run_start]), runs_per_bucket
            ),
            "language_nos": list_array(language_indices.astype(np.int32), bucket_sizes),
            "counts": list_array(
                counts[counts > 1], segment_sums(counts > 1, bucket_sizes)
            ),
        }
    )
