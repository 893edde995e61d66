"""Sentence splitting and hashed word features for a text column, vectorized over the UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.arrays import lengths_to_offsets, run_start_mask, mix64

# Prefixes of these byte lengths are features alongside the whole word, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_IS_TERMINATOR_BYTE = bytes(byte in b".!?\n" for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _word_byte_mask(joined: bytes) -> np.ndarray:
    """Return a mask of word bytes. All non-ASCII characters count except Latin-1 symbols and general punctuation."""
    data = np.frombuffer(joined, np.uint8)
    is_word = np.frombuffer(joined.translate(_IS_WORD_BYTE), bool).copy()
    symbols = np.flatnonzero(data == 0xC2)
    e2_offsets = np.flatnonzero(data == 0xE2)
    punctuation = e2_offsets[data[e2_offsets + 1] == 0x80]
    is_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return is_word


@dataclass(frozen=True)
class Sentences:
    """A batch of lowercased, newline-joined texts with their word and sentence boundaries.

    A sentence has at least one word, and ends at a newline or at ``.``, ``!`` or ``?`` followed by whitespace.
    """

    joined: bytes
    text_starts: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    sentence_of_word: np.ndarray
    text_of_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into words and sentences. The texts must be non-null, valid UTF-8."""
        lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in lowercased])
        joined = b"\n".join([b"", *lowercased, bytes(8)])
        data = np.frombuffer(joined, np.uint8)
        is_word = _word_byte_mask(joined)
        starts, ends = (
            (1 + np.flatnonzero(is_word[1:] != is_word[:-1])).reshape(-1, 2).T
        )
        terminators = np.flatnonzero(
            np.frombuffer(joined.translate(_IS_TERMINATOR_BYTE), bool)
        )
        terminators = terminators[
            (data[terminators] == ord("\n")) | (data[terminators + 1] <= ord(" "))
        ]
        is_sentence_start = run_start_mask(np.searchsorted(terminators, starts))
        text_of_sentence = (
            np.searchsorted(text_starts, starts[is_sentence_start], "right") - 1
        )
        return cls(
            joined,
            text_starts,
            starts,
            ends,
            np.cumsum(is_sentence_start) - 1,
            text_of_sentence,
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit feature and the word index of each word or stem occurrence. Whole words come first."""
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        lengths = self.word_ends - self.word_starts
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        prefixes = uint64_view[self.word_starts] & byte_masks
        suffixes = (
            uint64_view[np.maximum(self.word_starts, self.word_ends - 8)] & byte_masks
        )
        features = [mix64(prefixes ^ mix64(suffixes + lengths.view(np.uint64)))]
        word_indices = [np.arange(len(lengths))]
        for size in STEM_BYTES:
            word_indices.append(np.flatnonzero(lengths > size))
            features.append(prefixes[word_indices[-1]] & _LOW_BYTE_MASKS[size])
        return np.concatenate(features).view(np.int64), np.concatenate(word_indices)

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sentence's first word and the end of its last, as character offsets in its text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.joined, np.uint8) >> 6 == 0b10
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.text_starts[self.text_of_sentence[sentence_indices]],
                self.word_starts[
                    np.searchsorted(self.sentence_of_word, sentence_indices)
                ],
                self.word_ends[
                    np.searchsorted(self.sentence_of_word, sentence_indices, "right")
                    - 1
                ],
            )
        )
        return start - text_start, end - text_start
