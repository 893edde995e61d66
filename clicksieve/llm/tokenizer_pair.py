"""A byte-level and a SentencePiece tokenizer, and task-local alignment of their tokens."""

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from clicksieve.llm.arrays import (
    get_string_buffers,
    list_array,
    list_lengths,
    lengths_to_offsets,
    string_array,
    struct_array,
)
from clicksieve.llm.galloping import TokenPairs, intersect_token_spans
from clicksieve.llm.pieces import SPACE_MARKER

DEFAULT_BYTE_LEVEL_MODEL = "byte_bpe_50k.json"

# When an aligner's cache exceeds this size, the least frequently used half is evicted.
MAX_REMEMBERED_BYTES = 24 << 20

# Bytes that a byte-level vocabulary maps to themselves. The rest are remapped to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_REMAPPED_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=256)
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]
_SPACE = ord(" ")


class _ByteLevelTokenizer:
    """Tokenizer A. Special token strings are encoded as ordinary text."""

    def __init__(self, model_json: str) -> None:
        self._model = tokenizers.Tokenizer.from_str(model_json)
        self._model.encode_special_tokens = True
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        if (
            not isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "tokenizer A must be byte-level, with the standard split into words"
            )
        tokens = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        self.spellings = pa.array(
            [
                token.translate(_REMAPPED_BYTES).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, segments: Sequence[str]) -> pa.ListArray:
        encoded = self._model.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        segment_indices = np.array(encoded.word_ids, np.int64)
        return list_array(
            np.array(encoded.ids, np.int32),
            np.bincount(segment_indices, minlength=len(segments)),
        )


class _SentencePieceTokenizer:
    """Tokenizer B. The model adds its own leading space to each text."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        token_bytes = [
            self._spell(token_id) for token_id in range(self._model.get_piece_size())
        ]
        preserves_spaces = (
            self._model.normalize("a  ").replace(SPACE_MARKER, " ") == " a  "
        )
        if not preserves_spaces or any(map(re.compile(rb"[^ ] ").search, token_bytes)):
            raise ValueError(
                "tokenizer B must add a space, keep all others, and join none to the word before it"
            )
        self.spellings = pa.array(token_bytes)

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self._model.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def encode(self, segments: Sequence[str]) -> pa.ListArray:
        encoded = self._model.encode(
            [segment[1:] for segment in segments], num_threads=1
        )
        return pa.array(
            [ids or [self._model.piece_to_id(SPACE_MARKER)] for ids in encoded],
            pa.list_(pa.int32()),
        )


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of two tokenizer files (a few megabytes), held in memory so executors need no local copies."""

    byte_level: str
    pieces: bytes

    @classmethod
    def load(cls, byte_level_path: str, sentencepiece_path: str) -> "TokenizerPair":
        """Load and validate a byte-level BPE JSON file (tokenizer A) and a SentencePiece model (tokenizer B)."""
        pair = cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )
        SegmentAligner(pair)
        return pair


def split_segments(texts: pa.Array) -> pa.ListArray:
    """Prepend a space to each text and split it before every space that follows a non-whitespace character.

    In both tokenizers, no token crosses such a boundary or depends on text beyond it. An empty text has no segments.
    """
    data, offsets = get_string_buffers(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    )
    spaces = np.flatnonzero(data == _SPACE)
    suffixes = data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            (data[spaces - 1] > _SPACE) & ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
        ]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return list_array(
        string_array(data, np.diff(boundaries)),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def _format_groups(a_ids: pa.Array, b_ids: pa.Array, groups: TokenPairs) -> pa.Array:
    formatted_ids = [
        pc.binary_join(
            list_array(ids.cast(pa.string()), np.diff(last_indices, prepend=-1)), ","
        )
        for ids, last_indices in ((a_ids, groups.a), (b_ids, groups.b))
    ]
    return pc.binary_join(
        list_array(pc.binary_join_element_wise(*formatted_ids, "|"), groups.per_text),
        ";",
    )


class SegmentAligner:
    """Tokenizes and aligns segments. Results are cached because most segments are frequently repeated words."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._sides = _ByteLevelTokenizer(pair.byte_level), _SentencePieceTokenizer(
            pair.pieces
        )
        self._known = self._align(pa.array([" "]))
        self._uses = np.zeros(1, np.int64)

    def look_up(self, segments: pa.Array) -> tuple[pa.RecordBatch, pa.Array]:
        """Return a table of aligned segments and the row index of each input segment.

        Each row has ``a_ids``, ``b_ids``, ``groups``, ``links`` and ``notation``, with positions relative to the start
        of the segment. A row has no tokens unless both tokenizations decode to exactly that segment.
        """
        while len(self._known) > 1 and self._known.nbytes > MAX_REMEMBERED_BYTES:
            most_used = np.argsort(self._uses, kind="stable")[len(self._uses) // 2 :]
            self._known, self._uses = self._known.take(most_used), self._uses[most_used]
        dict_encoded = pa.concat_arrays(
            [self._known["segment"], segments]
        ).dictionary_encode()
        row_indices = dict_encoded.indices[len(self._known) :]
        uncached = dict_encoded.dictionary[len(self._known) :]
        if len(uncached):
            self._known = pa.concat_batches([self._known, self._align(uncached)])
        self._uses = np.pad(self._uses, (0, len(uncached))) + np.bincount(
            row_indices.to_numpy(), minlength=len(self._known)
        )
        return self._known, row_indices

    def _encode(self, segments: pa.Array) -> list[pa.ListArray]:
        texts, is_lossless = segments.to_pylist(), np.ones(len(segments), bool)
        encoded = [tokenizer.encode(texts) for tokenizer in self._sides]
        for tokenizer, ids in zip(self._sides, encoded):
            decoded = pc.binary_join(
                list_array(tokenizer.spellings.take(ids.values), list_lengths(ids)), b""
            )
            is_lossless &= pc.equal(decoded, segments.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        return [
            list_array(
                ids.filter(is_lossless).flatten(), list_lengths(ids) * is_lossless
            )
            for ids in encoded
        ]

    def _align(self, segments: pa.Array) -> pa.RecordBatch:
        a_ids, b_ids = encoded = self._encode(segments)
        ends_and_counts = (
            (
                np.cumsum(
                    pc.binary_length(tokenizer.spellings).take(ids.values).to_numpy(),
                    dtype=np.int64,
                ),
                list_lengths(ids),
            )
            for tokenizer, ids in zip(self._sides, encoded)
        )
        groups, links = intersect_token_spans(*itertools.chain(*ends_and_counts))

        def to_relative_positions(pairs: TokenPairs) -> pa.ListArray:
            positions = {
                name: (
                    indices
                    - np.repeat(
                        lengths_to_offsets(list_lengths(ids))[:-1], pairs.per_text
                    )
                ).astype(np.int32)
                for name, indices, ids in (("a", pairs.a, a_ids), ("b", pairs.b, b_ids))
            }
            return list_array(struct_array(**positions), pairs.per_text)

        return pa.record_batch(
            {
                "segment": segments,
                "a_ids": a_ids,
                "b_ids": b_ids,
                "groups": to_relative_positions(groups),
                "links": to_relative_positions(links),
                "notation": _format_groups(a_ids.values, b_ids.values, groups),
            }
        )
