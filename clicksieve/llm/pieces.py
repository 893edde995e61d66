"""The vocabulary of a SentencePiece merge model as arrays, which tasks can look whole columns up in."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece

from clicksieve.llm.arrays import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# How SentencePiece writes a space inside a piece.
SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000


def default_model_path(name: str = DEFAULT_MODEL) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and merges of a model; a few megabytes, whatever the corpus.

    A merge is a pair of pieces that spell a third one. ``merges`` numbers the pairs, as ``left * size + right``;
    ``merged`` is the piece that a merge makes, and ``rank`` its place in the order of falling scores.
    """

    size: int
    adds_space: bool
    character_ids: np.ndarray
    byte_ids: np.ndarray
    merges: pd.Index
    merged: np.ndarray
    rank: np.ndarray
    neighbors: pd.Index
    spellings: np.ndarray
    spelling_offsets: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a model file. It must have byte fallback and leave texts unnormalized, or decoding could lose text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        sample = "ﬁ  Á\t"
        normalized = model.normalize(sample).replace(SPACE_MARKER, " ")
        if (
            not all(map(model.is_byte, byte_ids))
            or normalized.removeprefix(" ") != sample
        ):
            raise ValueError(
                f"{path} is not lossless: it normalizes texts or lacks byte fallback"
            )

        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        ordinary = [
            number
            for number in range(size)
            if not any(is_kind(number) for is_kind in special)
        ]
        ids = {
            model.id_to_piece(number).replace(SPACE_MARKER, " "): number
            for number in ordinary
        }
        character_ids = np.full(_NUM_CODE_POINTS, -1, np.int32)
        spellings = [b""] * size
        for byte, number in enumerate(byte_ids):
            spellings[number] = bytes([byte])
        merges, neighbors = {}, set()
        for piece, number in ids.items():
            spellings[number] = piece.encode()
            if len(piece) == 1:
                character_ids[ord(piece)] = number
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    merges[ids[piece[:cut]] * size + ids[piece[cut:]]] = number
                    neighbors.add(
                        ord(piece[cut - 1]) * _NUM_CODE_POINTS + ord(piece[cut])
                    )
        _, rank = np.unique(
            [-model.get_score(number) for number in merges.values()],
            return_inverse=True,
        )
        return cls(
            size=size,
            adds_space=normalized != sample,
            character_ids=character_ids,
            byte_ids=np.array(byte_ids, np.int32),
            merges=pd.Index(list(merges), dtype=np.int64),
            merged=np.array(list(merges.values()), np.int32),
            rank=rank,
            neighbors=pd.Index(sorted(neighbors), dtype=np.int64),
            spellings=np.frombuffer(b"".join(spellings), np.uint8),
            spelling_offsets=lengths_to_offsets(
                [len(spelling) for spelling in spellings]
            ),
        )

    def find_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the merge of each pair of pieces, or -1."""
        return self.merges.get_indexer(left.astype(np.int64) * self.size + right)

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether any merge closes the gap between two code points."""
        return (
            self.neighbors.get_indexer(left.astype(np.int64) * _NUM_CODE_POINTS + right)
            >= 0
        )
