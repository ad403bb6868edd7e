"""Load a SentencePiece vocabulary and represent it as a lookup table of pieces."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_PIECE_TABLE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float64(),
        "split": pa.int32(),
        "low": pa.float64(),
        "high": pa.float64(),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``pieces`` maps each piece, with ``SPACE_MARK`` as a space, to its id and score.

    Out-of-vocabulary characters fall back to the ``byte_ids`` of their UTF-8 bytes, and ``control_ids`` decode to an
    empty string. Scores are log probabilities summed along a path or, if ``by_merges`` is set, BPE merge priorities.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int]
    control_ids: Sequence[int] = ()
    by_merges: bool = False

    @cached_property
    def table(self) -> pa.Table:
        """A lookup table with one row for each piece that can appear in an encoding.

        A BPE piece is formed by merging its first ``split`` characters with the rest. No symbol crosses the split until
        that merge is applied, so the prefix before the split is merged as if the text ended there. The merge applies if
        the left part is a separate symbol at that point, which can be determined from the last piece of the prefix.
        BPE pieces are scored so that those allowing the merge fall in the range ``[low, high)``, and so that each piece
        scores higher than its right part.
        """
        if not self.by_merges:
            rows = [
                {"piece": piece, "id": piece_id, "score": score}
                for piece, (piece_id, score) in self.pieces.items()
            ]
            return pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA)
        scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        ranks = {
            piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
        }
        rows = [
            row | {"id": self.pieces[row["piece"]][0]} for row in _merge_rows(ranks)
        ]
        return pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA)

    @cached_property
    def joined_bytes(self) -> np.ndarray:
        """A mask of byte pairs that can occur inside a piece or character. Other pairs are always token boundaries."""
        mask = np.zeros((256, 256), bool)
        for pair in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            mask[pair] = True
        mask[:, 0x80:0xC0] = True
        return mask

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The decoded bytes of each token, indexed by id."""
        surface_by_id = {
            piece_id: piece.encode() for piece, (piece_id, _) in self.pieces.items()
        }
        surface_by_id |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(self.byte_ids)
        }
        surface_by_id |= dict.fromkeys(self.control_ids, b"")
        return [
            surface_by_id.get(piece_id, UNKNOWN_SURFACE.encode())
            for piece_id in range(max(surface_by_id) + 1)
        ]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file, by default from the directory in the ``TOKENIZER_DIR`` environment variable.

    The model must have byte fallback and must not normalize text, apart from adding a leading space.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    probe = " ﬁ  A\tb "
    if (
        not all(map(model.is_byte, byte_ids))
        or model.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}"
    ):
        raise ValueError(
            f"{path} normalises texts or lacks byte fallback, so it can't encode them without loss."
        )
    ids = range(model.vocab_size())
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): (
            piece_id,
            model.get_score(piece_id),
        )
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_token_checks)
    }
    is_bpe = all(score.is_integer() for _, score in pieces.values())
    return PieceModel(pieces, byte_ids, list(filter(model.is_control, ids)), is_bpe)


class _Merge(NamedTuple):
    """The final BPE merge of a piece: the length of its left part, and the effective rank at which it is applied."""

    split: int
    rank: int


def _last_merge(piece: str, ranks: Mapping[str, int]) -> _Merge | None:
    """Return the final BPE merge of ``piece``, which is context-independent, or None if the piece is unreachable."""
    symbols, merge = list(piece), _Merge(0, 0)
    while len(symbols) > 1:
        candidates = [
            (ranks[pair], i)
            for i, pair in enumerate(map("".join, pairwise(symbols)))
            if pair in ranks
        ]
        if not candidates:
            return None
        rank, i = min(candidates)
        merge = _Merge(len(symbols[0]), max(merge.rank, rank))
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return merge


def _merge_rows(ranks: Mapping[str, int]) -> Iterator[dict]:
    """Yield BPE piece table rows, scored by preorder position in a tree where a piece's parent is its right part.

    Children are visited in descending merge rank, so the pieces in which a symbol stays unmerged past a given rank
    form a contiguous range directly after it. Merges of equal rank are applied left to right.
    """
    merges = {piece: merge for piece in ranks if (merge := _last_merge(piece, ranks))}

    def sort_key(piece: str) -> tuple:
        if len(piece) == 1:
            return (piece,)
        return *sort_key(piece[merges[piece].split :]), -merges[piece].rank, piece

    keys = sorted(map(sort_key, merges))
    for position, (*_, piece) in enumerate(keys):
        row, (split, rank) = {"piece": piece, "score": position}, merges[piece]
        if split:
            left_key = sort_key(piece[:split])
            row |= {
                "split": split,
                "low": bisect_left(keys, left_key),
                "high": bisect_left(keys, (*left_key, -rank)),
            }
        yield row
