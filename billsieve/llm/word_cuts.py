"""Split texts into words of bounded length, only at token boundaries so that the encoding is unchanged."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billsieve.llm.piece_model import PieceModel

_PAIR_CACHE_SIZE = 1 << 16


class WordSplitter:
    """Splits text between any two bytes that are never adjacent in a vocabulary piece (in prose, at every space).

    A run such as ``------`` or ``ababab`` has no such split point, so its lattice would grow with its length. Runs
    longer than ``max_chars`` characters are therefore scanned once for piece boundaries and split at some of them.
    """

    def __init__(self, model: PieceModel, max_chars: int = 64):
        self._joined = model.joined_bytes
        self._by_merges = model.by_merges
        self._scores = {piece: score for piece, (_, score) in model.pieces.items()}
        self._longest = max(map(len, model.pieces))
        self._max_chars = max(max_chars, self._longest)

    def cut(self, texts: pa.BinaryArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split UTF-8 texts and return a flat array of words along with the word count of each text."""
        content = b"".join(texts.to_pylist())
        data = np.frombuffer(content, np.uint8)
        text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(word_offsets) > self._max_chars):
            start, end = word_offsets[word_idx : word_idx + 2]
            char_offsets = start + np.flatnonzero(data[start:end] & 0xC0 != 0x80)
            if len(char_offsets) > self._max_chars:
                is_boundary[
                    char_offsets[list(self._inner_cuts(content[start:end].decode()))]
                ] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        return words, np.diff(np.searchsorted(word_offsets, text_offsets)).astype(
            np.int32
        )

    def _inner_cuts(self, run: str) -> Iterator[int]:
        """Yield, in reverse order, the fewest piece boundaries that keep each chunk of a run within ``max_chars``."""
        last_sizes = self._last_piece_sizes(run)
        boundary = chunk_end = len(run)
        while boundary:
            if chunk_end - boundary + last_sizes[boundary] > self._max_chars:
                chunk_end = boundary
                yield boundary
            boundary -= last_sizes[boundary]

    def _last_piece_sizes(self, run: str) -> array:
        """Return, for each prefix of a run, the length of the last piece in its best segmentation."""
        is_valid_pair = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        sizes = array("H", [0])
        best_scores = array("d", [0.0])
        for end in range(1, len(run) + 1):
            starts = [
                start
                for start in range(max(end - self._longest, 0), end)
                if run[start:end] in self._scores
            ]
            if self._by_merges:
                valid_starts = (
                    start
                    for start in starts
                    if is_valid_pair(run[start - sizes[start] : start], run[start:end])
                )
                best_start = next(valid_starts, end - 1)
            else:
                path_scores = {
                    start: best_scores[start] + self._scores[run[start:end]]
                    for start in starts
                } or {end - 1: 0.0}
                best_start = max(path_scores, key=path_scores.get)
                best_scores.append(path_scores[best_start])
            sizes.append(end - best_start)
        return sizes

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields exactly these two pieces. ``left`` may be empty."""
        pieces = list(left + right)
        while len(pieces) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(pieces)
            ]
            if max(scores) == -math.inf:
                break
            merge_idx = scores.index(max(scores))
            pieces[merge_idx : merge_idx + 2] = [
                pieces[merge_idx] + pieces[merge_idx + 1]
            ]
        return pieces == ([left, right] if left else [right])
