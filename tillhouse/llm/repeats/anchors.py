"""Minimizer sampling, which guarantees that identical windows select the same anchor.

Each window selects an anchor, a substring of just over half its length, based only on its own
content. Adjacent windows usually select the same one. The scheme is the mod-minimizer of Groot
Koerkamp and Pibiri (WABI 2024), which yields an anchor every 14 bytes for 50-byte windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.ragged import RaggedArray, run_start_mask
from tillhouse.llm.words import GOLDEN_RATIO_64, sliding_uint64, mix64

MAX_WINDOW = 100_000

_BLOCK_WINDOWS = 1 << 14
_POSITION_MASK = np.uint64((1 << 18) - 1)


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows that share an anchor.

    Segment `i` covers `widths[i]` windows of text `rows[i]`, starting at position `starts[i]`.
    """

    rows: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    anchors: np.ndarray


class Windows:
    """Sliding windows of `length` symbols. Positions are offsets into the concatenated texts."""

    def __init__(self, texts: RaggedArray, length: int):
        self.texts, self.length = texts, length
        if texts.values.dtype == np.uint8 and length >= 3 * 8:
            self._stride = 8
            self._grams = sliding_uint64(texts.values)
        else:
            self._stride = 1
            self._grams = texts.values.astype(np.uint64, copy=False)
        self.choices = (length - self._stride + 1) // 2
        self.anchor_length = length - self.choices + 1

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the substring of `length` symbols at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [
            *range(0, length - self._stride, self._stride),
            length - self._stride,
        ]:
            hashes = mix64(hashes + self._grams[offset:][starts])
        return hashes

    def segments(self) -> Segments:
        """Partition each text's windows, in order, into segments that share an anchor."""
        texts = self.texts
        anchors = self._anchors()
        start_limits = np.maximum(texts.offsets[1:] - self.length + 1, texts.starts)
        is_boundary = np.append(run_start_mask(anchors), True)
        for text_bounds in (texts.starts, start_limits):
            is_boundary[np.minimum(text_bounds, len(anchors))] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        widths = np.diff(boundaries)
        rows = texts.row_at(boundaries[:-1])
        valid = starts < start_limits[rows]
        return Segments(
            rows[valid], starts[valid], widths[valid], anchors[starts[valid]]
        )

    def _anchors(self) -> np.ndarray:
        anchors = np.arange(max(len(self._grams) - self.length + 1, 0), dtype=np.int32)
        span = 2 * self.choices
        positions = np.arange(_BLOCK_WINDOWS + span, dtype=np.uint64)
        for start in range(0, len(anchors), _BLOCK_WINDOWS):
            block = anchors[start : start + _BLOCK_WINDOWS]
            ranks = self._grams[start : start + len(block) + span - 1] * GOLDEN_RATIO_64
            ranks &= ~_POSITION_MASK
            ranks |= positions[: len(ranks)]
            min_positions = _sliding_minimum(ranks, span) & _POSITION_MASK
            offsets = (min_positions - positions[: len(block)]).astype(np.int32)
            block += offsets - np.int32(self.choices) * (offsets >= self.choices)
        return anchors


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
