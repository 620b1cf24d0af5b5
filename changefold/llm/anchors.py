"""Content-defined chunking of texts into spans, so that identical passages are split the same way.

A *window* is a fixed-length substring. Each window selects an *anchor*, a slightly shorter substring of itself,
by mod-sampling (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). Identical windows select identical anchors,
and adjacent windows usually share one. A *span* is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from changefold.llm.arrays import find_runs
from changefold.llm.screening import FingerprintEntries
from changefold.llm.texts import HASH_MULTIPLIER, TextBlock

MIN_WINDOW_BYTES = 8

_GRAM_BYTES = 4
_GRAM_HASH_MULTIPLIER = np.uint32(HASH_MULTIPLIER >> 32)
_SPAN_CODE_RADIX = 256
_WINDOWS_PER_BATCH = 2**15


def encode_span[T: (np.ndarray, Column)](
    start: T, n_windows: T, anchor_offset: T | int
) -> T:
    """Pack a span into a single integer that sorts by start position."""
    return (start * _SPAN_CODE_RADIX + n_windows) * _SPAN_CODE_RADIX + anchor_offset


def decode_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``encode_span`` codes into start positions, window counts and anchor offsets."""
    return (
        codes // _SPAN_CODE_RADIX**2,
        codes // _SPAN_CODE_RADIX % _SPAN_CODE_RADIX,
        codes % _SPAN_CODE_RADIX,
    )


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for windows of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if not MIN_WINDOW_BYTES <= self.window <= _WINDOWS_PER_BATCH:
            raise ValueError(
                f"a window must have {MIN_WINDOW_BYTES} to {_WINDOWS_PER_BATCH} bytes"
            )

    @property
    def stride(self) -> int:
        """The maximum number of windows in a span."""
        return min(max(1, (self.window - _GRAM_BYTES + 1) // 5), _SPAN_CODE_RADIX - 1)

    def stretches(self, block: TextBlock) -> FingerprintEntries:
        """Return one entry per span in the block: its anchor's fingerprint, with the span code as the item."""
        anchors = self._anchor_positions(block.data)
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[find_runs(anchors)[0]] = is_boundary[block.bounds] = True
        is_boundary[
            np.maximum(block.bounds[1:] - self.window + 1, block.bounds[:-1])
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(block.bounds, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + self.window <= block.bounds[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = boundaries[:-1][in_bounds]
        n_windows = np.diff(boundaries)[in_bounds]
        codes = encode_span(
            starts - block.bounds[text_idx], n_windows, anchors[starts] - starts
        )
        return FingerprintEntries(
            text_idx,
            self.fingerprints(block.data, anchors[starts].astype(np.int64)),
            codes,
        )

    def fingerprints(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the anchor at each position."""
        uint64_view = _sliding_int_view(data, np.uint64)
        last_offset = self.window - self.stride + 1 - 8
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, last_offset, 8), last_offset]:
            hashes = (hashes ^ uint64_view[positions + offset]) * HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes

    def _anchor_positions(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum-hash n-gram position, shifted back by as many whole strides as fit in it."""
        n_grams = (self.window - _GRAM_BYTES + 1) // self.stride * self.stride
        anchors = np.empty(max(0, len(data) - self.window + 1), np.uint32)
        positions = np.arange(_WINDOWS_PER_BATCH + n_grams, dtype=np.uint32)
        grams = _sliding_int_view(data, np.uint32)
        for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
            count = min(_WINDOWS_PER_BATCH, len(anchors) - start)
            hashes = grams[start : start + count + n_grams - 1] * _GRAM_HASH_MULTIPLIER
            minima = hashes & 0xFFFF0000 | positions[: len(hashes)]
            width = 1
            while width < n_grams:
                step = min(width, n_grams - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            minima &= 0xFFFF
            anchors[start : start + count] = (
                start
                + minima
                - (minima - positions[:count]) // self.stride * self.stride
            )
        return anchors


def _sliding_int_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a zero-copy view of overlapping ``dtype`` integers, one starting at each byte offset."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=(1,)
    )
