"""Simple-8b word-aligned integer encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector that determines how many values its 60-bit payload holds, starting at the
lowest bits. The last selector is an escape for a single value too wide for the payload, which is stored separately.
Values are packed in word-aligned blocks, so any range of blocks can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from changefold.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# (values per word, bits per value), indexed by selector.
LAYOUTS = (
    (120, 0),
    (60, 1),
    (30, 2),
    (20, 3),
    (15, 4),
    (12, 5),
    (10, 6),
    (8, 7),
    (7, 8),
    (6, 10),
    (5, 12),
    (4, 15),
    (3, 20),
    (2, 30),
    (1, 60),
)
ESCAPE = len(LAYOUTS)

_PAYLOAD_BITS = np.uint64(60)
_COUNTS = np.array([count for count, _ in LAYOUTS] + [1])


@dataclass(frozen=True)
class PackedValues:
    """Simple-8b encoded values. Block i is ``words[block_offsets[i]:block_offsets[i + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray) -> PackedValues:
    """Encode unsigned integers, greedily packing as many as possible into each word."""
    best_selectors = _best_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, (count, bits) in enumerate(LAYOUTS):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        shifted = values[starts[indices] + slots].astype(np.uint64) << (
            slots * bits
        ).astype(np.uint64)
        words[indices] |= np.bitwise_or.reduce(shifted, axis=0)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    block_offsets = np.searchsorted(
        starts, np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    )
    return PackedValues(words, block_offsets, values[starts[escaped]].astype(np.uint64))


def unpack(packed: PackedValues, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_VALUES
    offsets = packed.block_offsets[
        first_block : None if stop is None else -(-stop // BLOCK_VALUES) + 1
    ]
    words = packed.words[offsets[0] : offsets[-1]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    bounds = lengths_to_offsets(_COUNTS[selectors])
    values = np.empty(bounds[-1], np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        values[bounds[indices] + slots] = (
            words[indices] >> (slots * bits).astype(np.uint64)
        ) & np.uint64(2**bits - 1)
    escaped = np.flatnonzero(selectors == ESCAPE)
    values[bounds[escaped]] = packed.escapes[words[escaped].astype(np.uint32)]
    n_skipped = first_block * BLOCK_VALUES
    return values[start - n_skipped : None if stop is None else stop - n_skipped]


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    selectors = np.full(len(values), ESCAPE, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    rolling_max, window = values, 1
    for count, bits in reversed(LAYOUTS):
        if count > window:
            rolling_max = np.maximum(
                rolling_max[: window - count], rolling_max[count - window :]
            )
            window = count
        fits = (rolling_max < 2**bits) & (
            remaining_in_block[: len(rolling_max)] >= count
        )
        if not fits.any():
            break
        # If a layout fits, all wider layouts also fit, so each match decrements the selector by one.
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value. The scan is vectorized across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
