"""Split texts into passages and extract character, word and repetition features."""

from __future__ import annotations

import string

import numpy as np

from changefold.llm.arrays import lengths_to_offsets, parent_indices
from changefold.llm.texts import HASH_MULTIPLIER, NON_WHITESPACE_PATTERN, TextBlock

PASSAGE_BYTES = 512

# ASCII character classes. All other ASCII forms one extra class, and non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "'\"():;-/",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) if byte < 128 else 0,
    )
    for byte in range(256)
)
# Lower bin edges for word length and for the number of times a word bigram occurs within its text.
_LENGTH_BINS = (2, 3, 4, 5, 7, 9, 12, 16, 24, 48)
_REPEAT_BINS = (2, 3, 5, 9, 17)
_WORD_BUCKETS = 64

N_FEATURES = (
    _N_CHAR_CLASSES**2
    + len(_LENGTH_BINS)
    + 1
    + len(_REPEAT_BINS)
    + 1
    + _WORD_BUCKETS
    + 2
)


def passage_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``N_FEATURES`` per passage, and the row offsets of each text.

    Each text is split into equal passages of about ``PASSAGE_BYTES``; an empty text yields one empty passage.
    """
    text_lengths = np.diff(block.bounds)
    n_passages = np.maximum(1, (text_lengths + PASSAGE_BYTES // 2) // PASSAGE_BYTES)
    text_idx = parent_indices(n_passages)
    offsets = lengths_to_offsets(n_passages)
    starts = (
        block.bounds[text_idx]
        + (np.arange(offsets[-1]) - offsets[text_idx])
        * text_lengths[text_idx]
        // n_passages[text_idx]
    )
    lengths = np.diff(starts, append=len(block.data))

    char_classes = np.frombuffer(
        block.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    prev_classes = np.roll(char_classes, 1)
    prev_classes[block.bounds[:-1][text_lengths > 0]] = _BYTE_TO_CHAR_CLASS[ord("\n")]

    words = block.words(NON_WHITESPACE_PATTERN)
    hashes = words.hashes()
    n_words = np.diff(
        np.searchsorted(words.first_bytes, starts), append=len(words.codes)
    )
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    bigram_hashes = (
        words.owners().astype(np.uint64) * HASH_MULTIPLIER + prev_hashes
    ) * HASH_MULTIPLIER + hashes
    _, bigram_ids, bigram_counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )

    word_features = _sqrt_bin_frequencies(
        n_words, (hashes % _WORD_BUCKETS).astype(int), _WORD_BUCKETS
    )
    features = [
        _sqrt_bin_frequencies(
            lengths, prev_classes * _N_CHAR_CLASSES + char_classes, _N_CHAR_CLASSES**2
        ),
        _sqrt_bin_frequencies(
            n_words, np.digitize(words.lengths, _LENGTH_BINS), len(_LENGTH_BINS) + 1
        ),
        _sqrt_bin_frequencies(
            n_words,
            np.digitize(bigram_counts, _REPEAT_BINS)[bigram_ids],
            len(_REPEAT_BINS) + 1,
        ),
        word_features,
        word_features.sum(axis=1) / np.sqrt(np.clip(n_words, 1, _WORD_BUCKETS)),
        np.log1p(lengths) / np.log(PASSAGE_BYTES),
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _sqrt_bin_frequencies(
    lengths: np.ndarray, bin_ids: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the square root of each passage's normalised histogram; passage i has ``lengths[i]`` of ``bin_ids``."""
    flat_idx = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    flat_idx += bin_ids
    counts = np.bincount(flat_idx, minlength=len(lengths) * n_bins).reshape(-1, n_bins)
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])
