"""Convert documents to sets of word shingles, i.e. the rows of the document-by-n-gram incidence matrix."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result
from changefold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_lists,
)
from changefold.llm.corpus import deduplicate_by_id, total_text_bytes
from changefold.llm.screening import FingerprintEntries, find_shared_fingerprints
from changefold.llm.texts import (
    HASH_MULTIPLIER,
    NON_WHITESPACE_PATTERN,
    TextBlock,
    map_text_blocks,
)
from changefold.operators.keyed import broadcast_if_small

_TYPICAL_WORD_BYTES = 6


@keeps_only_result
def shingle_sets(docs: DataFrame, n_words: int, min_percent: int) -> DataFrame:
    """Return each document's ``n_shingles``, its ``shingles`` as 64-bit hashes, and a ``digest`` of the set.

    Documents are first deduplicated with ``deduplicate_by_id``. A document with no shingles, or with less than
    ``min_percent`` of them shared with other documents, cannot be a near-duplicate. It gets an empty list and a
    null digest.
    """
    texts = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text")
    shared = find_shared_fingerprints(
        texts,
        partial(_extract_shingles, n_words=n_words),
        total_text_bytes(texts) // _TYPICAL_WORD_BYTES,
    )
    return map_text_blocks(
        texts.join(broadcast_if_small(shared.drop("items")), "doc_id", "left"),
        partial(_build_shingle_sets, n_words=n_words, min_percent=min_percent),
        "doc_id long, n_shingles long, shingles array<long>, digest binary",
    )


def _extract_shingles(block: TextBlock, n_words: int) -> FingerprintEntries:
    """Return each text's sorted, distinct shingle hashes. A text of 1 to ``n_words`` words has one shingle."""
    words = block.words(NON_WHITESPACE_PATTERN)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still produces one full shingle.
    padded_offsets = lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(n_words):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]

    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    row_indices = parent_indices(shingle_counts)
    hashes = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:stop].sort()
    distinct_indices, _ = find_runs(row_indices, hashes)
    return FingerprintEntries(row_indices[distinct_indices], hashes[distinct_indices])


def _build_shingle_sets(
    block: TextBlock, n_words: int, min_percent: int
) -> pa.RecordBatch:
    row_indices, hashes, _ = _extract_shingles(block, n_words)
    sizes = np.bincount(row_indices, minlength=len(block))
    is_candidate = (
        100 * block.rows["n_shared"].fill_null(0).to_numpy() >= min_percent * sizes
    )
    hashes, bounds = hashes[is_candidate[row_indices]].view(
        np.int64
    ), lengths_to_offsets(sizes * is_candidate)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop]) if stop > start else None
        for start, stop in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "n_shingles": sizes,
            "shingles": to_lists(hashes, bounds),
            "digest": pa.array(digests, pa.binary()),
        }
    )
