"""Detect duplicate fingerprints in a corpus while shuffling only a few bytes per fingerprint.

Most shingles and substrings in a corpus are unique and cannot be part of a match. This prefilter lets the exact
operators skip them. It may produce false positives, which only cost time, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from changefold.folders import materialize
from changefold.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    find_runs,
    to_binary,
    to_lists,
)
from changefold.llm.texts import HASH_MULTIPLIER, TextBlock, map_text_blocks

BUCKET_ENTRIES = 1_000_000

_BLOCK_BYTES = 4 * 1024 * 1024
_KNOWN_SHARED = 0
_BUCKET_SCHEMA = "bucket int, doc_ids binary, marks binary, items binary"


class FingerprintEntries(NamedTuple):
    """A block's 64-bit ``fingerprints``, their source text indices (``owners``) and optional ``items`` to report."""

    owners: np.ndarray
    fingerprints: np.ndarray
    items: np.ndarray | None = None


def find_shared_fingerprints(
    docs: DataFrame,
    extract_entries: Callable[[TextBlock], FingerprintEntries],
    n_entries: int,
) -> DataFrame:
    """Return the count (``n_shared``) and ``items`` of shared fingerprints for each ``doc_id`` that has any.

    ``n_entries`` is the estimated total fingerprint count. A fingerprint's high 32 bits select its bucket and only the
    low 32 bits are shuffled. To avoid skew, each block sends at most two copies of a fingerprint to its bucket.
    Both shuffles (by fingerprint, then by document) pack entries into one row per sender and destination bucket.
    """
    n_buckets = n_entries // BUCKET_ENTRIES + 1

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(n_buckets, "bucket").groupBy("bucket")

    bucketed_df = map_text_blocks(
        docs,
        lambda block: _bucket_fingerprints(block, extract_entries(block), n_buckets),
        _BUCKET_SCHEMA,
        _BLOCK_BYTES,
    )
    shared_df = group_by_bucket(bucketed_df).applyInArrow(
        lambda parcels: _rebucket_shared_entries(parcels, n_buckets), _BUCKET_SCHEMA
    )
    return materialize(
        group_by_bucket(shared_df).applyInArrow(
            _group_by_document, "doc_id long, n_shared long, items array<long>"
        )
    )


def _bucket_fingerprints(
    block: TextBlock, entries: FingerprintEntries, n_buckets: int
) -> pa.RecordBatch:
    doc_ids = block.rows["doc_id"].to_numpy()[entries.owners]
    order = entries.fingerprints.argsort()
    sorted_fingerprints = entries.fingerprints[order]
    extra_copy_idx = order[2:][sorted_fingerprints[2:] == sorted_fingerprints[:-2]]
    partition_keys = entries.fingerprints.copy()
    short_hashes = entries.fingerprints.astype(np.uint32)
    partition_keys[extra_copy_idx], short_hashes[extra_copy_idx] = (
        _hash_doc_ids(doc_ids[extra_copy_idx]),
        _KNOWN_SHARED,
    )
    return _pack_buckets(
        partition_keys,
        n_buckets,
        doc_ids=doc_ids,
        marks=short_hashes,
        items=entries.items,
    )


def _rebucket_shared_entries(parcels: pa.Table, n_buckets: int) -> pa.Table:
    short_hashes = _unpack_column(parcels["marks"], np.uint32)
    sorted_keys = np.sort(
        short_hashes.astype(np.uint64) << 32
        | np.arange(len(short_hashes), dtype=np.uint64)
    )
    duplicate_idx = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> 32 == 0)
    is_shared = short_hashes == _KNOWN_SHARED
    is_shared[
        sorted_keys[np.concatenate([duplicate_idx, duplicate_idx + 1])].astype(
            np.uint32
        )
    ] = True
    doc_ids, items = (
        _unpack_column(parcels[name], np.int64, is_shared)
        for name in ("doc_ids", "items")
    )
    return pa.table(
        _pack_buckets(
            _hash_doc_ids(doc_ids), n_buckets, doc_ids=doc_ids, marks=None, items=items
        )
    )


def _group_by_document(parcels: pa.Table) -> pa.Table:
    doc_ids = _unpack_column(parcels["doc_ids"], np.int64)
    order = doc_ids.argsort()
    starts, lengths = find_runs(doc_ids[order])
    items = _unpack_column(parcels["items"], np.int64, order)
    item_lists = (
        pa.nulls(len(starts), pa.list_(pa.int64()))
        if items is None
        else to_lists(items, lengths_to_offsets(lengths))
    )
    return pa.table(
        {"doc_id": doc_ids[order[starts]], "n_shared": lengths, "items": item_lists}
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return doc_ids.astype(np.uint64) * HASH_MULTIPLIER


def _pack_buckets(
    partition_keys: np.ndarray, n_buckets: int, **columns: np.ndarray | None
) -> pa.RecordBatch:
    """Bucket entries by the high 32 bits of their keys, returning one row of binary columns per non-empty bucket."""
    buckets = ((partition_keys >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = buckets.argsort(kind="stable")
    starts, lengths = find_runs(buckets[order])
    packed = {
        name: (
            pa.nulls(len(starts), pa.binary())
            if values is None
            else to_binary(values[order], lengths_to_offsets(lengths))
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]].astype(np.int32)} | packed)


def _unpack_column(
    column: pa.ChunkedArray, dtype: type, selection: np.ndarray | slice = slice(None)
) -> np.ndarray | None:
    return None if column.null_count else from_binary(column, dtype)[0][selection]
