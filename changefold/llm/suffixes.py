"""Substring deduplication using suffix ranks computed by distributed prefix doubling.

Prefix doubling sorts one row per position in every round, so its input is first pruned in two lossless steps. Both
operate on the spans from ``anchors``, since two windows can only match if they have the same anchor:

* Identical spans are ranked once, using their first occurrence. Suffixes of later occurrences are duplicates.
* A span that shares its anchor with no other distinct span is dropped, as its suffixes are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.llm.anchors import AnchorSelector, encode_span, decode_spans
from changefold.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    merge_spans,
    parent_indices,
    to_binary,
    to_lists,
)
from changefold.llm.corpus import deduplicate_by_id, total_text_bytes
from changefold.llm.screening import find_shared_fingerprints
from changefold.llm.texts import TextBlock, map_text_blocks
from changefold.llm.totals import with_prefix_sum
from changefold.operators.keyed import lookup_join

_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 25
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. They may overlap but never cross documents.
    Returns one row per document from ``deduplicate_by_id`` with ``doc_id``, ``n_bytes``, the removed byte ``spans``
    and the remaining bytes as ``kept``. A removal may split a multi-byte character. Null text is treated as empty.
    """
    texts = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text")
    duplicates = _find_duplicate_spans(texts, AnchorSelector(min_bytes), seed_bytes)
    return map_text_blocks(
        texts.join(duplicates, "doc_id", "left"),
        partial(_remove_spans, window=min_bytes),
        _CLEANED_SCHEMA,
    )


@keeps_only_result
def rank_suffixes(strings: DataFrame, depth: int, seed_bytes: int) -> DataFrame:
    """Rank byte string suffixes by their first ``depth`` bytes, excluding those that are unique or too short.

    Each ``text`` occupies consecutive positions starting at its ``position``. In the result, ``rank`` is the
    smallest ``position`` with the same prefix. Initial ranks are 64-bit hashes of the first ``seed_bytes`` bytes.
    Each round pairs a position's rank with the rank at an increasing offset, then sorts and reranks the pairs,
    doubling the ranked length. Unique positions are dropped, and iteration stops at ``depth`` or when none remain.
    """
    length = min(seed_bytes, depth)
    offset = min(length, depth - length)
    start, size = F.col("at"), F.octet_length("text")
    ranges = [
        F.sequence(F.lit(first), size - depth + first)
        for first in _rank_offsets(length + offset, depth)
    ]
    suffixes = strings.filter(size >= depth).withColumn(
        "at", F.explode(F.array_distinct(F.concat(*ranges)))
    )
    pairs = suffixes.select(
        (F.col("position") + start).alias("position"),
        (size - start).alias("room"),
        F.xxhash64(F.substring("text", start + 1, length)).alias("rank"),
        F.xxhash64(F.substring("text", start + 1 + offset, length)).alias("next_rank"),
    )
    while (length := length + offset) < depth:
        ranks = keeps_only_result(_rerank)(pairs)
        if ranks.isEmpty():
            return ranks.drop("room")
        offset = min(length, depth - length)
        next_ranks = ranks.select(
            (F.col("position") - offset).alias("position"),
            F.col("rank").alias("next_rank"),
        )
        pairs = materialize(
            ranks.filter(F.col("room") >= length + offset).join(next_ranks, "position")
        )
    return _rerank(pairs).drop("room")


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank each repeated pair by its minimum position. Aggregating first lets the join split skewed keys."""
    pair_stats = pairs.groupBy("rank", "next_rank").agg(
        F.min("position").alias("least"), F.count("*").alias("count")
    )
    new_ranks = materialize(pair_stats.filter("count > 1").drop("count"))
    reranked = pairs.join(new_ranks.hint("merge"), ["rank", "next_rank"])
    return reranked.select("position", "room", F.col("least").alias("rank"))


def _rank_offsets(length: int, depth: int) -> list[int]:
    """Return the offsets in a suffix whose ``length``-byte ranks are needed to compute its ``depth``-byte rank."""
    offsets = {0}
    while length < depth:
        step = min(length, depth - length)
        offsets, length = offsets | {offset + step for offset in offsets}, length + step
    return sorted(offsets)


@keeps_only_result
def _find_duplicate_spans(
    texts: DataFrame, anchoring: AnchorSelector, seed_bytes: int
) -> DataFrame:
    """For each ``doc_id``, return the encoded spans (``items``) that cover exactly its duplicate windows."""
    shared = find_shared_fingerprints(
        texts, anchoring.stretches, total_text_bytes(texts) // anchoring.stride
    ).drop("n_shared")
    span_hashes = map_text_blocks(
        texts.join(shared, "doc_id"),
        partial(_hash_spans, anchoring=anchoring),
        "doc_id long, code long, anchor long, high long, low long",
    )
    distinct = span_hashes.groupBy("anchor", "high", "low").agg(
        F.min(F.struct("doc_id", "code")).alias("first")
    )
    first_occurrences = materialize(distinct.select("anchor", "first.*"))

    candidates = _find_candidate_spans(first_occurrences, texts, anchoring)
    # Spans with the same anchor share most rank pairs, so co-locate them for partial aggregation before the shuffle.
    colocated = candidates.repartitionByRange(
        "anchor", "position"
    ).sortWithinPartitions("anchor")
    duplicates = rank_suffixes(colocated, anchoring.window, seed_bytes).filter(
        "rank < position"
    )

    offset = F.col("position") % (anchoring.window + anchoring.stride)
    extents = duplicates.groupBy((F.col("position") - offset).alias("position")).agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    code = encode_span(
        F.col("start") + F.col("first"), F.col("last") - F.col("first") + 1, 0
    )
    subspans = (
        extents.join(candidates, "position")
        .groupBy("doc_id")
        .agg(F.collect_list(code).alias("in_firsts"))
    )
    first_spans_by_doc = first_occurrences.groupBy("doc_id").agg(
        F.collect_list("code").alias("firsts")
    )
    exact_duplicates = F.array_except("items", F.coalesce("firsts", F.array()))
    joined = shared.join(first_spans_by_doc, "doc_id", "left").join(
        subspans, "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        F.concat(exact_duplicates, F.coalesce("in_firsts", F.array())).alias("items"),
    )


@keeps_only_result
def _find_candidate_spans(
    firsts: DataFrame, texts: DataFrame, anchoring: AnchorSelector
) -> DataFrame:
    """Return distinct spans that share an anchor, with their bytes and evenly spaced positions in corpus order."""
    shared_anchors = firsts.groupBy("anchor").count().filter("count > 1")
    by_document = lookup_join(firsts, shared_anchors, ["anchor"], "left_semi").groupBy(
        "doc_id"
    )
    doc_spans = by_document.agg(F.sort_array(F.collect_list("code")).alias("items"))
    indexed = with_prefix_sum(doc_spans, F.size("items"), [F.col("doc_id")], "n_before")
    schema = "doc_id long, start long, anchor long, position long, text binary"
    return map_text_blocks(
        texts.join(indexed, "doc_id"),
        partial(_extract_span_contents, anchoring=anchoring),
        schema,
    )


class _BlockSpans:
    """Spans decoded from the ``items`` column of a text block."""

    def __init__(self, block: TextBlock, window: int) -> None:
        self.codes, self.bounds = from_lists(block.rows["items"])
        self.owners = parent_indices(np.diff(self.bounds))
        self.doc_ids = block.rows["doc_id"].to_numpy()[self.owners]
        self.offsets, n_windows, anchor_offsets = decode_spans(self.codes)
        self.starts = block.bounds[self.owners] + self.offsets
        self.ends = self.starts + n_windows - 1 + window
        self.anchors = self.starts + anchor_offsets
        self._data = block.data

    def contents(self) -> Iterator[bytes]:
        return map(
            self._data.tobytes().__getitem__,
            map(slice, self.starts.data, self.ends.data),
        )


def _hash_spans(block: TextBlock, anchoring: AnchorSelector) -> pa.RecordBatch:
    spans = _BlockSpans(block, anchoring.window)
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, spans.contents()), "S16", len(spans.codes)
    ).view(np.int64)
    anchors = anchoring.fingerprints(block.data, spans.anchors).view(np.int64)
    return pa.record_batch(
        {
            "doc_id": spans.doc_ids,
            "code": spans.codes,
            "anchor": anchors,
            "high": digests[::2],
            "low": digests[1::2],
        }
    )


def _extract_span_contents(
    block: TextBlock, anchoring: AnchorSelector
) -> pa.RecordBatch:
    spans = _BlockSpans(block, anchoring.window)
    span_indices = (block.rows["n_before"].to_numpy() - spans.bounds[:-1])[
        spans.owners
    ] + np.arange(len(spans.codes))
    return pa.record_batch(
        {
            "doc_id": spans.doc_ids,
            "start": spans.offsets,
            "anchor": anchoring.fingerprints(block.data, spans.anchors).view(np.int64),
            "position": span_indices * (anchoring.window + anchoring.stride),
            "text": pa.array(spans.contents(), pa.binary(), size=len(spans.codes)),
        }
    )


def _remove_spans(block: TextBlock, window: int) -> pa.RecordBatch:
    spans = _BlockSpans(block, window)
    # Add a one-byte gap between texts so that spans from adjacent texts are not merged.
    padded_bounds = block.bounds + np.arange(len(block) + 1)
    starts, ends = merge_spans(spans.starts + spans.owners, spans.ends + spans.owners)
    span_bounds = np.searchsorted(starts, padded_bounds)
    row_indices = parent_indices(np.diff(span_bounds))

    endpoints = (np.column_stack([starts, ends]) - row_indices[:, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(endpoints) + 1) % 2 == 0,
        np.diff(endpoints, prepend=0, append=len(block.data)),
    )
    removed = pa.StructArray.from_arrays(
        [starts - padded_bounds[row_indices], ends - padded_bounds[row_indices]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": np.diff(block.bounds),
            "spans": to_lists(removed, span_bounds),
            "kept": to_binary(
                block.data[keep_mask],
                block.bounds - lengths_to_offsets(ends - starts)[span_bounds],
            ),
        }
    )
