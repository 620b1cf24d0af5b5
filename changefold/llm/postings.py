"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each segment holds the postings for a few megabytes of whole texts. Posting
lists therefore do not grow with the corpus, even for frequent terms, and segments are searched independently.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    merge_spans,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    to_binary,
)
from changefold.llm.corpus import deduplicate_by_id
from changefold.llm.texts import ALPHANUMERIC_PATTERN, TextBlock, map_text_blocks
from changefold.operators.keyed import broadcast_if_small

_INDEX_SCHEMA = "segment long, term binary, doc_id long, count long, gaps binary"
_MATCH_SCHEMA = "doc_id long, item_id string, start long, end long, exact boolean"
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_CANDIDATES_PER_BATCH = 250_000


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"{ALPHANUMERIC_PATTERN}+"), 0).cast(
        "array<binary>"
    )


def build_index(docs: DataFrame, segment_bytes: int = 8 * 1024 * 1024) -> DataFrame:
    """Materialize an inverted index of the documents kept by ``deduplicate_by_id``. A null text has no words.

    Each row holds a ``segment``, a ``term``, its ``count`` in the segment and its positions, delta-encoded as 32-bit
    ``gaps``. A row with a null term describes document ``doc_id``: its word ``count`` and start position.
    """
    texts = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text")
    return materialize(
        map_text_blocks(texts, _index_segment, _INDEX_SCHEMA, segment_bytes)
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed document."""
    return index.filter("term IS NULL").select(
        "doc_id", F.col("count").alias("n_words")
    )


@keeps_only_result
def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find in-order occurrences of each phrase's ``terms``, allowing up to ``slop`` intervening words in total.

    A phrase is routed only to segments that contain its rarest term. Returns ``doc_id``, the phrase's string
    ``item_id``, the word span from ``start`` to ``end`` (exclusive), and whether the match is ``exact``.
    Overlapping or adjacent matches with the same ``item_id`` and ``exact`` flag are merged.
    """
    phrase_terms = (
        phrases.select("item_id", "terms")
        .distinct()
        .withColumn("term", F.explode("terms"))
    )
    query_terms = broadcast_if_small(phrase_terms.select("term").distinct())
    segment_terms = materialize(
        index.join(query_terms, "term", "left_semi").select("segment", "term", "count")
    )
    term_counts = phrase_terms.join(
        segment_terms.groupBy("term").agg(F.sum("count").alias("count")), "term"
    )
    rarest_terms = term_counts.groupBy("item_id", "terms").agg(
        F.min_by("term", "count").alias("term"), F.count("*").alias("n")
    )
    candidate_phrases = materialize(rarest_terms.filter(F.col("n") == F.size("terms")))
    routed_phrases = segment_terms.join(
        broadcast_if_small(candidate_phrases), "term"
    ).select("segment", "item_id", "terms")

    required_terms = broadcast_if_small(
        candidate_phrases.select(F.explode("terms").alias("term")).distinct()
    )
    postings = index.join(required_terms, "term", "left_semi").unionByName(
        index.filter("term IS NULL")
    )
    segments = routed_phrases.groupBy("segment").cogroup(postings.groupBy("segment"))
    return segments.applyInArrow(
        lambda queries, rows: _search_segment(queries, rows, slop), _MATCH_SCHEMA
    )


def _index_segment(block: TextBlock) -> pa.RecordBatch:
    words = block.words(ALPHANUMERIC_PATTERN)
    doc_ids = block.rows["doc_id"]
    n_terms = len(words.vocabulary)
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    )
    positions = np.concatenate(
        [sorted_keys & _POSITION_MASK, words.bounds[:-1]]
    ).astype(np.uint32)
    counts = np.bincount(words.codes, minlength=n_terms)
    offsets = lengths_to_offsets(np.concatenate([counts, np.ones(len(block), int)]))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return pa.record_batch(
        {
            "segment": np.full(n_terms + len(block), doc_ids[0].as_py()),
            "term": pa.concat_arrays(
                [words.vocabulary, pa.nulls(len(block), pa.binary())]
            ),
            "doc_id": pa.concat_arrays([pa.nulls(n_terms, pa.int64()), doc_ids]),
            "count": np.concatenate([counts, np.diff(words.bounds)]),
            "gaps": to_binary(gaps, offsets),
        }
    )


@dataclass(frozen=True)
class _PostingLists:
    """A segment's postings as one sorted array of packed (term id, position) ``keys``, ending in a sentinel."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> _PostingLists:
        gaps, offsets = from_binary(rows["gaps"], np.uint32)
        prefix_sums = lengths_to_offsets(gaps)
        counts = np.diff(offsets)
        keys = prefix_sums[1:] + np.repeat(
            (np.arange(len(counts)) << _POSITION_BITS) - prefix_sums[offsets[:-1]],
            counts,
        )
        return cls(np.append(keys, 2**62), offsets[:-1], counts)

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment if none."""
        base = term_ids << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, base + positions)] - base

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's phrase index and first and last positions, given one row of term ids per phrase."""
        by_rarity = self.counts[phrases].argsort(axis=1, kind="stable")
        rarest_terms = np.take_along_axis(phrases, by_rarity[:, :1], axis=1)[:, 0]
        phrase_idx = parent_indices(self.counts[rarest_terms])
        first = (
            self.keys[
                concat_ranges(self.starts[rarest_terms], self.counts[rarest_terms])
            ]
            & _POSITION_MASK
        ) - by_rarity[phrase_idx, 0]
        for term_offsets in by_rarity.T[1:]:
            expected = first + term_offsets[phrase_idx]
            within_slop = (
                self.at_or_after(
                    phrases[phrase_idx, term_offsets[phrase_idx]], expected - slop
                )
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            first = first[within_slop]

        # A match can start up to ``slop`` words earlier. From each possible start, match the terms greedily.
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        first = (first[:, None] - np.arange(slop + 1)).ravel()
        is_start = self.at_or_after(phrases[phrase_idx, 0], first) == first
        phrase_idx, first, last = phrase_idx[is_start], first[is_start], first[is_start]
        for term_offset in range(1, phrases.shape[1]):
            last = self.at_or_after(phrases[phrase_idx, term_offset], last + 1)
            within_slop = last - first <= term_offset + slop
            phrase_idx = phrase_idx[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        return phrase_idx, first, last


def _search_segment(queries: pa.Table, rows: pa.Table, slop: int) -> pa.Table:
    term_rows = rows.filter(pc.field("term").is_valid())
    doc_rows = rows.filter(pc.field("term").is_null())
    doc_rows = doc_rows.filter(pc.field("count") > 0)
    doc_starts = from_binary(doc_rows["gaps"], np.uint32)[0].astype(np.int64)
    doc_ids = doc_rows["doc_id"].to_numpy()[doc_starts.argsort()]
    doc_starts = np.sort(doc_starts)
    postings = _PostingLists.read(term_rows)
    terms = queries["terms"].combine_chunks()
    items = queries["item_id"].combine_chunks().dictionary_encode()
    term_ids = (
        pc.index_in(terms.flatten(), term_rows["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(int)
    )
    lengths = terms.value_lengths().to_numpy()

    # Encode all spans on one axis, with a separate range per (item, exact) group and a gap between documents.
    starts = ends = np.empty(0, np.int64)
    for length in np.unique(lengths):
        query_idx = np.flatnonzero(lengths == length)
        phrases = term_ids[
            lengths_to_offsets(lengths)[query_idx, None] + np.arange(length)
        ]
        has_all_terms = (phrases >= 0).all(axis=1)
        item_idx = items.indices.to_numpy()[query_idx[has_all_terms]].astype(int)
        phrases = phrases[has_all_terms]
        for batch in slice_by_weight(
            postings.counts[phrases].min(axis=1), _CANDIDATES_PER_BATCH
        ):
            phrase_idx, first, last = postings.occurrences(phrases[batch], slop)
            doc_idx, last_doc_idx = (
                np.searchsorted(doc_starts, [first, last], "right") - 1
            )
            shift = (
                (item_idx[batch][phrase_idx] * 2 + (last - first < length))
                << _POSITION_BITS
            ) + doc_idx
            same_doc = doc_idx == last_doc_idx
            starts = np.append(starts, (first + shift)[same_doc])
            ends = np.append(ends, (last + 1 + shift)[same_doc])
            starts, ends = merge_spans(starts, ends)

    group_ids = starts >> _POSITION_BITS
    positions = starts & _POSITION_MASK
    padded_doc_starts = doc_starts + np.arange(len(doc_starts))
    doc_idx = np.searchsorted(padded_doc_starts, positions, "right") - 1
    start = positions - padded_doc_starts[doc_idx]
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "item_id": items.dictionary.take(group_ids // 2),
            "start": start,
            "end": start + ends - starts,
            "exact": group_ids % 2 == 1,
        }
    )
