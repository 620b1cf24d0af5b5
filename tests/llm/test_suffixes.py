"""Test substring deduplication against a brute-force sliding window search."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm import queries
from changefold.llm.anchors import AnchorSelector, decode_spans
from changefold.llm.corpus import read_corpus_table
from changefold.llm.suffixes import rank_suffixes, remove_duplicate_substrings
from changefold.llm.texts import iter_text_blocks
from tests.building import make_dataframe
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, random_text


def brute_force_remove_repeats(texts: dict[int, str], window: int) -> dict[int, tuple]:
    """Return the original byte size, removed spans and retained bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        span_bounds = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in span_bounds]
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


def run_remove_repeats(docs, *args) -> dict[int, tuple]:
    return {
        row.pop("doc_id"): tuple(row.values())
        for row in collect_dicts(remove_duplicate_substrings(docs, *args))
    }


def test_removes_only_repeated_bytes_from_duplicates_shared_passages_and_edge_case_rows(
    spark,
):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 400)
    window_sized_text = rng.randbytes(50).hex()
    texts = {
        900: original,
        7: original,
        8: original[:700]
        + "#"
        + original[701:1500]
        + random_text(rng, 30)
        + original[1500:],
        10: f"<{window_sized_text}>",
        11: f"({window_sized_text[:99]})",
        12: f"[{window_sized_text}]",
        13: window_sized_text[:50],
        14: window_sized_text[50:],
        15: "a" * 101,
        16: "ab" * 500,
        17: random_text(rng, 20_000) + passage + random_text(rng, 20_000) + passage,
        **{
            100 + i: f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}"
            for i in range(150)
        },
    }
    result = run_remove_repeats(documents(spark, texts, EDGE_CASE_ROWS))
    assert result == brute_force_remove_repeats(texts | EDGE_CASE_TEXTS, 100)
    assert [result[doc_id][2] for doc_id in (900, 12, 15)] == [b"", b"[]", b"a"]
    assert not result[7][1] and not result[11][1] and not result[14][1]


def test_matches_brute_force_on_repetitive_two_letter_text(spark):
    rng = random.Random(2)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(300))) for doc_id in range(60)
    }
    assert run_remove_repeats(
        documents(spark, texts), 19, 3
    ) == brute_force_remove_repeats(texts, 19)


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(documents(spark, {})) == {}


def test_prefix_doubling_from_single_bytes_maps_repeats_to_first_occurrence(spark):
    strings_df = make_dataframe(
        spark,
        "position long, text binary",
        [(0, b"bananas"), (100, b"ananab"), (200, b"an")],
    )
    assert collect_tuples(rank_suffixes(strings_df, 3, 1)) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (100, 1),
        (101, 2),
        (102, 1),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", max_size=90), min_size=1, max_size=5), st.integers(8, 40)
)
def test_spans_cover_each_window_once_and_equal_windows_share_an_anchor(texts, window):
    [block] = iter_text_blocks([pa.record_batch({"text": texts * 2})])
    doc_indices, fingerprints, encoded_spans = AnchorSelector(window).stretches(block)
    starts, anchors = [], {}
    for doc_index, fingerprint, first_start, n_windows, _ in zip(
        doc_indices, fingerprints, *decode_spans(encoded_spans)
    ):
        for start in range(first_start, first_start + n_windows):
            starts.append((doc_index, start))
            assert (
                anchors.setdefault(
                    (texts * 2)[doc_index][start : start + window], fingerprint
                )
                == fingerprint
            )
    assert starts == [
        (doc_index, start)
        for doc_index, text in enumerate(texts * 2)
        for start in range(len(text) - window + 1)
    ]


def test_rejects_window_too_short_for_anchor():
    with pytest.raises(ValueError):
        AnchorSelector(7)


def test_repeated_substrings_query_on_sample_corpus(spark, sample_dir):
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_tuples(queries.repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_remove_repeats(
            texts, 100
        ).items()
    ]
