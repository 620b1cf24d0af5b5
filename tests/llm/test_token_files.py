"""Test that Simple-8b encoding, cached tokenization and token files preserve values exactly."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from changefold.llm import queries, simple8b
from changefold.llm.corpus import read_corpus_table
from changefold.llm.texts import iter_text_blocks
from changefold.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from changefold.llm.tokenizing import BlockTokenizer
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

FRAGMENTS = [
    *" \n\t.,'s7é…\x1c\x85\xa0\u1680\u2003\u3000\U0001f600",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def tokenizers(request) -> tuple[BlockTokenizer, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text()
    return BlockTokenizer(tokenizer_json, cache_pieces=200), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8),
    st.randoms(use_true_random=True),
)
def test_simple8b_round_trips_full_arrays_and_slices(runs, rng):
    values = np.array(
        [rng.getrandbits(bits) for bits, count in runs for _ in range(count)], np.uint64
    )
    packed = simple8b.pack(values)
    assert np.array_equal(simple8b.unpack(packed), values)
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert np.array_equal(simple8b.unpack(packed, start, stop), values[start:stop])


@pytest.mark.parametrize("selector", range(simple8b.ESCAPE))
def test_simple8b_packs_each_layout_into_one_word(selector):
    count, bits = simple8b.LAYOUTS[selector]
    [word] = simple8b.pack(np.full(count, 2**bits - 1, np.uint64)).words.tolist()
    assert word == selector << 60 | 2 ** (count * bits) - 1


def test_simple8b_escapes_values_wider_than_60_bits():
    packed = simple8b.pack(np.array([1, 2, 2**60, 2**64 - 1], np.uint64))
    assert packed.words.tolist() == [13 << 60 | 2 << 30 | 1, 15 << 60, 15 << 60 | 1]
    assert packed.escapes.tolist() == [2**60, 2**64 - 1]


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_and_caching_preserve_token_ids(tokenizers, texts):
    cached_tokenizer, reference_tokenizer = tokenizers
    [block] = iter_text_blocks([pa.record_batch({"text": texts})])
    ids, offsets = cached_tokenizer.encode(block)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_rows_round_trip_in_id_order_across_shards(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, rng.randrange(200))
        for doc_id in rng.sample(range(2**40), 80)
    }
    rows = [
        *texts.items(),
        (5, random_text(rng, 30_000)),
        *[(6, "a copy")] * 60,
        *EDGE_CASE_ROWS[:-1],
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, {}, rows),
        path,
        tokenizer_path(),
        shard_bytes=40_000,
        frame_bytes=2000,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = reference_token_ids([text for _, text in rows])
    actual_rows = collect_dicts(read_token_files(spark, path).orderBy("start"))
    assert [row["doc_id"] for row in actual_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in actual_rows
    ] == expected
    assert [row["start"] + row["n_tokens"] for row in actual_rows] == list(
        accumulate(map(len, expected))
    )
    assert len(list(tmp_path.glob("tokens/frames/part-*"))) >= 5

    token_stream = [token for ids in expected for token in ids]
    range_rows = collect_tuples(
        read_token_range(spark, path, 3000, len(token_stream) - 3000)
    )
    assert [token for _, ids in range_rows for token in ids] == token_stream[3000:-3000]


def test_empty_input_writes_readable_files_that_are_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, {}), str(tmp_path), tokenizer_path())
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, {1: "a"}), str(tmp_path), tokenizer_path())


def test_packed_token_ids_query_on_sample_corpus(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = reference_token_ids(texts)
    assert collect_tuples(queries.packed_token_ids(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in zip(
            doc_ids, accumulate(map(len, expected), initial=0), expected
        )
    ]
