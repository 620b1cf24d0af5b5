"""Test sharding against a reference longest-processing-time (LPT) schedule."""

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from changefold.llm import queries
from changefold.llm.corpus import read_corpus_table
from changefold.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def shard_by_text(docs, n_shards: int, **kwargs):
    return assign_shards(
        docs, F.col("text"), F.octet_length("text"), F.col("doc_id"), n_shards, **kwargs
    )


def compute_reference_loads(group_sizes: Counter, n_shards: int) -> list[int]:
    loads = [0] * n_shards
    for size in sorted(group_sizes.values(), reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def validate_and_get_loads(
    rows: list[dict], n_shards: int, overhead: int = 0
) -> tuple[list[int], Counter]:
    """Assert that no group spans shards and slots are contiguous, then return sorted shard loads and group sizes."""
    loads = [0] * n_shards
    group_sizes = Counter()
    shard_by_group = {}
    for row in rows:
        size = len((row["text"] or "").encode()) + overhead
        loads[row["shard"]] += size
        group_sizes[row["text"]] += size
        assert shard_by_group.setdefault(row["text"], row["shard"]) == row["shard"]
    for shard, count in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(count)
        )
    return sorted(loads), group_sizes


def test_loads_match_lpt_schedule_with_skew_and_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, rng.randrange(1, 60)) if doc_id % 3 else "hot " * 60
        for doc_id in range(150)
    }
    docs = documents(spark, texts, EDGE_CASE_ROWS)
    sharded_df = shard_by_text(docs, 6, lane_depth=10)
    loads, group_sizes = validate_and_get_loads(collect_dicts(sharded_df), 6)
    assert loads == compute_reference_loads(group_sizes, 6)
    assert collect_tuples(sharded_df, "doc_id", "text") == collect_tuples(
        docs, "doc_id", "text"
    )
    assert sorted(sharded_df.columns) == sorted(docs.columns)

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df, "shard", "slot", "doc_id") == collect_tuples(
        sharded_df, "shard", "slot", "doc_id"
    )


def test_multiple_lanes_offset_imbalance_from_largest_groups(spark):
    rng = random.Random(2)
    texts = {
        doc_id: random_text(rng, rng.randrange(1, 40)) for doc_id in range(4000)
    } | {-1: random_text(rng, 12_000)}
    loads, _ = validate_and_get_loads(
        collect_dicts(shard_by_text(documents(spark, texts), 5, lane_depth=50)), 5
    )
    assert loads[-1] - loads[0] <= 0.002 * loads[0]


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(documents(spark, {}), 4).isEmpty()


def test_balanced_shards_query_on_sample_corpus(spark, sample_dir):
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = [
        row | {"text": texts.pop(row["doc_id"])}
        for row in collect_dicts(queries.balanced_shards(spark, sample_dir))
    ]
    loads, group_sizes = validate_and_get_loads(rows, 40, overhead=16)
    assert loads == compute_reference_loads(group_sizes, 40) and not texts
    for row in rows:
        text_bytes = row["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "bytes",
        )
