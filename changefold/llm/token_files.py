"""Read and write a corpus as a single stream of Simple-8b encoded token ids, in ascending ``doc_id`` order.

The stream is split into shards, one file each under ``frames/``, and each shard into frames of whole documents. The
files are uncompressed Parquet, so that Spark commits them atomically on any file system. Each frame is one row:

=================  ====================================================================
``shard``          shard index
``first``          token offset of the frame within its shard
``n_tokens``       number of tokens in the frame
``doc_ids``        document ids, in order
``lengths``        token count of each document, including the end token
``words``          encoded token ids as little-endian 64-bit words; see ``simple8b``
``block_offsets``  word offset of each block, followed by the total word count
``escapes``        values referenced by escape words, as little-endian 64-bit integers
=================  ====================================================================

``manifest/`` stores each shard's stream offset as ``shard_start``. It is written last and acts as a commit marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import discarding_intermediates, releasing_shuffles
from changefold.llm import simple8b
from changefold.llm.arrays import lengths_to_offsets, to_binary, to_lists
from changefold.llm.corpus import total_text_bytes
from changefold.llm.texts import iter_text_blocks, with_text_bytes
from changefold.llm.tokenizing import BlockTokenizer
from changefold.llm.totals import with_prefix_sum
from changefold.operators.keyed import broadcast_if_small

_FRAME_SCHEMA = """
    shard int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, words binary,
    block_offsets array<long>, escapes binary"""
_MANIFEST_SCHEMA = "shard int, shard_start long"
_MIN_SHARD_BYTES = 4 * 1024 * 1024
# Spark reads all frames in a row group at once, so limit each row group to a few frames.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 160 * 1024 * 1024,
    frame_bytes: int = 2 * 1024 * 1024,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to the new directory ``path``.

    ``shard_bytes`` and ``frame_bytes`` are approximate limits on the text per shard and per frame. All rows are
    written, including duplicates, since a data mix repeats documents intentionally. Rows with the same ``doc_id``
    are ordered by text hash, and null ids sort first. Null text is treated as empty, invalid UTF-8 is read as the
    replacement character, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, offset = None, 0
        for block in iter_text_blocks(batches, frame_bytes):
            tokenizer = tokenizer or BlockTokenizer(tokenizer_json)
            ids, bounds = tokenizer.encode(block)
            ids = np.insert(ids, bounds[1:], end_id)
            yield _build_frame(
                TaskContext.get().partitionId(),
                offset,
                block.rows["doc_id"],
                np.diff(bounds) + 1,
                ids,
            )
            offset += len(ids)

    n_bytes = total_text_bytes(docs)
    min_shards = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_SHARD_BYTES + 1
    )
    texts = with_text_bytes(
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
    )
    # Salt with the input partition id, which spreads copies of a document across shards and is stable on retry.
    keyed = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    shards = keyed.repartitionByRange(
        max(min_shards, math.ceil(n_bytes / shard_bytes)), "doc_id", "content", "origin"
    )
    frames = shards.sortWithinPartitions("doc_id", "content").mapInArrow(
        encode_shard, _FRAME_SCHEMA
    )
    with releasing_shuffles(spark), discarding_intermediates(spark):
        frames.write.options(**_FILE_OPTIONS).parquet(f"{path}/frames")
        sizes = (
            _read_frames(spark, path)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        with_prefix_sum(
            sizes, F.col("n_tokens"), [F.col("shard")], "shard_start"
        ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with its ``doc_id``, stream offset ``start``, ``n_tokens`` and token ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            lengths = frame["lengths"].values.to_numpy()
            bounds = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + bounds[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary(
                        simple8b.unpack(_get_packed_values(frame)).astype("<u4"), bounds
                    ),
                }
            )

    return _read_frames_with_offsets(spark, path).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in ``[start, stop)``, returning one row (``start``, ``ids``) per overlapping frame."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            offset = frame["start"].as_py()
            ids = simple8b.unpack(
                _get_packed_values(frame), max(start - offset, 0), stop - offset
            ).astype(np.int64)
            yield pa.record_batch(
                {"start": [max(start, offset)], "ids": to_lists(ids, [0, len(ids)])}
            )

    overlapping = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    return (
        _read_frames_with_offsets(spark, path)
        .filter(overlapping)
        .mapInArrow(decode, "start long, ids array<long>")
    )


def _build_frame(
    shard: int, offset: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    packed = simple8b.pack(ids)
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "first": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": to_lists(doc_ids, [0, len(doc_ids)]),
            "lengths": to_lists(lengths, [0, len(lengths)]),
            "words": [packed.words.astype("<u8").tobytes()],
            "block_offsets": to_lists(
                packed.block_offsets, [0, len(packed.block_offsets)]
            ),
            "escapes": [packed.escapes.astype("<u8").tobytes()],
        }
    )


def _get_packed_values(frame: pa.StructScalar) -> simple8b.PackedValues:
    words, escapes = (
        np.frombuffer(frame[name].as_py(), "<u8") for name in ("words", "escapes")
    )
    return simple8b.PackedValues(
        words, frame["block_offsets"].values.to_numpy(), escapes
    )


def _iter_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _read_frames_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    manifest = broadcast_if_small(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    )
    return (
        _read_frames(spark, path)
        .join(manifest, "shard")
        .withColumn("start", F.col("shard_start") + F.col("first"))
    )
