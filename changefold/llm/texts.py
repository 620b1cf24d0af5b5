"""Process whole texts as blocks of UTF-8 bytes within a Spark task, and split them into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefold.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    slice_by_weight,
    to_binary,
)

BLOCK_BYTES = 2 * 1024 * 1024

# Sending an Arrow batch to Python keeps several off-heap copies of it, so Spark's 64 MB default is expensive.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 * 1024 * 1024

# Word character classes: anything except ASCII whitespace, or lowercase letters, digits and all non-ASCII.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Fibonacci hashing constant (2^64 / golden ratio). Multiplying by it mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``; text i has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return parent_indices(np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


@dataclass(frozen=True)
class TextBlock:
    """A batch of ``rows`` and their concatenated text bytes; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows

    def words(self, char_class: str) -> EncodedWords:
        """Lowercase A-Z and extract words as maximal runs of bytes matching the regex ``char_class``."""
        lowered = self.data.tobytes().lower()
        table = bytes(
            re.fullmatch(char_class, chr(byte)) is not None for byte in range(256)
        )
        is_word_byte = np.frombuffer(lowered.translate(table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        word_bytes = lowered.translate(
            None, bytes(byte for byte in range(256) if not table[byte])
        )
        encoded = to_binary(
            np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(lengths)
        ).dictionary_encode()
        return EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.bounds),
            starts,
            lengths,
        )


def map_text_blocks(
    df: DataFrame,
    func: Callable[[TextBlock], pa.RecordBatch],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows with about ``block_bytes`` of ``text``. Null text is treated as empty."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, iter_text_blocks(batches, block_bytes))

    return with_text_bytes(df).mapInArrow(process_partition, schema)


def text_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def with_text_bytes(df: DataFrame) -> DataFrame:
    """Convert the ``text`` column with ``text_bytes`` for transfer to Python workers.

    Also sets a small Arrow batch size limit on the session, unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    return df.withColumn("text", text_bytes(F.col("text")))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches from ``with_text_bytes`` into blocks. Only a single-text block can exceed ``block_bytes``."""
    for batch in batches:
        data, bounds = from_binary(batch["text"], np.uint8)
        for row_slice in slice_by_weight(np.diff(bounds), block_bytes):
            block_bounds = bounds[row_slice.start : row_slice.stop + 1]
            yield TextBlock(
                batch[row_slice],
                data[block_bounds[0] : block_bounds[-1]],
                block_bounds - block_bounds[0],
            )
        pa.default_memory_pool().release_unused()
