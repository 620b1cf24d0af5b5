"""Parquet tables written in atomic, numbered batches.

Each batch is written to a staging directory and then renamed to ``_batch=<id>``. Readers therefore see only
complete batches, a failed write leaves the table unchanged, and replays are detected by batch ID. A directory
named ``_batch=<first>-<last>`` supersedes all batches in that range.

Like Spark's streaming checkpoints, this requires a single writer per table and a file system with atomic
renames. Committed files are never overwritten or deleted: superseded directories move to ``_retired`` after a
grace period, so that file listing does not slow down as the table ages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import batched, takewhile
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefold.folders import Folder, discarding_intermediates, materialize
from changefold.operators.keyed import get_latest_by_key, lookup_join, union_by_name
from changefold.session import empty_dataframe, parallelism, session_setting

Hook = Callable[[DataFrame], None]

_PART_NAME = re.compile(r"_batch=(\d+)(?:-(\d+))?")
_SCHEMA_FILE = "_schema.json"
_WRITE_BATCH_COLUMN = "_written_in"
_TOMBSTONE_COLUMN = "_removed"
_KEY_HASH_COLUMN = "_key_hash"
_METADATA_COLUMNS = (_WRITE_BATCH_COLUMN, _TOMBSTONE_COLUMN, _KEY_HASH_COLUMN)
_MERGE_FAN_IN = 8
_TARGET_PART_BYTES = 256 * 1024 * 1024
_RETIRED = "_retired"
# A superseded part stays in place for this many batches, so that in-flight reads can finish.
_GRACE_BATCHES = 128
_KEPT = "_kept"
# Maximum concurrent output writers per task. Spark sorts rows by partition only when a task needs more.
_MAX_OPEN_FOLDERS = 16

# Keyed tables use small pages and no dictionary encoding to minimize read amplification on lookups.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "200",
    "parquet.enable.dictionary": "false",
}
# Maximum hashes pushed down to a scan. Parquet skips pages only for short IN lists, so the hashes are chunked.
_MAX_NAMED_HASHES, _HASHES_PER_LIST = 10_000, 100
# Parts above this row count are bucketed, so that each page index costs about as much to read as a few pages.
_BUCKET, _BUCKET_ROWS = "_hash_prefix", 2**17
_HASH_BITS = 64


class _Part(NamedTuple):
    """A directory containing batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"_batch={self.first}" + (
            f"-{self.last}" if self.last > self.first else ""
        )

    @property
    def n_batches(self) -> int:
        return self.last - self.first + 1


def _select_parts_to_compact(parts: Sequence[_Part]) -> list[_Part]:
    """Select the newest parts for size-tiered compaction, once enough of them have a similar batch count."""
    for size in sorted({part.n_batches for part in parts}, reverse=True):
        tier = list(
            takewhile(
                lambda part, limit=size * _MERGE_FAN_IN: part.n_batches < limit,
                reversed(parts),
            )
        )
        if sum(part.n_batches >= size for part in tier) >= _MERGE_FAN_IN:
            return tier[::-1]
    return []


class _MultipartTable:
    """Base class for tables stored as parts, each partitioned by the non-null values of ``partition_by``.

    Reading before the first batch fails, unless ``blank_schema`` provides the schema for an empty DataFrame.
    """

    _file_options: ClassVar[dict[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        blank_schema: str = "",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)
        self.blank_schema = blank_schema

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._all_parts())

    def next_batch_id(self) -> int:
        """Return the ID following that of the last committed batch."""
        return max((part.last + 1 for part in self._all_parts()), default=0)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch, including tombstones in a keyed table."""
        return self._read([_Part(batch_id, batch_id)]).drop(*_METADATA_COLUMNS)

    def schemas(self) -> dict[int, StructType]:
        """Return the schema of each live part, keyed by its last batch ID, oldest first."""
        return {part.last: self._schema_of(part) for part in self._live_parts()}

    def superseded_paths(self) -> list[str]:
        """List the directories that no new reader or restarted job needs, for a retention policy to delete."""
        last_id = self.next_batch_id() - 1
        required = {
            *self._live_parts(),
            *self._live_parts(before=last_id),
            _Part(last_id, last_id),
        }
        retired = [
            f"{self.folder.path}/{_RETIRED}/{name}"
            for name in self.folder.child(_RETIRED).names("_batch=")
        ]
        return retired + [
            self._path_of(part) for part in self._all_parts() if part not in required
        ]

    def _path_of(self, part: _Part) -> str:
        return f"{self.folder.path}/{part.name}"

    def _all_parts(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME.fullmatch, self.folder.names("_batch=")))
        parts = [_Part(int(match[1]), int(match[2] or match[1])) for match in matches]
        return sorted(parts, key=lambda part: (part.first, -part.last))

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        live: list[_Part] = []
        for part in self._all_parts():
            if (before is None or part.last < before) and (
                not live or part.first > live[-1].last
            ):
                live.append(part)
        return live

    def _new_batch_id(self, batch_id: int | None) -> int | None:
        """Return the batch ID to write, or ``None`` for a replay of the table's last batch."""
        next_id = self.next_batch_id()
        if batch_id is None:
            return next_id
        if batch_id < next_id - 1:
            # Only the last batch is ever replayed. Skipping an older ID would silently drop new rows.
            raise ValueError(
                f"{self.folder.path} is past batch {batch_id}: was it written from another checkpoint?"
            )
        return batch_id if batch_id >= next_id else None

    def _write(
        self, df: DataFrame, part: _Part, before_commit: Hook | None = None
    ) -> None:
        with self._staging() as staging_root:
            staged_dir = self._stage(df, staging_root.child("rows"), self.partition_by)
            self._commit(staged_dir, df.schema, part, before_commit)

    def _staging(self) -> AbstractContextManager[Folder]:
        return Folder.temporary(self.spark, inside=self.folder.child("_staging"))

    def _stage(
        self, df: DataFrame, staged_dir: Folder, partition_by: Sequence[str]
    ) -> Folder:
        df.write.options(**self._file_options).partitionBy(*partition_by).parquet(
            staged_dir.path
        )
        return staged_dir

    def _commit(
        self,
        staged_dir: Folder,
        schema: StructType,
        part: _Part,
        before_commit: Hook | None = None,
    ) -> None:
        staged_dir.write_text(_SCHEMA_FILE, schema.json())
        if before_commit is not None:
            before_commit(self._scan(staged_dir.path, [staged_dir.path], schema))
        staged_dir.rename(self.folder.child(part.name))
        if part.last >= _GRACE_BATCHES:
            self._retire_parts(before=part.last - _GRACE_BATCHES)

    def _retire_parts(self, before: int) -> None:
        """Archive the parts that were already superseded before the given batch."""
        live = set(self._live_parts(before))
        self._retire(
            part
            for part in self._all_parts()
            if part.last < before and part not in live
        )

    def _retire(self, parts: Iterable[_Part]) -> None:
        for part in parts:
            self.folder.child(_RETIRED).create()
            self.folder.child(part.name).rename(
                self.folder.child(f"{_RETIRED}/{part.name}")
            )

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        """Read the parts with the newest part's schema. Columns missing from older parts are null."""
        if not parts and self.blank_schema:
            return empty_dataframe(self.spark, self.blank_schema)
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self._scan(
            self.folder.path,
            [self._path_of(part) for part in parts],
            self._schema_of(parts[-1]),
        )

    def _schema_of(self, part: _Part) -> StructType:
        return StructType.fromJson(
            json.loads(self.folder.read_text(f"{part.name}/{_SCHEMA_FILE}"))
        )

    def _scan(
        self, base_path: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if not self.partition_by:
            return reader.option("recursiveFileLookup", True).parquet(*paths)
        return self._as_written(
            reader.option("basePath", base_path).parquet(*paths), schema
        )

    def _as_written(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Restore the column order and the empty partition strings that partition discovery reads as null."""
        string_columns = [
            name
            for name in self.partition_by
            if schema[name].dataType.typeName() == "string"
        ]
        return df.fillna("", subset=string_columns).select(*schema.names)


class BatchTable(_MultipartTable):
    """A table that supports appends and full overwrites.

    Writes are idempotent: they do nothing and return ``False`` if ``batch_id`` is the table's last batch.
    ``batch_id`` defaults to the next available ID. ``before_commit`` receives the staged rows before they are
    visible to readers, and can raise to abort the commit.
    """

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        before_commit: Hook | None = None,
    ) -> bool:
        """Append rows to the table."""
        new_batch_id = self._new_batch_id(batch_id)
        if new_batch_id is not None:
            self._write(df, _Part(new_batch_id, new_batch_id), before_commit)
        return new_batch_id is not None

    def append_where(
        self,
        df: DataFrame,
        keep: Column,
        on_rejected: Hook,
        batch_id: int,
        before_commit: Hook | None = None,
    ) -> bool:
        """Append the rows that match ``keep``, after passing the others to ``on_rejected``.

        A single pass writes both sets to separate directories, and the accepted one is committed as the batch.
        """
        new_batch_id = self._new_batch_id(batch_id)
        if new_batch_id is None:
            return False
        flagged = df.withColumn(_KEPT, keep.eqNullSafe(True))
        with self._staging() as staging_root:
            with session_setting(
                df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(_MAX_OPEN_FOLDERS),
            ):
                staged_dir = self._stage(
                    flagged, staging_root.child("rows"), [_KEPT, *self.partition_by]
                )
            accepted_dir = staged_dir.child(f"{_KEPT}=true")
            rejected_dir = staged_dir.child(f"{_KEPT}=false")
            accepted_dir.create()
            rejected_dir.create()
            on_rejected(self._scan(rejected_dir.path, [rejected_dir.path], df.schema))
            self._commit(
                accepted_dir,
                df.schema,
                _Part(new_batch_id, new_batch_id),
                before_commit,
            )
        return True

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        before_commit: Hook | None = None,
    ) -> bool:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        new_batch_id = self._new_batch_id(batch_id)
        if new_batch_id is not None:
            self._write(df, _Part(0, new_batch_id), before_commit)
        return new_batch_id is not None

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._read(self._live_parts())

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, or return ``None`` if nothing had been written."""
        parts = self._live_parts(before=batch_id)
        return self._read(parts) if parts else None

    def read_stream(self, schema: StructType, **options: str) -> DataFrame:
        """Read appended rows as a stream. The query may start before the first batch is written."""
        self.folder.create()
        # Streams match columns by position, and partition discovery puts partition columns last.
        scan_schema = StructType(
            [field for field in schema if field.name not in self.partition_by]
        )
        scan_schema.add("_batch", "string")
        for name in self.partition_by:
            scan_schema.add(schema[name])
        reader = self.spark.readStream.schema(scan_schema).options(**options)
        return self._as_written(reader.parquet(self.folder.path), schema)


class CompactingTable(BatchTable):
    """A table for continuous appends. Small parts are compacted, so it cannot be used as a streaming source."""

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        before_commit: Hook | None = None,
    ) -> bool:
        newest_first = reversed(self._live_parts())
        small_parts = takewhile(
            lambda part: self.folder.child(part.name).size() < _TARGET_PART_BYTES,
            newest_first,
        )
        if parts_to_compact := _select_parts_to_compact(list(small_parts)[::-1]):
            compacted = self._read(parts_to_compact).hint(
                "rebalance", *self.partition_by
            )
            self._write(
                compacted, _Part(parts_to_compact[0].first, parts_to_compact[-1].last)
            )
        return super().append(df, batch_id, before_commit)


class StagingTable(BatchTable):
    """An intermediate table between a stage and its single consumer. Consumed data is archived."""

    def read_stream(self, schema: StructType, **options: str) -> DataFrame:
        # Spark archives consumed files. Their emptied directories may then be retired while it lists the table.
        archive_options = {
            "cleanSource": "archive",
            "sourceArchiveDir": f"{self.folder.path}{_RETIRED}",
        }
        return super().read_stream(
            schema, **archive_options, ignoreMissingFiles="true", **options
        )

    def _retire_parts(self, before: int) -> None:
        def is_consumed(part: _Part) -> bool:
            return part.last < before and not self.folder.child(part.name).names(
                "part-"
            )

        self._retire(takewhile(is_consumed, self._all_parts()))


def append_split(
    batch_df: DataFrame, splits: Mapping[BatchTable, DataFrame], batch_id: int
) -> None:
    """Append each split to its table, and raise unless the stored row counts add up to that of ``batch_df``."""
    for table, df in splits.items():
        table.append(df, batch_id)
    stored = sum(table.read_batch(batch_id).count() for table in splits)
    expected = batch_df.count()
    if stored != expected:
        raise RuntimeError(
            f"batch {batch_id} has {expected} rows, but {stored} were stored"
        )


class KeyedTable(_MultipartTable):
    """A merge-on-read table with one current row per key: the latest by ``order``, then by batch ID.

    Writes store only the incoming rows, and reads deduplicate by key. Small parts are compacted as they
    accumulate, so the part count and write amplification grow logarithmically with the batch count.

    Files are sorted by a hash of the ``lookup_by`` columns, which default to all keys. Unless ``partition_by``
    is set, large parts are also partitioned by hash prefix into buckets of bounded size. A lookup on these
    columns opens only the matching buckets and reads only the pages that may contain its rows.
    """

    _file_options = _LOOKUP_PARQUET_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        blank_schema: str = "",
        lookup_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by, blank_schema)
        self.keys = list(keys)
        self.order = list(order)
        self.lookup_by = list(lookup_by or keys)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        remove_if: Column | None = None,
        before_commit: Hook | None = None,
        expected_rows: int = 0,
    ) -> bool:
        """Upsert a batch with one row per key. Rows that match ``remove_if`` delete their key instead.

        Replaying the last batch does nothing and returns ``False``. ``before_commit`` receives the upserts and
        deletes that take effect, excluding those superseded by a stored row. Given an ``expected_rows`` estimate,
        a large batch is bucketed directly instead of first being staged and counted.
        """
        new_batch_id = self._new_batch_id(batch_id)
        if new_batch_id is None:
            return False
        if parts_to_compact := _select_parts_to_compact(self._live_parts()):
            self._merge(parts_to_compact)
        is_tombstone = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        metadata = {
            _WRITE_BATCH_COLUMN: F.lit(new_batch_id).cast("bigint"),
            _TOMBSTONE_COLUMN: is_tombstone,
            _KEY_HASH_COLUMN: F.xxhash64(*self.lookup_by),
        }

        def run_hook(staged_df: DataFrame) -> None:
            with discarding_intermediates(self.spark):
                before_commit(
                    self._winners(staged_df, new_batch_id).drop(*_METADATA_COLUMNS)
                )

        self._write(
            df.withColumns(metadata),
            _Part(new_batch_id, new_batch_id),
            before_commit and run_hook,
            expected_rows,
        )
        return True

    def read(self, only: Sequence[str] | None = None) -> DataFrame:
        """Read the current row for each key. ``only`` limits the columns read besides the key and order columns."""
        parts = self._live_parts()
        df = self._read(parts)
        if only is not None:
            # Prune columns first: deduplication selects whole rows, so columns dropped later would still be shuffled.
            required = {
                *self.keys,
                *self.order,
                *only,
                _WRITE_BATCH_COLUMN,
                _TOMBSTONE_COLUMN,
            }
            df = df.drop(*(name for name in df.columns if name not in required))
        return self._current(df, parts) if parts else df

    def lookup(
        self, lookup_df: DataFrame, before: int, within: Column | None = None
    ) -> DataFrame | None:
        """Return the rows that were current before a batch and match a row of ``lookup_df`` on all its columns.

        A replayed batch therefore sees the same snapshot as its first attempt. Returns ``None`` if there are no
        earlier batches. Unless the columns include ``lookup_by``, finding the keys takes a full scan of those
        columns. ``within`` is an additional scan filter; once true for a key, it must be true for its later rows.
        """
        parts = self._live_parts(before)
        if not parts:
            return None
        lookup_df = materialize(lookup_df.distinct())
        if set(lookup_df.columns) <= set(self.keys):
            return self._fetch(
                parts, lookup_df, lambda df: self._current(df, parts), within
            )
        # A row matched on a non-key column may have been superseded by a row with a different value.
        keys = self._fetch(
            parts, lookup_df, lambda df: df.select(*self.keys).distinct(), within
        )
        current = self._fetch(parts, keys, lambda df: self._current(df, parts), within)
        return lookup_join(current, lookup_df, lookup_df.columns, "left_semi")

    def compact(self) -> None:
        """Compact all batches into one part, dropping superseded rows."""
        parts = self._live_parts()
        if len(parts) > 1:
            self._merge(parts)

    def _fetch(
        self,
        parts: Sequence[_Part],
        lookup_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        within: Column | None = None,
    ) -> DataFrame:
        """Semi-join stored rows with the distinct ``lookup_df``, apply ``transform`` and materialize the result."""
        df = self._candidates(parts, lookup_df)
        if within is not None:
            df = df.filter(within)
        with session_setting(
            self.spark,
            "spark.sql.parquet.pushdown.inFilterThreshold",
            str(_HASHES_PER_LIST),
        ):
            return materialize(
                transform(lookup_join(df, lookup_df, lookup_df.columns, "left_semi"))
            )

    def _candidates(self, parts: Sequence[_Part], lookup_df: DataFrame) -> DataFrame:
        """Read the rows matching the key hashes of ``lookup_df``, or all rows if those are unknown or too many."""
        if not set(self.lookup_by) <= set(lookup_df.columns):
            return self._read(parts)
        schema = self._schema_of(parts[-1])
        key_hash = F.xxhash64(
            *(F.col(name).cast(schema[name].dataType) for name in self.lookup_by)
        )
        hashes = (
            lookup_df.select(key_hash)
            .limit(_MAX_NAMED_HASHES + 1)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        if len(hashes) > _MAX_NAMED_HASHES:
            return self._read(parts)
        paths = [path for part in parts for path in self._paths_holding(part, hashes)]
        # By default, Spark would launch one listing task per bucket.
        n_tasks = str(parallelism(self.spark))
        with session_setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            n_tasks,
        ):
            df = self._scan(self.folder.path, paths, schema)
        in_lists = (
            ",".join(map(str, chunk))
            for chunk in batched(sorted(hashes), _HASHES_PER_LIST)
        )
        return df.filter(
            " OR ".join(f"{_KEY_HASH_COLUMN} IN ({in_list})" for in_list in in_lists)
            or "false"
        )

    def _paths_holding(self, part: _Part, hashes: Sequence[int]) -> list[str]:
        """Return the part's bucket paths for these hashes, or the part's own path if it is not bucketed."""
        buckets = self.folder.child(part.name).names(f"{_BUCKET}=")
        if not buckets:
            return [self._path_of(part)]
        target_buckets = {
            f"{_BUCKET}={value % 2**_HASH_BITS:0{_HASH_BITS}b}"[: len(buckets[0])]
            for value in hashes
        }
        return [
            f"{self._path_of(part)}/{name}"
            for name in buckets
            if name in target_buckets
        ]

    def _winners(self, staged_df: DataFrame, batch_id: int) -> DataFrame:
        parts = self._live_parts()
        if not parts or not self.order:
            return staged_df
        stored_df = self._fetch(parts, staged_df.select(*self.keys), lambda df: df)
        return self._latest(union_by_name(staged_df, stored_df)).filter(
            F.col(_WRITE_BATCH_COLUMN) == batch_id
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_by_key(df, self.keys, [*self.order, _WRITE_BATCH_COLUMN])

    def _write(
        self,
        df: DataFrame,
        part: _Part,
        before_commit: Hook | None = None,
        expected_rows: int = 0,
    ) -> None:
        with self._staging() as staging_root:
            n_bits = self._bucket_bits(lambda: expected_rows)
            staged_dir = (
                self._stage_buckets(df, n_bits, staging_root)
                if n_bits
                else self._stage_uncounted(df, staging_root)
            )
            self._commit(staged_dir, df.schema, part, before_commit)

    def _stage_uncounted(self, df: DataFrame, staging_root: Folder) -> Folder:
        """Stage rows without a shuffle, then repartition them into buckets only if the row count requires it."""
        sorted_df = df.sortWithinPartitions(*self.partition_by, _KEY_HASH_COLUMN)
        staged_dir = self._stage(
            sorted_df, staging_root.child("rows"), self.partition_by
        )
        # Hashes do not compress, so a smaller directory is under the row threshold and the count can be skipped.
        if staged_dir.size() > _BUCKET_ROWS * _HASH_BITS // 8:
            staged_df = self._scan(staged_dir.path, [staged_dir.path], df.schema)
            if n_bits := self._bucket_bits(staged_df.count):
                return self._stage_buckets(staged_df, n_bits, staging_root)
        return staged_dir

    def _bucket_bits(self, count_rows: Callable[[], int]) -> int:
        """Return the number of leading hash bits to bucket by for this row count, or 0 for no bucketing."""
        return 0 if self.partition_by else (count_rows() // _BUCKET_ROWS).bit_length()

    def _stage_buckets(
        self, df: DataFrame, n_bits: int, staging_root: Folder
    ) -> Folder:
        prefix = F.substring(
            F.lpad(F.bin(_KEY_HASH_COLUMN), _HASH_BITS, "0"), 1, n_bits
        )
        if set(self.keys) <= set(self.lookup_by):
            # Each row has its own hash, so buckets are balanced without the sampling pass of range partitioning.
            repartitioned = df.repartitionById(
                2**n_bits,
                F.shiftrightunsigned(_KEY_HASH_COLUMN, _HASH_BITS - n_bits).cast("int"),
            )
        else:
            # Include the keys to spread the rows of a skewed hash across several tasks.
            repartitioned = df.repartitionByRange(_KEY_HASH_COLUMN, *self.keys)
        sorted_df = repartitioned.withColumn(_BUCKET, prefix).sortWithinPartitions(
            _BUCKET, _KEY_HASH_COLUMN
        )
        return self._stage(sorted_df, staging_root.child("buckets"), [_BUCKET])

    def _current(self, df: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        if len(parts) > 1:
            df = self._latest(df)
        return df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(*_METADATA_COLUMNS)

    def _merge(self, parts: Sequence[_Part]) -> None:
        stored_df = self._read(parts)
        merged_part = _Part(parts[0].first, parts[-1].last)
        df = self._latest(stored_df)
        # Tombstones must be retained while an older part or a late-arriving row could resurrect the key.
        if parts[0] == self._live_parts()[0] and not self.order:
            df = df.filter(~F.col(_TOMBSTONE_COLUMN))
        if n_bits := self._bucket_bits(stored_df.count):
            with self._staging() as staging_root:
                self._commit(
                    self._stage_buckets(df, n_bits, staging_root),
                    df.schema,
                    merged_part,
                )
        else:
            self._write(df.repartitionByRange(_KEY_HASH_COLUMN), merged_part)
