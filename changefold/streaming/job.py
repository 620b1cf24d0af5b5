"""Base class and helpers for streaming jobs: stages, checkpoints and query lifecycle management."""

from __future__ import annotations

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changefold.folders import discarding_intermediates, materialize
from changefold.session import is_local, session_setting
from changefold.sources.streams import StreamSource

BatchWriter = Callable[[DataFrame, int], object]

# Unbounded state must be stored on disk, and each batch should checkpoint only its changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.05

# A query copies the session config on startup, so threads must not modify the config concurrently.
_QUERY_START_LOCK = threading.Lock()


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that read ``source`` and store their tables and checkpoints under ``folder``.

    A job restarted with the same folder resumes from its checkpoints without losing or duplicating rows.
    """

    spark: SparkSession
    source: StreamSource
    folder: str

    @abstractmethod
    def stages(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by stage name, in dependency order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table. Available at any time after the first batch."""

    def catch_up(self) -> Self:
        """Process all available data, then stop."""
        for name, writer in self.stages().items():
            query = stream_resume(
                self.spark, writer.trigger(availableNow=True), self._checkpoint(name)
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self

    def run(
        self,
        stop_event: threading.Event,
        trigger_interval: timedelta = timedelta(seconds=1),
    ) -> None:
        """Run until ``stop_event`` is set. If a stage fails, stop the others and raise its error."""
        with self.running(trigger_interval) as queries:
            while not stop_event.is_set() and not any(
                query.awaitTermination(_POLL_SECONDS) for query in queries
            ):
                continue

    @contextmanager
    def running(
        self, trigger_interval: timedelta = timedelta(0)
    ) -> Iterator[list[StreamingQuery]]:
        """Run all stages for the duration of a ``with`` block."""
        with ExitStack() as stack:
            queries = []
            for name, writer in self.stages().items():
                triggered_writer = writer.trigger(
                    processingTime=f"{trigger_interval.total_seconds()} seconds"
                )
                queries.append(
                    stream_resume(self.spark, triggered_writer, self._checkpoint(name))
                )
                stack.callback(_stop_gracefully, queries[-1])
            yield queries

    def path(self, table_name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.folder}/{table_name}"

    def _checkpoint(self, stage_name: str) -> str:
        return f"{self.folder}/_checkpoints/{stage_name}"


def await_idle(queries: Sequence[StreamingQuery]) -> None:
    """Block until a job's running queries have processed all data available at the time of the call."""
    for query in queries:
        # Wait twice: the first wait may return based on a source poll that started before this call.
        query.processAllAvailable()
        query.processAllAvailable()


def stream_resume(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query from its checkpoint, using this library's state store defaults for any unset session config."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, default in defaults.items():
            stack.enter_context(
                session_setting(spark, key, spark.conf.get(key, default))
            )
        return writer.option("checkpointLocation", checkpoint_path).start()


def stream_into(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    """Pass each micro-batch's new and updated rows to a batch writer that reads them once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # A replayed batch that was already written must still be computed so that the state store advances.
            batch_df.write.save(format="noop", mode="append")

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_fanout(
    stream: DataFrame, batch_writers: Sequence[BatchWriter]
) -> DataStreamWriter:
    """Compute each micro-batch once and pass it to each writer in order. If a writer fails, the query fails.

    The batch is materialized as a table in the stream's own session, so writers can read it repeatedly and their
    joins can use adaptive query execution (AQE), which Spark disables inside a stateful query.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(spark):
            materialized_df = materialize(batch_df, spark)
            for write_batch in batch_writers:
                write_batch(materialized_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_to_files(
    stream: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append a stream to a Parquet directory using Spark's built-in exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def _stop_gracefully(
    query: StreamingQuery, patience: timedelta = timedelta(minutes=1)
) -> None:
    """Stop a query, waiting up to ``patience`` for the in-flight batch. An interrupted batch is safely replayed."""
    deadline = time.monotonic() + patience.total_seconds()
    initial_batch_id = _last_completed_batch_id(query)
    while (
        query.isActive
        and query.status["isDataAvailable"]
        and time.monotonic() < deadline
    ):
        if _last_completed_batch_id(query) != initial_batch_id:
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


def _last_completed_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress.batchId
