"""Fault-injection harness that runs a streaming query through restarts, redeliveries, crashes and replays."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from changefold.folders import Folder
from changefold.schema import CROSS_TOPIC_ORDER
from changefold.sources.streams import StreamSource
from changefold.streaming.job import StreamingJob
from tests.awkward_tables import write_table

Query = Callable[[SparkSession, str], DataFrame]


class IncrementalRunner:
    """Delivers each job's input in parts, restarting the job for each part.

    The second run crashes after its first table write. The retry succeeds, but its checkpoint commit is then
    deleted, so its batch is replayed in full.
    """

    def __init__(
        self,
        tables: dict[str, list[dict]],
        input_dir: Path,
        feed_order: str,
        n_parts: int = 3,
    ):
        self.tables = tables
        self.inbox = input_dir
        self.feed_order = feed_order
        self.n_parts = n_parts
        self.subscribed: list[str] = []
        self.catch_up = StreamingJob.catch_up

    def run(self, query: Query, spark: SparkSession, data_dir: str) -> DataFrame:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StreamSource, "of_table", self._subscribe)
            patch.setattr(
                StreamingJob, "catch_up", lambda job: self._catch_up_in_parts(job)
            )
            return query(spark, data_dir)

    def _subscribe(self, _: str, table: str) -> StreamSource:
        self.subscribed.append(table)
        return StreamSource(str(self.inbox / table), schema=table)

    def _catch_up_in_parts(self, job: StreamingJob) -> StreamingJob:
        if self.inbox.exists():
            return self.catch_up(job)
        for part in range(self.n_parts):
            for table in self.subscribed:
                write_table(
                    self._part(table, part),
                    table,
                    self.inbox / table / f"{part}.parquet",
                )
            if part == 1:
                self._crash_after_first_write(dataclasses.replace(job))
            self.catch_up(dataclasses.replace(job))
            if part == 1:
                remove_last_commit(job)
        return job

    def _part(self, table: str, part: int) -> list[dict]:
        arrival_key = itemgetter(*CROSS_TOPIC_ORDER)
        rows = (
            self._feed()
            if table == "change_events"
            else sorted(self.tables[table], key=arrival_key)
        )
        return rows[
            len(rows) * part // self.n_parts : len(rows) * (part + 1) // self.n_parts
        ]

    def _feed(self) -> list[dict]:
        """Return the first delivery of each event in feed order, followed by all redeliveries."""
        first_deliveries, redeliveries = {}, []
        for row in sorted(
            self.tables["change_events"], key=itemgetter(self.feed_order)
        ):
            if row["seq"] in first_deliveries:
                redeliveries.append(row)
            first_deliveries.setdefault(row["seq"], row)
        return [*first_deliveries.values(), *redeliveries]

    def _crash_after_first_write(self, job: StreamingJob) -> None:
        original_rename = Folder.rename

        def rename_and_crash(folder: Folder, target: Folder) -> None:
            original_rename(folder, target)
            raise OSError("crash made up for the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "rename", rename_and_crash)
            try:
                self.catch_up(job)
            except StreamingQueryException as error:
                assert "made up for the test" in str(error)


def remove_last_commit(job: StreamingJob) -> None:
    """Delete the latest commit from each checkpoint to simulate a crash just before the last batch was committed."""
    for commits_dir in Path(job.folder).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)
