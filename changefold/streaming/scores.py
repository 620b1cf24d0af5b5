"""Streaming jobs that build the dashboard's score chart and leaderboard from the user documents topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.operators.collections import is_live
from changefold.operators.keyed import get_latest_by_key, union_by_name, get_top_n_rows
from changefold.operators.users import score_series, extract_score_versions
from changefold.schema import ARRIVAL_ORDER, DATABASE, USERS
from changefold.sinks.tables import BatchTable, KeyedTable
from changefold.sources.streams import source_topic_stream
from changefold.streaming.job import StreamingJob, stream_fanout, stream_to_files

_USER_TOPIC = f"{DATABASE}.{USERS.name}"
_LEADERBOARD_COLUMNS = ["doc_id", "label", "score"]


@dataclass(kw_only=True)
class ScoreSeriesJob(StreamingJob):
    """Append one chart point per incoming user document. Existing points are never updated."""

    topic: str = _USER_TOPIC

    def stages(self) -> dict[str, DataStreamWriter]:
        points = score_series(
            source_topic_stream(self.spark, self.source, [self.topic])
        )
        return {"chart": stream_to_files(points, self.path("series"))}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("series"))


@dataclass(kw_only=True)
class LeaderboardJob(StreamingJob):
    """Maintain the top ``size`` live user documents by current score, breaking ties by lowest ``doc_id``."""

    topic: str = _USER_TOPIC
    size: int = 100

    def __post_init__(self) -> None:
        self.scores = KeyedTable(self.spark, self.path("scores"), ["doc_id"])
        self.board = BatchTable(self.spark, self.path("board"))

    def stages(self) -> dict[str, DataStreamWriter]:
        versions = extract_score_versions(
            source_topic_stream(self.spark, self.source, [self.topic])
        )
        latest = get_latest_by_key(versions, ["doc_id"], ARRIVAL_ORDER)
        entries = latest.withColumn("score", F.when(is_live(), F.col("score"))).select(
            *_LEADERBOARD_COLUMNS
        )
        return {"rank": stream_fanout(entries, [self._refresh])}

    def result(self) -> DataFrame:
        return self.board.read()

    def _refresh(self, updates: DataFrame, batch_id: int) -> None:
        self.scores.upsert(updates, batch_id, remove_if=F.col("score").isNull())
        candidates = self._sure_contenders(updates, self.board.read_before(batch_id))
        if candidates is None:
            candidates = self.scores.read()
        self.board.replace(
            get_top_n_rows(
                candidates, [F.desc("score"), F.asc("doc_id")], self.size, "board_rank"
            ),
            batch_id,
        )

    def _sure_contenders(
        self, updates: DataFrame, leaderboard: DataFrame | None
    ) -> DataFrame | None:
        """Return top-N candidates from the previous leaderboard and ``updates``, or None if a full scan is needed.

        Unchanged documents outside the previous leaderboard still rank below its last entry, so they can be
        skipped if at least ``size`` candidates meet that cutoff.
        """
        cutoff = (
            None
            if leaderboard is None
            else leaderboard.filter(F.col("board_rank") == self.size).first()
        )
        if cutoff is None:
            return None
        score = F.col("score")
        meets_cutoff = (score > cutoff.score) | (
            (score == cutoff.score) & (F.col("doc_id") <= cutoff.doc_id)
        )
        candidates = union_by_name(
            updates,
            leaderboard.select(*_LEADERBOARD_COLUMNS).join(
                updates, "doc_id", "left_anti"
            ),
        ).filter(meets_cutoff)
        return candidates if candidates.count() >= self.size else None
