"""Chat formatting with round-trip validation: every output is parsed back to exactly its input turns.

The grammar, with the default markers; a newline follows each turn::

    turn    = "<<SYS>>" content "<</SYS>>" | "[INST]" content "[/INST]" | "<s>" content "</s>"
            | "[ROLE]" content "[TURN]" content "[/TURN]"
    content = any text that contains no marker

A marker in content is escaped with a backslash after its first character, so tokenizers do not match it either.
Text that already looks like an escaped marker gets one more backslash; all other backslashes are left unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changefold.folders import materialize
from changefold.operators.keyed import broadcast_if_small, lookup_join

# Opening and closing markers for each known role, and the markers that delimit any other role's name and text.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")

SECTION_TURNS = 256

_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ParsedTurn(NamedTuple):
    """A parsed turn, with the start and end of its content as code point offsets into the formatted text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses conversations using a set of role markers."""

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other: tuple[str, str, str] = OTHER_ROLE_MARKERS,
    ) -> None:
        self._roles, self._other = dict(roles), other
        self._productions = {
            markers[0]: (role, markers[1:])
            for role, markers in [*roles.items(), (None, other)]
        }
        markers = {
            marker for production in [*roles.values(), other] for marker in production
        }
        if len(self._productions) <= len(roles) or min(map(len, markers)) < 2:
            raise ValueError(
                "each role needs its own opening marker, and a marker at least two characters"
            )
        longest_first = sorted(markers, key=lambda marker: (-len(marker), marker))
        self._marker = re.compile("|".join(map(re.escape, longest_first)))
        marker_start = "|".join(
            rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
            for marker in longest_first
        )
        self._to_escape = re.compile(f"({marker_start})")
        self._escaped = re.compile(rf"({marker_start})\\")

    def escape(self, content: str) -> str:
        """Escape every marker in ``content``; ``unescape`` restores the original."""
        return self._to_escape.sub(r"\1\\", content)

    def unescape(self, content: str) -> str:
        return self._escaped.sub(r"\1", content)

    def parse(self, formatted: str) -> Iterator[ParsedTurn]:
        """Parse turns from left to right without backtracking, stopping at the first malformed turn."""
        pos = 0
        while (opening := self._marker.match(formatted, pos)) and opening[
            0
        ] in self._productions:
            role, expected_markers = self._productions[opening[0]]
            contents, pos = [], opening.end()
            for marker in expected_markers:
                match = self._marker.search(formatted, pos)
                if match is None or match[0] != marker:
                    return
                start, end, pos = pos, match.start(), match.end()
                contents.append(self.unescape(formatted[start:end]))
            if not formatted.startswith("\n", pos):
                return
            pos += 1
            yield ParsedTurn(
                contents[0] if role is None else role, contents[-1], start, end
            )

    def render(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[ParsedTurn], int]:
        """Format (role, text) pairs. Returns the text, its parsed turns, and the number of escaped turns.

        Whenever the round trip fails, the first mismatched turn is escaped and the text is
        parsed again.
        """
        rendered = [
            self._render_turn(role, text, escaping=False) for role, text in turns
        ]
        escaped = set()
        while True:
            formatted, parsed_turns = "".join(rendered), []
            for expected, parsed in zip(turns, self.parse(formatted)):
                if (parsed.role, parsed.text) != expected:
                    break
                parsed_turns.append(parsed)
            mismatch_idx = len(parsed_turns)
            if mismatch_idx == len(turns):
                return formatted, parsed_turns, len(escaped)
            if mismatch_idx in escaped:
                raise ValueError(
                    "the template's markers overlap, so that escaping cannot keep them apart"
                )
            escaped.add(mismatch_idx)
            rendered[mismatch_idx] = self._render_turn(
                *turns[mismatch_idx], escaping=True
            )

    def _render_turn(self, role: str, text: str, escaping: bool) -> str:
        name, content = (
            (self.escape(role), self.escape(text)) if escaping else (role, text)
        )
        if role in self._roles:
            opening, closing = self._roles[role]
            return f"{opening}{content}{closing}\n"
        opening, separator, closing = self._other
        return f"{opening}{name}{separator}{content}{closing}\n"


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation, ordered by ``turn``.

    Returns ``conv_id``, ``section``, ``piece``, the formatted ``text``, its ``loss_spans`` (the code point range of
    each ``trained_role`` text) and ``n_escaped``. Most conversations produce one row. Long ones are partitioned into
    sections of ``section_turns`` turn numbers, and a section with duplicate turn numbers is split into pieces of at
    most that many rows. Concatenating the texts by section (nulls last) and piece gives the full conversation.

    Every row is a turn, including duplicates. A null role or text is treated as empty, null turn numbers sort last,
    ties are broken by role and text, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """

    def format_sections(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for piece, piece_turns in enumerate(
                batched(map(itemgetter("role", "text"), group), section_turns)
            ):
                text, parsed, n_escaped = template.render(piece_turns)
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role == trained_role
                ]
                yield conv_id, section, piece, text, loss_spans, n_escaped

    normalized = turns.select(
        F.col("conv_id").cast("long"),
        _section(section_turns),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    ordered = normalized.repartition("conv_id", "section").sortWithinPartitions(
        *normalized.columns
    )
    return ordered.mapInArrow(
        lambda batches: _to_batches(
            format_sections(_to_rows(batches)), _FORMATTED_SCHEMA
        ),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute per-conversation counts and digests for auditing.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 does not support partial aggregation, so all
    pieces of a conversation stream through one task, which keeps one batch in memory at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "piece"
    )
    return _compute_digests(ordered, template)


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Compute ``conversation_digests`` for the output of ``format_conversations`` with one shuffle of the texts.

    A single-section conversation is hashed by the task that formatted it. Only longer ones are shuffled again.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    section_counts = (
        turns.select("conv_id", _section(section_turns))
        .distinct()
        .groupBy("conv_id")
        .count()
    )
    long_conv_ids = broadcast_if_small(
        materialize(section_counts.filter("count > 1").select("conv_id"))
    )
    short_convs, long_convs = (
        format_conversations(
            lookup_join(turns, long_conv_ids, ["conv_id"], how),
            template,
            trained_role,
            section_turns,
        )
        for how in ("left_anti", "left_semi")
    )
    return _compute_digests(short_convs, template).union(
        conversation_digests(long_convs, template)
    )


def _section(section_turns: int) -> Column:
    return F.floor(F.col("turn") / section_turns).alias("section")


def _compute_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute digests per conversation. Its pieces must be contiguous and sorted within a single partition."""

    def hash_conversations(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for piece in pieces:
                formatted_chars += len(piece["text"])
                for turn in template.parse(piece["text"]):
                    n_turns += 1
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in piece["loss_spans"]:
                    loss_text = template.unescape(
                        piece["text"][span["start"] : span["end"]]
                    )
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return formatted.mapInArrow(
        lambda batches: _to_batches(
            hash_conversations(_to_rows(batches)), _DIGEST_SCHEMA
        ),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
