"""Convert a chat service's event log into training text with a loss mask.

Each event has a ``conv_id``, the ``turn`` it applies to, a sequence number ``seq``, an ``action``, a ``role`` and a
``text``. The actions are:

- ``message`` starts a message with that role and text;
- ``delta`` appends streamed text to the turn's latest message;
- ``edit`` and ``regenerate`` replace that message's text, and later deltas append to the new text;
- ``delete`` removes that message.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit

_SORT_COLUMNS = ("conv_id", "part", "turn", "seq", "action", "role", "text")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
    }
)
_PARTS_PER_BATCH = 256


class Message(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each message as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These delimiters and the ``reserved`` strings are escaped in roles and texts: a backslash is inserted after their
    first character, and backslashes are doubled. This prevents a message from ending its turn early or spoofing a role.
    """

    turn_start: str = "[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first ones that none has inside."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in self.controls:
            text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the spans of ``trained_role`` content, as end-exclusive code point offsets."""
        chunks, loss_spans, offset = [], [], 0
        for role, text in messages:
            header = f"{self.turn_start}{self.escape(role)}{self.text_start}"
            body = self.escape(text)
            if role == self.trained_role:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            chunks += [header, body, self.turn_end]
            offset += len(header) + len(body) + len(self.turn_end)
        return "".join(chunks), loss_spans

    def parse(self, rendered: str) -> list[Message]:
        """Parse text produced by ``render`` back into messages."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            Message(*map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]


def replay_turn_events(
    events: Iterable[tuple[str | None, str | None, str | None]],
) -> list[Message]:
    """Replay one turn's ``(action, role, text)`` events and return the resulting messages.

    A delta, edit or regenerate event starts a message if none exists. Unknown actions are ignored.
    """
    messages: list[tuple[str, list[str]]] = []
    for action, role, text in events:
        if action == "message" or (
            not messages and action in ("delta", "edit", "regenerate")
        ):
            messages.append((role or "", [text or ""]))
        elif action == "delta":
            messages[-1][1].append(text or "")
        elif action in ("edit", "regenerate"):
            messages[-1][1][:] = [text or ""]
        elif action == "delete":
            del messages[-1:]
    return [Message(role, "".join(chunks)) for role, chunks in messages]


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay each conversation and render its final messages as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Each row covers ``turns_per_part`` consecutive turn numbers, so a very long conversation is split across tasks and
    rows. Concatenating its parts in order gives the full text; span offsets are relative to their part.

    Redelivered events are deduplicated, and ties on ``seq`` are broken by action, role and text. Null roles and texts
    are treated as empty, null turns and sequence numbers sort last, and events with a null ``conv_id`` form one
    conversation. A part with no remaining messages has an empty text. Other columns are ignored.
    """
    numeric_cols = (col(name).cast("long") for name in ("conv_id", "turn", "seq"))
    df = events.select(*numeric_cols, "action", "role", "text")
    df = df.withColumn(
        "part", call_function("div", col("turn"), lit(turns_per_part))
    ).select(*_SORT_COLUMNS)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        distinct_rows = (row for row, _ in groupby(rows))
        for (conv_id, part), part_events in groupby(distinct_rows, itemgetter(0, 1)):
            turns = (
                replay_turn_events(row[4:] for row in turn)
                for _, turn in groupby(part_events, itemgetter(2))
            )
            text, loss_spans = template.render(
                message for messages in turns for message in messages
            )
            yield {
                "conv_id": conv_id,
                "part": part,
                "text": text,
                "loss_spans": loss_spans,
            }

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(parts), _PARTS_SCHEMA)
            for parts in batched(render_parts(batches), _PARTS_PER_BATCH)
        )

    sorted_events = df.repartition("conv_id", "part").sortWithinPartitions(
        *map(asc_nulls_last, _SORT_COLUMNS)
    )
    return sorted_events.mapInArrow(
        render_batches,
        "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>",
    )
