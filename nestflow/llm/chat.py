"""Chat formatting from an event log.

Events are brought together by conversation, sorted by sequence and folded into final
messages: streamed deltas are appended, edits replace a message and what answered it, a
regeneration discards the last answer. Messages are rendered one at a time as they become
final, so a long conversation is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
# Control strings of this template and of common others, with any backslashes put in before.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """The text with a backslash inside each control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """Stored turns ``(conv_id, turn, role, text)`` as events, each a whole message."""
    return conversations.select("conv_id", F.col("turn").alias("sequence"), F.lit("message").alias("kind"), "role", "text")


def format_events(events: DataFrame) -> DataFrame:
    """``(conv_id, part, formatted, loss_start, loss_end)``: a conversation's text is its parts in order.

    ``events`` has ``conv_id``, ``sequence``, ``kind``, ``role`` and ``text``; other columns
    are ignored. The kinds are:

    * ``message`` (also null): a new message;
    * ``delta``: text to append to the last message, or a new one if its role is another;
    * ``edit``: text that replaces the last message of the role, or the one before the last,
      and drops the answer to it; a new message if neither has the role;
    * ``regenerate``: drops the last message if it has the role.

    The characters from ``loss_start`` to ``loss_end`` of a part are trained on: the texts of
    the assistant. Null texts and roles are empty. Events with equal sequences are taken by
    kind, role and text; a null sequence comes last. Rows without a conversation id are one
    conversation.
    """
    columns = ["conv_id", "sequence", "kind", "role", "text"]
    conv_type = events.schema["conv_id"].dataType.simpleString()
    return (events.select(columns).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("sequence").asc_nulls_last(), "kind", "role", "text")
            .mapInArrow(_render, f"conv_id {conv_type}, part long, formatted string, loss_start long, loss_end long"))


def formatted_digests(parts: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their parts as ``format_events`` gives them.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: hashes are
    of the unescaped role and text of every turn, each followed by a line feed, and of all
    unescaped text under the loss mask.
    """
    conv_type = parts.schema["conv_id"].dataType.simpleString()
    return parts.mapInArrow(_read_back, f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def _fold(pending: list[list[str]], kind: str, role: str, text: str) -> None:
    """Applies an event to the messages that may still change: the last two."""
    if kind == "delta" and pending and pending[-1][0] == role:
        pending[-1][1] += text
    elif kind == "regenerate":
        if pending and pending[-1][0] == role:
            pending.pop()
    else:
        if kind == "edit" and role in (roles := [r for r, _ in pending]):
            del pending[len(roles) - 1 - roles[::-1].index(role):]
        pending.append([role, text])


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, pending, part = None, [], 0
    kind_of_id = None

    def final(keep: int) -> list[tuple]:
        nonlocal part
        rows = []
        while len(pending) > keep:
            role, text = pending.pop(0)
            head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
            end = len(head) + len(body) if role == TRAINED_ROLE else len(head)
            rows.append((conversation, part, head + body + END, len(head), end))
            part += 1
        return rows

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((),) * 5
        types = (kind_of_id, pa.int64(), pa.string(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["conv_id", "part", "formatted", "loss_start", "loss_end"])

    for batch in batches:
        kind_of_id = batch.schema.field("conv_id").type
        rows = []
        for conv, kind, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text")]):
            if conv != conversation:
                rows += final(0)
                conversation, part = conv, 0
            _fold(pending, kind or "message", role or "", text or "")
            rows += final(2)
        yield as_batch(rows)
    if pending:
        yield as_batch(final(0))


class _Reader:
    """Running digests of one conversation."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def read(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, text = formatted.removeprefix(ROLE).removesuffix(END).split(TEXT)
        self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
        trained = unescape(formatted[loss_start:loss_end])
        self.loss.update(trained.encode("utf-8", "surrogatepass"))
        self.n_turns += 1
        self.loss_chars += len(trained)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, kind_of_id = None, None

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((),) * 6
        types = (kind_of_id, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        kind_of_id = batch.schema.field("conv_id").type
        rows = []
        for conv, *part in zip(*[batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]):
            if reader is None or conv != reader.conversation:
                if reader:
                    rows.append(reader.row())
                reader = _Reader(conv)
            reader.read(*part)
        yield as_batch(rows)
    if reader:
        yield as_batch([reader.row()])
