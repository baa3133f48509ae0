"""Chat logs as training text, with a mask of what to learn.

A chat service logs events: new messages, streamed pieces of them, edits, answers
generated again.  The log is partitioned by conversation and sorted, and one pass
over each part folds the events into final messages and renders them.  A long
conversation is divided into parts of so many turns, which are folded apart, so
none is held whole by a task.

The marks of the template, and other strings that a tokenizer may take for control
tokens, can also occur in what people write.  There they get a backslash after
their first character, which reading the text back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.llm.common import only, stored

TURNS_PER_PART = 256


@dataclass(frozen=True)
class Template:
    """The marks around each turn, the control strings to escape in texts, and the role to learn from."""

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: str = "assistant"

    def __post_init__(self) -> None:
        firsts = {c[:1] for c in self._all}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in self._all):
            raise ValueError("control strings need two characters, no backslash, and each first character only in front")

    @property
    def _all(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.controls)

    def _pattern(self, backslashes: str) -> str:
        return "|".join(re.escape(c[0]) + backslashes + re.escape(c[1:]) for c in self._all)

    def escape(self, text: str) -> str:
        return re.sub(self._pattern(r"\\*"), lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return re.sub(self._pattern(r"\\+"), lambda m: m[0][0] + m[0][2:], text)

    def render(self, messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
        """The text of all messages, and where in it the learned ones lie."""
        pieces, spans, length = [], [], 0
        for role, text in messages:
            head, body = self.start + self.escape(role) + self.middle, self.escape(text)
            if role == self.learned:
                spans.append({"start": length + len(head), "stop": length + len(head) + len(body)})
            pieces += [head, body, self.end]
            length += len(head) + len(body) + len(self.end)
        return "".join(pieces), spans

    def read(self, text: str) -> Iterator[tuple[str, str]]:
        """The messages of a rendered text."""
        for turn in text.split(self.end)[:-1]:
            role, _, body = turn.removeprefix(self.start).partition(self.middle)
            yield self.unescape(role), self.unescape(body)


CHAT = Template()
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rendered(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    """Fold sorted events; a part is rendered when the next one begins."""
    part, turn, messages, done = None, None, [], []

    def finish() -> None:
        if part is not None:
            done.append((*part, *template.render([(role, "".join(pieces)) for role, pieces in messages])))
            messages.clear()

    def flush() -> pa.RecordBatch:
        ids, numbers, texts, spans = zip(*done, strict=True)
        columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, _SPANS)]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "formatted", "learned"])

    for batch in batches:
        for conv, number, at, event, role, text in _rows(batch):
            if (conv, number) != part:
                finish()
                part, turn = (conv, number), ()
            if event == "message" or at != turn:
                messages.append((role or "", []))
                turn = at
            if event in ("edit", "regenerate"):
                messages[-1][1].clear()
            messages[-1][1].append(text or "")
        if done:
            yield flush()
    finish()
    if done:
        yield flush()


def format_chats(events: DataFrame, template: Template = CHAT, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """The final messages of every conversation as training text.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (the order of events), ``event``, ``role`` and ``text``.  A
    ``message`` opens a message at its turn; a ``delta`` adds text to it; an ``edit`` replaces its text, and so does a
    ``regenerate``, after which deltas may follow.  Other events are ignored.

    The result has one row for each ``turns_per_part`` turns of a conversation: ``conv_id``, ``part`` (0 for the first
    turns), ``formatted``, and ``learned``, the spans of it, in characters, that hold the texts of the learned role.
    The text of a conversation is that of its parts in order.

    A NULL text or role is empty.  Turns may have gaps; several messages at one turn follow each other as they were
    opened.  A NULL turn comes before all others, in a part of its own without a number.  A delta or edit without a
    message opens one.  Events without a conversation are left out.  An empty log gives an empty result.
    """
    known = F.col("event").isin("message", "delta", "edit", "regenerate") & F.col("conv_id").isNotNull()
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    log = events.where(known).select("conv_id", part, "turn", "event", "role", "text", "seq")
    log = log.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "seq").drop("seq")
    spans = "array<struct<start: long, stop: long>>"
    return log.mapInArrow(
        partial(_rendered, template=template), f"conv_id long, part long, formatted string, learned {spans}"
    )


def _summaries(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose parts follow each other."""
    current, done = None, []
    for batch in batches:
        for conv, text, spans in _rows(batch):
            if current is None or current["conv_id"] != conv:
                current = {"conv_id": conv, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0}
                current |= {"loss": hashlib.sha256(), "formatted_chars": 0}
                done.append(current)
            for role, said in template.read(text):
                current["n_turns"] += 1
                current["turns"].update(f"{role}\n{said}\n".encode())
            for span in spans:
                said = template.unescape(text[span["start"] : span["stop"]])
                current["loss_chars"] += len(said)
                current["loss"].update(said.encode())
            current["formatted_chars"] += len(text)
        if len(done) > 1:
            yield _summary_batch(done[:-1])
            del done[:-1]
    if done:
        yield _summary_batch(done)


def _summary_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "conv_id": [r["conv_id"] for r in rows],
            "n_turns": [r["n_turns"] for r in rows],
            "turns_sha256": [r["turns"].hexdigest() for r in rows],
            "loss_chars": [r["loss_chars"] for r in rows],
            "loss_sha256": [r["loss"].hexdigest() for r in rows],
            "formatted_chars": [r["formatted_chars"] for r in rows],
        }
    )


def summarize_chats(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the stored result of :func:`format_chats` holds, read back from its texts, to compare with the source.

    One row for each conversation: ``n_turns``; ``turns_sha256``, the digest of role, line end, text and line end of
    every turn; ``loss_chars`` and ``loss_sha256`` of all learned text; ``formatted_chars``.  Only conversations of
    several parts are shuffled, to bring these in order; a digest then takes one part after the other.
    """
    divided = stored(formatted.where("NOT part <=> 0").select("conv_id").distinct(), "long_chats")
    columns = ["conv_id", "formatted", "learned"]
    short = only(formatted, divided, "conv_id", "left_anti").select(columns)
    parts = only(formatted, divided, "conv_id").repartition("conv_id").sortWithinPartitions("conv_id", "part").select(columns)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    summarize = partial(_summaries, template=template)
    return short.mapInArrow(summarize, schema).unionByName(parts.mapInArrow(summarize, schema))
