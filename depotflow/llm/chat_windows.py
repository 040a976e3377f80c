"""Conversations as training windows that fit a token budget.

A running sum of the turns' tokens, roles and marks included, decides where a window ends;
it always ends between turns. Each further window repeats the system turn and as many of the last turns as fit the
history budget. The loss mask covers assistant texts, and each of them once: a repeated one
is masked.

Format: ``<|turn|>role<|text|>text<|end|>`` for each turn. Control strings in roles and
texts, also those of other common chat formats, get a backslash that reading takes out again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tokens import read_vocabulary, text_encoder
from depotflow.session import ship_package

TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
#: ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``, with any backslashes after the first character.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class Budget:
    #: Tokens of a window as it is written. Only a single turn that is longer by itself exceeds it.
    window: int = 1024
    #: Tokens of earlier turns that a window may repeat, besides the system turn.
    history: int = 256


def windows(turns, budget: Budget = Budget()):
    """Yield (repeated turns, new turns) of each window for an iterable of (role, text, n_tokens).

    Only the open window is held. A turn above the budget gets a window of its own, with
    what it repeats.
    """
    system, repeated, new, used = [], [], [], 0
    for i, turn in enumerate(turns):
        if new and used + turn[2] > budget.window:
            yield repeated, new
            past, room = [], min(budget.history, budget.window - turn[2] - sum(t[2] for t in system))
            for old in reversed([t for t in repeated if t not in system] + [t for t in new if t not in system]):
                room -= old[2]
                if room < 0:
                    break
                past.append(old)
            repeated, new = system + past[::-1], []
            used = sum(t[2] for t in repeated)
        if i == 0 and turn[0] == "system":
            system = [turn]
        new.append(turn)
        used += turn[2]
    if new:
        yield repeated, new


def marked(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it is written: what stands before its text, the text, and what ends it."""
    return f"<|turn|>{escape(role)}<|text|>", escape(text), "<|end|>"


def render(repeated: list, new: list) -> tuple[str, list[list[int]]]:
    """A window's text and its loss spans [start, end) in code points."""
    parts, at, loss = [], 0, []
    for i, (role, text, _) in enumerate(repeated + new):
        head, body, end = marked(role, text)
        at += len(head)
        if role == "assistant" and i >= len(repeated):
            loss.append([at, at + len(body)])
        at += len(body) + len(end)
        parts += head, body, end
    return "".join(parts), loss


def format_conversations(turns: DataFrame, vocabulary_path: str, budget: Budget = Budget()) -> DataFrame:
    """Windows of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (0, 1, ...), text, n_repeated (turns at its start that an earlier
    window holds) and loss (spans in code points). Turns are taken by number, ties by role
    and text; repeated rows are turns of their own. A null role or text is empty. Rows with
    a null conv_id form one conversation. Other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def rows_of(batches):
        encode = text_encoder(vocabulary.value)
        for batch in batches:
            turns = [(role or "", text or "") for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            for key, turn, ids in zip(batch.column(0).to_pylist(), turns, encode(["".join(marked(*turn)) for turn in turns])):
                yield key, (*turn, len(ids) // 4)

    def formatted(batches):
        from itertools import groupby

        rows = []
        for key, group in groupby(rows_of(batches), key=lambda r: r[0]):
            for i, (repeated, new) in enumerate(windows((turn for _, turn in group), budget)):
                rows.append((key, i, *render(repeated, new), len(repeated)))
                if len(rows) == 500:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(formatted, "conv_id long, window int, text string, loss array<array<int>>, n_repeated int"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.list_(pa.int32())), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["conv_id", "window", "text", "loss", "n_repeated"])


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of ``format_conversations`` say, for each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars. Texts
    are digested as they pass, so a conversation of any length takes little memory.
    """
    ship_package(formatted.sparkSession)

    def digests(batches):
        from hashlib import sha256

        def closed():
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([key], pa.int64()), "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
                "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]})

        turns = None
        for batch in batches:
            for row in batch.to_pylist():
                if turns is None or row["conv_id"] != key:
                    if turns:
                        yield closed()
                    key, turns, loss, n_turns, loss_chars, chars = row["conv_id"], sha256(), sha256(), 0, 0, 0
                chars += len(row["text"])
                for i, (role, text) in enumerate(TURN.findall(row["text"])):
                    if i >= row["n_repeated"]:
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8", "replace"))
                        n_turns += 1
                for start, end in row["loss"]:
                    text = unescape(row["text"][start:end])
                    loss.update(text.encode("utf-8", "replace"))
                    loss_chars += len(text)
        if turns:
            yield closed()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
