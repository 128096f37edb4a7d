"""Conversations as training windows of a bounded number of tokens.

A window holds whole turns only. Running totals of the turns' tokens decide how
many fit. Each window after the first begins with the system turn and a limited
stretch of the turns before it, so that its first answer has a context. The loss
mask covers each assistant text once: what a window repeats is left out of it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.packing import token_ids

BUDGET = 1024
HISTORY = 256

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones. A backslash after the bracket
# takes their meaning away; strings that have backslashes there already get one more.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _formatted(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it stands in a window: its head, its text and its end."""
    return f"{TURN}{escape(role)}{TEXT}", escape(text), END


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int
    total: int
    """Tokens of the conversation up to the end of this turn."""


WINDOWS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("n_repeated", pa.int64()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
WINDOWS_SQL = "conv_id long, window long, text string, n_repeated long, loss array<struct<start:long,end:long>>"


def _window(conv_id: int | None, number: int, repeated: list[Turn], new: list[Turn]) -> tuple:
    out, loss, at = [], [], 0
    for i, turn in enumerate([*repeated, *new]):
        head, text, end = _formatted(turn.role, turn.text)
        if turn.role == "assistant" and i >= len(repeated):
            loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out.append(head + text + end)
        at += len(out[-1])
    return conv_id, number, "".join(out), len(repeated), loss


def _windows(turns, budget: int, history: int, count):
    """Windows of the turns, which come as (conv_id, role, text) in the order of their conversations.

    Only the open window and the turns that the next one may repeat are held.
    """
    now, system, repeated, new, number, total = object(), [], [], [], 0, 0
    for conv_id, role, text in turns:
        if conv_id != now:
            if new:
                yield _window(now, number, repeated, new)
            now, system, repeated, new, number, total = conv_id, [], [], [], 0, 0
        size = count(role, text)
        total += size
        begin = new[0].total - new[0].tokens if new else total - size
        if new and sum(t.tokens for t in repeated) + total - begin > budget:
            yield _window(now, number, repeated, new)
            if not number and new[0].role == "system":
                system = [new.pop(0)]
            recent = [t for t in [*repeated, *new] if t not in system]
            room = min(history, budget - size - sum(t.tokens for t in system))
            repeated = system + [t for t in recent if t.total - t.tokens >= total - size - room]
            new, number = [], number + 1
        new.append(Turn(role, text, size, total))
    if new:
        yield _window(now, number, repeated, new)


def chat_windows(
    conversations: DataFrame, tokenizer_dir: str | None = None, budget: int = BUDGET, history: int = HISTORY
) -> DataFrame:
    """Format conversations, given as rows ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a row per window: ``conv_id``, ``window`` (from 0), ``text``,
    ``n_repeated`` (how many of its first turns an earlier window has too) and
    ``loss``, the spans of ``text`` to learn from. A window has at most
    ``budget`` tokens of turns, up to ``history`` of them repeated besides the
    system turn, as far as the next turn leaves room. Only where the system turn
    and one more exceed the budget together is a window longer: no turn is ever cut. ``tokenizer_dir`` defaults to the environment variable
    TOKENIZER_DIR.

    A null role or text counts as empty. Rows without a conversation id form
    one conversation. Turns of equal number come by role and text; repeated
    rows are repeated turns. A long conversation is streamed, never held whole.
    Other columns are not read, so their names cannot clash.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def count(role, text):
        return len(token_ids("".join(_formatted(role, text)), folder))

    def run(batches):
        turns = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        rows = []
        for row in _windows(turns, budget, history, count):
            rows.append(row)
            if len(rows) == 500:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, WINDOWS_SQL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), WINDOWS, strict=True)], schema=WINDOWS)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read the windows back, as a check that they hold every turn and learn from each answer once.

    Returns per conversation the number of turns, a SHA-256 digest of all
    roles and texts, the number and digest of the characters to learn from,
    and the length of all windows.
    """

    def run(batches):
        now, state, rows = object(), None, []
        for batch in batches:
            for r in batch.to_pylist():
                if state is None or r["conv_id"] != now:
                    if state:
                        rows.append(_digest(now, state))
                    now, state = r["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in _TURN.findall(r["text"])[r["n_repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in r["loss"]:
                    learned = unescape(r["text"][span["start"] : span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(r["text"])
        if state:
            rows.append(_digest(now, state))
        yield pa.RecordBatch.from_pylist(rows, DIGESTS)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _digest(conv_id: int | None, state: list) -> dict:
    values = [conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
    return dict(zip(DIGESTS.names, values, strict=True))
