"""Chat training text: conversations cut into windows of limited length, with a loss mask.

A turn is written as ``<|im_start|>role``, a line end, its text and ``<|im_end|>`` with a line
end.  Control strings inside texts and roles get a backslash after their ``<``, which reading
takes away again, so that no text can pass for a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.encoding import PieceEncoder, load_encoder

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

WINDOWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()),
                     ("n_turns", pa.int64()), ("n_repeated", pa.int64()),
                     ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into each that already has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, and on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


@dataclass
class Turn:
    role: str
    text: str
    tokens: int = 0

    @property
    def head(self) -> str:
        return f"{START}{escape_role(self.role)}\n"

    @property
    def written(self) -> str:
        return f"{self.head}{escape(self.text)}{END}\n"


@dataclass
class Conversation:
    """The open window of a conversation whose turns arrive in order."""

    conv_id: int
    window: int = 0
    system: list[Turn] = field(default_factory=list)
    repeated: list[Turn] = field(default_factory=list)
    new: list[Turn] = field(default_factory=list)
    tokens: int = 0
    history: deque = field(default_factory=deque)
    history_tokens: int = 0

    def close(self) -> dict:
        """The row of the open window."""
        at, loss = sum(len(t.written) for t in self.repeated), []
        for turn in self.new:
            start = at + len(turn.head)
            if turn.role == "assistant":
                loss.append({"start": start, "end": start + len(escape(turn.text))})
            at += len(turn.written)
        turns = self.repeated + self.new
        row = {"conv_id": self.conv_id, "window": self.window, "text": "".join(t.written for t in turns),
               "n_tokens": self.tokens, "n_turns": len(turns), "n_repeated": len(self.repeated), "loss": loss}
        self.window, self.new = self.window + 1, []
        return row

    def add(self, turn: Turn, budget: int, history_budget: int) -> Iterator[dict]:
        """Take the next turn; yields the open window if the turn no longer fits in it."""
        if self.new and self.tokens + turn.tokens > budget:
            yield self.close()
            room = min(history_budget, budget - turn.tokens - sum(t.tokens for t in self.system))
            recent, used = [], 0
            for old in reversed(self.history):
                if used + old.tokens > room:
                    break
                recent.insert(0, old)
                used += old.tokens
            self.repeated = self.system + recent
            self.tokens = sum(t.tokens for t in self.repeated)
        first = not self.window and not self.new
        self.new.append(turn)
        self.tokens += turn.tokens
        if first and turn.role == "system":
            self.system = [turn]
            return
        self.history.append(turn)
        self.history_tokens += turn.tokens
        while self.history_tokens > history_budget:
            self.history_tokens -= self.history.popleft().tokens


def counted_turns(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder) -> Iterator[tuple[int, Turn]]:
    for batch in batches:
        turns = [Turn(r["role"] or "", r["text"] or "") for r in batch.select(["role", "text"]).to_pylist()]
        _, counts, edges = encoder.count(pa.array([t.written for t in turns], pa.string()))
        ends = np.concatenate([[0], np.cumsum(counts)])[edges]
        for conv_id, turn, tokens in zip(batch.column("conv_id").to_pylist(), turns, np.diff(ends).tolist()):
            turn.tokens = tokens
            yield conv_id, turn


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows of whole turns.

    A running total of tokens decides where a window ends.  Each later window repeats the
    system turn and up to ``history`` tokens of the turns before it; ``n_repeated`` counts
    these, and ``loss`` (stretches of ``text`` in code points) leaves them out, so every
    assistant text is a target once.  A turn beyond the budget isn't cut: it stands in a window
    that is longer.  Null texts and roles are empty; equal turn numbers are ordered by role and
    text; rows without a conversation form one of their own; other columns are left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, rows = None, []
        for conv_id, turn in counted_turns(batches, load_encoder(tokenizer, keep_space=True)):
            if open_one is None or open_one.conv_id != conv_id:
                if open_one:
                    rows.append(open_one.close())
                open_one = Conversation(conv_id)
            rows.extend(open_one.add(turn, budget, history))
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, WINDOWS)
                rows = []
        if open_one:
            rows.append(open_one.close())
        yield pa.RecordBatch.from_pylist(rows, WINDOWS)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(write, "conv_id long, window long, text string, n_tokens long, n_turns long, "
                                     "n_repeated long, loss array<struct<start: long, end: long>>")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation its turns and its training targets, as hashes.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_chars`` and
    ``loss_sha256`` the text under the loss mask, without escapes; ``formatted_chars`` is the
    length of all windows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, turns, loss = None, None, None

        def closed() -> dict:
            return row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

        for batch in batches:
            rows = []
            for window in batch.to_pylist():
                if row is None or row["conv_id"] != window["conv_id"]:
                    if row:
                        rows.append(closed())
                    row = {"conv_id": window["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                found = TURN.findall(window["text"])[window["n_repeated"]:]
                for role, text in found:
                    turns.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                for span in window["loss"]:
                    target = unescape(window["text"][span["start"]:span["end"]])
                    loss.update(target.encode())
                    row["loss_chars"] += len(target)
                row["n_turns"] += len(found)
                row["formatted_chars"] += len(window["text"])
            yield pa.RecordBatch.from_pylist(rows, DIGESTS)
        if row:
            yield pa.RecordBatch.from_pylist([closed()], DIGESTS)

    ordered = (windows.select("conv_id", "window", "text", "n_repeated", "loss")
               .repartition("conv_id").sortWithinPartitions("conv_id", "window"))
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
