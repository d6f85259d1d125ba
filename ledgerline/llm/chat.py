"""Conversations as training text that stores shared openings once.

Conversations that begin with the same turns form a tree.  It is written depth
first into packs: a turn that several conversations of a pack share appears once,
and every segment says at which position its first character stands in its own
conversation and which ranges of the pack before it belong to its past (and may be
attended to).  Offsets count code points.

A turn of the assistant is ``text</s>``; any other turn is ``[INST] role``, a line
end, the text and `` [/INST]``.  Control strings inside roles and texts get a backslash
after their first character, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_CHARS = 65_536
ASSISTANT = "assistant"
_OPEN, _CLOSE, _END = "[INST] ", " [/INST]", "</s>"
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"\[INST\] (?P<role>(?:[^\n\\]|\\.)*)\n(?P<text>.*?) \[/INST\]|(?P<reply>.*?)</s>", re.S)
_ROWS = 512

TURNS = "turns array<struct<turn: bigint, role: string, text: string>>"
PACKS = (
    "conversations array<struct<conv_id: bigint, segment: int>>, text string, "
    "segments array<struct<start: int, end: int, position: int, loss_start: int, loss_end: int, attends: array<struct<start: int, end: int>>>>"
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """The formatted turn, and where in it the characters lie that a model is trained on (none unless the assistant's)."""
    body = escape(text or "")
    if role == ASSISTANT:
        return body + _END, 0, len(body)
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{_OPEN}{name}\n{body}{_CLOSE}", 0, 0


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation; a null role or text comes back empty."""
    turns = []
    for m in _TURN.finditer(formatted):
        if m["reply"] is not None:
            turns.append((ASSISTANT, unescape(m["reply"])))
        else:
            turns.append((re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], unescape(m["role"])), unescape(m["text"])))
    return turns


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each conversation one hash per turn that covers all turns up to it."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            chain, path = hashlib.blake2b(digest_size=8), []
            for t in turns:
                chain.update(render_turn(t["role"], t["text"])[0].encode("utf-8", "surrogatepass"))
                path.append(int.from_bytes(chain.digest(), "big", signed=True))
            paths.append(path)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))], names=[*batch.schema.names, "path"])


class _Pack:
    """One pack under construction; ``open_`` holds the turns that lead to the latest conversation's end."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.segments: list[dict] = []
        self.leaves: list[dict] = []
        self.open: list[tuple[int, int]] = []

    def add(self, conv_id: int | None, path: list[int], turns: list[dict]) -> None:
        shared = 0
        while shared < min(len(path), len(self.open)) and self.open[shared][0] == path[shared]:
            shared += 1
        del self.open[shared:]
        for key, turn in zip(path[shared:], turns[shared:], strict=True):
            text, loss_start, loss_end = render_turn(turn["role"], turn["text"])
            attends, position = [], 0
            if self.open:
                before = self.segments[self.open[-1][1]]
                attends = [*before["attends"]]
                if attends and attends[-1]["end"] == before["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": before["end"]}
                else:
                    attends.append({"start": before["start"], "end": before["end"]})
                position = before["position"] + before["end"] - before["start"]
            start = self.size
            self.segments.append(
                {"start": start, "end": start + len(text), "position": position, "loss_start": start + loss_start, "loss_end": start + loss_end, "attends": attends}
            )
            self.parts.append(text)
            self.size += len(text)
            self.open.append((key, len(self.segments) - 1))
        self.leaves.append({"conv_id": conv_id, "segment": self.open[-1][1]})

    def row(self) -> dict:
        return {"conversations": self.leaves, "text": "".join(self.parts), "segments": self.segments}


def _packed(schema: pa.Schema, pack_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = _Pack()
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            for row in batch.slice(at, _ROWS).to_pylist():
                if pack.size >= pack_chars or len(pack.leaves) >= pack_chars:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema=schema)
                    pack = _Pack()
                pack.add(row["conv_id"], row["path"], row["turns"])
    if pack.leaves:
        yield pa.RecordBatch.from_pylist([pack.row()], schema=schema)


def pack(messages: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of formatted conversations from messages (conv_id, turn, role, text; other columns are ignored).

    A conversation is all rows of one ``conv_id`` by ``turn``; rows with equal turns are ordered by role and text, and
    rows without an id form one conversation.  Conversations are dealt out in the order of their tree, so most shared
    openings meet in one pack; where a tree spans packs, its open turns are repeated at the start of the next one.  That
    keeps a tree of any size spread over tasks.  A pack closes once it holds ``pack_chars`` characters.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(PACKS))
    row = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role"), F.col("text"))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    paths = whole.mapInArrow(_paths, f"conv_id bigint, {TURNS}, path array<bigint>")
    spread = F.xxhash64("conv_id")
    ordered = paths.repartitionByRange(F.slice("path", 1, 8), spread).sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(lambda batches: _packed(schema, pack_chars, batches), PACKS)


def _digest(parts: list[str]) -> str:
    sha = hashlib.sha256()
    for part in parts:
        sha.update(part.encode("utf-8", "surrogatepass"))
    return sha.hexdigest()


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack_row in batch.to_pylist():
            text, segments, rows = pack_row["text"], pack_row["segments"], []
            by_start = {s["start"]: s for s in segments if s["end"] > s["start"]}
            for leaf in pack_row["conversations"]:
                last = segments[leaf["segment"]]
                spans = [*((a["start"], a["end"]) for a in last["attends"]), (last["start"], last["end"])]
                turns = read_turns("".join(text[a:b] for a, b in spans))
                loss = []
                for at, end in spans:
                    while at < end:
                        s = by_start[at]
                        loss.append(unescape(text[s["loss_start"] : s["loss_end"]]))
                        at = s["end"]
                rows.append(
                    {
                        "conv_id": leaf["conv_id"], "n_turns": len(turns), "turns_sha256": _digest([p for r, t in turns for p in (r, "\n", t, "\n")]),
                        "loss_chars": sum(map(len, loss)), "loss_sha256": _digest(loss), "formatted_chars": last["position"] + last["end"] - last["start"],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=_SUMMARY_ARROW)


SUMMARY = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_SUMMARY_ARROW = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in SUMMARY.split(", "))])


def read_back(packs: DataFrame) -> DataFrame:
    """One row per packed conversation, read from the packs through attention ranges and loss marks alone.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_chars`` and ``loss_sha256`` the text a
    model is trained on; ``formatted_chars`` is the length of the formatted conversation.
    """
    return packs.mapInArrow(_read_back, SUMMARY)
