"""Conversations of many layouts as canonical turns, and their training format with a loss mask.

The nested field paths of a record are hashed; the hash selects the declared layout that says where its
turns are. Control strings inside texts are escaped, so that no text can end or begin a turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates give a meaning, in two parts: a backslash between them takes it away.
_CONTROL = r"(\|\w*\|>|/?s>|/?INST\]|</?SYS>>)"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
TURNS = "array<struct<role: string, text: string>>"
FORMATTED = "struct<text: string, loss: array<struct<begin: int, end: int>>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either a list of messages, with the fields of their role and text, or single fields with the role that each
    speaks in. ``optional`` fields may be absent. ``roles`` renames roles.
    """

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        """The paths that records of this layout have, optional ones included."""
        listed = {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"} if self.messages else set()
        return listed | {field for field, _ in self.fields}

    def turns(self, record: dict) -> list[tuple[str, str]]:
        """The canonical turns of a record; fields that are absent, null or empty add none, null messages are empty."""
        names = dict(self.roles)
        out = [(role, str(record[field])) for field, role in self.fields if record.get(field)]
        for message in (record.get(self.messages) or []) if self.messages else []:
            role = str((message or {}).get(self.role) or "")
            text = (message or {}).get(self.text)
            out.append((names.get(role, role), "" if text is None else str(text)))
        return out


_SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
LAYOUTS = [
    Layout("turns", "turns", "role", "text"),
    Layout("messages", "messages", "role", "content", fields=(("system", "system"),), optional=("system",), roles=_SPEAKERS),
    Layout("conversations", "conversations", "from", "value", fields=(("system", "system"),), optional=("system",),
           roles=_SPEAKERS),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
    Layout("prompt and completion", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("prompt and response", fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")),
           optional=("system",)),
    Layout("question and answer", fields=(("context", "user"), ("question", "user"), ("answer", "assistant")),
           optional=("context",)),
]


def fingerprint(paths: set[str]) -> int:
    """A hash of field paths, whatever their order."""
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all fields of a parsed record; ``[]`` stands for any place in a list."""
    if isinstance(value, dict) and value:
        return {found for name, inner in value.items() for found in field_paths(inner, f"{path}.{name}" if path else name)}
    if isinstance(value, list) and value:
        return {found for inner in value for found in field_paths(inner, f"{path}[]")}
    return {path} if path else set()


MESSAGE_TEXTS = {layout.text for layout in LAYOUTS if layout.messages}
# Every layout under the fingerprints of all sets of fields that it allows.
BY_FINGERPRINT = {
    fingerprint(layout.paths() - set(absent)): layout
    for layout in reversed(LAYOUTS) for n in range(len(layout.optional) + 1) for absent in combinations(layout.optional, n)}


def joined_parts(value):
    """A parsed record in which message texts given as a list of parts are one text: that of the text parts, in order."""
    if isinstance(value, list):
        return [joined_parts(inner) for inner in value]
    if not isinstance(value, dict):
        return value
    return {name: "".join(part if isinstance(part, str) else str((part or {}).get("text") or "") for part in inner)
            if name in MESSAGE_TEXTS and isinstance(inner, list) and all(isinstance(part, str | dict | None) for part in inner)
            else joined_parts(inner) for name, inner in value.items()}


def layout_of(paths: set[str]) -> Layout | None:
    """The first layout whose own fields, among ``paths``, have a fingerprint that it allows.

    Fields of other layouts may stand beside them. Lists of messages come first, as they hold whole conversations.
    """
    return next((layout for layout in LAYOUTS if BY_FINGERPRINT.get(fingerprint(paths & layout.paths())) is layout), None)


def turns_of(record: str | None) -> list[tuple[str, str]] | None:
    """The canonical turns of a JSON record; none if it is null, damaged or of no declared layout.

    An empty list of messages has no turns, unless another layout fits.
    """
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    parsed = joined_parts(parsed)
    layout = layout_of(field_paths(parsed))
    if layout:
        return layout.turns(parsed)
    return [] if any(parsed.get(layout.messages) == [] for layout in LAYOUTS if layout.messages) else None


def canonical_turns(record: Column) -> Column:
    """Column: the turns of JSON records of any declared layout, null for others. Fields that no layout knows are ignored."""
    @F.arrow_udf(TURNS)
    def of(records: pa.Array) -> pa.Array:
        found = [turns_of(value) for value in records.to_pylist()]
        return pa.array([None if turns is None else [{"role": role, "text": text} for role, text in turns] for turns in found],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return of(record)


def escaped(text: str) -> str:
    """``text`` with one more backslash inside each control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of a conversation, and where its assistant texts begin and end in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_back(text: str) -> list[tuple[str, str]]:
    """The turns that a training text was made of."""
    turns = [turn.removesuffix(END).partition(TEXT) for turn in text.split(TURN)[1:]]
    return [(unescaped(role), unescaped(body)) for role, _, body in turns]


def format_turns(turns: Column) -> Column:
    """Column ``FORMATTED``: training text and loss mask of canonical turns; null turns give a null."""
    @F.arrow_udf(FORMATTED)
    def of(batch: pa.Array) -> pa.Array:
        out = []
        for conversation in batch.to_pylist():
            if conversation is None:
                out.append(None)
                continue
            text, loss = formatted([(turn["role"] or "", turn["text"] or "") for turn in conversation])
            out.append({"text": text, "loss": [{"begin": begin, "end": end} for begin, end in loss]})
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("text", pa.string()), ("loss", pa.list_(span))]))

    return of(turns)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Rows ``(conv_id, text, loss)`` of conversations given one turn per row ``(conv_id, turn, role, text)``.

    Turns are in order of ``turn``, nulls first, then role and text; repeated rows are repeated turns, and rows
    without ``conv_id`` one conversation. A conversation must fit in a row, as its training text does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    records = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    made = records.select("conv_id", format_turns(canonical_turns(F.to_json(F.struct("turns")))).alias("made"))
    return made.select("conv_id", "made.text", "made.loss")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, loss in zip(batch.column("text").to_pylist(), batch.column("loss").to_pylist()):
            turns = read_back(text)
            said = "".join(unescaped(text[span["begin"]:span["end"]]) for span in loss)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(said), hashlib.sha256(said.encode()).hexdigest(), len(text)))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns],
                                         ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Digests of turns and of the text under the loss mask, read back from formatted ``conversations``."""
    return conversations.mapInArrow(
        _digests, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                  "loss_chars long, loss_sha256 string, formatted_chars long")
