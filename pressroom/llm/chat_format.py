"""One chat format for records of different layouts.

A record (JSON) is recognised by the hash of its nested field paths, which names
a declarative layout: where the turns' roles and texts lie.  Turns are written in
a template with control strings around them; control strings inside texts are
escaped reversibly, so that no text can open or close a turn.  A loss mask marks
the texts of the assistant.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
ASSISTANT = "assistant"
# Other names that data sets give to the roles.
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


@dataclass(frozen=True)
class Turn:
    """Fields of one turn: its texts, joined by an empty line, and either the
    field of its role or the role itself.  "a[].b" means b of every item of a."""

    texts: tuple[str, ...]
    role_field: str | None = None
    role: str | None = None


# Fields that say something about a record or turn and are no part of the talk.
METADATA = frozenset("id uuid meta metadata source url lang language tags category score model created_at timestamp".split())

LAYOUTS = {
    "message": (Turn(("text",), role_field="role"),),
    "content message": (Turn(("content",), role_field="role"),),
    "messages": (Turn(("messages[].content",), role_field="messages[].role"),),
    "conversations": (Turn(("conversations[].value",), role_field="conversations[].from"),),
    "prompt and response": (Turn(("prompt",), role="user"), Turn(("response",), role=ASSISTANT)),
    "system, prompt and response": (
        Turn(("system",), role="system"),
        Turn(("prompt",), role="user"),
        Turn(("response",), role=ASSISTANT),
    ),
    "prompt and completion": (Turn(("prompt",), role="user"), Turn(("completion",), role=ASSISTANT)),
    "question and answer": (Turn(("question",), role="user"), Turn(("answer",), role=ASSISTANT)),
    "instruction": (Turn(("instruction",), role="user"), Turn(("output",), role=ASSISTANT)),
    "instruction and input": (Turn(("instruction", "input"), role="user"), Turn(("output",), role=ASSISTANT)),
}


def field_paths(record: object, at: str = "") -> set[str]:
    """The paths of all leaves; the items of a list share theirs."""
    if isinstance(record, dict):
        return {p for k, v in record.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(record, list):
        return {p for v in record for p in field_paths(v, f"{at}[]")}
    return {at}


def _layout_paths(turns: tuple[Turn, ...]) -> set[str]:
    return {p for t in turns for p in (*t.texts, t.role_field) if p}


def fingerprint(paths: set[str]) -> str:
    """Of all paths without metadata, so that no layout fits a record with a field it
    would lose."""
    said = [p for p in paths if METADATA.isdisjoint(p.replace("[]", "").split("."))]
    return hashlib.sha256("\n".join(sorted(said)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(_layout_paths(turns)): turns for turns in LAYOUTS.values()}


def _values(record: dict, path: str) -> list[object]:
    """One value, or one for each item of the list that the path goes through."""
    outer, _, inner = path.partition("[].")
    return [item.get(inner) for item in record[outer]] if inner else [record.get(outer)]


def _as_text(value: object) -> str:
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of each turn; None where no layout fits."""
    try:
        parsed = json.loads(record or "")
        turns = _BY_FINGERPRINT.get(fingerprint(field_paths(parsed))) if isinstance(parsed, dict) else None
    except (ValueError, RecursionError):  # no JSON, or nested too deeply for any layout
        return None
    if turns is None:
        return None
    found = []
    for turn in turns:
        texts = list(zip(*[_values(parsed, p) for p in turn.texts]))
        roles = _values(parsed, turn.role_field) if turn.role_field else [turn.role] * len(texts)
        for role, parts in zip(roles, texts):
            named = _as_text(role)
            kept = [_as_text(x) for x in parts]
            found.append((ROLES.get(named, named), "\n\n".join(x for x in kept if x) if len(kept) > 1 else kept[0]))
    return found


def turns_of(record: Column) -> Column:
    """canonical_turns of a column, as an array of (role, text)."""

    def convert(records: pd.Series) -> pd.Series:
        found = [canonical_turns(x) for x in records]
        return pd.Series([x and [{"role": r, "text": t} for r, t in x] for x in found], dtype=object)

    return F.pandas_udf(convert, "array<struct<role:string,text:string>>")(record)


def escape(text: Column) -> Column:
    """"<|" gets a backslash between, and so does "<\\\\|" with any number of them."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(records: DataFrame) -> DataFrame:
    """``records`` with part, formatted, loss_start and loss_end for column
    ``record``, which they replace: one row per turn.

    The parts of a conversation, in order, are its whole formatted text.  The
    loss mask covers loss_start..loss_end of a part, in characters; it is empty
    unless the turn is the assistant's.  Null texts are empty.  A record that is
    null, no JSON or of no known layout keeps one row, with nulls.
    """
    new = ("record", "part", "formatted", "loss_start", "loss_end")
    kept = [F.col(f"`{c}`") for c in records.columns if c.lower() not in new]
    rows = records.select(F.struct(F.lit(0).alias("_none"), *kept).alias("_row"), turns_of(F.col("record")).alias("turns"))
    rows = rows.select("_row", F.posexplode_outer("turns").alias("part", "turn"))
    role = F.regexp_replace(escape(F.col("turn.role")), "\n", LINE)
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escape(F.col("turn.text"))
    start = F.length(head)
    masked = F.when(F.col("turn.role") == ASSISTANT, F.length(text)).otherwise(0)
    return rows.select(
        "_row.*", "part", F.concat(head, text, F.lit(END)).alias("formatted"), start.alias("loss_start"), (start + masked).alias("loss_end")
    ).drop("_none")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        turns.append((unescape(role.replace(LINE, "\n")), unescape(text)))
    return turns


class _Digest:
    """Lengths and hashes of one conversation, fed part by part."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        self.chars += len(formatted)
        for role, text in read_back(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        masked = unescape(formatted[int(start) : int(end)])
        self.loss_chars += len(masked)
        self.loss.update(masked.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _DIGEST.split(", ")]
    now = None
    for rows in batches:
        done = []
        for conv_id, formatted, start, end in rows.itertuples(index=False):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            if formatted is not None:
                now.add(formatted, start, end)
        yield pd.DataFrame(done, columns=columns)
    if now:
        yield pd.DataFrame([now.row()], columns=columns)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them, per conv_id.

    ``messages`` has conv_id, turn, role and text; rows of equal turn go by role,
    then text.  A conversation passes through its task part by part, so its
    length needs no memory.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    order = ["conv_id", "turn", "role", "text"]
    parts = format_turns(messages.select(*order, record.alias("record")))
    dealt = parts.repartition("conv_id").sortWithinPartitions(*order, "part")
    return dealt.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(_digests, _DIGEST)
