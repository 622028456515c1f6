"""Bring conversations of different layouts into one chat template with a loss mask.

A record is a JSON object. The hash of its nested field paths selects a declared mapping, which says where the turns
are: a list of messages, or fields of the record that are one turn each. Canonical turns are written as

    <|im_start|>role\\ntext<|im_end|>\\n

and control strings inside texts are escaped reversibly with one backslash after their first character, so a text can't
end its turn or open another. The loss mask covers the escaped text of assistant turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning in common chat templates; a text that holds them gets them escaped.
CONTROL = (START, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
LEARNT_ROLE = "assistant"

#: Layouts: the field paths a record must and may have, and its turns. ``list`` names a list of messages with ``role``
#: and ``text`` fields; otherwise ``fields`` gives turns in order, each a role and the fields that its text joins.
LAYOUTS = (
    {"must": ("messages[].role", "messages[].content"), "list": "messages", "role": "role", "text": "content"},
    {"must": ("conversations[].from", "conversations[].value"), "list": "conversations", "role": "from", "text": "value"},
    {"must": ("prompt", "completion"), "may": ("system",),
     "fields": (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))},
    {"must": ("prompt", "response"), "may": ("system",),
     "fields": (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))},
    {"must": ("instruction", "output"), "may": ("input", "system"),
     "fields": (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))},
)
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}

_PLAIN = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Add a backslash after the first character of each control string, escaped ones included."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def paths(value: object, at: str = "") -> set[str]:
    """The nested field paths of a JSON value; ``[]`` stands for the items of a list."""
    if isinstance(value, dict) and value:
        return set().union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(field_paths: Iterable[str]) -> str:
    """A hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(field_paths)).encode()).hexdigest()[:16]


def by_fingerprint(layouts: Iterable[dict] = LAYOUTS) -> dict[str, dict]:
    """Each layout under the fingerprints of its fields, with every choice of those it may have."""
    return {fingerprint({*x["must"], *chosen}): x for x in layouts for n in range(len(x.get("may", ())) + 1) for chosen in combinations(x.get("may", ()), n)}


def turns(record: dict, layout: dict, roles: dict[str, str] = ROLES) -> list[tuple[str, str]]:
    """Canonical (role, text) turns of a record; a null role or text is empty, and so is a missing field's turn left out."""
    if "list" in layout:
        found = [(m.get(layout["role"]), m.get(layout["text"])) for m in record[layout["list"]]]
    else:
        found = [(role, "\n".join(str(record[f] or "") for f in fields if f in record)) for role, fields in layout["fields"] if any(f in record for f in fields)]
    return [(roles.get(str(r or ""), str(r or "")), str(t or "")) for r, t in found]


def render(conversation: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the code point ranges under the loss mask."""
    parts, spans, at = [], [], 0
    for role, text in conversation:
        head = f"{START}{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n"
        body = escape(text)
        if role == LEARNT_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += head, body, f"{END}\n"
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(unescape(plain(m[1])), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_chats(records: DataFrame, layouts: tuple[dict, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``layout`` (fingerprint), ``formatted`` and ``loss_spans`` for rows of ``conv_id`` and JSON ``record``.

    A record that is null, isn't a JSON object, has no turns or a layout not declared keeps its row, with its
    fingerprint if it has one, and null ``formatted``, so it can be found and its layout declared.
    """
    known = by_fingerprint(layouts)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def formatted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, texts, spans = [], [], []
            for record in batch.column(1).to_pylist():
                try:
                    value = json.loads(record or "null")
                except ValueError:
                    value = None
                mark = fingerprint(paths(value)) if isinstance(value, dict) else None
                text, span = render(turns(value, known[mark])) if mark in known else (None, None)
                marks.append(mark)
                texts.append(text)
                spans.append(span)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.string()), pa.array(texts, pa.string()), pa.array(spans, spans_type)],
                                             ["conv_id", "layout", "formatted", "loss_spans"])

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(
        formatted, "conv_id long, layout string, formatted string, loss_spans array<struct<start: long, end: long>>")


def records_of(messages: DataFrame) -> DataFrame:
    """One record a conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``, in order of ``turn``.

    Rows of a conversation with the same turn are ordered by role and text, and repeated rows stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return messages.groupBy("conv_id").agg(F.to_json(F.struct(ordered.alias("messages"))).alias("record"))


def digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: their turns and the text under the loss mask, as counts and SHA-256 digests."""
    def read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"] or ""
                found = parse(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss_spans"] or ())
                rows.append((row["conv_id"], len(found), sha("".join(f"{r}\n{t}\n" for r, t in found)), len(learnt), sha(learnt), len(text)))
            kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(read_back, schema)
