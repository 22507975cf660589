"""Chat transcripts for training, rebuilt from logs of events.

A log has one row per event of a conversation. Spark brings the events of a
conversation together in order; each task folds them into final messages as
they stream by, holding one conversation at a time, and renders these in a
template that can be read back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
RENDERED = "conv_id bigint, formatted string, loss_spans array<array<bigint>>"


def escape(text: str) -> str:
    """``text`` without control strings: another backslash goes between < and |."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def fold(events: Iterator[dict]) -> list[tuple[str, str]]:
    """Final messages (role, text) after all events, in order.

    message: adds a message. delta: adds text to the last message, or starts
    one. edit: replaces the text of message number ``target`` (from 0) and
    drops those after it, which answered the old text. regenerate: drops the
    last message of its role and all after it, and adds the new one."""
    messages: list[tuple[str, list[str]]] = []
    for event in events:
        kind, role, text, target = event["kind"] or "message", event["role"] or "", event["text"] or "", event["target"]
        if kind == "delta" and messages:
            messages[-1][1].append(text)
        elif kind == "edit" and target is not None and 0 <= target < len(messages):
            messages[target:] = [(messages[target][0], [text])]
        elif kind in ("message", "delta", "regenerate"):
            if kind == "regenerate":
                last = max((i for i, m in enumerate(messages) if m[0] == role), default=len(messages))
                del messages[last:]
            messages.append((role, [text]))
    return [(role, "".join(parts)) for role, parts in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The transcript, and where (in characters) the texts to learn from are."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape(role).replace('\n', '<|n|>')}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append([at + len(head), at + len(head) + len(body)])
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a transcript."""
    turns = formatted.split(START)[1:]
    split = (turn.removesuffix(f"{END}\n").partition("\n") for turn in turns)
    return [(unescape(role.replace("<|n|>", "\n")), unescape(text)) for role, _, text in split]


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.list_(pa.int64())))])
    rows, size = [], 0
    for conv_id, events in groupby(_events(batches), key=lambda e: e["conv_id"]):
        formatted, spans = render(fold(events))
        rows.append({"conv_id": conv_id, "formatted": formatted, "loss_spans": spans})
        size += len(formatted)
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """One transcript per conversation of ``events`` (conv_id, seq, role, text
    and, if the log has them, kind and target; see ``fold``).

    Events are taken in order of seq; equal ones in order of role and text,
    nulls first. Null texts and roles are empty, a null kind is a message, and
    a null conv_id is a conversation of its own. Returns conv_id, formatted
    and loss_spans, the ranges of characters to learn from."""
    given = {c: F.col(c) if c in events.columns else F.lit(None).cast(t) for c, t in (("kind", "string"), ("target", "int"))}
    log = events.select(F.col("conv_id").cast("bigint").alias("conv_id"), "seq", "role", "text", *[v.alias(k) for k, v in given.items()])
    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text", "kind", "target")
    return ordered.mapInArrow(_rendered, RENDERED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            turns, learned = parse(row["formatted"]), [unescape(row["formatted"][a:b]) for a, b in row["loss_spans"]]
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns),
                "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                "loss_chars": sum(map(len, learned)), "loss_sha256": sha256("".join(learned).encode()).hexdigest(),
                "formatted_chars": len(row["formatted"])})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What can be read back from transcripts: per conversation the number of
    turns and a digest of them, and the length and digest of the text to learn
    from, unescaped."""
    return transcripts.mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                            "loss_sha256 string, formatted_chars bigint")
