"""Conversations as training text that reads back exactly.

A turn is written as ``<turn>ROLE<text>TEXT</turn>`` and a line break. Texts may
contain these control strings themselves, so a deterministic parser reads each written
turn back and compares it with its source. Where they differ, every control string in
the turn gets one more backslash after its ``<``, which the parser takes off again,
until the turn comes back identical; all other text stays as it is.

Turns are written and checked one by one, in parallel. A conversation is its turns in
order, one row each, so it may be longer than a string can be. The loss mask says from
where to where in a written turn the text stands that a model learns from: the assistant's.

Turns follow by turn number, missing numbers last; equal numbers by their written
form. A missing role or text counts as empty. Rows without a conv_id form a
conversation. Other columns are not looked at; repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.sources.tables import table_path

OPEN, TEXT, END = "<turn>", "<text>", "</turn>"
#: A control string with its backslashes.
CONTROL = re.compile(r"<(\\*)(turn>|text>|/turn>)")
LEARNED = "assistant"


def _until(written: str, at: int, stop: str) -> tuple[str, int]:
    """What stands from ``at`` to ``stop``, the next bare control string, without escapes, and where that ends."""
    parts = []
    for found in CONTROL.finditer(written, at):
        parts.append(written[at : found.start()])
        at = found.end()
        if not found[1]:
            if found[0] != stop:
                break
            return "".join(parts), at
        parts.append(f"<{found[1][1:]}{found[2]}")
    raise ValueError("not a written turn")


def parse(written: str) -> tuple[str, str]:
    """Role and text of one written turn."""
    _, at = _until(written, 0, OPEN)
    role, at = _until(written, at, TEXT)
    text, at = _until(written, at, END)
    if written[at:] != "\n":
        raise ValueError("not a written turn")
    return role, text


def _reads_back(written: str, role: str, text: str) -> bool:
    try:
        return parse(written) == (role, text)
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, escaped as far as it needs to be."""
    name, body = role, text
    while not _reads_back(written := f"{OPEN}{name}{TEXT}{body}{END}\n", role, text):
        name, body = (CONTROL.sub(r"<\1\\\2", part) for part in (name, body))
    return written


def learned_text(written: str, start: int, end: int) -> str:
    """The text under the loss mask, without escapes."""
    return CONTROL.sub(lambda found: f"<{found[1][1:]}{found[2]}", written[start:end])


def _mask(written: str, role: str) -> tuple[int, int] | tuple[None, None]:
    """Where the loss mask covers a written turn."""
    if role != LEARNED:
        return None, None
    return len(OPEN) + len(role) + len(TEXT), len(written) - len(END) - 1


def format_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, written, loss_start and loss_end (code points of the written turn; null: nothing learned) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = ([x or "" for x in batch[c].to_pylist()] for c in ("role", "text"))
            written = list(map(render, roles, texts))
            masks = list(map(_mask, written, roles))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].cast(pa.int64()), batch["turn"].cast(pa.int64()), pa.array(written, pa.string()),
                 *(pa.array([m[i] for m in masks], pa.int32()) for i in (0, 1))], ["conv_id", "turn", "written", "loss_start", "loss_end"])

    return conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")).mapInArrow(
        each, "conv_id long, turn long, written string, loss_start int, loss_end int")


def digests(turns: DataFrame) -> DataFrame:
    """What written turns say, read back, a row for each conversation.

    The turns of a conversation pass through one task in order, one at a time: a digest
    of a whole conversation cannot be put together from parts.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, count = None, None, {}
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def row() -> dict:
            return {"conv_id": now, **count, "turns_sha256": seen[0].hexdigest(), "loss_sha256": seen[1].hexdigest()}

        for batch in batches:
            rows = []
            for conv, written, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "written", "loss_start", "loss_end"))):
                if seen is None or conv != now:
                    if seen:
                        rows.append(row())
                    now, seen, count = conv, (hashlib.sha256(), hashlib.sha256()), dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
                role, text = parse(written)
                seen[0].update(f"{role}\n{text}\n".encode())
                count["n_turns"] += 1
                count["formatted_chars"] += len(written)
                if start is not None:
                    learned = learned_text(written, start, end)
                    seen[1].update(learned.encode())
                    count["loss_chars"] += len(learned)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema).select(names)
        if seen:
            yield pa.RecordBatch.from_pylist([row()], schema).select(names)

    schema = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                        "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "written")
    return ordered.mapInArrow(each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back."""
    return digests(format_turns(conversations))


def conversations(spark: SparkSession, src: str) -> DataFrame:
    """The table of turns: conv_id, turn, role, text."""
    return spark.read.parquet(table_path(src, "conversations"))
