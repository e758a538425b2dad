"""Chat logs to training texts.

A log holds events of conversations: pieces of messages as they were streamed,
edits that replace a message, and regenerations that start it anew. Each message
is folded from its events in the order of their sequence numbers, and rendered
with markers that tell turns apart. Markers inside a message are escaped, so the
turns can be read back exactly and the loss covers assistant texts alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Kinds of events.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that a tokenizer may take for control tokens, of this template or another.
CONTROL = r"<\|[a-z_]+\|>|</?s>|\[/?INST\]|<</?SYS>>"
TRAINED_ROLE = "assistant"


def fold_messages(events: DataFrame) -> DataFrame:
    """Events (conv_id, turn, sequence, kind, role, text) to final messages:
    conv_id, turn, role and text.

    ``delta`` appends its text, ``edit`` replaces all before it, ``regenerate``
    does so and goes on with its own text, if any. Events logged twice count
    once. A null text is empty; the role is that of the message's last event.
    Conversations and turns that are null are groups like any other.
    """
    events = events.select("conv_id", "turn", "sequence", "kind", "role", "text").distinct()
    message = Window.partitionBy("conv_id", "turn")
    restarts = F.max(F.when(F.col("kind") != DELTA, F.col("sequence"))).over(message)
    live = events.withColumn("from", restarts).where("from is null or sequence >= from or sequence is null")
    # What an edit or regeneration has discarded is gone before messages are gathered.
    parts = F.sort_array(F.collect_list(F.struct("sequence", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "turn").agg(
        F.max(F.struct("sequence", "role")).alias("last"), F.array_join(F.transform(parts, lambda p: p.text), "").alias("text")
    ).select("conv_id", "turn", F.col("last.role").alias("role"), "text")


def render(messages: DataFrame) -> DataFrame:
    """Messages with ``formatted``, their part of the training text; that of a
    conversation is the parts in order of ``turn``. A null role is empty."""
    escaped = lambda c: F.regexp_replace(F.regexp_replace(F.coalesce(c, F.lit("")), r"\\", r"\\\\"), f"([<\\[])(?<=(?=({CONTROL}))[<\\[])", "$1\\\\")
    role = F.regexp_replace(escaped(F.col("role")), "\n", "\\\\\n")
    return messages.select("conv_id", "turn", F.concat(
        F.lit(TURN_START), role, F.lit("\n"), escaped(F.col("text")), F.lit(TURN_END + "\n")).alias("formatted"))


_TURN = regex.compile(
    f"{regex.escape(TURN_START)}((?:[^\\\\\n]|\\\\.)*+)\n((?:[^<\\\\]|\\\\.|<(?!\\|im_end\\|>))*+){regex.escape(TURN_END)}\n", regex.S)
_ESCAPED = regex.compile(r"\\(.)", regex.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a training text. Raises ValueError if it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((_ESCAPED.sub(r"\1", found[1]), _ESCAPED.sub(r"\1", found[2])))
        at = found.end()
    return turns


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Reads every conversation back from its rendered parts: conv_id, n_turns,
    turns_sha256 (role, line feed, text and line feed of each turn), loss_chars
    and loss_sha256 (all text that the loss covers), formatted_chars.

    A digest runs over a conversation in order, so one task reads all of it,
    but holds one batch of its parts at a time.
    """
    kind = dict(rendered.dtypes)["conv_id"]
    return rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "formatted").mapInArrow(
        _digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind, done, own = None, [], None

    def close() -> None:
        if own is not None:
            done.append((own["id"], own["turns"], own["all"].hexdigest(), own["loss"], own["trained"].hexdigest(), own["chars"]))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conversation, formatted in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist()):
            if own is None or own["id"] != conversation:
                close()
                own = {"id": conversation, "turns": 0, "all": hashlib.sha256(), "loss": 0, "trained": hashlib.sha256(), "chars": 0}
            own["chars"] += len(formatted)
            for role, text in read_turns(formatted):
                own["turns"] += 1
                own["all"].update(f"{role}\n{text}\n".encode())
                if role == TRAINED_ROLE:
                    own["loss"] += len(text)
                    own["trained"].update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*done))], names=names)
            done = []
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*done))], names=names)
