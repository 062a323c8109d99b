"""Conversations as training texts of bounded length.

The turns of a conversation are put into windows that a model can read at once.
Prefix sums of the turns' tokens tell how far a window reaches, always in whole
turns. A later window repeats the system turn and a limited number of tokens of
what came before, so that the model knows what is talked about; what is repeated
is masked, and every answer is a training target exactly once.

Long conversations are cut into blocks by turn number. A block gets the system turn
and the last turns before it, and is then worked on by itself, so that no task has
to hold a whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers may read as control tokens, with any backslashes that mark them as text.
_CONTROL = r"(<|\[)(\\*)(\|\w+\|>|/?s>|/?INST\]|/?SYS\])"
#: Tokens of a turn beside those of its text: the three marks and the role.
MARKS = 4

SYSTEM = "system"
BLOCK_TURNS = 1000
#: Turn numbers before a block that it can repeat.
REACH = 32


def escaped(text: Column) -> Column:
    """``text`` with a backslash in every control string, and one more where there
    are some already. No control string is left, and ``unescape`` restores the text."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return re.sub(_CONTROL, lambda m: m[1] + m[2][1:] + m[3], text, flags=re.ASCII)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    turns = [turn.removesuffix(END).split(MIDDLE) for turn in formatted.split(START)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


class Span(NamedTuple):
    """Turns ``repeated`` to ``start`` are history, those up to ``end`` are new."""

    repeated: int
    start: int
    end: int


def spans(tokens: np.ndarray, first: int, has_system: bool, budget: int, history: int) -> list[Span]:
    """Cut the turns from ``first`` on into spans. The system turn, of which there
    is one at most and which stands first, is repeated with every span and counts
    towards the ``budget``. A turn that is too long by itself gets a span with as
    much history as fits, or none."""
    sums = np.append(0, np.cumsum(tokens))
    found, start = [], first
    while start < len(tokens):
        lead = int(has_system and start > 0)
        room = budget - (sums[1] if lead else 0)
        repeated = max(lead, int(np.searchsorted(sums, sums[start] - history)))
        repeated = min(start, max(repeated, int(np.searchsorted(sums, sums[start + 1] - room))))
        end = max(start + 1, int(np.searchsorted(sums, sums[repeated] + room, "right")) - 1)
        found.append(Span(repeated, start, end))
        start = end
    return found


def block_windows(turns: list[dict], budget: int, history: int, target: str) -> list[dict]:
    """The windows of a block, given its turns in order: first what it can repeat
    (``rank`` 0 for the system turn, 1 for others), then its own (``rank`` 2)."""
    tokens = np.array([turn["tokens"] for turn in turns], np.int64)
    first = sum(turn["rank"] < 2 for turn in turns)
    has_system = turns[0]["role"] == SYSTEM and turns[0]["rank"] != 1
    out = []
    for span in spans(tokens, first, has_system, budget, history):
        chosen = [0] * (has_system and span.start > 0) + [*range(span.repeated, span.end)]
        text, at, loss = [], 0, []
        for i in chosen:
            head, body = f"{START}{turns[i]['role']}{MIDDLE}", turns[i]["text"]
            at += len(head)
            if i >= span.start and turns[i]["role"] == target:
                loss.append({"start": at, "end": at + len(body)})
            at += len(body) + len(END)
            text += [head, body, END]
        out.append({"text": "".join(text), "n_tokens": int(tokens[chosen].sum()),
                    "n_repeated": len(chosen) - (span.end - span.start), "loss": loss})
    return out


_WINDOW = pa.struct([("text", pa.string()), ("n_tokens", pa.int64()), ("n_repeated", pa.int32()),
                     ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _heads(turns: DataFrame) -> DataFrame:
    """The system turn of each conversation of several blocks, for all but the first."""
    block = lambda turn: F.floor(F.col(turn) / BLOCK_TURNS)
    long = turns.groupBy(F.col("conv_id").alias("id")).agg(F.min("turn").alias("least"), F.max("turn").alias("most"))
    long = long.where(block("least") < block("most"))
    opening = turns.where(F.col("role") == SYSTEM).join(
        long, (F.col("conv_id") == F.col("id")) & (F.col("turn") == F.col("least"))).dropDuplicates(["conv_id"])
    later = F.sequence(block("least") + 1, block("most"))
    return opening.select(*turns.columns, F.explode(later).alias("block"), F.lit(0).alias("rank"))


def training_windows(conversations: DataFrame, count_tokens: Callable[[Column], Column], budget: int = 2048,
                     history: int = 512, target: str = "assistant") -> DataFrame:
    """The windows of all ``conversations`` (conv_id, turn, role, text), in order of
    (conv_id, block, window): the formatted ``text``, its ``n_tokens``, how many of
    its turns are repeated (``n_repeated``, all at its start), and the training
    mask ``loss``: the places (in code points, end exclusive) of the texts of role
    ``target`` that are new in the window.

    ``count_tokens`` turns a column of texts into numbers of tokens. A window has at
    most ``budget`` tokens, unless the system turn and a single turn have more: turns
    are never cut. At most ``history`` tokens are repeated beside the system turn,
    which is a conversation's first turn if its role is ``system``. Turns are ordered
    by number, role and text; those without a number come first. A null role or text
    is empty, and rows without a ``conv_id`` belong to no conversation. Repeated rows
    stay. Every turn is new in exactly one window.
    """
    turns = conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[
        escaped(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(0))
    place = lambda block, rank: F.struct(block.alias("block"), F.lit(rank).alias("rank"))
    ahead = F.pmod("turn", F.lit(BLOCK_TURNS)) >= BLOCK_TURNS - REACH
    places = F.when(ahead, F.array(place(block, 2), place(block + 1, 1))).otherwise(F.array(place(block, 2)))
    placed = turns.select("*", F.inline(places)).unionByName(_heads(turns))
    placed = placed.withColumn("tokens", count_tokens(F.col("text")).cast("bigint") + MARKS)
    blocks = placed.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("rank", "turn", "role", "text", "tokens"))).alias("turns"))

    def cut(column: pa.Array) -> pa.Array:
        return pa.array((block_windows(turns.as_py(), budget, history, target) for turns in column), pa.list_(_WINDOW))

    kind = ("array<struct<text: string, n_tokens: bigint, n_repeated: int, loss: array<struct<start: int, end: int>>>>")
    return blocks.select("conv_id", "block", F.posexplode(F.arrow_udf(cut, kind)("turns")).alias("window", "w")).select(
        "conv_id", "block", "window", "w.*")
