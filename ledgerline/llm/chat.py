r"""Formats conversations as training examples, one for every assistant turn.

An example is all turns before an assistant turn as context, and that turn as
the only text to learn from.  The examples of a conversation are beginnings of
the same formatted text, so that text is stored once, a row per turn, and each
example says how far it reaches and which span of it is trainable.  Written out
in full, the examples of a conversation grow with the square of its length;
:func:`example_texts` does that while reading.

Marks around a turn name its role.  Where a turn's text has a mark itself, a
backslash goes behind the mark's first character, and another one if there is
one already, so that texts can never end a turn or start one, and come back
unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.indexing import prefix_offsets
from ledgerline.session import ship_package

#: What opens and closes a turn of each role.  Other roles are named inside [ROLE].
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = "[ROLE]", "[/ROLE]", "[TURN]", "[/TURN]"

_MARK = r"(?:/?(?:SYS|INST|ROLE|TURN)\]|/?s>)"
_TURN = re.compile(r"\[ROLE\](?P<role>.*?)\[/ROLE\]\[TURN\](?P<other>.*?)\[/TURN\]|" + "|".join(
    f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items()), re.DOTALL)
_ESCAPED = re.compile(rf"([\[<])\\(\\*{_MARK})")


def escaped(text: Column) -> Column:
    """The text with a backslash in every mark."""
    return F.regexp_replace(text, rf"([\[<])(\\*{_MARK})", r"$1\\$2")


def unescaped(text: str) -> str:
    """The text as it was before :func:`escaped`."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn formatted: ``conv_id, start, formatted, loss_start, loss_end``.

    ``start`` is how many characters of the conversation come before the turn.
    A turn of the assistant ends an example: the conversation up to and with this
    turn, trainable from character ``loss_start`` to ``loss_end``.  Both are null
    for other turns, which are only context.

    Turns are in order of ``turn``, null first; equal ones in order of role and
    text.  Repeated rows are turns like others.  A null role or text is empty,
    rows with a null id are one conversation, and an empty table gives an empty one.
    """
    role, text = F.coalesce(role_col, F.lit("")), escaped(F.coalesce(text_col, F.lit("")))
    before, after = F.concat(F.lit(OTHER[0]), escaped(role), F.lit("".join(OTHER[1:3]))), F.lit(OTHER[3])
    for name, (a, b) in MARKS.items():
        before, after = F.when(role == name, F.lit(a)).otherwise(before), F.when(role == name, F.lit(b)).otherwise(after)
    turns = conversations.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                                 role.alias("role"), text.alias("text"), before.alias("before"), after.alias("after"))
    turns = turns.withColumn("formatted", F.concat("before", "text", "after")).select(
        "conv_id", "turn", "role", "formatted", F.length("before").alias("lead"), F.length("text").alias("n"))
    # Equal rows are in any order, which changes nothing; a running number tells them apart.
    placed = prefix_offsets(turns.withColumn("tie", F.monotonically_increasing_id()), ["conv_id"],
                            ["turn", "role", "formatted", "tie"], F.length("formatted"), output="start")
    reply = F.col("role") == "assistant"
    return placed.select("conv_id", "start", "formatted",
                         F.when(reply, F.col("start") + F.col("lead")).alias("loss_start"),
                         F.when(reply, F.col("start") + F.col("lead") + F.col("n")).alias("loss_end"))


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[object, bool, pd.DataFrame]]:
    """Parts of conversations from sorted rows, and whether a part begins a new one."""
    last: object = _conversations  # equal to no id
    for frame in frames:
        ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
        starts = [0, *(i for i in range(1, len(ids)) if ids.iloc[i] != ids.iloc[i - 1]), len(ids)]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield ids.iloc[a], last is _conversations or ids.iloc[a] != last, frame.iloc[a:b]
                last = ids.iloc[a]


def _examples(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[object, bool, str, slice | None]]:
    """Every example in full with its trainable span, and whether it begins a new conversation.

    A conversation that goes on after its last reply, or has none, ends with all
    of its text and no span.
    """
    last, context, new = None, [], True

    def rest() -> Iterator[tuple[object, bool, str, None]]:
        if len(context) > 1 or new and context:
            yield last, new, "".join(context), None

    for conv_id, begins, part in _conversations(frames):
        if begins:
            yield from rest()
            last, context, new = conv_id, [], True
        for turn in part.itertuples(index=False):
            context.append(turn.formatted)
            if pd.notna(turn.loss_start):
                context = ["".join(context)]
                yield conv_id, new, context[0], slice(int(turn.loss_start), int(turn.loss_end))
                new = False
    yield from rest()


def example_texts(formatted: DataFrame) -> DataFrame:
    """Every example in full: ``conv_id, text, loss_start, loss_end``.

    ``formatted`` comes from :func:`format_turns`.  Conversations are read turn
    by turn, so a task holds one of them and not its examples.
    """
    ship_package(formatted.sparkSession)
    kind = dict(formatted.dtypes)["conv_id"]

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conv_id, _, text, span in _examples(frames):
            if span:
                yield pd.DataFrame({"conv_id": [conv_id], "text": [text], "loss_start": [span.start],
                                    "loss_end": [span.stop]})

    return _in_order(formatted).mapInPandas(expand, f"conv_id {kind}, text string, loss_start bigint, loss_end bigint")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the examples say, a row per conversation.

    Each example is made in full, as by :func:`example_texts`, and read where it
    goes beyond the one before.  ``n_turns`` and ``turns_sha256`` (role, line feed,
    text, line feed for each turn) come from the marks in the text; ``loss_chars``
    and ``loss_sha256`` from the trainable spans; ``formatted_chars`` is the length
    of the whole conversation.  A digest takes the turns of a conversation one
    after the other, so one task reads them, an example at a time.
    """
    ship_package(formatted.sparkSession)
    kind = dict(formatted.dtypes)["conv_id"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[list] = []
        for conv_id, new, text, span in _examples(frames):
            if new:
                if len(rows) >= 4096:
                    yield _digests(rows)
                    rows = []
                rows.append([conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
            row = rows[-1]
            for found in _TURN.finditer(text, row[5]):
                role = found["role"] if found.lastgroup == "other" else found.lastgroup
                row[1] += 1
                row[2].update(f"{unescaped(role)}\n{unescaped(found[found.lastgroup])}\n".encode())
            if span:
                reply = unescaped(text[span])
                row[3] += len(reply)
                row[4].update(reply.encode())
            row[5] = len(text)
        if rows:
            yield _digests(rows)

    return _in_order(formatted).mapInPandas(
        read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint")


def _in_order(formatted: DataFrame) -> DataFrame:
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "start")


def _digests(rows: list[list]) -> pd.DataFrame:
    return pd.DataFrame([[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows],
                        columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
