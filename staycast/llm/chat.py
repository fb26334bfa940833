"""Conversations as training text with a loss mask.

A template says declaratively how a turn looks, which roles are trained on and
which role may follow which. A small state machine walks the turns, checks
their order and emits text segments, each with its own loss flag. Control
strings inside a text are escaped, so the formatted conversation can be read
back without loss, whatever the turns say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around a turn, roles with loss, and the roles that may follow each role."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = " </turn>\n"
    escape: str = "\\"
    controls: tuple[str, ...] = ("#", "</turn>")
    trained_roles: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    last_roles: frozenset[str] = frozenset({"assistant"})


@dataclass(frozen=True)
class Segment:
    text: str
    loss: bool


def escaped(text: str, template: ChatTemplate, extra: tuple[str, ...] = ()) -> str:
    """Put the escape sign before every escape sign and control string."""
    marks = "|".join(map(re.escape, (template.escape, *template.controls, *extra)))
    return re.sub(marks, lambda m: template.escape + m[0], text)


def unescaped(text: str, template: ChatTemplate) -> str:
    return re.sub(re.escape(template.escape) + "(.)", r"\1", text, flags=re.S)


def segments(turns: list[tuple[str, str]], template: ChatTemplate) -> Iterator[Segment]:
    """Header, text and end of every turn; only texts of trained roles carry loss."""
    for role, text in turns:
        yield Segment(template.turn_start + escaped(role, template, (template.role_end,)) + template.role_end, False)
        yield Segment(escaped(text, template), role in template.trained_roles)
        yield Segment(template.turn_end, False)


def order_fault(roles: list[str], template: ChatTemplate) -> int | None:
    """Position of the first turn that may not stand there; the number of turns if the end is missing."""
    state = START
    for i, role in enumerate(roles):
        if role not in template.next_roles.get(state, ()):
            return i
        state = role
    return None if state in template.last_roles else len(roles)


def _stop(text: str, begin: int, mark: str, template: ChatTemplate) -> int:
    """Where ``mark`` stands first without an escape sign before it; -1 if nowhere."""
    for found in re.compile(f"{re.escape(template.escape)}.|{re.escape(mark)}", re.S).finditer(text, begin):
        if found[0] == mark:
            return found.start()
    return -1


def parsed(text: str, template: ChatTemplate) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns, at = [], 0
    while text.startswith(template.turn_start, at):
        begin = at + len(template.turn_start)
        role_end = _stop(text, begin, template.role_end, template)
        said = role_end + len(template.role_end)
        turn_end = _stop(text, said, template.turn_end, template) if role_end >= 0 else -1
        if turn_end < 0:
            break
        turns.append((unescaped(text[begin:role_end], template), unescaped(text[said:turn_end], template)))
        at = turn_end + len(template.turn_end)
    return turns


def format_conversations(rows: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One formatted text per conversation.

    Returns ``id_col``, ``formatted``, ``loss_spans`` (start and end of each
    trained text, in characters of ``formatted``) and ``order_fault`` (null if
    the roles follow the template's order; such conversations are formatted all
    the same). Turns are sorted by number, a missing number last, equal ones by
    role and text. A null role or text reads as empty; repeated rows are turns
    of their own.
    """
    template = template or ChatTemplate()

    def write(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            out = []
            for turns in conversations.to_pylist():
                pairs = [(t["role"], t["text"]) for t in turns]
                pieces, spans, at = [], [], 0
                for piece in segments(pairs, template):
                    if piece.loss:
                        spans.append({"start": at, "end": at + len(piece.text)})
                    pieces.append(piece.text)
                    at += len(piece.text)
                out.append({"formatted": "".join(pieces), "loss_spans": spans,
                            "order_fault": order_fault([r for r, _ in pairs], template)})
            yield pa.array(out, pa.struct([
                ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("order_fault", pa.int32())]))

    write.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    writer = F.arrow_udf(write, "struct<formatted:string,loss_spans:array<struct<start:bigint,end:bigint>>,order_fault:int>")
    turn = F.struct(F.col(turn_col).isNull().alias("unnumbered"), F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return (rows.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select(id_col, writer.asNondeterministic()("turns").alias("chat"))
            .select(id_col, "chat.formatted", "chat.loss_spans", "chat.order_fault"))
