"""Conversations as training text, with the place of every turn and of what is learned from.

A template is a black box that renders a list of turns. Rendering a conversation turn by turn
shows where each turn stands: it is what the output gained. If earlier output changes instead,
the template rewrites history, and its places would mean nothing: such conversations are marked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import ship_package

Turn = tuple[str, str]  # role, text
LEARNED = "assistant"  # the role whose texts a model learns to write
PROBE = "\ue000"  # stands in for a turn's text to find what the template puts around it

_CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"


@dataclass(frozen=True)
class Template:
    """``render`` turns turns into text; ``unescape`` gives a text back from what stands in the output."""

    render: Callable[[Sequence[Turn]], str]
    unescape: Callable[[str], str]


def escape(text: str) -> str:
    """The text with a backslash, or one more, in each of ``<s> </s> [INST] [/INST]``."""
    return re.sub(_CONTROL, r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(_CONTROL.replace("(\\\\*", "\\\\(\\\\*", 1), r"\1\2", text)


def instructions(turns: Sequence[Turn]) -> str:
    """Replies end with ``</s>``; all other turns are instructions that name their role."""
    return "".join([
        f"{escape(text)}</s>" if role == LEARNED else f"[INST] {escape(role)}: {escape(text)} [/INST]" for role, text in turns
    ])


INSTRUCTIONS = Template(instructions, unescape)


def place_turns(template: Template, turns: Sequence[Turn]) -> tuple[str, list[tuple], int | None]:
    """The rendered text, per turn its role, begin, end, and its text's begin and end, and the turn that rewrote history.

    A text that cannot be had back from the output (a template may trim it) has no begin and end.
    """
    places, before = [], template.render([])
    for k, (role, text) in enumerate(turns):
        now = template.render(turns[: k + 1])
        if not now.startswith(before):
            return template.render(turns), [], k
        probe = template.render([*turns[:k], (role, PROBE)])
        begin = probe.rfind(PROBE)
        end = len(now) - (len(probe) - begin - len(PROBE))
        whole = len(before) <= begin <= end and template.unescape(now[begin:end]) == text
        places.append((role, len(before), len(now), *((begin, end) if whole else (None, None))))
        before = now
    return before, places, None


_PLACE = ("role", "begin", "end", "text_begin", "text_end")
_PLACES = pa.list_(pa.struct([(name, pa.int32() if i else pa.string()) for i, name in enumerate(_PLACE)]))


def format_chats(chats: DataFrame, template: Template = INSTRUCTIONS, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``formatted`` text, ``turns`` with their places in characters, and ``rewritten_at`` per conversation.

    Turns go by number, those without one first, equal ones by role and text; repeated rows are
    repeated turns. Null roles and texts are empty. ``rewritten_at`` is the first turn (from 0) at
    which the template changed earlier output; such a conversation has no ``turns``. A template
    needs a whole conversation, so each is formatted by one task.
    """
    ship_package(chats.sparkSession)
    kind = chats.schema[conversation].dataType.simpleString()
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = chats.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [place_turns(template, list(map(itemgetter("role", "text"), turns))) for turns in batch["turns"].to_pylist()]
            places = pa.array([[dict(zip(_PLACE, p)) for p in places] for _, places, _ in out], _PLACES)
            columns = [batch["conversation"], pa.array([o[0] for o in out], pa.string()), places, pa.array([o[2] for o in out], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [conversation, "formatted", "turns", "rewritten_at"])

    turns = "array<struct<role: string, begin: int, end: int, text_begin: int, text_end: int>>"
    return grouped.select("conversation", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")).mapInArrow(
        run, f"`{conversation}` {kind}, formatted string, turns {turns}, rewritten_at int"
    )


def read_back(formatted: DataFrame, template: Template = INSTRUCTIONS, conversation: str = "conv_id") -> DataFrame:
    """Checksums of the turns and of the learned texts, taken from formatted conversations alone.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` the
    learned texts one after the other, ``loss_chars`` long. Both are null where a text is lost.
    """
    kind = formatted.schema[conversation].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(text: str, places: list[dict]) -> tuple:
        if any(p["text_begin"] is None for p in places) or not places and text:
            return len(places), None, None, None, len(text)
        said = [(p["role"], template.unescape(text[p["text_begin"] : p["text_end"]])) for p in places]
        turns = "".join([f"{role}\n{own}\n" for role, own in said])
        learned = "".join([own for role, own in said if role == LEARNED])
        return len(said), hashlib.sha256(turns.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(map(digest, batch["formatted"].to_pylist(), batch["turns"].to_pylist()))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch[conversation], *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]], [conversation, *names])

    schema = f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(conversation, "formatted", "turns").mapInArrow(run, schema)
