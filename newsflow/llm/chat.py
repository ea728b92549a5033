"""Chat formatting with any template, and where each turn went.

A template is a function from a list of ``{"role", "text"}`` turns to one string; nothing else is
known about it. The first turn is rendered alone, then the first two, and so on. What an output adds to
the one before is the new turn's span. Where an output does not begin with the one before, the template
rewrites its history, and the conversation is marked so that no loss is taken on moved text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"
PROBE = "\U0010FFFD"  # a private character that stands in for a text to find its place

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]


def escape(text: str) -> str:
    """Control strings made harmless: ``<|`` becomes ``<\\|``, and one more stroke each time."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between a start mark with its role and an end mark."""
    return "".join(f"{START}{escape(t['role']).replace(chr(10), '<|n|>')}\n{escape(t['text'])}{STOP}\n" for t in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that ``marked_turns`` made."""
    found = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(STOP) + "\n", formatted, re.DOTALL)
    return [{"role": unescape(role.replace("<|n|>", "\n")), "text": unescape(text)} for role, text in found]


def common_prefix(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` share at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The formatted conversation, for each turn (start, end, start and end of its text), and whether
    the template changed text that it had written for earlier turns."""
    before, spans, rewrites = "", [], False
    for k, turn in enumerate(turns, 1):
        now = template(turns[:k])
        start = common_prefix(before, now)
        rewrites |= start < len(before)
        probe = template([*turns[:k - 1], {**turn, "text": PROBE}])
        at = probe.find(PROBE, common_prefix(before, probe))
        size = len(now) - len(probe) + 1  # what the text takes, as the template writes it
        spans.append((start, len(now), at, at + size) if at >= 0 else (start, len(now), len(now), len(now)))
        before = now
    return before, spans, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, turns (role, start, end, text_start, text_end, loss) and
    rewrites_history. Offsets count characters of ``formatted``.

    Rows are ordered by turn, then role and text where turns repeat. Null roles and texts count as
    empty; rows without conv_id form one conversation. Loss lies on the texts of ``trained`` roles, and
    nowhere if the template rewrites history."""
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, formatted string, rewrites_history boolean, "
              "turns array<struct<role:string,start:long,end:long,text_start:long,text_end:long,loss:boolean>>")
    gathered = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"),
    ).groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, roles, texts in zip(frame["conv_id"].astype(object), frame["roles"], frame["texts"]):
                given = [{"role": r, "text": t} for r, t in zip(roles, texts)]
                formatted, spans, rewrites = locate(template, given)
                out.append((None if pd.isna(conv_id) else conv_id, formatted, rewrites, [
                    {"role": t["role"], "start": a, "end": b, "text_start": c, "text_end": d,
                     "loss": t["role"] in trained and not rewrites} for t, (a, b, c, d) in zip(given, spans)]))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "rewrites_history", "turns"]).astype({"conv_id": object})

    return gathered.mapInPandas(run, schema)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What can be read back from conversations formatted with ``marked_turns``: conv_id, n_turns,
    turns_sha256 (of role, line end, text, line end per turn), loss_chars and loss_sha256 (of the text that
    carries loss) and formatted_chars."""
    schema = (f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, text, spans in zip(frame["conv_id"].astype(object), frame["formatted"], frame["turns"]):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["loss"])
                whole = "".join(f"{t['role']}\n{t['text']}\n" for t in turns)
                out.append((None if pd.isna(conv_id) else conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(),
                            len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                               ).astype({"conv_id": object})

    return formatted.mapInPandas(run, schema)
