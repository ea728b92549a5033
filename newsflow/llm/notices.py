"""Search for short notices, such as licence lines, that may hold typing errors.

A notice of n characters may differ in ``n // CHARS_PER_EDIT`` places. Cut into one part more than that,
at least one part is intact wherever the notice stands (pigeonhole principle). Plain substring search finds
the parts; only around them does the ``regex`` library match the whole notice with bounded errors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LICENCES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
CHARS_PER_EDIT = 8
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # of lower-cased text
#: Lower-cases A-Z and turns the ASCII characters that no word has into blanks.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("word", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("edits", T.IntegerType()), T.StructField("text", T.StringType())]))


class Notice(NamedTuple):
    """A notice ready for the search; ``parts`` has (offset, part). ``seed`` finds the longest run without
    blanks of any part; where it finds none, no part stands."""

    label: str
    phrase: str
    edits: int
    parts: list[tuple[int, str]]
    pattern: regex.Pattern
    seed: re.Pattern


def prepare(notices: dict[str, str]) -> list[Notice]:
    out = []
    for phrase, label in notices.items():
        edits = len(phrase) // CHARS_PER_EDIT
        cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
        parts = [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        out.append(Notice(label, phrase, edits, parts, regex.compile(
            rf"(?b)(?<= )(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}}(?= )"),
            re.compile(b"|".join(re.escape(max(part.split(), key=len).encode()) for _, part in parts))))
    return out


def find(line: str, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the notice in ``line``, whose words stand between single blanks: all exact
    places, and inexact ones that overlap no other."""
    found, at = [], line.find(f" {notice.phrase} ")
    while at >= 0:
        found.append((at + 1, at + 1 + len(notice.phrase), 0))
        at = line.find(f" {notice.phrase} ", at + 1)
    near: set[tuple[int, int, int]] = set()
    for offset, part in notice.parts if notice.edits else ():
        at = line.find(part)
        while at >= 0:
            low = max(0, at - offset - notice.edits - 1)
            m = notice.pattern.search(line, low, at - offset + len(notice.phrase) + notice.edits + 1)
            if m:
                near.add((m.start(), m.end(), sum(m.fuzzy_counts)))
            at = line.find(part, at + 1)
    for start, end, edits in sorted(near, key=lambda x: (x[2], x[0])):
        if all(end <= a or b <= start for a, b, _ in found):
            found.append((start, end, edits))
    return sorted(found)


def search(text: str, notices: list[Notice]) -> tuple[int, list[dict]]:
    """The number of words of ``text`` and the notices in it."""
    plain = text.encode().translate(PLAIN)
    words = plain.split()
    if not any(n.seed.search(plain) for n in notices):
        return len(words), []
    line = f" {b' '.join(words).decode()} "
    found = [(n.label, *m) for n in notices for m in find(line, n)]
    if not found:
        return len(words), []
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    places = [m.span() for m in WORD.finditer(lower)]
    out = []
    for label, start, end, edits in sorted(found, key=lambda x: (x[1], x[0])):
        first = line.count(" ", 0, start) - 1
        last = first + line.count(" ", start, end)
        a, b = places[first][0], places[min(last, len(places) - 1)][1]
        out.append({"label": label, "word": first, "start": a, "end": b, "edits": edits, "text": text[a:b]})
    return len(words), out


def find_notices(docs: DataFrame, notices: dict[str, str] = LICENCES, text: str = "text") -> DataFrame:
    """``docs`` with n_words and notices in place of the text.

    ``notices`` maps phrases (lower-case words between single blanks) to labels. Each notice found has its
    label, the number of its first word, its span in the text, its edits (0: the very words) and its text.
    A null text has no words. Columns named n_words or notices are replaced; others stay."""
    kept = [f for f in docs.schema.fields if f.name not in (text, "n_words", "notices")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = prepare(notices)
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("edits", pa.int32()), ("text", pa.string())]))
        for batch in batches:
            results = [search(t or "", ready) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array([r[0] for r in results], pa.int64()),
                 pa.array([r[1] for r in results], kind)], names=[*names, "n_words", "notices"])

    return docs.select(*names, text).mapInArrow(run, T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("notices", FOUND)]))
