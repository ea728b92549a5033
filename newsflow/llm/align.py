"""Alignment of two tokenizers over the same texts.

Both sides encode a blank followed by the text, so a byte offset means the same place on both. The start of
each token then finds the token of the other side that covers it (``pandas.merge_asof``, keyed by text). The
union of both directions holds every pair of tokens that overlap; pairs that end together cut the text into
groups, the smallest pieces that both tokenizers bound.

A text is cut only before a blank between two other characters, where both sides always end a token. So long
texts pass in slices of bounded size, and runs seen before need no encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.stage import stored
from newsflow.llm.tokens import ByteEncoder, byte_characters, encoder, read_vocabulary, spans

SLICE = 200_000  # characters that are aligned at a time
PORTION = 1_000_000  # bytes of text whose results leave a task together
KNOWN = 200_000  # runs that a worker remembers before it starts afresh
TOGETHER = 200  # new runs that are encoded in one call
_uneven = re.compile(r"\s\s")
_cut = re.compile(r"(?<=\S)(?= \S)")
_next_cut = re.compile(r"\S \S")


def read_model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model of fixed size (half a megabyte); ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@dataclass
class Slice:
    """Tokens of some texts, or of parts of long ones, with the pairs that overlap or end together."""

    rows: np.ndarray  # the text that each part belongs to
    valid: np.ndarray  # whether both sides give back the part's bytes; parts that don't have no tokens
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray  # per part, the number of tokens up to its end
    b_ends: np.ndarray
    overlaps: np.ndarray  # two rows: places of an A and a B token that share bytes
    joint: np.ndarray  # two rows: places of an A and a B token that end together, in order


class Runs(dict):
    """Number of each run of text, in the order in which they came; those that are ``new`` await their tokens."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, run: str) -> int:
        self.new.append(run)
        k = self[run] = len(self)
        return k


class Side:
    """The ids of all known runs on one side."""

    def __init__(self, encode: Callable[[str], list[int]], size: np.ndarray):
        self.encode, self.size = encode, size
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = array("i"), array("q", [0])

    def learn(self, runs: list[str]) -> None:
        for start in range(0, len(runs), TOGETHER):
            self.learn_together(runs[start:start + TOGETHER])

    def learn_together(self, runs: list[str]) -> None:
        """Encodes ``runs`` as one text: no token crosses the place where two of them meet."""
        ids = np.array(self.encode("".join(runs)), np.int32)
        ends = np.cumsum(self.size[ids])
        bounds = np.cumsum([len(r.encode()) for r in runs])
        at = np.searchsorted(ends, bounds)
        if len(ends) and ends[-1] == bounds[-1] and (ends[at] == bounds).all():
            self.ends.frombytes((len(self.ids) + at + 1).tobytes())
            self.ids.frombytes(ids.tobytes())
        else:  # one of them has no tokens, or blanks at its ends
            for run in runs:
                self.ids.extend(self.encode(run))
                self.ends.append(len(self.ids))

    def tokens(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the runs numbered ``at``, and how many each has."""
        ends = np.frombuffer(self.ends, np.int64)
        sizes = ends[at + 1] - ends[at]
        return np.frombuffer(self.ids, np.int32)[spans(ends[at], sizes)], sizes


class Aligner:
    """Both encoders of one worker: ``a`` is a byte-level vocabulary, ``b`` a sentencepiece model."""

    def __init__(self, definitions: tuple[str, bytes]):
        definition, model = definitions
        self.pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        characters = set(byte_characters().values())
        vocab = json.loads(definition)["model"]["vocab"]
        self.a_size = np.zeros(max(vocab.values()) + 1, np.int64)
        for text, i in vocab.items():
            self.a_size[i] = len(text) if characters.issuperset(text) else 0
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.b_size = np.array([len(p) for p in self.b_bytes])
        self.cuts = not any(re.search("[^▁]▁", p) for p in names)
        self.runs, self.a, self.b = Runs(), Side(ByteEncoder(definition).encode, self.a_size), Side(self.encode_pieces, self.b_size)

    def encode_pieces(self, run: str) -> list[int]:
        """Ids of a run, whose first blank the model adds by itself; -1 if they don't give back its bytes."""
        ids = self.pieces.encode(run[1:])
        return ids if b"".join([self.b_bytes[i] for i in ids]) == run.encode() else [-1]

    def tokens(self, runs: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each side, all ids of ``runs`` and how many each run has."""
        if len(self.runs) > KNOWN:
            self.runs.clear()
            self.a.forget()
            self.b.forget()
        at = np.fromiter(map(self.runs.__getitem__, runs), np.int64, len(runs))
        if self.runs.new:
            self.a.learn(self.runs.new)
            self.b.learn(self.runs.new)
            self.runs.new = []
        return self.a.tokens(at), self.b.tokens(at)

    def split(self, text: str) -> list[str]:
        if not self.cuts:
            return [" " + text]
        if text[0].isspace() or text[-1].isspace() or _uneven.search(text):
            return _cut.split(" " + text)
        return [" " + word for word in text.split(" ")]

    def slices(self, texts: list[str | None]) -> Iterator[Slice]:
        """All ``texts`` but null and empty ones, in slices."""
        rows, parts, size = [], [], 0
        for row, text in enumerate(texts):
            at = 0
            while text and at < len(text):
                end = len(text)
                if self.cuts and end - at > SLICE:
                    found = _next_cut.search(text, at + SLICE)
                    end = found.start() + 1 if found else end
                rows.append(row)
                parts.append(text[at:end])
                size += end - at
                at = end + 1  # the blank there comes back as the first of the next part
                if size >= SLICE:
                    yield self.align(np.array(rows), parts)
                    rows, parts, size = [], [], 0
        if parts:
            yield self.align(np.array(rows), parts)

    def align(self, rows: np.ndarray, parts: list[str]) -> Slice:
        runs, counts = [], []
        for part in parts:
            found = self.split(part)
            runs += found
            counts.append(len(found))
        part_of_run = np.repeat(np.arange(len(parts)), counts)
        (a_ids, a_counts), (b_ids, b_counts) = self.tokens(runs)
        a_part, b_part = np.repeat(part_of_run, a_counts), np.repeat(part_of_run, b_counts)
        valid = np.ones(len(parts), bool)
        valid[b_part[b_ids < 0]] = False
        if not valid.all():
            a_ids, a_part, b_ids, b_part = a_ids[valid[a_part]], a_part[valid[a_part]], b_ids[valid[b_part]], b_part[valid[b_part]]
        a_end, b_end = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        a = pd.DataFrame({"start": a_end - self.a_size[a_ids], "part": a_part, "a": np.arange(len(a_ids))})
        b = pd.DataFrame({"start": b_end - self.b_size[b_ids], "part": b_part, "b": np.arange(len(b_ids))})
        over_a = pd.merge_asof(a, b, on="start", by="part")["b"].to_numpy(np.int64)  # the B token at each A start
        over_b = pd.merge_asof(b, a, on="start", by="part")["a"].to_numpy(np.int64)
        new = a["start"].to_numpy()[over_b] != b["start"].to_numpy()  # equal starts are in the first direction already
        overlaps = np.stack([np.concatenate([a["a"], over_b[new]]), np.concatenate([over_a, b["b"][new]])])
        joint = overlaps[:, a_end[overlaps[0]] == b_end[overlaps[1]]]
        parts_to = np.arange(len(parts))
        return Slice(rows, valid, a_ids, b_ids, np.searchsorted(a_part, parts_to, "right"), np.searchsorted(b_part, parts_to, "right"),
                     overlaps, joint[:, np.argsort(joint[0], kind="stable")])


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in portions of about a million bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + PORTION, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def aligner(definition: str, model: bytes) -> Aligner:
    return encoder(Aligner, (definition, model))




def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, a_ids, b_ids, overlaps (places a and b of tokens that share
    bytes) and groups (places a and b of the tokens that end each group).

    Null and empty texts have no tokens, nor has a text that a side doesn't give back byte for byte. Other
    columns are left out, and repeated rows each have a result."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = "array<struct<a:int,b:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        for batch in portions(batches):
            out = [{"a_ids": [], "b_ids": [], "overlaps": [], "groups": [], "valid": True} for _ in range(len(batch))]
            for x in both.slices(batch.column("text").to_pylist()):
                order = x.overlaps[:, np.lexsort(x.overlaps[::-1])]
                a, b = 0, 0
                for row, valid, a_end, b_end in zip(x.rows.tolist(), x.valid.tolist(), x.a_ends.tolist(), x.b_ends.tolist()):
                    r = out[row]
                    move = np.array([[len(r["a_ids"]) - a], [len(r["b_ids"]) - b]])
                    for name, found in (("overlaps", order), ("groups", x.joint)):
                        lo, hi = np.searchsorted(found[0], [a, a_end])
                        r[name] += [{"a": i, "b": j} for i, j in (found[:, lo:hi] + move).T.tolist()]
                    r["a_ids"] += x.a_ids[a:a_end].tolist()
                    r["b_ids"] += x.b_ids[b:b_end].tolist()
                    r["valid"] &= valid
                    a, b = a_end, b_end
            columns = [pa.array([r[n] if r["valid"] else [] for r in out], t) for n, t in (
                ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32())),
                *((n, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))) for n in ("overlaps", "groups")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "a_ids", "b_ids", "overlaps", "groups"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, a_ids array<int>, b_ids array<int>, overlaps {pairs}, groups {pairs}")


class GroupText:
    """Writes groups as text, ``a1,a2|b1;a3|b2``: decimal ids of both sides."""

    def __init__(self, ids: int):
        parts = [b"%d," % i for i in range(ids)]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def write(self, x: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The text of all groups, each with a mark at its end, and where each part of ``x`` ends in it."""
        n_a, n_b = len(x.a_ids), len(x.b_ids)
        a_last, b_last = np.zeros(n_a, np.int64), np.zeros(n_b, np.int64)
        a_last[x.joint[0]], b_last[x.joint[1]] = 1, 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_at = np.arange(n_a) + np.append(0, x.joint[1] + 1)[a_group]  # after the B tokens of earlier groups
        b_at = np.arange(n_b) + x.joint[0][b_group] + 1 if n_b else np.zeros(0, np.int64)
        ids, mark = np.empty(n_a + n_b, np.int64), np.full(n_a + n_b, ord(","), np.uint8)
        ids[a_at], ids[b_at] = x.a_ids, x.b_ids
        mark[a_at[x.joint[0]]], mark[b_at[x.joint[1]]] = ord("|"), ord(";")
        sizes = self.sizes[ids]
        data, ends = self.data[spans(self.starts[ids], sizes)], np.cumsum(sizes)
        data[ends - 1] = mark
        return data, np.append(0, ends)[x.a_ends + x.b_ends]


def digest_alignment(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, links (a * number of B ids + b, for each pair of
    tokens that end together) and groups_sha256, the digest of all groups as text ('' without tokens)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        text = encoder(GroupText, max(len(both.a_size), len(both.b_size)))
        for batch in portions(batches):
            n = len(batch)
            counts, valid = np.zeros((3, n), np.int64), np.ones(n, bool)
            hashes, links = [None] * n, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for x in both.slices(batch.column("text").to_pylist()):
                valid[x.rows[~x.valid]] = False
                data, ends = text.write(x)
                joint_ends = np.searchsorted(x.joint[0], x.a_ends, "left")
                for k, found in enumerate((x.a_ends, x.b_ends, joint_ends)):
                    np.add.at(counts[k], x.rows, np.diff(found, prepend=0))
                links.append((np.repeat(x.rows, np.diff(joint_ends, prepend=0)),
                              x.a_ids[x.joint[0]].astype(np.int64) * len(both.b_size) + x.b_ids[x.joint[1]]))
                start = 0
                for row, end in zip(x.rows.tolist(), ends.tolist()):
                    if end > start:
                        if hashes[row] is None:
                            hashes[row] = hashlib.sha256()
                        else:
                            hashes[row].update(b";")
                        hashes[row].update(data[start:end - 1])
                    start = end
            rows, codes = map(np.concatenate, zip(*links))
            codes = codes[valid[rows]]
            counts[:, ~valid] = 0
            offsets = np.append(0, np.cumsum(counts[2])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *map(pa.array, counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes)),
                pa.array([h.hexdigest() if h and v else "" for h, v in zip(hashes, valid.tolist())], pa.string())], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, links array<long>, groups_sha256 string")


def count_links(digests: DataFrame, b_ids: int) -> DataFrame:
    """``digests`` with n_links, n_best (links whose pair is the commonest of its B id over all documents, ties
    included) and count_sum (over links, how often their pair is linked in all documents) in place of links.

    Of two tokens that end together, one is the end of the other. So there are no more pairs than the tokens of
    both vocabularies have endings, a few hundred thousand, however many documents there are: they are counted in
    Spark, and that table is small enough to send to every task."""
    found = digests.select(F.explode("links").alias("pair")).groupBy("pair").count().toPandas().sort_values("pair")
    pairs, counts = found["pair"].to_numpy(np.int64), found["count"].to_numpy(np.int64)
    most = np.zeros(b_ids, np.int64)
    np.maximum.at(most, pairs % b_ids, counts)
    table = digests.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[pairs % b_ids]))
    kept = [f for f in digests.schema.fields if f.name != "links"]
    names = [*(f.name for f in kept), "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            links = batch.column("links")
            ends = np.append(0, np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            at = np.searchsorted(pairs, links.flatten().to_numpy(zero_copy_only=False))
            sums = [np.diff(np.append(0, np.cumsum(v))[ends]) for v in (best[at].astype(np.int64), counts[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *map(pa.array, (np.diff(ends), *sums))], names=names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_links long, n_best long, count_sum long"])
    return digests.mapInArrow(run, schema)


def alignment_statistics(docs: DataFrame, definition: str | None = None, model: bytes | None = None) -> DataFrame:
    """How the tokens of every document align, and how usual its links are in all documents."""
    definition, model = definition or read_vocabulary("byte_bpe_50k.json"), model or read_model("piece_bpe_32k.model")
    b_ids = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    return count_links(stored(digest_alignment(docs, definition, model), "alignment"), b_ids).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
