"""Packing of tokenized documents into sequences of a fixed length.

Documents are cut into pieces that fit a sequence; the pieces are then packed by a linear grouping
scheme. Only the histogram of piece lengths decides the plan, and it has no more rows than a sequence
has tokens, so planning costs the same for any number of documents:

1. Large lengths are sorted and cut into groups of equal cardinality; each length counts as the largest
   of its group.
2. Configurations of these few sizes are chosen one after the other: each holds the largest size left,
   fills the sequence as well as a knapsack can, and is used as often as the sizes last.
3. The actual documents take the places of their group; what rounding had reserved is free again.
4. Small documents fill the free room by best fit.

Pieces are numbered per length (in buckets, so a length that a third of all rows have is no single
task), and each piece looks up its number in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.ordering import number_rows
from newsflow.llm.tokens import ByteEncoder, encoder

GROUPS = 640  # sizes that large lengths are rounded up to
SMALL = 32  # lengths up to capacity / SMALL are small
BUCKET_ROWS = 500_000  # pieces of one length that one task numbers, about


def token_pieces(docs: DataFrame, definition: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The tokens of each document's whole text and ``end_id`` after them, in pieces of at most
    ``capacity`` tokens: doc_id, piece (from 0), start, length, ids (unsigned 32-bit little-endian).

    Only documents longer than ``capacity`` are cut. All their pieces are full but the first, which
    takes what is over, so that at most one piece of a document needs company. A null text is empty."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ByteEncoder, definition)
        for batch in batches:
            flat, sizes = coder.encode_batch([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum(sizes)
            flat = np.insert(flat, ends, end_id).astype("<u4")
            sizes = sizes + 1
            first = (sizes - 1) % capacity + 1
            pieces = (sizes - first) // capacity + 1
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            offsets = np.concatenate([[0], np.cumsum(length)]) * 4
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), ids.cast(pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


class Run(NamedTuple):
    """``count`` sequences that hold the same lengths; ``places`` has (length, number of the first
    document, offset): the k-th sequence takes the k-th document from there on."""

    count: int
    places: tuple[tuple[int, int, int], ...]
    used: int

    def split(self, n: int) -> tuple[Run, Run | None]:
        """The first ``n`` sequences, and the others."""
        if n >= self.count:
            return self, None
        return (self._replace(count=n),
                Run(self.count - n, tuple((s, r + n, o) for s, r, o in self.places), self.used))

    def add(self, length: int, number: int) -> Run:
        return Run(self.count, (*self.places, (length, number, self.used)), self.used + length)


def best_configuration(sizes: np.ndarray, left: np.ndarray, capacity: int) -> dict[int, int]:
    """How many of each group fill one sequence best when it holds the largest group left."""
    first = int(np.flatnonzero(left)[0])  # sizes fall
    room = capacity - int(sizes[first])
    reach = 1  # bit s: a total of s is possible
    steps: list[tuple[int, int]] = []
    full = (1 << (room + 1)) - 1
    for g in np.flatnonzero(left):
        size = int(sizes[g])
        for _ in range(min(int(left[g]) - (g == first), room // size if size else 0)):
            wider = (reach | reach << size) & full
            if wider == reach:
                break
            steps.append((int(g), reach))
            reach = wider
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    taken = {first: 1}
    for g, before in reversed(steps):
        if not before >> total & 1:
            taken[g] = taken.get(g, 0) + 1
            total -= int(sizes[g])
    return taken


def plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS, small: int = SMALL) -> list[Run]:
    """Sequences for ``histogram`` (documents per length, each from 1 to ``capacity``)."""
    lengths = sorted((s for s, n in histogram.items() if n), reverse=True)
    large = [s for s in lengths if s > capacity // small]
    each = max(1, -(-sum(histogram[s] for s in large) // groups))
    members: list[list[list[int]]] = []  # per group: [length, number of its first document, documents]
    room = 0
    for s in large:
        number, n = 0, histogram[s]
        while n:
            if not room:
                members.append([])
                room = each
            take = min(room, n)
            members[-1].append([s, number, take])
            number, n, room = number + take, n - take, room - take
    sizes = np.array([m[0][0] for m in members], np.int64)
    left = np.array([sum(x[2] for x in m) for m in members], np.int64)

    free: list[list[Run]] = [[] for _ in range(capacity + 1)]  # by the room that is free
    while left.any():
        taken = best_configuration(sizes, left, capacity)
        times = min(int(left[g]) // k for g, k in taken.items())
        for g, k in taken.items():
            left[g] -= k * times
        slots = [g for g, k in taken.items() for _ in range(k)]
        # actual documents: each slot takes the next ones of its group, run by run of equal lengths
        given = {g: draw(members[g], k * times) for g, k in taken.items()}
        queues = [draw(given[g], times) for g in slots]
        while times:
            n = min(q[0][2] for q in queues)
            run = Run(n, (), 0)
            for q in queues:
                (s, number, _), = draw(q, n)
                run = run.add(s, number)
            free[capacity - run.used].append(run)
            times -= n
    for s in lengths[len(large):]:
        number, n = 0, histogram[s]
        while n:
            at = next((r for r in range(s, capacity + 1) if free[r]), None)
            if at is None:
                fit = capacity // s
                free[capacity].append(Run(-(-n // fit), (), 0))
                continue
            run, rest = free[at].pop().split(n)
            if rest:
                free[at].append(rest)
            free[at - s].append(run.add(s, number))
            number, n = number + run.count, n - run.count
    return [run for runs in free for run in runs if run.places]


def draw(members: list[list[int]], n: int) -> list[list[int]]:
    """Removes the first ``n`` documents from ``members`` and returns them."""
    out = []
    while n:
        s, number, count = members[0]
        k = min(n, count)
        out.append([s, number, k])
        if k == count:
            members.pop(0)
        else:
            members[0] = [s, number + k, count - k]
        n -= k
    return out


def lookup_table(runs: list[Run]) -> dict[str, np.ndarray]:
    """The plan by length and first document number, for binary search."""
    rows, sequence = [], 0
    for run in runs:
        rows += [(s, number, sequence, offset) for s, number, offset in run.places]
        sequence += run.count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "first": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pack(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset (the place of its first token there, without gaps).

    ``pieces`` needs a ``length`` from 1 to ``capacity``; columns named sequence_id or offset are
    replaced. It is read twice, so pass a stored table. ``order`` numbers pieces of equal length; rows
    that agree in it must be interchangeable. No pieces give no rows."""
    pieces = pieces.drop("sequence_id", "offset")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    table = lookup_table(plan(histogram, capacity))
    buckets = max(histogram.values(), default=0) // BUCKET_ROWS + 16
    numbered = number_rows(pieces, list(order), F.pmod(F.xxhash64(*order), F.lit(buckets)), ["length"], "_number")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = 1 + max(histogram.values(), default=0)  # numbers of one length stay below it
        keys = table["length"] * scale + table["first"]
        for batch in batches:
            number = batch.column("_number").to_numpy() - 1
            at = np.searchsorted(keys, batch.column("length").to_numpy() * scale + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(table["sequence"][at] + number - table["first"][at]),
                 pa.array(table["offset"][at])], names=[*names, "sequence_id", "offset"])

    return numbered.select(*names, "_number").mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens, ids (the pieces' ids one after the other)."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("_p"),
    ).select("sequence_id", "n_tokens", F.aggregate(
        F.slice("_p", 2, 1 << 30), F.col("_p")[0]["ids"], lambda a, p: F.concat(a, p["ids"])).alias("ids"))
