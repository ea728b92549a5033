"""Texts as sets of hashed word shingles, and exact comparisons of many such sets.

Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a shingle has is one shingle;
null and blank texts have none.

``close_pairs`` finds which sets of a region may be similar. The profile of a set (how many of its shingles fall into
each of 128 buckets) differs from that of another in at most as many places as the sets do, so profiles rule pairs
out for certain. Distances of profiles are a metric: a crowded region is parted into Voronoi regions around
some of its sets, and each set is also taken to those neighbours where, by the triangle inequality, a similar one may lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.stage import stored

WORDS = 5  # per shingle
PERCENT = 80  # least Jaccard similarity
BUCKETS = 128  # of a profile
SLICE = 256 << 10  # bytes of text hashed at a time
FILTER_BITS = 1 << 24
BLOCK_BITS = 1 << 15  # of a bitmap that Spark makes
CROWD = 2048  # sets of a region that are compared in one place
CENTRES = 12  # sets around which a crowded region is parted
ROUNDS = 3  # of parting; what is crowded still is compared block by block
MOST_COPIES = 1.5  # of each set, on average, that parting a region may make

_random = np.random.default_rng(5)
_byte = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_byte[65:91] = _byte[97:123]  # A-Z as a-z
_blank = np.isin(np.arange(256), [32, *range(9, 14)])
_place = _random.integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose results look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of so many ``words``."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    empty, row = np.zeros(0, np.uint64), 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, side="right")) - 1)
        part, cuts = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        letter = ~_blank[part]
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        inner = cuts[:-1][cuts[:-1] < len(part)]
        first[inner] = letter[inner]
        starts = np.flatnonzero(first)
        if not len(starts):
            yield from (empty for _ in range(row, end))
            row = end
            continue
        at = np.arange(len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part)))) if not starts[0] else np.concatenate(
            [np.zeros(starts[0], int), np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))])
        powers = np.cumprod(np.full(int(at.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
        hashed = mix(np.add.reduceat(np.where(letter, _byte[part] * powers[at], np.uint64(0)), starts))
        bounds = np.searchsorted(starts, cuts)
        padded = np.append(hashed, np.zeros(words, np.uint64))
        hashes = padded[:len(hashed)] * _place[0]
        for i in range(1, words):
            hashes = hashes + padded[i:len(hashed) + i] * _place[i]
        hashes = mix(hashes)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                x = np.sort(hashes[a:b - words + 1])
                yield x[np.append(True, x[1:] != x[:-1])]
            elif b > a:
                yield mix((hashed[a:b] * _place[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield empty
        row = end


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def profile(shingles: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount((shingles >> np.uint64(20)).astype(np.int64) % BUCKETS, minlength=BUCKETS), 255).astype(np.uint8)


def sketch(shingles: np.ndarray) -> bytes:
    """The size of a set, and for each of 2 to 4 bits a shingle whether an odd number of its shingles fall there.

    Two sets differ in at least as many shingles as their bits do, which is close to their real difference."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.int64(len(shingles)).tobytes() + np.packbits(odd.astype(bool), bitorder="little").tobytes()


def may_be_similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether the sketches ``x`` and ``y`` (as 64-bit words) leave it open that their sets are similar."""
    total, x, y = int(x[0] + y[0]), x[1:], y[1:]
    while len(x) != len(y):  # the upper half of the longer one falls on the lower
        x, y = sorted((x, y), key=len)
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum()) * (100 + PERCENT) <= (100 - PERCENT) * total


def gathered(ids: DataFrame, sets: DataFrame, texts: DataFrame, words: int = WORDS,
             form: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """The shingles of the ``sets`` (set_id, doc_id) whose ids are in ``ids`` (id), hashed anew from ``texts``: id, shingles
    (in the given ``form``).

    A bitmap of fixed size tells which documents to hash; a false hit adds a set that no one asked for, no more."""
    wanted = ids.distinct().join(sets.select(F.col("set_id").alias("id"), F.xxhash64("doc_id").alias("doc")), "id")
    bit = F.pmod("doc", F.lit(FILTER_BITS))
    blocks = wanted.groupBy(F.floor(bit / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(bit % BLOCK_BITS).alias("bits")).collect()
    bitmap = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for r in blocks:
        bitmap[r["block"]] = np.frombuffer(r["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            at = batch.column("doc").to_numpy() % FILTER_BITS
            found = [x for x in shingle_sets(batch.column("text").filter(pa.array(bits[at >> 3] >> (at & 7) & 1 == 1)), words) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([set_id(x) for x in found], pa.int64()), pa.array([form(x) for x in found], pa.binary())],
                                             names=["id", "shingles"])

    return (texts if blocks else texts.limit(0)).select("text", F.xxhash64("doc_id").alias("doc")).mapInArrow(run, "id long, shingles binary")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets are at least ``PERCENT`` similar."""
    if 100 * min(len(x), len(y)) < PERCENT * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int = WORDS, form: Callable[[np.ndarray], bytes] = np.ndarray.tobytes,
             test: Callable[[np.ndarray, np.ndarray], bool] = similar) -> DataFrame:
    """The ``pairs`` (a, b) of set ids whose sets are similar, compared shingle by shingle, or by another ``test`` of
    another ``form`` of both sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair)) for pair in zip(batch.column("p"), batch.column("q"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = gathered(pairs.select(F.explode(F.array("a", "b")).alias("id")), sets, texts, words, form)
    side = lambda key, value: found.select(F.col("id").alias(key), F.col("shingles").alias(value))
    return pairs.join(side("a", "p"), "a").join(side("b", "q"), "b").select("a", "b", "p", "q").mapInArrow(compare, "a long, b long")


def plausible(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int = WORDS) -> DataFrame:
    """The ``pairs`` (a, b) of set ids that sketches don't rule out as similar. A sketch takes a twentieth of the room of
    its set, so this comes first where most pairs of long texts are not similar."""
    return verified(pairs, sets, texts, words, sketch, may_be_similar)


def parted(crowded: DataFrame) -> DataFrame:
    """``crowded`` rows with ``cells``: the Voronoi regions, around some sets of their region, that they belong to.
    Rows near a border belong to both sides."""
    centres = crowded.groupBy("region").agg(*(F.min_by("profile", F.xxhash64("region", "set_id", F.lit(i))).alias(f"c{i}") for i in range(CENTRES)))
    centres = centres.select("region", F.concat(*(f"c{i}" for i in range(CENTRES))).alias("centres"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.uint8).reshape(-1, 1, BUCKETS).astype(np.int16)
            c = np.frombuffer(b"".join(batch.column("centres").to_pylist()), np.uint8).reshape(-1, CENTRES, BUCKETS)
            far = np.concatenate([np.abs(x[i:i + 1000] - c[i:i + 1000]).sum(2, dtype=np.int64) for i in range(0, len(x), 1000)])
            home = far.argmin(1)
            # a similar set has at most 100 / PERCENT times the size, which bounds how far it can be
            reach = batch.column("n").to_numpy() * (100 - PERCENT) / PERCENT
            goes = far <= (far.min(1) + 2 * reach)[:, None]
            goes &= np.arange(CENTRES) <= home[:, None]  # of two neighbours, one visit is enough
            row, cell = np.nonzero(goes)
            cells = mix(batch.column("region").to_numpy().view(np.uint64)[row] + cell.astype(np.uint64) + np.uint64(1)).view(np.int64)
            offsets = np.append(0, np.cumsum(goes.sum(1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells))],
                                             names=[*names, "cells"])

    names = crowded.columns
    return crowded.join(centres, "region").mapInArrow(run, ", ".join([*(f"`{n}` {t}" for n, t in crowded.dtypes), "cells array<long>"]))


def close_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in one region but different groups that sizes and profiles don't rule out as similar,
    with ``far``, in how much of both sizes their profiles differ, ``least``, the size of the smaller set, and ``shared``,
    how often they met: once or more in each region that both are in.

    ``rows``: region, set_id, group, n (size) and profile; also ``regions``, if a set is in as many of them as any other:
    all of its regions in one order. Then two sets are compared only in the first region that they share. Pairs are compared inside tasks, about ``CROWD`` sets with
    as many others, and only those that may be similar leave them. Where sets lie so evenly that most are near many
    borders, parting would only repeat them; such regions are compared block by block."""
    more = ["place", "regions"] if "regions" in rows.columns else []
    if more:
        rows = rows.withColumn("place", F.array_position("regions", F.col("region")).cast("int"))
    rows = rows.select("region", "set_id", "group", "n", "profile", *more)
    count = lambda x: x.groupBy("region").agg(F.count("*").alias("size"))
    ready: list[DataFrame] = []
    for _ in range(ROUNDS):
        crowds = stored(count(rows).filter(F.col("size") > CROWD), "crowds")
        if crowds.isEmpty():
            break
        ready.append(rows.join(crowds, "region", "left_anti"))
        dealt = stored(parted(rows.join(crowds, "region", "left_semi")), "parted")
        loose = stored(dealt.groupBy("region").agg(F.avg(F.size("cells")).alias("cells")).filter(F.col("cells") > MOST_COPIES).select("region"), "loose")
        ready.append(dealt.join(loose, "region", "left_semi").drop("cells"))
        rows = dealt.join(loose, "region", "left_anti").withColumn("region", F.explode("cells")).drop("cells")
        # a region whose sets are all in one group has nothing to find
        mixed = rows.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("region")
        rows = stored(rows.join(mixed, "region", "left_semi"), "regions")
    for part in ready:
        rows = rows.unionByName(part)
    sizes = count(rows).select("region", F.ceil(F.col("size") / CROWD).cast("int").alias("blocks"))
    rows = rows.join(sizes, "region").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "own", (F.col("own") != F.col("other")).alias("across"),
            "set_id", "group", "n", "profile", *more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last cell, which the next batch may continue
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            cells = table.column("cell").to_numpy()
            cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            yield from pairs_within(table.slice(0, cut))
            held = table.slice(cut)
        if held:
            yield from pairs_within(held)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        run, "a long, b long, far float, least int").groupBy("a", "b", "far", "least").agg(F.count("*").alias("shared"))


def pairs_within(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The pairs of ``rows``, sorted by cell, that ``close_pairs`` looks for."""
    if len(rows) < 2:
        return
    cell, own, across, ids, group, n = (rows.column(c).to_numpy() for c in ("cell", "own", "across", "set_id", "group", "n"))
    profiles = np.frombuffer(b"".join(rows.column("profile").to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int16)
    n = n.astype(np.int64)
    if "regions" in rows.column_names:
        place = rows.column("place").to_numpy() - 1
        regions = rows.column("regions").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    left, step = np.arange(len(rows)), 0
    while len(left):
        step += 1
        left = left[left + step < len(rows)]
        left = left[cell[left] == cell[left + step]]
        right = left + step
        may = (group[left] != group[right]) & (100 * np.minimum(n[left], n[right]) >= PERCENT * np.maximum(n[left], n[right]))
        may &= ~across[left] | (own[left] != own[right])
        a, b = left[may], right[may]
        if "regions" in rows.column_names and len(a):
            first = (regions[a] == regions[b]).argmax(1) == place[a]
            a, b = a[first], b[first]
        # at the least similarity s, two sets differ in (1 - s) / (1 + s) of their sizes' sum
        differ = np.abs(profiles[a] - profiles[b]).sum(1, dtype=np.int64)
        near = differ * (100 + PERCENT) <= (100 - PERCENT) * (n[a] + n[b])
        if near.any():
            far = (differ[near] / (n[a] + n[b])[near]).astype(np.float32)
            least = np.minimum(n[a], n[b])[near].astype(np.int32)
            a, b = ids[a[near]], ids[b[near]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(far), pa.array(least)],
                                             names=["a", "b", "far", "least"])
