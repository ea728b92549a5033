"""Exact Jaccard join of documents on 5-word shingles, and the groups that its links form.

Jaccard distance is a metric, but unrelated texts are all at distance 1 from any pivot document, so document
pivots alone can't part a whole corpus. The join therefore works in two steps:

1. *Regions.* A few minima of hashed shingles are the pivots of each text. Texts that share a pivot form a region
   and are compared exactly until they are connected. This joins near copies in time about linear in their number.
2. *Windows.* Two texts within reach of each other must also share one of their first shingles, in one fixed
   order of all shingles, because only a fifth of them may differ; with some more first shingles each, they must
   share several, which keeps long texts with a few phrases in common apart. Each text is taken to the regions of
   those shingles. Where different groups of step 1 meet there, distances are below 1: crowded regions are parted
   around pivot documents, with the triangle inequality for those near a border (``sets.close_pairs``), again and
   again until they are small. What may still be similar is compared exactly.

Shingles that many documents share come last in the order, so passages found everywhere open no large regions.
That order is a hint from counts over all documents; any order gives the same links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.components import connected
from newsflow.llm.sets import PERCENT, close_pairs, gathered, mix, plausible, profile, set_id, shingle_sets, signed, similar, verified
from newsflow.llm.stage import stored

PIVOTS = 3  # per text, in step 1; each is made of two minima, which unrelated texts rarely share
REGION = 256  # sets of a region that are compared in one place
FREQUENT = 40  # documents with a shingle that make it frequent
FREQUENT_HERE = 3  # documents of one run that make it worth reporting
MOST_FREQUENT = 1_000_000  # frequent shingles that the order knows, at most
RUN = 1_000_000  # shingles counted at a time
PER_SHARED = 50  # shingles of a set for each first shingle, besides one, that similar sets must share

_salts = np.random.default_rng(6).integers(1, 1 << 63, (PIVOTS, 2), np.uint64)


def describe(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) as rows of two kinds: per document its doc_id, n (size of its set), set_id, pivots
    and profile; and shingles that several documents of a run share, with their count."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n int, set_id long, pivots array<long>, profile binary, shingle long, count int"

    def frequent(runs: list[np.ndarray]) -> pa.RecordBatch | None:
        x = np.sort(np.concatenate(runs))
        cuts = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1], [True]]))
        often = np.diff(cuts) >= FREQUENT_HERE
        found, counts = x[cuts[:-1][often]], np.diff(cuts)[often]
        blank = lambda t: pa.nulls(len(found), t)
        return pa.RecordBatch.from_arrays([blank(doc_type), blank(pa.int32()), blank(pa.int64()), blank(pa.list_(pa.int64())), blank(pa.binary()),
                                           signed(found), pa.array(counts, pa.int32())], names=names)

    names, doc_type = [x.split()[0] for x in schema.split(", ")], {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            rows = []
            for x in shingle_sets(batch.column("text")):
                if not len(x):
                    rows.append((0, None, None, None))
                    continue
                key = set_id(x)
                least = np.array([[mix(x ^ salt).min() for salt in pair] for pair in _salts])
                pivots = mix(least[:, 0] + mix(least[:, 1])).view(np.int64).tolist()
                rows.append((len(x), key, pivots, profile(x).tobytes()))
                if key not in seen:  # copies count once
                    seen.add(key)
                    held.append(x)
                    size += len(x)
                if size > RUN:
                    yield frequent(held)
                    held, size, seen = [], 0, set()
            n, keys, pivots, profiles = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int32()), pa.array(keys, pa.int64()), pa.array(pivots, pa.list_(pa.int64())),
                pa.array(profiles, pa.binary()), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.int32())], names=names)
        if held:
            yield frequent(held)

    return texts.mapInArrow(run, schema)


def first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Per batch the sets that the task has not met lately: copies in other tasks are dropped later."""
    seen: set[int] = set()
    for batch in batches:
        out = []
        for x in shingle_sets(batch.column("text")):
            if len(x) and (key := set_id(x)) not in seen:
                seen.add(key)
                out.append((key, x))
        if len(seen) > 1_000_000:
            seen.clear()
        yield out


def least_shared(n: int) -> int:
    """How many first shingles a set of ``n`` has in common with any similar set that is not smaller, at least."""
    return n // PER_SHARED + 1


def windows(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Each text's first shingles, as many as may differ and ``least_shared`` more: shingle, set_id. Sorted ``common``
    shingles come last in the order."""
    bits = np.zeros(1 << 20, bool)
    bits[(common >> np.uint64(44)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in first_seen(batches):
            shingles, keys = [], []
            for key, x in sets:
                may = np.flatnonzero(bits[(x >> np.uint64(44)).astype(np.int64)])
                late = may[common[np.searchsorted(common, x[may]) % len(common)] == x[may]] if len(may) else may
                if len(late):
                    x = np.concatenate([np.delete(x, late), x[late]])
                n = len(x)
                size = n - -(-PERCENT * n // 100) + least_shared(n)
                shingles.append(x[:size])
                keys.append(np.full(size, key, np.int64))
            if sets:
                yield pa.RecordBatch.from_arrays([signed(np.concatenate(shingles)), pa.array(np.concatenate(keys))], names=["shingle", "set_id"])

    return texts.mapInArrow(run, "shingle long, set_id long")


def shared(rows: DataFrame) -> DataFrame:
    """The rows of ``windows`` whose shingle several sets have, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shingle", "set_id"]
        held = np.zeros((2, 0), np.int64)  # the last row, which the next may join
        before = None  # the shingle before it
        for batch in batches:
            x = np.concatenate([held, np.stack([batch.column(n).to_numpy() for n in names])], axis=1)
            x = x[:, np.append(True, (x[0, 1:] != x[0, :-1]) | (x[1, 1:] != x[1, :-1]))]
            same = x[0, 1:] == x[0, :-1]
            keep = np.append(before is not None and x[0, 0] == before, same) | np.append(same, False)
            held, keep = x[:, -1:], keep[:-1]
            if x.shape[1] > 1:
                before = x[0, -2]
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in x[:, :-1]], names=names)
        if held.shape[1] and before is not None and held[0, 0] == before:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=names)

    return rows.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(run, rows.schema)


def region_links(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect similar sets with a common pivot.

    Regions of more than ``REGION`` sets are dealt into parts, by another deal for each pivot. In a part, sets
    that are already connected are not compared, so a group of near copies takes about one comparison each."""
    members = sets.select("set_id", F.explode("pivots").alias("pivot"))
    sizes = members.groupBy("pivot").agg(F.count("*").alias("size")).filter("size > 1")
    part = F.pmod(F.xxhash64("set_id", "pivot"), F.ceil(F.col("size") / REGION)).alias("part")
    members = stored(members.join(sizes, "pivot").select(F.col("set_id").alias("id"), "pivot", part), "regions")

    def link(region: pa.Table) -> pa.Table:
        ids = region.column("id").to_pylist()
        shingles = [np.frombuffer(v.as_buffer(), np.uint64) for v in region.column("shingles")]
        group, links = list(range(len(ids))), []
        for i in range(len(ids)):
            for j in range(i):
                if group[i] != group[j] and similar(shingles[i], shingles[j]):
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
                    links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return members.join(gathered(members.select("id"), sets, texts), "id").groupBy("pivot", "part").applyInArrow(link, "a long, b long")


def window_pairs(rows: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different ``groups`` that share enough first shingles and may be similar."""
    rows = rows.join(groups, rows["set_id"] == groups["node"], "left").select(
        F.col("shingle").alias("region"), "set_id", F.coalesce("component", "set_id").alias("group"))
    mixed = rows.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("region")
    met = close_pairs(stored(rows.join(mixed, "region", "left_semi").join(sets.select("set_id", "n", "profile"), "set_id"), "crowded-windows"))
    return met.filter(F.col("shared") > F.floor(F.col("least") / PER_SHARED)).select("a", "b")


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_id (equal for equal sets) and component_id, the smallest
    doc_id that links of at least 80 % similarity lead to.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer than five words is one shingle.
    Null and blank texts have none and are linked with nothing. Repeated rows are copies of each other."""
    texts = docs.select("doc_id", "text")
    table = stored(describe(texts), "shingle-sets")
    common = table.filter("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count")).filter(
        F.col("count") >= FREQUENT).orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas()["shingle"]
    common = np.sort(common.to_numpy(np.int64).view(np.uint64))
    every = table.filter("shingle is null").select("doc_id", "n", "set_id", "pivots", "profile")
    sets = stored(every.filter("n > 0").groupBy("set_id", "n").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("pivots").alias("pivots"), F.any_value("profile").alias("profile")), "distinct-sets")

    groups = connected(region_links(sets, texts))

    pairs = stored(window_pairs(stored(shared(windows(texts, common)), "windows"), groups, sets), "window-pairs")
    pairs = stored(plausible(pairs, sets, texts), "plausible-pairs")
    group_of = lambda c: F.coalesce(F.col(f"{c}.component"), F.col(c + "_id"))
    more = verified(pairs, sets, texts).select(F.col("a").alias("a_id"), F.col("b").alias("b_id")).join(
        groups.alias("a"), F.col("a_id") == F.col("a.node"), "left").join(groups.alias("b"), F.col("b_id") == F.col("b.node"), "left").select(
            group_of("a").alias("a"), group_of("b").alias("b"))
    merged = connected(more)
    first = groups.select("node", F.col("component").alias("group"))
    of_set = sets.select("set_id", "doc_id").join(first, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("group", "set_id").alias("group")).join(merged, F.col("group") == F.col("node"), "left").select(
            "set_id", "doc_id", F.coalesce("component", "group").alias("group"))
    smallest = of_set.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = of_set.join(smallest, "group").select("set_id", "component_id")
    blank = every.filter("n = 0").select("doc_id", "n", "set_id", F.col("doc_id").alias("component_id"))
    return every.filter("n > 0").select("doc_id", "n", "set_id").join(named, "set_id").unionByName(blank).select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), "set_id", F.coalesce("component_id", "doc_id").alias("component_id"))


def representatives(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest doc_id. Rows without text
    or doc_id stay."""
    groups = join_similar(docs)
    dropped = groups.filter("component_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
