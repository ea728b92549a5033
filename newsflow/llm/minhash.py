"""Near copies by MinHash with tensored banding.

Locality-sensitive hashing needs many tables, each with a key of several minhashes. Here two small collections of
hashes are made for each text, ``GROUPS`` groups of ``TOGETHER`` minima each, and every pair of groups, one from each
collection, is the key of a table. So 28 minhashes serve 49 tables, which would take 196 if each had its own.
At a similarity of exactly 0.8, two texts miss each other in all tables in 0.2 % of cases, and less above it.

Texts that meet in a table are candidates. Each is first compared with one text of its table, on full sets of
shingles, which connects groups of copies without comparing all their pairs. Then only texts of different groups
that still meet are compared, each with its closest candidate first, unless their sizes and profiles rule them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.components import connected, extended
from newsflow.llm.sets import close_pairs, profile, set_id, shingle_sets, verified
from newsflow.llm.stage import stored

WORDS = 4  # per shingle
GROUPS = 7  # in each of the two collections
TOGETHER = 2  # minhashes of a group
CLOSEST_FIRST = 2  # rounds in which each text is compared with its closest candidate only

_random = np.random.default_rng(7)
_salts = _random.integers(1, 1 << 63, 2 * GROUPS * TOGETHER, np.uint64)
_factors = _random.integers(1, 1 << 63, 2 * GROUPS * TOGETHER, np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each group of both collections, a column for each of the ``sets``, none of which is empty."""
    together = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((2 * GROUPS, len(sets)), np.uint64)
    for i, (salt, factor) in enumerate(zip(_salts, _factors)):
        least = np.minimum.reduceat((together ^ salt) * factor, starts)
        out[i // TOGETHER] = (out[i // TOGETHER] ^ (least >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
    return out.view(np.int64)


def sketch(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) as doc_id, n (size of its set), set_id, profile, and the groups of both collections
    (first, second). All but the first two are null for texts without words."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "set_id", "profile", "first", "second"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, done = [], 0, 0
            for x in shingle_sets(batch.column("text"), WORDS):
                held.append(x)
                size += len(x)
                if size > 500_000 or done + len(held) == len(batch):
                    yield described(batch.column("doc_id").slice(done, len(held)), held)
                    held, size, done = [], 0, done + len(held)

    def described(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [x for x in sets if len(x)]
        groups = iter(minhashes(full).T.tolist() if full else [])
        rows = [(len(x), set_id(x), profile(x).tobytes(), (g := next(groups))[:GROUPS], g[GROUPS:]) if len(x) else (0, None, None, None, None) for x in sets]
        types = pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=names)

    return texts.mapInArrow(run, f"doc_id {kind}, n int, set_id long, profile binary, first array<long>, second array<long>")


def shared_tables(sets: DataFrame) -> DataFrame:
    """The places (table, set_id, lead) where several ``sets`` meet; ``lead`` is the smallest set_id there."""
    rows = sets.select("set_id", "second", F.posexplode("first").alias("i", "u")).select(
        "set_id", "i", "u", F.posexplode("second").alias("j", "v")).select(F.xxhash64("i", "j", "u", "v").alias("table"), "set_id")
    met = rows.groupBy("table").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last")).filter("lead < last").select("table", "lead")
    return rows.join(met, "table")


def merged(groups: DataFrame, pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``groups`` (node, component) after linking those ``pairs`` (a, b, far) of ``sets`` that are similar.

    In a large group of near copies, most sets have many partners, and one link to any of them will do. So each set
    is compared with its closest partner first, then once more where groups are still apart. Only pairs between groups
    that this hasn't joined are all compared."""
    group = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))
    for _ in range(CLOSEST_FIRST):
        closest = [pairs.groupBy(x).agg(F.min(F.struct("far", y)).alias("best")).select(x, f"best.{y}") for x, y in ("ab", "ba")]
        tried = stored(closest[0].unionByName(closest[1]).distinct(), "closest")
        groups = extended(groups, verified(tried, sets, texts, WORDS))
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left").filter(
            F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b", "far"), "candidates")
    return extended(groups, verified(pairs.select("a", "b"), sets, texts, WORDS))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id that links of at
    least 80 % similarity lead to) and kept (whether that is the document itself).

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer than four words is one shingle.
    Null and blank texts have none and are linked with nothing. Rows with equal text are copies of each other.
    Other columns are left out."""
    texts = docs.select("doc_id", "text")
    every = stored(sketch(texts), "sketches")
    sets = stored(every.filter("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id"), *(
        F.any_value(c).alias(c) for c in ("profile", "first", "second"))), "distinct-sketches")
    met = stored(shared_tables(sets), "tables")
    copies = connected(verified(stored(met.filter("set_id <> lead").select(F.col("lead").alias("a"), F.col("set_id").alias("b")).distinct(), "candidates"),
                                sets, texts, WORDS))

    grouped = met.join(copies, met["set_id"] == copies["node"], "left").select(
        F.col("table").alias("region"), "set_id", F.coalesce("component", "set_id").alias("group"))
    mixed = grouped.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size")).filter(
        "low < high and size > 2").select("region")  # two sets that met alone have been compared
    regions = F.flatten(F.transform("first", lambda u, i: F.transform("second", lambda v, j: F.xxhash64(i, j, u, v)))).alias("regions")
    rows = grouped.join(mixed, "region", "left_semi").join(sets.select("set_id", "n", "profile", regions), "set_id")
    names = merged(copies, stored(close_pairs(stored(rows, "mixed-tables")), "candidates"), sets, texts)
    of_set = sets.select("set_id", "doc_id").join(names, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("group"))
    smallest = of_set.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = every.filter("n > 0").select("doc_id", "n", "set_id").join(of_set.join(smallest, "group").select("set_id", "component_id"), "set_id")
    return found.select("doc_id", "n", "component_id").unionByName(every.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))).select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id"))).alias("kept"))
