"""Trie of the prefixes that conversations share.

Conversations are sorted by their turns; each is one key, 16 bytes a turn (a digest of role and text, and the text's
length), so keys sort and compare turn by turn. The longest common prefixes (LCP) of neighbours then describe the
whole trie: the members of a prefix of d turns are the run around one of them in which no LCP is below d. A sparse
table answers range-minimum queries over the LCPs, and each candidate prefix searches the left and the right end of
its run by halving steps, all at once and independently of each other.

The sorted order is cut into ranges at sampled keys, and one task holds one range. Every measure is a sum over members
or over the nodes that begin in a range, so nodes that cross a border are added up from their parts afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.stage import stored

TURN = 16  # bytes of a key for each turn
RANGE = 20_000  # different conversations in a range, about
SAMPLE = 20  # sampled keys for each range


def conversation_keys(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) to one row per conversation: conv_id and key. Null roles and texts are
    empty; null turns come first, and equal ones go by role and text. Rows without conv_id take no part."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256)), 1, TURN - 4)
    code = F.concat(F.hex(digest), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    one = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 64).alias("text"), code.alias("code"))
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.code", "")).alias("key"))


def distinct_keys(keys: DataFrame) -> DataFrame:
    """``keys`` (conv_id, key) to one row per key: key, conv_id (the smallest), n and ends_sha256, the digest of all
    its conv_ids in ascending order, joined by commas.

    A digest over ids in order must pass through one place; only ids and short digests go there, and as a stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if node == before:
                    state.update(b",%d" % conv_id)
                else:
                    if before is not None:
                        done.append((before, state.hexdigest()))
                    before, state = node, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             names=["node", "ends_sha256"])
        if before is not None:
            yield pa.RecordBatch.from_arrays([pa.array([before], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    node = F.unhex(F.sha2("key", 256)).alias("node")
    ends = keys.select(node, "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")
    same = keys.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).withColumn("node", node)
    return same.join(ends, "node").select("key", "conv_id", "n", "ends_sha256")


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns with which both keys start."""
    n = min(len(a), len(b)) // TURN
    return next((i for i in range(n) if a[i * TURN:(i + 1) * TURN] != b[i * TURN:(i + 1) * TURN]), n)


class RangeMinimum:
    """Sparse table: level k holds the minimum of each 2**k values in a row."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            x, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(x[:-half], x[half:]))

    def lowest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from ``start`` on to the right (``step`` 1) or left (-1), are ``least`` or more."""
        at, size = start.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            low = at if step > 0 else at - (1 << k) + 1
            inside = (low >= 0) & (low + (1 << k) <= size)
            fits = inside & (self.levels[k][np.where(inside, low, 0)] >= least)
            at = at + np.where(fits, step << k, 0)
        return np.abs(at - start)


def prefix_nodes(keys: list[bytes], conv_ids: np.ndarray, n: np.ndarray, ends: list[str], before: bytes | None, after: bytes | None) -> pa.Table:
    """The nodes of one range of sorted different ``keys``, given the keys next to it.

    Nodes that continue in another range carry their digest in ``node``, and so do children of such nodes in ``parent``."""
    rows = len(keys)
    sizes = np.array([len(k) // TURN for k in keys])
    codes = np.frombuffer(b"".join(keys), np.dtype([("a", ">u8"), ("b", ">u4"), ("size", ">u4")]))
    starts = np.append(0, np.cumsum(sizes))
    lcp = np.zeros(rows, np.int64)  # with the row before
    shared = np.minimum(sizes[1:], sizes[:-1])
    row = np.repeat(np.arange(1, rows), shared)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = codes[starts[row] + turn] != codes[starts[row - 1] + turn]
    lcp[1:] = shared
    np.minimum.at(lcp, row[differ], turn[differ])

    # candidates: the prefixes of each row that the row before doesn't have, shortest first; this is the trie in preorder
    lcp[0] = -1
    counts = sizes - lcp
    first = np.append(0, np.cumsum(counts))
    at = np.repeat(np.arange(rows), counts)
    depth = np.arange(first[-1]) - first[at] + lcp[at] + 1
    minima, smallest = RangeMinimum(lcp), RangeMinimum(conv_ids)
    last = at + minima.reach(at + 1, depth, 1)
    left = at - minima.reach(at, depth, -1)
    top = depth == lcp[at] + 1  # its parent belongs to an earlier row
    parent = np.arange(first[-1]) - 1
    up = np.flatnonzero(top & (depth > 0))
    owner = at[up] - minima.reach(at[up], depth[up] - 1, -1)
    parent[up] = first[owner] + depth[up] - 1 - lcp[owner] - 1

    known = common_turns(before, keys[0]) if before is not None else -1  # nodes up to here began in an earlier range
    further = common_turns(keys[-1], after) if after is not None else -1
    begins = ~((at == 0) & (depth <= known))
    text = codes["size"].astype(np.int64)
    passed = np.append(0, np.cumsum(text))  # text before each turn of all rows
    own = np.where(depth > 0, text[np.minimum(starts[at] + depth - 1, len(text) - 1)] if len(text) else 0, 0)
    before_node = passed[starts[at] + np.maximum(depth - 1, 0)] - passed[starts[at]]
    total = lambda x: np.append(0, np.cumsum(x))
    over = lambda sums: sums[last + 1] - sums[left]
    members = over(total(n))
    held = over(total(n * (passed[starts[1:]] - passed[starts[:-1]]))) - members * before_node
    nodes_text = total(own * begins)
    final = np.append(lcp[1:], further) < sizes  # no longer conversation starts with this one
    children = np.bincount(parent[begins & (parent >= 0) & (depth > 0)], minlength=first[-1])
    crossing = ~begins | ((last == rows - 1) & (depth <= further))

    digests: list[list[bytes]] = []
    for key in (keys[0], keys[-1]):
        state, chain = hashlib.sha256(), []
        for d in range(max(known, further) + 1):
            chain.append(state.digest())
            state.update(key[d * TURN:(d + 1) * TURN])
        digests.append(chain)
    name = lambda i: digests[0 if left[i] == 0 else 1][depth[i]]
    names = {i: name(i) for i in np.flatnonzero(crossing).tolist()}
    conv = smallest.lowest(left, last)
    inner = (depth > 0) & ~crossing[parent]
    return pa.table({
        "conv_id": conv, "depth": depth, "parent_conv_id": pa.array(conv[parent], mask=~inner), "n_convs": members, "n_children": children,
        "n_leaves": over(total(final)), "saved_tokens": held - (nodes_text[first[last + 1]] - nodes_text[np.arange(first[-1])]),
        "ends_sha256": pa.array([ends[r] if d == s else None for r, d, s in zip(left.tolist(), depth.tolist(), sizes[left].tolist())], pa.string()),
        "node": pa.array([names.get(i) for i in range(first[-1])], pa.binary()),
        "parent": pa.array([names.get(p) if d else None for p, d in zip(parent.tolist(), depth.tolist())], pa.binary())})


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node binary, parent binary")


def prefix_trie(keys: DataFrame) -> DataFrame:
    """One row per node of the trie over ``keys`` (conv_id, key): conv_id (smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    The root (depth 0) has all conversations; without any there is no node. Equal conversations are one key."""
    spark = keys.sparkSession
    table = stored(distinct_keys(keys), "conversations")
    ranges = -(-table.count() // RANGE)
    ranges = max(ranges, int(spark.conf.get("spark.sql.shuffle.partitions")))
    share = max(1, table.count() // (ranges * SAMPLE))
    sample = sorted(bytes(r["key"]) for r in table.filter(F.pmod(F.xxhash64("key"), F.lit(share)) == 0).select("key").collect())
    borders = sample[::max(1, len(sample) // ranges)][1:]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [np.searchsorted(cuts, k, "right") for k in batch.column("key").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *batch.columns], names=["part", *batch.schema.names])

    cuts = np.array([*borders, None], object)[:-1]
    parts = stored(table.mapInArrow(dealt, "part int, key binary, conv_id long, n long, ends_sha256 string"), "ranges")
    edges = {r["part"]: (bytes(r["low"]), bytes(r["high"])) for r in parts.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).collect()}
    order = sorted(edges)
    beside = {p: (edges[q][1] if q is not None else None, edges[r][0] if r is not None else None)
              for q, p, r in zip([None, *order], order, [*order[1:], None])}

    def nodes(part: tuple, region: pa.Table) -> pa.Table:
        region = region.sort_by("key")
        return prefix_nodes(region.column("key").to_pylist(), region.column("conv_id").to_numpy(), region.column("n").to_numpy(),
                            region.column("ends_sha256").to_pylist(), *beside[part[0].as_py()])

    found = stored(parts.groupBy("part").applyInArrow(nodes, NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = stored(found.filter("node is not null").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
        F.min("parent").alias("parent")), "crossing-nodes")
    every = found.filter("node is null").unionByName(whole)
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    none = F.sha2(F.lit(""), 256)
    return every.filter("parent is null").withColumn("above", F.lit(None).cast("long")).unionByName(
        every.filter("parent is not null").join(above, "parent", "left")).select(
            "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))


def branch(keys: DataFrame, family: int = 100, most: int = 6) -> DataFrame:
    """``keys`` in which each conversation takes its first turns from the first of its family of ``family`` ids.

    How many (0 to ``most`` - 1) follows from its id. All are taken if there are fewer, none if that conversation
    is missing; its own later turns come after them."""
    heads = keys.filter(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("base"), F.substring("key", 1, TURN * (most - 1)).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % most * TURN).cast("int")
    cut = lambda c, start, size: F.call_function("substring", c, start, size)
    return keys.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).join(heads, "base", "left").select(
        "conv_id", F.concat(F.coalesce(cut(F.col("head"), F.lit(1), taken), F.lit(b"")), cut(F.col("key"), taken + 1, F.length("key"))).alias("key"))
