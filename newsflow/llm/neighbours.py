"""Approximate nearest neighbours by Euclidean distance with an adaptive scan of dimensions.

Vectors are assigned to the nearest of a set of centroids; a query looks only into the lists of the centroids
nearest to it. There, vectors are compared in a randomly rotated space, a block of dimensions at a time. After
each block, a candidate's distance so far estimates its whole distance with a known error; candidates that are
farther than the best found so far by more than this error are abandoned. Distances of the survivors are exact
and tighten the limit for the vectors after them.

Lists are cut into chunks, and their queries into groups, so that a list that holds a third of all vectors is
many small tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.stage import stored

SAMPLE_VALUES = 1 << 21  # numbers in the sample that centroids are fitted to
LIST_SIZE = 400  # vectors per list, about
MOST_LISTS = 2048
COVERAGE = 0.97  # of the sample's true neighbours that the probed lists must hold
CHUNK = 8192  # vectors of a list that one group holds
QUERIES = 4096  # queries of a list that one group holds
DIMENSIONS = 16  # per block
CONFIDENCE = 2.1  # error margin of the test, in units of 1 / sqrt(dimensions seen)


def usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """``lists`` centroids by k-means; the start and every round depend on the sample alone."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_lists(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=lists)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    distance = (centroids**2).sum(1) - 2 * vectors @ centroids.T
    if n == 1:
        return distance.argmin(1)[:, None]
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def probes_needed(sample: np.ndarray, centroids: np.ndarray, k: int, coverage: float) -> int:
    """How many of its nearest lists a query must probe to find ``coverage`` of its neighbours, measured on some
    vectors of the sample. Neighbours in a sample are farther than in all rows, so this errs on the safe side."""
    queries = np.linspace(0, len(sample) - 1, min(len(sample), 256)).astype(int)
    own = nearest_lists(sample, centroids, 1)[:, 0]
    ranks = np.argsort(nearest_lists(sample[queries], centroids, len(centroids)), axis=1)
    distance = (sample**2).sum(1) - 2 * sample[queries] @ sample.T
    distance[np.arange(len(queries)), queries] = np.inf
    near = np.argsort(distance, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    return 1 + int(np.quantile(np.take_along_axis(ranks, own[near], axis=1), coverage, method="higher"))


def exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors.astype(np.float64) - query.astype(np.float64)) ** 2).sum(1))


def scan(query: np.ndarray, rotated_query: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of at least the ``k`` nearest vectors found and their exact distances; all rows, if fewer."""
    size = rotated.shape[1]
    rows, distances, limit, start, portion = [], [], np.inf, 0, 4 * k
    while start < len(vectors):
        rest = np.arange(start, min(len(vectors), start + portion))
        start, portion = start + portion, 4 * portion
        partial = np.zeros(len(rest), np.float32)
        for done in range(0, size if limit < np.inf else 0, DIMENSIONS):
            seen = min(size, done + DIMENSIONS)
            partial += ((rotated[rest, done:seen] - rotated_query[done:seen]) ** 2).sum(1)
            margin = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < size else 1.0001
            keep = partial <= limit * seen / size * margin + 1e-6
            rest, partial = rest[keep], partial[keep]
            if not len(rest):
                break
        rows.append(rest)
        distances.append(exact(vectors[rest], query))
        found = np.concatenate(distances)
        if len(found) >= k:
            limit = np.partition(found, k - 1)[k - 1] ** 2
    return np.concatenate(rows), np.concatenate(distances)


def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0].astype(np.float32)


def search(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding", key: str = "vec_id", coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` for which ``queries`` holds: query_id, rank
    (from 1), vec_id and score (Euclidean distance), ties to the smaller vec_id.

    The number of lists that each query probes follows from ``coverage``; it probes more if these hold too few
    vectors, so it gets ``k`` neighbours wherever there are as many. A query is not its own neighbour; other rows
    with its vector are. Repeated rows count once. Only vectors of equal length are compared; those of other
    lengths than the commonest form a list per length. Vectors that are null, zero or not finite take no part, nor
    do rows without a key."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
                          ).filter(usable(F.col("v")) & F.col("vec_id").isNotNull())
    result = "query_id long, vec_id long, score double"
    spark = vectors.sparkSession
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes[0]
    usual = rows.filter(F.size("v") == size)
    lists = int(min(MOST_LISTS, max(1, total // LIST_SIZE)))
    wanted = max(lists, min(total, SAMPLE_VALUES // size))
    sample = usual.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (1 << 20) * wanted * 1.2 / total + 1).select("v").limit(wanted).toPandas()["v"]
    sample = np.array(sample.tolist(), np.float32).reshape(-1, size)
    centroids = fit_centroids(sample, min(lists, len(sample))) if len(sample) else np.zeros((1, size), np.float32)
    probes = probes_needed(sample, centroids, k, coverage) if len(sample) > k else len(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("v").offsets.to_numpy())
            lists, same = -lengths.astype(np.int32), lengths == size
            if same.any():
                given = batch.column("v").filter(pa.array(same)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                lists[same] = nearest_lists(given, centroids, 1)[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists)], names=["vec_id", "v", "asks", "list"])

    assigned = stored(rows.mapInArrow(assign, "vec_id long, v array<float>, asks boolean, list int"), "vector-lists")
    # a row per list
    held = {r["list"]: r for r in assigned.groupBy("list").agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()}
    sizes = np.array([held[i]["ids"] if i in held else 0 for i in range(len(centroids))])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probed = []
            for v, own in zip(batch.column("v").to_pylist(), batch.column("list").to_pylist()):
                if own < 0:
                    probed.append([own])
                    continue
                near = nearest_lists(np.array([v], np.float32), centroids, len(centroids))[0]
                enough = int(np.searchsorted(np.cumsum(sizes[near]), k + 1)) + 1  # the query itself is in one of them
                probed.append(near[:max(probes, enough)].tolist())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(probed, pa.list_(pa.int32()))], names=["query_id", "v", "probes"])

    asked = assigned.filter("asks").mapInArrow(probe, "query_id long, v array<float>, probes array<int>").select("query_id", "v", F.explode("probes").alias("list"))
    groups = {r["list"]: -(-r["count"] // QUERIES) for r in asked.groupBy("list").count().collect() if r["list"] in held}
    if not groups:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chunks = {i: -(-held[i]["rows"] // CHUNK) for i in groups}
    count = lambda of: F.create_map(*[F.lit(x) for pair in of.items() for x in pair])[F.col("list")]
    stored_here = assigned.select("vec_id", "v", "list", F.pmod(F.xxhash64("vec_id"), count(chunks)).cast("int").alias("chunk"),
                                  F.explode(F.sequence(F.lit(0), count(groups) - 1)).alias("group"))
    asked = asked.select("query_id", "v", "list", F.explode(F.sequence(F.lit(0), count(chunks) - 1)).alias("chunk"),
                         F.pmod(F.xxhash64("query_id"), count(groups)).cast("int").alias("group"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left = left[~pd.Series([(i, v.tobytes()) for i, v in zip(left["vec_id"], left["v"])], left.index).duplicated()].sort_values("vec_id", kind="stable")
        ids, stored_vectors = left["vec_id"].to_numpy(), np.array(left["v"].tolist(), np.float32)
        usual, found = stored_vectors.shape[1] == size, []
        turn = rotation(size)
        rotated = stored_vectors @ turn if usual else None
        for query_id, query in zip(right["query_id"], right["v"]):
            if usual:
                hits, distances = scan(query, query @ turn, stored_vectors, rotated, k + 1)
            else:
                hits, distances = np.arange(len(ids)), exact(stored_vectors, query)
            other = ids[hits] != query_id
            hits, distances = hits[other], distances[other]
            best = np.lexsort((ids[hits], distances))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[hits[best]], "score": distances[best]}))
        return pd.concat(found)

    keys = ["list", "chunk", "group"]
    near = stored_here.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, result).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
