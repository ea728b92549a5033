"""Nearest vectors against a comparison of all rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import jobs, neighbours


def by_brute_force(rows, query, k=10):
    """Ids and distances of the ``k`` nearest of ``rows`` (id to vector), without the query."""
    v = np.array(rows[query], np.float64)
    near = sorted((float(np.sqrt(((np.array(x, np.float64) - v) ** 2).sum())), i) for i, x in rows.items() if i != query and len(x) == len(v))
    return near[:k]


def test_neighbours_of_the_embeddings_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if r["embedding"] and None not in r["embedding"]}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and np.any(v)}
    found = {}
    for r in jobs.nearest_vectors(spark, tables).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(found) == {i for i in rows if i % 100 == 0}
    hits = 0
    for query, near in found.items():
        expected = by_brute_force(rows, query)
        assert len(near) == 10 and near == sorted(near)
        v = np.array(rows[query], np.float64)
        assert all(score == pytest.approx(np.linalg.norm(np.array(rows[i], np.float64) - v), abs=1e-12) for score, i in near)
        hits += len({i for _, i in near} & {i for _, i in expected})
    assert hits >= 0.9 * 10 * len(found)


def test_every_query_gets_its_neighbours_from_small_lists(spark):
    # made up for this test: one crowded place and some vectors far from it and from each other
    rng = np.random.default_rng(1)
    rows = {i: (rng.normal(size=8) * 0.01 + 1).astype(np.float32).tolist() for i in range(4000)}
    rows.update({10_000 + 100 * i: (rng.normal(size=8) * 1000).astype(np.float32).tolist() for i in range(12)})
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>")
    counts = {r["query_id"]: r["count"] for r in neighbours.search(df, F.col("vec_id") % 100 == 0).groupBy("query_id").count().collect()}
    assert counts == {i: 10 for i in rows if i % 100 == 0}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # made up for this test: ties, a repeated row, other lengths and vectors that take no part
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, [0.0, -0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []),
            (9, [1.0, 1.0]), (9, [1.0, 1.0]), (10, [1.0, 0.0]), (None, [1.0, 0.0]), (100, [3.0]), (101, [5.0]), (200, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("list", F.lit("clash"))
    found = [tuple(r) for r in neighbours.search(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 10, 0.0), (0, 2, 1, 1.0), (0, 3, 9, 1.0), (100, 1, 101, 2.0)]
    assert neighbours.search(df.limit(0), F.lit(True)).count() == 0
    assert neighbours.search(df, F.lit(False)).count() == 0
