"""Groups of near copies against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsflow.llm import minhash, sets, similar


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def groups_of(docs, size=5):
    """component_id by comparing all pairs that share a shingle."""
    sets = [(i, shingles(t, size)) for i, t in docs]
    parent = {i: i for i, _ in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for k, (_, s) in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(k)
    met = {(a, b) for ks in where.values() for n, a in enumerate(ks) for b in ks[n + 1:]}
    for a, b in met:
        (i, s), (j, t) = sets[a], sets[b]
        if 100 * len(s & t) >= 80 * len(s | t):
            p, q = sorted((root(i), root(j)))
            parent[q] = p
    return {i: (len(s), root(i)) for i, s in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    """Copies with ever more edits, chains of near copies, and a passage that many texts hold."""
    rng = random.Random(4)
    out = [None, "", " \n ", "one", "One", "one two three four", "one two three four", "a b c d e", "A b  c\td e", "é É", "É É"]
    passage = [f"p{i}" for i in range(60)]
    for g in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 100, 300, 1200]))]
        out += [edited(base, rng.randrange(0, max(2, len(base) // 15)), rng) for _ in range(9)]
    chain = [f"c{i}" for i in range(200)]
    for i in range(30):
        chain = chain[4:] + [f"c{i}-{k}" for k in range(4)]
        out.append(" ".join(chain))
    out += [" ".join([*(f"u{rng.random()}" for _ in range(70)), *passage, "end"]) for _ in range(120)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    made = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(made_up_texts())], "doc_id long, text string")
    return spark.read.parquet(path).select("doc_id", "text").unionByName(made).withColumn("n", F.lit("clash")).repartition(5).cache()


@pytest.mark.parametrize("pivots", [similar.PIVOTS, 1])
def test_groups_equal_those_of_all_pairs(docs, pivots, monkeypatch):
    monkeypatch.setattr(similar, "_salts", similar._salts[:pivots])
    expected = groups_of([(r["doc_id"], r["text"]) for r in docs.collect()])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.join_similar(docs).collect()}
    assert found == expected
    assert len(set(g for _, g in found.values())) < len(found) - 100


def test_minhash_groups_equal_those_of_all_pairs(docs, spark):
    expected = groups_of([(r["doc_id"], r["text"]) for r in docs.collect()], 4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_copies(docs).collect()}
    assert found == expected
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (4, None), (None, "x"), (None, "x"), (5, "g")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("first", F.lit("clash"))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in minhash.near_copies(odd).collect()) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True)]
    assert minhash.near_copies(odd.limit(0)).count() == 0


def crowd(outside):
    """Copies of one text with few edits, and many texts just too far from it to link, of which some are copies."""
    rng = random.Random(9)
    core = [f"k{i}" for i in range(150)]
    out = [edited(core, rng.randrange(4), rng) for _ in range(150)]
    for _ in range(outside):
        far = edited(core, 12, rng).split()
        out += [" ".join(far), edited(far, rng.randrange(1, 3), rng)]
    return out


@pytest.mark.parametrize("join, size", [(similar.join_similar, 5), (minhash.near_copies, 4)])
def test_a_large_group_with_many_texts_just_outside_it(spark, join, size, monkeypatch):
    monkeypatch.setattr(sets, "CROWD", 40)  # regions are parted several times
    rows = list(enumerate(crowd(70)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == groups_of(rows, size)


def test_representatives_and_odd_rows(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (4, None), (None, "x"), (None, "x"), (5, "g")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in similar.representatives(df).collect()) == [0, 0, 1, 3, 4, 5]
    assert similar.join_similar(df.limit(0)).count() == 0


def test_sets_do_not_depend_on_slices(monkeypatch):
    texts = pa.array(made_up_texts())
    whole = list(sets.shingle_sets(texts))
    monkeypatch.setattr(sets, "SLICE", 50)
    assert all(np.array_equal(a, b) for a, b in zip(whole, sets.shingle_sets(texts.slice(0)), strict=True))
    assert [len(x) for x in whole] == [len(shingles(t)) for t in texts.to_pylist()]


def test_long_texts_somewhat_alike_are_ruled_out_before_the_full_comparison(spark, monkeypatch):
    """Their shingles would be moved once for each pair."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(1500)]
    texts = [edited(base, 80, rng) for _ in range(30)] + [edited(base[:1000], 4, rng) for _ in range(2)]
    compared = []
    monkeypatch.setattr(similar, "region_links", lambda sets, texts: spark.createDataFrame([], "a long, b long"))
    monkeypatch.setattr(similar, "verified", lambda pairs, *more: compared.append(pairs.count()) or sets.verified(pairs, *more))
    found = similar.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: min(i, 30) for i in range(32)}
    assert compared == [1]


@pytest.mark.parametrize("size", [1, 7, 60, 900, 5000])
def test_sketches_rule_out_no_similar_set(size):
    rng = np.random.default_rng(size)
    words = lambda x: np.frombuffer(sets.sketch(x), np.uint64)
    for part in (0.5, 0.8, 0.89, 0.9, 0.95, 1):
        x = np.unique(rng.integers(1, 1 << 63, size, np.uint64))
        y = np.unique(np.concatenate([x[:round(size * part)], rng.integers(1, 1 << 63, size - round(size * part), np.uint64)]))
        assert sets.may_be_similar(words(x), words(y)) or not sets.similar(x, y)
        if size > 100 and part == 0.8:
            assert not sets.may_be_similar(words(x), words(y))


def test_choosing_documents_to_hash_brings_few_rows_to_the_driver(spark, monkeypatch):
    texts = spark.range(3000).selectExpr("id AS doc_id", "concat('only text ', id) AS text")
    ids = {sets.set_id(x): i for i, x in enumerate(sets.shingle_sets(pa.array([f"only text {i}" for i in range(3000)])))}
    known = spark.createDataFrame([(k, i) for k, i in ids.items()], "set_id long, doc_id long")
    collect, brought = type(texts).collect, []
    monkeypatch.setattr(type(texts), "collect", lambda df: brought.append(collect(df)) or brought[-1])
    found = sets.gathered(known.select(known["set_id"].alias("id")), known, texts)
    assert max(map(len, brought)) <= 512
    monkeypatch.undo()
    assert {r["id"] for r in found.collect()} == set(ids)
