"""Toxicity scores against a plain search of all examples and against held-out labels."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import jobs, toxicity


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_neighbours_equal_a_search_of_all_examples(spark, tables):
    docs, labels = jobs.table(spark, tables, "documents"), jobs.table(spark, tables, "labels")
    index = toxicity.fit(docs, labels)
    weight = dict(zip(index.term, index.weight))

    def unit(text):
        values = {w: (1 + math.log(n)) * weight[w] for w, n in Counter(toxicity.words(text)).items() if w in weight}
        length = math.sqrt(sum(v * v for v in values.values()))
        return {w: v / length for w, v in values.items()}

    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    examples = {int(i): unit(texts[int(i)]) for i in index.ids}
    assert len(examples) > 300 and set().union(*examples.values()) == set(index.term)  # no word is left out
    for text in list(texts.values())[:60]:
        query = unit(text or "")
        if not query:
            continue
        cosines = sorted((sum(v * e.get(w, 0) for w, v in query.items()) for e in examples.values()), reverse=True)
        counts = [(index.term[w], n) for w, n in Counter(toxicity.words(text)).items() if w in weight]
        rows, found = index.nearest(*index.unit(*np.array(counts).T))
        assert len(rows) == toxicity.NEIGHBOURS
        assert found.tolist() == pytest.approx(cosines[:len(found)], abs=1e-9)


def test_scores_are_calibrated_and_do_not_depend_on_partitions(spark, tables):
    scored = jobs.score_toxicity(spark, tables).select("doc_id", "held_out", "score", "predicted")
    known = jobs.table(spark, tables, "labels").filter("toxic in (0, 1)").select("doc_id", "toxic")
    rows = scored.join(known, "doc_id").filter("held_out").collect()
    share = sum(r["toxic"] for r in rows) / len(rows)
    assert abs(sum(r["score"] for r in rows) / len(rows) - share) < 0.05
    assert sum((r["score"] - r["toxic"]) ** 2 for r in rows) / len(rows) < share * (1 - share) / 2
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.95 * len(rows)
    docs, labels = jobs.table(spark, tables, "documents").select("doc_id", "text"), jobs.table(spark, tables, "labels")
    results = [sorted(tuple(r) for r in toxicity.score(d, toxicity.fit(d, labels)).select("doc_id", "score").collect())
               for d in (docs.repartition(3), docs.repartition(7, "text"))]
    assert results[0] == results[1]


def test_odd_texts_and_labels(spark):
    # made up for this test: a repeated document, ties, conflicting and unknown labels, a very long text
    texts = [(1, "you idiot"), (1, "you idiot"), (2, "good day"), (3, "good day"), (4, None), (5, ""), (6, "!?"), (7, "idiot " * 200_000), (8, "unseen"), (None, "you idiot")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("extra", F.lit(1))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 0), (5, 0), (8, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    assert sorted(scored.columns) == ["doc_id", "evidence", "extra", "score"]
    rows = sorted(((r["doc_id"] or 0, r["score"]) for r in scored.collect()))
    score = dict(rows)
    assert len(rows) == len(texts) and all(0 <= s <= 1 for _, s in rows)
    assert min(score[1], score[7], score[0]) > 0.5 > max(score[2], score[3])
    assert score[4] == score[5] == score[6] == score[8] == pytest.approx(2 / 5)
    none = toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()
    assert {r["score"] for r in none} == {0.0}
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0
