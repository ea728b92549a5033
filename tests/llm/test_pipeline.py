"""The stages of corpus preparation on a table with planted documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from newsflow.llm import jobs


def test_stages_keep_rows_whole_and_drop_what_they_should(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = jobs.table(spark, source, "documents")
    clean = docs.join(jobs.table(spark, source, "labels").filter("quality = 1 and toxic = 0"), "doc_id", "left_semi").filter(
        "length(text) between 2000 and 4000").orderBy("doc_id").first()
    # made up for this test: an exact copy, an empty text, a null text, and columns named like the stages' own
    extra = [(10**7, clean["text"]), (10**7 + 1, ""), (10**7 + 2, None)]
    planted = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    for name in ("score", "evidence", "n_words", "kept", "component_id", "a.b"):
        planted = planted.withColumn(name, F.concat(F.lit(name), "doc_id"))
    before = {r["doc_id"]: r for r in planted.collect()}
    labels = {r["doc_id"]: r for r in jobs.table(spark, source, "labels").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, planted, source)
        assert kept.columns == planted.columns
        path = f"{scratch}/{name.replace(' ', '-')}"
        kept.write.parquet(path)
        planted = spark.read.parquet(path)
        rows = {r["doc_id"]: r for r in planted.collect()}
        assert all(before[i] == r for i, r in rows.items()) and clean["doc_id"] in rows
        if name == "toxicity":
            toxic = [i for i in before if i in labels and labels[i]["toxic"] == 1]
            assert sum(i not in rows for i in toxic) > 0.8 * len(toxic)
            assert sum(i in labels and labels[i]["toxic"] == 0 for i in set(before) - set(rows)) <= 0.01 * len(before)
        if name == "quality rules":
            assert not {10**7 + 1, 10**7 + 2} & set(rows) and 10**7 in rows
    assert 10**7 not in rows
    packed = corpus_pipeline.STAGES[-1][1](spark, planted, source)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(rows)


def test_empty_documents_pass_all_stages(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, source, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0
