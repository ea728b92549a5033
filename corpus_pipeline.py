"""Corpus preparation in stages: each takes the documents that the one before kept.

All stages but the last return every column of their documents unchanged, whatever its name: the operators get
the columns that they read, and the whole row beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import jobs, quality, similar, toxicity
from newsflow.llm.stage import stored


def quoted(docs: DataFrame) -> list[str]:
    """The columns of ``docs``; names may hold dots or backticks."""
    return ["`" + c.replace("`", "``") + "`" for c in docs.columns]


def beside_row(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and the whole row as one column."""
    return docs.select(*columns, F.struct(*quoted(docs)).alias("whole_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    index = toxicity.fit(docs, jobs.table(spark, tables_dir, "labels"))
    return toxicity.score(beside_row(docs, "text"), index).filter("score < 0.5").select("whole_row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge_quality(beside_row(docs, "doc_id", "text", "lang"), jobs.table(spark, tables_dir, "labels"))
    return judged.filter("kept").select("whole_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    return similar.representatives(docs).select(quoted(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 1024."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is stored for the next."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
