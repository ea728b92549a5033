"""Readers of raw text files, article listings and landed archives."""

import os
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from newsflow.operators import ingest as I
from newsflow.sources.archives import read_landed_archives, scan_text
from newsflow.sources.parsed import read_news, read_parsed, write_news, write_parsed
from newsflow.sources.tables import read_table


def test_scan_text_numbers_lines_per_file(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up raw files; the second is large enough to be read in several splits.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("x\ty\nsecond\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        for i in range(1, 200001):
            fh.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        rows = scan_text(spark, folder)
        b = rows.where(F.col("file") == "b.csv")
        assert b.where(F.col("value") != F.concat(F.lit("line "), F.col("line_no").cast("string"))).count() == 0
        assert b.count() == 200000
        assert sorted(map(tuple, rows.where(F.col("file") == "a.csv").collect())) == [("a.csv", 1, "x\ty"),
                                                                                   ("a.csv", 2, "second")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_news_listing_round_trip(spark, scratch, sf0001):
    items = I.news_items(read_table(spark, sf0001, "news_lines")).drop("file", "line_no")
    target = os.path.join(scratch, "news")
    write_news(items, target)
    back = read_news(spark, target)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, items.collect()), key=str)
    assert items.where(F.col("country").isNull()).count() > 0


def test_landed_archive_stream(spark, scratch):
    folder = os.path.join(scratch, "zips")
    os.makedirs(folder)
    # Made-up archive contents.
    for i, name in enumerate(["20240304000000.s00.articles.csv", "20240304001500.s00.articles.csv"]):
        path = os.path.join(folder, name + ".zip")
        with zipfile.ZipFile(path, "w") as z:
            z.writestr(name, "one\ntwo\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch, "out")
    q = (read_landed_archives(spark, folder, 1).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 4
    assert got.select("file", "landed_ts").distinct().count() == 2


def test_parsed_folder_without_rows_is_empty_and_a_missing_one_fails(spark, scratch):
    kept = spark.createDataFrame([], "file string, line_no long, batch_ts timestamp_ntz, peer int, gkgrecordid string, sqldate int, country string, tone double")
    write_parsed(kept, os.path.join(scratch, "none"))
    assert read_parsed(spark, os.path.join(scratch, "none")).count() == 0
    with pytest.raises(AnalysisException):
        read_parsed(spark, os.path.join(scratch, "no-such-folder")).count()


def test_input_without_kept_articles_gives_a_file_with_only_the_header(spark, scratch):
    # Made-up articles: of three input files, one has any.
    kept = spark.sql("SELECT '007' AS file, 1L AS line_no, TIMESTAMP_NTZ'2024-03-04 00:00:00' AS batch_ts, 3 AS peer, '20240304000000-1' AS gkgrecordid,"
                     " 20240304 AS sqldate, 'FR' AS country, 1.5D AS tone")
    files = spark.createDataFrame([("007",), ("7",), ("a b:c.csv",), ("7",), (None,)], "file string")
    for name, rows in [("some", kept), ("none", kept.limit(0))]:
        target = os.path.join(scratch, name)
        write_parsed(rows, target, files=files)
        found = {r["f"]: r["lines"] for r in spark.read.option("basePath", scratch).text(f"{target}/*").groupBy(
            F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), "file=([^/]*)/", 1)).alias("f")).agg(F.collect_list("value").alias("lines")).collect()}
        header = "dt\tpeer\tgkgrecordid\tsqldate\tActionGeo_CountryCode\tAvgTone"
        assert {len(v) for k, v in found.items() if "007" not in k} == {1} and all(v[0] == header for v in found.values())
        assert len(found) == 3 and len(found["007"]) == (2 if name == "some" else 1)
        assert os.path.exists(os.path.join(target, "_SUCCESS"))
        assert read_parsed(spark, target).count() == rows.count()
