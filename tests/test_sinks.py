"""Writers: versioned tables, idempotent appends and file round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from newsflow.operators import ingest as I
from newsflow.sinks import tables
from newsflow.sources.parsed import read_parsed, write_parsed


def test_versions_switch_only_on_commit(spark, scratch):
    root = os.path.join(scratch, "cache")
    assert tables.read_current(spark, root) is None
    tables.write_new_version(spark, spark.range(3), root)
    os.makedirs(os.path.join(root, "version=00000002"))   # an unfinished write
    assert tables.read_current(spark, root).count() == 3
    tables.write_new_version(spark, spark.range(5), root)
    assert tables.current_path(spark, root).endswith("version=00000003")
    assert tables.read_current(spark, root).count() == 5
    tables.rewrite(spark, root, lambda df: df.where("id % 2 = 0"))
    assert sorted(r.id for r in tables.read_current(spark, root).collect()) == [0, 2, 4]


def test_parsed_files_round_trip(spark, scratch, sf0001):
    from newsflow.sources.tables import read_table
    lines, peers = read_table(spark, sf0001, "news_lines"), read_table(spark, sf0001, "peer_countries")
    kept = I.verdicts(lines, peers, keep_value=False).where(F.col("reason").isNull())
    target = os.path.join(scratch, "parsed")
    write_parsed(kept, target)
    back = read_parsed(spark, target)
    want = kept.select(F.col("batch_ts").alias("dt"), "peer", "gkgrecordid", "sqldate", "country", "tone")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    folders = [d for d in os.listdir(target) if d.startswith("file=")]
    assert len(folders) == kept.select("file").distinct().count()
    with open(next(os.path.join(target, folders[0], f) for f in os.listdir(os.path.join(target, folders[0]))
                   if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n").split("\t") == ["dt", "peer", "gkgrecordid", "sqldate",
                                                         "ActionGeo_CountryCode", "AvgTone"]
    os.makedirs(os.path.join(scratch, "empty"))
    assert read_parsed(spark, os.path.join(scratch, "empty")).columns == ["dt", "peer", "gkgrecordid", "sqldate",
                                                                           "country", "tone"]


def test_archives_round_trip(spark, scratch):
    import zipfile
    from newsflow.sources.archives import scan_archives
    folder = os.path.join(scratch, "zips")
    os.makedirs(folder)
    # Made-up raw lines, one with bytes that are not UTF-8.
    content = {"20240304000000.s00.articles.csv": b"a\tb\nsecond\xff line\n\nlast",
               "20240304001500.s00.articles.csv": b"only\n"}
    for name, data in content.items():
        with zipfile.ZipFile(os.path.join(folder, name + ".zip"), "w") as z:
            z.writestr(name, data)
    got = sorted(map(tuple, scan_archives(spark, folder).collect()))
    assert got == [("20240304000000.s00.articles.csv", 1, "a\tb"),
                   ("20240304000000.s00.articles.csv", 2, "second\ufffd line"),
                   ("20240304000000.s00.articles.csv", 3, ""),
                   ("20240304000000.s00.articles.csv", 4, "last"),
                   ("20240304001500.s00.articles.csv", 1, "only")]
    listed = spark.createDataFrame([("20240304001500.s00.articles.csv",)], "file string")
    assert scan_archives(spark, folder, listed).count() == 1


def test_parsed_files_split_a_large_input_file(spark, scratch):
    import datetime as dt
    import pytest
    # Made-up kept articles: one input file holding most rows, one small file.
    ts = dt.datetime(2024, 3, 4, 0, 15)
    rows = [("big.csv", i, ts, 9, f"20240304001500-{i}", 20240304, "FR", float(i) / 7) for i in range(1, 4001)]
    rows += [("small.csv", 1, ts, 3, "20240304001500-x", 20240304, "DE", -1.5)]
    kept = spark.createDataFrame(rows, "file string, line_no long, batch_ts timestamp_ntz, peer int, "
                                       "gkgrecordid string, sqldate int, country string, tone double")
    target = os.path.join(scratch, "parsed")
    # Keep the planned partitions; adaptive execution would merge them at this size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_parsed(kept, target, lines_per_part=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    big = os.path.join(target, "file=big.csv")
    parts = sorted(f for f in os.listdir(big) if f.endswith(".csv"))
    assert len(parts) > 1
    runs = []
    for part in parts:
        with open(os.path.join(big, part)) as fh:
            assert fh.readline().startswith("dt\tpeer\t")
            ids = [int(line.split("\t")[2].split("-")[1]) for line in fh]
        assert ids == sorted(ids)
        runs.append(ids)
    assert sorted(i for run in runs for i in run) == list(range(1, 4001))
    assert read_parsed(spark, target).count() == 4001
    with pytest.raises(Exception):
        write_parsed(kept, target)


def test_unzip_lines_in_chunks(monkeypatch):
    import io
    import zipfile
    import pandas as pd
    from newsflow.sources import archives
    monkeypatch.setattr(archives, "CHUNK_LINES", 2)
    buf = io.BytesIO()
    # Made-up raw lines: a carriage return kept in the text, an empty line, bytes that are not
    # UTF-8 (one split multi-byte character) and no final newline.
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.csv", b"one\r\n\ncaf\xc3\xa9\nbad\xff\nlast")
    parts = list(archives.unzip_lines(iter([pd.DataFrame({"content": [buf.getvalue()]})])))
    assert [len(p) for p in parts] == [2, 2, 1]
    rows = [tuple(r) for p in parts for r in p.itertuples(index=False)]
    assert rows == [("a.csv", 1, "one\r"), ("a.csv", 2, ""), ("a.csv", 3, "café"),
                    ("a.csv", 4, "bad�"), ("a.csv", 5, "last")]
