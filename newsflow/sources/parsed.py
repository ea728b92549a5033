"""Tab-separated article files with a header: the six-column parsed file and the article listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_HEADER = ["dt", "peer", "gkgrecordid", "sqldate", "ActionGeo_CountryCode", "AvgTone"]
PARSED_FILE = T.StructType([
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("peer", T.IntegerType()),
    T.StructField("gkgrecordid", T.StringType()),
    T.StructField("sqldate", T.IntegerType()),
    T.StructField("ActionGeo_CountryCode", T.StringType()),
    T.StructField("AvgTone", T.DoubleType()),
])
NEWS_FILE = T.StructType([
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("gkgrecordid", T.StringType()),
    T.StructField("sqldate", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("url", T.StringType()),
])
_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_CSV = {"sep": "\t", "header": "true", "quote": "", "escape": "", "timestampNTZFormat": _TS_FORMAT,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parsed(kept: DataFrame, path: str, lines_per_part: int = 100_000, files: DataFrame | None = None) -> None:
    """Tab-separated files with header under ``file=<name>``, one folder per input file, its
    kept articles in file order.

    Give all input ``files`` (file) to also get those without kept articles, as a file that holds
    only the header. The marker ``_SUCCESS`` appears when everything is written.

    Rows are hash-partitioned by file and by runs of ``lines_per_part`` line numbers, so a
    very large input file is written by several tasks, each a part file of consecutive
    lines in order. ``path`` must not exist yet; nothing already there is replaced.
    """
    if lines_per_part < 1:
        raise ValueError("lines_per_part must be at least 1")
    rows = kept.select(
        "file", "line_no",
        F.col("batch_ts").alias("dt"), "peer", "gkgrecordid", "sqldate",
        F.col("country").alias("ActionGeo_CountryCode"), F.col("tone").alias("AvgTone"),
    )
    run = F.floor((F.col("line_no") - 1) / F.lit(lines_per_part))
    # One writer per shuffle partition: every output folder is a file of its own, so the
    # writers are not merged into fewer tasks by size.
    writers = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(writers, "file", run).sortWithinPartitions("file", "line_no").drop("line_no")
     .write.mode("errorifexists").partitionBy("file").options(**_CSV).option(_MARKER, str(files is None).lower()).csv(path))
    if files is not None:
        written = kept.sparkSession.read.schema(T.StructType([*PARSED_FILE, T.StructField("file", T.StringType())])).options(**_CSV).csv(path)
        (files.where(F.col("file").isNotNull()).select("file").distinct().join(written.select("file").distinct(), "file", "left_anti")
         .select("file", F.lit("\t".join(PARSED_HEADER)).alias("value"))
         .write.mode("append").partitionBy("file").text(path))


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed files back with the declared schema: ``dt, peer, gkgrecordid, sqldate, country, tone``."""
    df = spark.read.schema(PARSED_FILE).options(**_CSV).csv(path)
    return df.select("dt", "peer", "gkgrecordid", "sqldate",
                     F.col("ActionGeo_CountryCode").alias("country"), F.col("AvgTone").alias("tone"))


def read_news(spark: SparkSession, path: str) -> DataFrame:
    """Article listing files: tab-separated with header, a missing country written as ``NULL``."""
    return spark.read.schema(NEWS_FILE).options(**_CSV).option("nullValue", "NULL").csv(path)


def write_news(items: DataFrame, path: str) -> None:
    """Write an article listing, missing countries as ``NULL``; ``path`` must not exist yet."""
    (items.select("dt", "gkgrecordid", "sqldate", "country", "src", "url")
     .write.mode("errorifexists").options(**_CSV).option("nullValue", "NULL").csv(path))
