"""Declared schemas of the stored tables and a reader that never infers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

PEER_COUNTRIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("peer", T.IntegerType()),
])

NEWS_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_ts", NTZ),
    T.StructField("value", T.StringType()),
])

NEWS_MANIFEST = T.StructType([
    T.StructField("listed_ts", NTZ),
    T.StructField("size", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("url", T.StringType()),
])

EVENT_RECORDS = T.StructType([
    T.StructField("globaleventid", T.LongType()),
    T.StructField("sqldate", T.IntegerType()),
    T.StructField("dateadded", T.LongType()),
    T.StructField("actiongeo_countrycode", T.StringType()),
    T.StructField("avgtone", T.DoubleType()),
    T.StructField("sourceurl", T.StringType()),
])

UPDATE_MESSAGES = T.StructType([
    T.StructField("received_ts", NTZ),
    T.StructField("message", T.StringType()),
])

COUNTRY_COUNTS = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("dt", NTZ),
    T.StructField("epoch", T.LongType()),
    T.StructField("peer", T.IntegerType()),
    T.StructField("gkgrecordid", T.StringType()),
    T.StructField("sqldate", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

ARTICLE_TONES = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("dt", NTZ),
    T.StructField("epoch", T.LongType()),
    T.StructField("peer", T.IntegerType()),
    T.StructField("gkgrecordid", T.StringType()),
    T.StructField("sqldate", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("tone", T.DoubleType()),
])

PEER_ESTIMATES = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("dt", NTZ),
    T.StructField("network", T.IntegerType()),
    T.StructField("peer", T.IntegerType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("state", T.DoubleType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("count", T.DoubleType()),
])

MONITOR_CHECKS = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("dt", NTZ),
    T.StructField("last_eval_dt", NTZ),
    T.StructField("monitor_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("df", T.StringType()),
])

SCHEMAS = {
    "peer_countries": PEER_COUNTRIES,
    "news_lines": NEWS_LINES,
    "news_manifest": NEWS_MANIFEST,
    "event_records": EVENT_RECORDS,
    "update_messages": UPDATE_MESSAGES,
    "country_counts": COUNTRY_COUNTS,
    "article_tones": ARTICLE_TONES,
    "peer_estimates": PEER_ESTIMATES,
    "monitor_checks": MONITOR_CHECKS,
}

MEASURES = ["state", "avg", "sum", "max", "min", "count"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (Parquet; filters and columns push down)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
