"""Profiles and previews of the stored tables, the plot cache and the feed manifest."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import manifest as M
from newsflow.operators import profiles as P
from newsflow.operators.health import deduplicate_counts
from newsflow.session import scratch_path
from newsflow.sinks.reports import replace_table
from newsflow.sinks.tables import read_current
from newsflow.sources.tables import read_table


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tone rows and mean tone by hour of day."""
    return P.hourly_profile(read_table(spark, tables_dir, "article_tones"))


def country_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tone rows per peer and country, largest first."""
    return P.country_volume(read_table(spark, tables_dir, "article_tones"))


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tone rows and distinct peers per write time."""
    return P.ingest_progress(read_table(spark, tables_dir, "article_tones"))


def peer_country_map(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Peer-to-country pairs among the newest stored counts."""
    return P.peer_country_map(read_table(spark, tables_dir, "country_counts"), n)


def newest_estimates(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The newest n estimate rows by sequence id."""
    return P.newest(read_table(spark, tables_dir, "peer_estimates"), n)


def history_window(spark: SparkSession, tables_dir: str, start=None, end=None, days: int = 7) -> DataFrame:
    """Estimate rows dated between two dates (default: the last ``days`` dates up to the newest row)."""
    est = read_table(spark, tables_dir, "peer_estimates")
    if start is None or end is None:
        # The newest date is read first, as one value, so the window's bounds push down.
        newest_day = est.agg(F.to_date(F.max("dt"))).first()[0]
        if newest_day is None:
            return P.history_window(est.where(F.lit(False)), "1970-01-01", "1970-01-01")
        end = newest_day if end is None else end
        start = newest_day - datetime.timedelta(days=days - 1) if start is None else start
    return P.history_window(est, start, end)


def refresh_plot_cache(spark: SparkSession, tables_dir: str, n: int = 50000, network: int = 0, root: str | None = None) -> DataFrame:
    """The plot cache at ``root`` (a fresh one by default) after its rows were replaced by a network's newest
    estimates, missing measures as -1."""
    root = root or scratch_path(spark, "plot-cache")
    replace_table(spark, P.plot_cache_rows(read_table(spark, tables_dir, "peer_estimates"), n, network), root)
    return read_current(spark, root)


def country_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean articles per 15-minute slot of each country and hour of the day."""
    return P.country_hours(deduplicate_counts(read_table(spark, tables_dir, "country_counts")))


def manifest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed manifest as one row per listed batch file."""
    return M.manifest_batches(read_table(spark, tables_dir, "news_manifest"))


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed article files that have not landed."""
    return M.pending_batches(read_table(spark, tables_dir, "news_manifest"),
                             read_table(spark, tables_dir, "news_lines"))


def missing_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour slots inside the landed range for which no article file landed."""
    return M.missing_slots(read_table(spark, tables_dir, "news_lines"))


MISSING_SLOTS_SQL = """
WITH landed AS (
  SELECT DISTINCT CAST(epoch(strptime(substr(file, 1, 14), '%Y%m%d%H%M%S')) AS BIGINT) AS epoch FROM news_lines
  WHERE regexp_full_match(substr(file, 1, 14), '[0-9]{14}')
), expected AS (
  SELECT unnest(range(min(epoch), max(epoch) + 1, 900)) AS epoch FROM landed
)
SELECT make_timestamp(epoch * 1000000) AS slot_ts, epoch FROM expected WHERE epoch NOT IN (SELECT epoch FROM landed)
"""
HOURLY_PROFILE_SQL = """
SELECT CAST(hour(dt) AS INTEGER) AS hour, count(*) AS articles, avg(tone) AS mean_tone FROM article_tones GROUP BY 1
"""
COUNTRY_VOLUME_SQL = """
SELECT peer, country, count(*) AS articles FROM article_tones GROUP BY peer, country
ORDER BY articles DESC, peer, country
"""
INGEST_PROGRESS_SQL = "SELECT dt, count(*) AS rows, count(DISTINCT peer) AS peers FROM article_tones GROUP BY dt"
PEER_COUNTRY_MAP_SQL = """
SELECT DISTINCT peer, country FROM (SELECT * FROM country_counts ORDER BY seq_id DESC LIMIT 1000)
"""
NEWEST_ESTIMATES_SQL = "SELECT * FROM peer_estimates ORDER BY seq_id DESC LIMIT 1000"
HISTORY_WINDOW_SQL = """
SELECT * FROM peer_estimates
WHERE CAST(dt AS DATE) BETWEEN (SELECT CAST(max(dt) AS DATE) - 6 FROM peer_estimates)
                           AND (SELECT CAST(max(dt) AS DATE) FROM peer_estimates)
ORDER BY epoch NULLS LAST, seq_id
"""
REFRESH_PLOT_CACHE_SQL = """
SELECT seq_id, dt, network, peer, epoch, active, coalesce(state, -1.0) AS state, coalesce("avg", -1.0) AS "avg",
       coalesce("sum", -1.0) AS "sum", coalesce("max", -1.0) AS "max", coalesce("min", -1.0) AS "min",
       coalesce("count", -1.0) AS "count"
FROM (SELECT * FROM peer_estimates WHERE network = 0 ORDER BY seq_id DESC LIMIT 50000)
"""
_FILES = """
WITH m AS (
  SELECT *, regexp_replace(regexp_extract(url, '[^/]*$'), '\\.zip$', '') AS file FROM news_manifest
)
"""
MANIFEST_BATCHES_SQL = _FILES + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY listed_ts DESC, size DESC, checksum DESC) AS r,
         min(listed_ts) OVER (PARTITION BY url) AS first_listed_ts, count(*) OVER (PARTITION BY url) AS listings
  FROM m
)
SELECT url, file, string_split(regexp_replace(file, '\\.csv$', ''), '.')[-1] AS kind,
       CASE WHEN regexp_full_match(substr(file, 1, 14), '[0-9]{14}') THEN strptime(substr(file, 1, 14), '%Y%m%d%H%M%S') END AS slot_ts,
       first_listed_ts, listed_ts AS last_listed_ts, size, checksum, listings
FROM ranked WHERE r = 1
"""
PENDING_BATCHES_SQL = _FILES + """
SELECT file, strptime(substr(file, 1, 14), '%Y%m%d%H%M%S') AS slot_ts, min(listed_ts) AS first_listed_ts,
       count(*) AS listings
FROM m WHERE url LIKE '%.articles.csv.zip' AND file NOT IN (SELECT DISTINCT file FROM news_lines)
GROUP BY file
"""
COUNTRY_HOURLY_ACTIVITY_SQL = """
WITH counts AS (
  SELECT DISTINCT epoch, peer, gkgrecordid, sqldate, country, event_count, CAST(epoch // 3600 % 24 AS INTEGER) AS hour
  FROM country_counts WHERE epoch IS NOT NULL
), slots AS (SELECT hour, count(DISTINCT epoch) AS slots FROM counts GROUP BY hour)
SELECT c.country, s.hour, s.slots, coalesce(sum(n.event_count), 0)::BIGINT AS articles, coalesce(sum(n.event_count), 0) / s.slots AS mean_articles
FROM (SELECT DISTINCT country FROM counts) c CROSS JOIN slots s LEFT JOIN counts n ON n.country = c.country AND n.hour = s.hour
GROUP BY c.country, s.hour, s.slots
"""
