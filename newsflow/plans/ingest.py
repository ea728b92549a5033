"""Ingest jobs: raw article lines -> verdicts, articles, per-file counts, tones and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import counts as C
from newsflow.operators import ingest as I
from newsflow.operators.feed import count_messages
from newsflow.operators.health import deduplicate_counts
from newsflow.session import scratch_path
from newsflow.sinks.facts import append_with_seq_id
from newsflow.sinks.reports import delivered
from newsflow.sinks.tables import read_current
from newsflow.sources.parsed import read_parsed, write_parsed
from newsflow.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "news_lines"), read_table(spark, tables_dir, "peer_countries")


def kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, peers = _lines(spark, tables_dir)
    return I.verdicts(lines, peers, keep_value=False, columns=I.COUNTED).where(F.col("reason").isNull())


def classify_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every distinct line of each file's first landing with its verdict and reason."""
    lines, peers = _lines(spark, tables_dir)
    return I.classify_lines(lines, peers, strict=strict)


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per kept article line."""
    lines, peers = _lines(spark, tables_dir)
    return I.extract_articles(lines, peers)


def parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line accounting: read, warnings, missing locations, rejected, filtered, kept."""
    lines, peers = _lines(spark, tables_dir)
    return I.parse_report(I.verdicts(lines, peers, keep_value=False, columns=[]))


def country_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article count per file and country, with the first sqldate and last record id."""
    return C.batch_counts(kept_lines(spark, tables_dir))


def country_batch_last_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone of the last kept article per file and country."""
    return C.batch_last_tone(kept_lines(spark, tables_dir))


def slot_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles, countries and files with kept lines per 15-minute slot."""
    return C.slot_totals(C.batch_counts(kept_lines(spark, tables_dir)))


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of all kept articles in each 15-minute slot."""
    return C.country_shares(C.batch_counts(kept_lines(spark, tables_dir)))


def store_article_tones(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The tones table at ``root`` (a fresh one by default) after every kept article of files not yet
    in it was appended, with a rising sequence id."""
    root = root or scratch_path(spark, "tones")
    append_with_seq_id(spark, C.tone_facts(kept_lines(spark, tables_dir)), root, ["file"], C.TONE_ORDER, C.tone_run(), span=F.to_date("dt"))
    return read_current(spark, root)


def publish_country_updates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The update feed at ``root`` (a fresh one by default) after the message of each file and country,
    in the text form peers read, was delivered once."""
    messages = count_messages(C.batch_counts(kept_lines(spark, tables_dir)))
    return delivered(spark, messages, root or scratch_path(spark, "country-feed"), ["file", "country"])


def top_sources(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The sources with the most kept articles per country and day."""
    lines, peers = _lines(spark, tables_dir)
    kept = I.verdicts(lines, peers, keep_value=False, columns=["batch_ts", "country", "source"]).where(F.col("reason").isNull())
    return C.top_sources(kept, top)


def audit_stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts against a recount of the raw files, per slot and country."""
    return C.audit_counts(deduplicate_counts(read_table(spark, tables_dir, "country_counts")), C.batch_counts(kept_lines(spark, tables_dir)))


def cap_lines(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first n lines of each file, rejected lines included."""
    return I.cap_lines(read_table(spark, tables_dir, "news_lines"), n=n)


def news_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article listing for all country codes, including articles without a location."""
    return I.news_items(read_table(spark, tables_dir, "news_lines"))


def file_landings(spark: SparkSession, tables_dir: str, max_delay: int = 240) -> DataFrame:
    """How each raw file landed: count, first and last time, delay and lateness."""
    return I.file_landings(read_table(spark, tables_dir, "news_lines"), max_delay=max_delay)


def parsed_file_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each file's kept articles as a tab-separated file with header, then read them back.
    A file without kept articles gives a file with only the header."""
    target = out_dir or scratch_path(spark, "parsed")
    write_parsed(kept_lines(spark, tables_dir), target, files=read_table(spark, tables_dir, "news_lines").select("file"))
    return read_parsed(spark, target)


# Reference statements over the same tables (DuckDB dialect), registered under their names.
KEPT_LINES_SQL = """
WITH first_landing AS (
  SELECT l.file, l.line_no, l.value FROM news_lines l
  JOIN (SELECT file, min(landed_ts) AS landed_ts FROM news_lines GROUP BY file) f
    ON l.file = f.file AND l.landed_ts = f.landed_ts
), distinct_lines AS (
  SELECT file, line_no, any_value(value) AS value FROM first_landing GROUP BY file, line_no
), parsed AS (
  SELECT file, line_no, value, p, len(p) AS n_fields, p[1] AS record_id, p[4] AS source, p[5] AS url,
         p[11] AS locations, string_split(p[16], ',') AS tones,
         string_split(string_split(p[11], ';')[1], '#') AS loc
  FROM (SELECT *, string_split(value, chr(9)) AS p FROM distinct_lines)
), verdicts AS (
  SELECT parsed.*, pc.peer AS code_peer,
    CASE WHEN contains(value, chr(65533)) THEN 'decode'
         WHEN n_fields <> 27 THEN 'fields'
         WHEN NOT regexp_full_match(record_id, '[0-9]{14}-[0-9]+') THEN 'id'
         WHEN len(tones) <> 7 OR TRY_CAST(tones[1] AS DOUBLE) IS NULL THEN 'tone'
         WHEN locations = '' OR len(loc) < 3 THEN 'location'
         WHEN NOT regexp_full_match(loc[1], '-?[0-9]+') OR TRY_CAST(loc[1] AS INTEGER) IS NULL THEN 'type'
         WHEN TRY_CAST(loc[1] AS INTEGER) NOT IN (1, 2, 3, 4, 5) THEN 'filtered_type'
         WHEN pc.peer IS NULL THEN 'filtered_country'
    END AS reason
  FROM parsed LEFT JOIN peer_countries pc ON pc.country = parsed.loc[3]
), kept AS (
  SELECT file, line_no, record_id AS gkgrecordid,
         TRY_CAST(regexp_extract(record_id, '-([0-9]+)$', 1) AS BIGINT) AS serial,
         strptime(substr(file, 1, 14), '%Y%m%d%H%M%S') AS batch_ts,
         CAST(substr(record_id, 1, 8) AS INTEGER) AS sqldate, source, url,
         CAST(loc[1] AS INTEGER) AS location_type, loc[3] AS country, code_peer AS peer,
         TRY_CAST(tones[1] AS DOUBLE) AS tone
  FROM verdicts WHERE reason IS NULL
)
"""

CLASSIFY_LINES_SQL = KEPT_LINES_SQL + """
SELECT file, line_no,
       CASE WHEN reason IS NULL THEN 'kept'
            WHEN reason IN ('filtered_type', 'filtered_country') THEN 'filtered' ELSE 'rejected' END AS status,
       reason, value
FROM verdicts
"""

EXTRACT_ARTICLES_SQL = KEPT_LINES_SQL + """
SELECT file, line_no, gkgrecordid, serial, batch_ts, sqldate, source, url, location_type, country, peer, tone
FROM kept
"""

PARSE_REPORT_SQL = KEPT_LINES_SQL + """
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE reason IN ('decode', 'fields', 'location')) AS warnings,
       count(*) FILTER (WHERE reason = 'location') AS missing_locations,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason NOT IN ('filtered_type', 'filtered_country')) AS rejected,
       count(*) FILTER (WHERE reason IN ('filtered_type', 'filtered_country')) AS filtered,
       count(*) FILTER (WHERE reason IS NULL) AS kept
FROM verdicts GROUP BY file
"""

BATCH_COUNTS_BODY = """
, batch_counts AS (
  SELECT file, CAST(epoch(batch_ts) AS BIGINT) AS epoch, batch_ts AS dt, peer, country,
         arg_min(sqldate, line_no) AS sqldate, arg_max(gkgrecordid, line_no) AS gkgrecordid,
         count(*) AS event_count
  FROM kept GROUP BY file, batch_ts, peer, country
)
"""

COUNTRY_BATCH_COUNTS_SQL = KEPT_LINES_SQL + BATCH_COUNTS_BODY + """
SELECT file, epoch, dt, peer, country, sqldate, gkgrecordid, event_count FROM batch_counts
"""

COUNTRY_BATCH_LAST_TONE_SQL = KEPT_LINES_SQL + """
SELECT file, CAST(epoch(batch_ts) AS BIGINT) AS epoch, batch_ts AS dt, peer, country,
       arg_max(gkgrecordid, line_no) AS gkgrecordid, arg_max(sqldate, line_no) AS sqldate,
       arg_max(tone, line_no) AS tone
FROM kept GROUP BY file, batch_ts, peer, country
"""

SLOT_ACTIVITY_TOTALS_SQL = KEPT_LINES_SQL + BATCH_COUNTS_BODY + """
SELECT epoch, sum(event_count)::BIGINT AS articles, count(DISTINCT country) AS countries,
       count(DISTINCT file) AS files
FROM batch_counts GROUP BY epoch
"""

COUNTRY_SHARE_SQL = KEPT_LINES_SQL + BATCH_COUNTS_BODY + """
, per_country AS (SELECT epoch, peer, country, sum(event_count)::BIGINT AS articles FROM batch_counts
                  GROUP BY epoch, peer, country)
, per_slot AS (SELECT epoch, sum(event_count)::BIGINT AS slot_articles FROM batch_counts GROUP BY epoch)
SELECT c.epoch, c.peer, c.country, c.articles, s.slot_articles, c.articles / s.slot_articles AS share
FROM per_country c JOIN per_slot s USING (epoch)
"""

PUBLISH_COUNTRY_UPDATES_SQL = KEPT_LINES_SQL + BATCH_COUNTS_BODY + """
SELECT file, peer, country,
       '{''dt'': ''' || strftime(dt, '%Y-%m-%d %H:%M:%S') || ''', ''peer'': ' || peer ||
       ', ''gkgrecordid'': ''' || gkgrecordid || ''', ''sqldate'': ' || sqldate ||
       ', ''ActionGeo_CountryCode'': ''' || country || ''', ''EventCount'': ' || event_count || '}' AS message
FROM batch_counts
"""

CAP_LINES_SQL = """
SELECT l.file, l.line_no, any_value(l.value) AS value FROM news_lines l
JOIN (SELECT file, min(landed_ts) AS landed_ts FROM news_lines GROUP BY file) f
  ON l.file = f.file AND l.landed_ts = f.landed_ts
WHERE l.line_no <= 1000000
GROUP BY l.file, l.line_no
"""

NEWS_ITEMS_SQL = KEPT_LINES_SQL + """
SELECT file, line_no, strptime(substr(file, 1, 14), '%Y%m%d%H%M%S') AS dt, record_id AS gkgrecordid,
       CAST(substr(record_id, 1, 8) AS INTEGER) AS sqldate,
       CASE WHEN locations <> '' AND len(loc) >= 3 THEN loc[3] END AS country,
       source AS src, url
FROM parsed
WHERE n_fields = 27 AND regexp_full_match(record_id, '[0-9]{14}-[0-9]+')
"""

FILE_LANDINGS_SQL = """
WITH per_landing AS (
  SELECT file, landed_ts, count(DISTINCT line_no) AS n FROM news_lines GROUP BY file, landed_ts
), per_file AS (
  SELECT file, count(*) AS landings, min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts,
         arg_min(n, landed_ts) AS lines
  FROM per_landing GROUP BY file
), slots AS (
  SELECT *, strptime(substr(file, 1, 14), '%Y%m%d%H%M%S') AS slot_ts FROM per_file
)
SELECT file, slot_ts, landings, first_landed_ts, last_landed_ts,
       CAST(floor((epoch_us(first_landed_ts) - epoch_us(slot_ts) - 900000000) / 1000000.0) AS BIGINT) AS delay_seconds,
       floor((epoch_us(first_landed_ts) - epoch_us(slot_ts) - 900000000) / 1000000.0) > 240 AS late,
       lines
FROM slots
"""

STORE_ARTICLE_TONES_SQL = KEPT_LINES_SQL + """
SELECT row_number() OVER (ORDER BY batch_ts, file, line_no) AS seq_id, file, line_no, batch_ts AS dt,
       CAST(epoch(batch_ts) AS BIGINT) AS epoch, peer, gkgrecordid, sqldate, country, tone
FROM kept
"""

PARSED_FILE_ROUND_TRIP_SQL = KEPT_LINES_SQL + """
SELECT batch_ts AS dt, peer, gkgrecordid, sqldate, country, tone FROM kept
"""

TOP_SOURCES_SQL = KEPT_LINES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, country ORDER BY articles DESC, source) AS rank
  FROM (SELECT CAST(batch_ts AS DATE) AS day, country, source, count(*) AS articles FROM kept GROUP BY ALL)
)
SELECT day, country, CAST(rank AS INTEGER) AS rank, source, articles FROM ranked WHERE rank <= 10
"""

AUDIT_STORED_COUNTS_SQL = KEPT_LINES_SQL + BATCH_COUNTS_BODY + """
, stored AS (
  SELECT epoch, country, sum(event_count)::BIGINT AS n FROM (
    SELECT DISTINCT epoch, peer, gkgrecordid, sqldate, country, event_count FROM country_counts) GROUP BY ALL
), recounted AS (SELECT epoch, country, sum(event_count)::BIGINT AS n FROM batch_counts GROUP BY ALL)
SELECT coalesce(s.epoch, r.epoch) AS epoch, coalesce(s.country, r.country) AS country,
       coalesce(s.n, 0) AS stored, coalesce(r.n, 0) AS recounted,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN r.n IS NULL THEN 'surplus' WHEN s.n = r.n THEN 'match' ELSE 'differs' END AS status
FROM stored s FULL JOIN recounted r ON s.epoch = r.epoch AND s.country = r.country
"""
