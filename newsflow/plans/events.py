"""Jobs over the older event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import events as V
from newsflow.functions.timecols import slot_ts
from newsflow.operators.feed import event_messages
from newsflow.session import scratch_path
from newsflow.sinks.reports import delivered, rewritten
from newsflow.sources.tables import read_table


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "event_records"), read_table(spark, tables_dir, "peer_countries")


def event_backfill(spark: SparkSession, tables_dir: str, date_lb: int | None = None,
                   date_ub: int | None = None) -> DataFrame:
    """Listed-country events in a date range (all dates by default), with peers, by event id."""
    events, peers = _inputs(spark, tables_dir)
    return V.backfill_events(events, peers, date_lb, date_ub)


def event_incremental(spark: SparkSession, tables_dir: str, lb: int | None = None,
                      stored_max: int | None = None) -> DataFrame:
    """Listed-country events newer than those stored, with peers."""
    events, peers = _inputs(spark, tables_dir)
    return V.incremental_events(events, peers, lb, stored_max)


def latest_event_per_country(spark: SparkSession, tables_dir: str, lb: int | None = None,
                             stored_max: int | None = None) -> DataFrame:
    """Each listed country's newest fetched event (ties kept), as the update job publishes."""
    return V.latest_per_country(event_incremental(spark, tables_dir, lb, stored_max))


def publish_event_updates(spark: SparkSession, tables_dir: str, lb: int | None = None,
                          stored_max: int | None = None, run_ts=None, root: str | None = None) -> DataFrame:
    """The update feed at ``root`` (a fresh one by default) after one message per listed country with its
    newest fetched event was delivered, stamped with ``run_ts`` (by default the time the newest event was added)."""
    latest = latest_event_per_country(spark, tables_dir, lb, stored_max)
    if run_ts is None:
        newest_added = read_table(spark, tables_dir, "event_records").select(F.max("dateadded")).scalar()
        stamp = slot_ts(newest_added.cast("string"))
    else:
        stamp = F.lit(run_ts).cast("timestamp_ntz")
    return delivered(spark, event_messages(latest, stamp), root or scratch_path(spark, "event-feed"), ["country", "globaleventid"])


def country_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country code: tone range and mean, latest dates and id, row count."""
    return V.country_profile(read_table(spark, tables_dir, "event_records"))


UNPUBLISHED = "unpublished"


def purge_events(spark: SparkSession, tables_dir: str, ids=UNPUBLISHED, root: str | None = None) -> DataFrame:
    """The event table at ``root`` (by default a new one, filled from the export) after a purge of ``ids``; ``None`` purges all rows. By default the events
    without a country code, which can never be published, are purged."""
    events = read_table(spark, tables_dir, "event_records")
    if isinstance(ids, str):
        ids = events.where(F.col("actiongeo_countrycode").isNull()).select("globaleventid")
    return rewritten(spark, events, root or scratch_path(spark, "events"), lambda stored: V.purge_events(stored, ids))


_V1 = """
WITH listed AS (
  SELECT globaleventid, sqldate, actiongeo_countrycode AS country, avgtone AS tone FROM event_records
  WHERE actiongeo_countrycode IN (SELECT country FROM peer_countries UNION SELECT 'DK')
), ranked AS (
  SELECT l.*, CAST(dense_rank() OVER (ORDER BY country) AS INTEGER) AS peer FROM listed l
)
"""
EVENT_BACKFILL_SQL = _V1 + "SELECT globaleventid, sqldate, country, tone, peer FROM ranked ORDER BY globaleventid"
EVENT_INCREMENTAL_SQL = _V1 + "SELECT globaleventid, sqldate, country, tone, peer FROM ranked WHERE globaleventid >= 1"
LATEST_EVENT_PER_COUNTRY_SQL = _V1 + """
SELECT globaleventid, sqldate, country, tone, peer FROM ranked r
WHERE globaleventid = (SELECT max(globaleventid) FROM ranked x WHERE x.country = r.country)
"""
COUNTRY_EVENT_PROFILE_SQL = """
SELECT actiongeo_countrycode AS country, min(avgtone) AS min_tone, max(avgtone) AS max_tone, avg(avgtone) AS mean_tone,
       max(dateadded) AS max_dateadded, max(sqldate) AS max_sqldate, max(globaleventid) AS max_globaleventid,
       count(*) AS rows
FROM event_records WHERE actiongeo_countrycode IS NOT NULL GROUP BY actiongeo_countrycode
"""
PURGE_EVENTS_SQL = "SELECT * FROM event_records WHERE actiongeo_countrycode IS NOT NULL"

PUBLISH_EVENT_UPDATES_SQL = _V1 + """
, latest AS (
  SELECT * FROM ranked r WHERE globaleventid = (SELECT max(globaleventid) FROM ranked x WHERE x.country = r.country)
), run AS (
  SELECT strptime(CAST(max(dateadded) AS VARCHAR), '%Y%m%d%H%M%S') AS t FROM event_records
)
SELECT country, peer, globaleventid,
       '{''dt'': ''' || strftime(run.t, '%Y-%m-%d %H:%M:%S') || ''', ''peer'': ' || peer ||
       ', ''globaleventid'': ' || globaleventid || ', ''sqldate'': ' || sqldate ||
       ', ''ActionGeo_CountryCode'': ''' || country || ''', ''AvgTone'': ' || CAST(tone AS VARCHAR) || '}' AS message
FROM latest, run
"""


def store_incremental_events(spark: SparkSession, tables_dir: str, events_root: str, lb: int | None = None) -> DataFrame:
    """Fetch events newer than those stored at ``events_root`` and append them with a rising
    ``seq_id``. A rerun after a stop resumes from the stored maximum id. Returns the rows fetched."""
    from newsflow.sinks.facts import append_with_seq_id, stored_max
    fetched = event_incremental(spark, tables_dir, lb, stored_max(spark, events_root, "globaleventid"))
    append_with_seq_id(spark, fetched, events_root, ["globaleventid"], ["globaleventid"],
                       F.floor(F.col("globaleventid") / F.lit(1_000_000)))
    return fetched


def store_backfill_events(spark: SparkSession, tables_dir: str, events_root: str, date_lb: int, date_ub: int,
                          dates_per_commit: int = 7) -> None:
    """Backfill listed-country events dated ``date_lb..date_ub`` into ``events_root``, one
    commit per ``dates_per_commit`` dates, so a stop keeps every committed range and a
    rerun skips stored ids. Peers are ranked over the whole range."""
    import datetime as _dt
    from newsflow.sinks.facts import append_with_seq_id
    ranked = event_backfill(spark, tables_dir, date_lb, date_ub)
    day = _dt.datetime.strptime(str(date_lb), "%Y%m%d").date()
    last = _dt.datetime.strptime(str(date_ub), "%Y%m%d").date()
    while day <= last:
        end = min(last, day + _dt.timedelta(days=dates_per_commit - 1))
        chunk = ranked.where(F.col("sqldate").between(int(day.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))))
        append_with_seq_id(spark, chunk, events_root, ["globaleventid"], ["globaleventid"],
                           F.floor(F.col("globaleventid") / F.lit(1_000_000)))
        day = end + _dt.timedelta(days=1)
