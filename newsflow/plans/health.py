"""Health, freshness, coverage and stored-table audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import health as H
from newsflow.session import scratch_path
from newsflow.sinks.reports import delivered, rewritten
from newsflow.sources.tables import read_table


def _checks(spark, tables_dir):
    return read_table(spark, tables_dir, "monitor_checks")


def route_monitoring(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The monitoring table at ``root`` (a fresh one by default) after the health checks were stored
    there once, partitioned by their routing class (ok, warning, error, other) by exact status."""
    routed = H.route_monitoring(_checks(spark, tables_dir))
    return delivered(spark, routed, root or scratch_path(spark, "monitoring"), ["seq_id"], ["status_class"])


def latest_checks(spark: SparkSession, tables_dir: str, names: list[str] | None = None, as_of=None) -> DataFrame:
    """Each named monitor's latest check and its age (as of the newest check by default)."""
    return H.latest_checks(_checks(spark, tables_dir), names, as_of)


def global_status(spark: SparkSession, tables_dir: str, names: list[str] | None = None, as_of=None) -> DataFrame:
    """The single health row: fresh-and-ok flags, overall status and largest age."""
    return H.global_status(_checks(spark, tables_dir), names, as_of)


def monitor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks and last check time per day, monitor and status."""
    return H.monitor_daily(_checks(spark, tables_dir))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest estimate log time per peer and overall."""
    return H.freshness(read_table(spark, tables_dir, "peer_estimates"))


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, time range and epoch span in hours of the estimate table."""
    return H.coverage(read_table(spark, tables_dir, "peer_estimates"))


def uptime(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How long the estimate table has been filled (as of its newest row by default)."""
    est = read_table(spark, tables_dir, "peer_estimates")
    return H.uptime(est, H._as_of(est, as_of))


def compare_uptime(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Uptime of the estimate table and of the stored counts side by side."""
    est = read_table(spark, tables_dir, "peer_estimates")
    counts = read_table(spark, tables_dir, "country_counts")
    return H.compare_uptime({"estimates": est, "counts": counts}, H._as_of(est, as_of))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(epoch, peer) keys of the stored counts holding more than one row."""
    return H.duplicate_keys(read_table(spark, tables_dir, "country_counts"))


def deduplicate_stored_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The counts table at ``root`` (by default a new one, filled from the stored counts) rewritten
    without replayed copies, the first stored copy kept."""
    return rewritten(spark, read_table(spark, tables_dir, "country_counts"), root or scratch_path(spark, "counts"), H.deduplicate_counts)


def monitor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every span in which a monitor's checks were failing or too old."""
    return H.outages(_checks(spark, tables_dir))


def table_progress(spark: SparkSession, tables_dir: str, lb: int | None = None) -> DataFrame:
    """Size, highest sequence id and rows from ``lb`` of the stored counts."""
    return H.table_progress(read_table(spark, tables_dir, "country_counts"), lb)


def _age(ts: str, as_of: str) -> str:
    return f"CAST(floor((epoch_us({as_of}) - epoch_us({ts})) / 1000000.0) AS BIGINT)"


_LATEST = """
WITH as_of_time AS (SELECT max(dt) AS t FROM monitor_checks),
latest AS (
  SELECT c.seq_id, c.dt, c.monitor_name, c.action, c.status, c.msg, """ + _age("c.dt", "as_of_time.t") + """ AS age_seconds
  FROM monitor_checks c, as_of_time
  WHERE c.monitor_name IN ('News Download', 'Aggregation Event Rrd')
    AND c.seq_id = (SELECT max(seq_id) FROM monitor_checks m WHERE m.monitor_name = c.monitor_name)
)
"""

ROUTE_MONITORING_SQL = """
SELECT *, CASE WHEN status IN ('ok', 'warning', 'error') THEN status ELSE 'other' END AS status_class
FROM monitor_checks
"""
LATEST_CHECKS_SQL = _LATEST + "SELECT * FROM latest"
GLOBAL_STATUS_SQL = _LATEST + """
, flags AS (
  SELECT coalesce(max(CASE WHEN monitor_name = 'News Download' AND status = 'ok' AND age_seconds < 3600 THEN 1 ELSE 0 END), 0) AS flag_download,
         coalesce(max(CASE WHEN monitor_name = 'Aggregation Event Rrd' AND status = 'ok' AND age_seconds < 3600 THEN 1 ELSE 0 END), 0) AS flag_aggregation,
         max(age_seconds) AS max_age_seconds
  FROM latest
)
SELECT CAST(flag_download AS INTEGER) AS flag_download, CAST(flag_aggregation AS INTEGER) AS flag_aggregation,
       CAST(CASE WHEN flag_download = 1 AND flag_aggregation = 1 THEN 1 ELSE 0 END AS INTEGER) AS status,
       max_age_seconds
FROM flags
"""
MONITOR_DAILY_SQL = """
SELECT CAST(dt AS DATE) AS day, monitor_name, status, count(*) AS checks, max(dt) AS last_dt
FROM monitor_checks GROUP BY CAST(dt AS DATE), monitor_name, status
"""
FRESHNESS_SQL = """
SELECT peer, max(dt) AS last_dt FROM peer_estimates WHERE peer IS NOT NULL GROUP BY peer
UNION ALL SELECT NULL, max(dt) FROM peer_estimates
"""
COVERAGE_SQL = """
SELECT count(*) AS rows, min(dt) AS first_dt, max(dt) AS last_dt,
       CAST(floor((max(epoch) - min(epoch)) / 3600) AS BIGINT) AS span_hours
FROM peer_estimates
"""


def _uptime_sql(table: str) -> str:
    return f"""
  SELECT min(dt) AS first_dt, max(dt) AS last_dt, {_age('min(dt)', 'max(dt)')} AS elapsed_seconds,
         max(epoch) AS last_epoch, max(epoch) - min(epoch) AS epoch_range, count(*) AS rows,
         {_age('min(dt)', '(SELECT max(dt) FROM peer_estimates)')} AS since_first_seconds
  FROM {table}"""


UPTIME_SQL = _uptime_sql("peer_estimates")
COMPARE_UPTIME_SQL = (f"SELECT 'estimates' AS source, * FROM ({_uptime_sql('peer_estimates')}) "
                      f"UNION ALL SELECT 'counts', * FROM ({_uptime_sql('country_counts')})")
DUPLICATE_KEYS_SQL = """
SELECT epoch, peer, count(*) AS rows FROM country_counts WHERE epoch IS NOT NULL
GROUP BY epoch, peer HAVING count(*) > 1
"""
DEDUPLICATE_STORED_COUNTS_SQL = """
SELECT seq_id, dt, epoch, peer, gkgrecordid, sqldate, country, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY epoch, peer, gkgrecordid, sqldate, country, event_count ORDER BY seq_id) AS r
  FROM country_counts
) WHERE r = 1
"""
TABLE_PROGRESS_SQL = """
SELECT count(*) AS rows, max(seq_id) AS max_seq_id, CAST(NULL AS BIGINT) AS rows_from_lb FROM country_counts
"""

MONITOR_OUTAGES_SQL = """
WITH checks AS (
  SELECT monitor_name, dt, arg_max(status, seq_id) = 'ok' AS ok FROM monitor_checks GROUP BY monitor_name, dt
), eras AS (
  SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY monitor_name ORDER BY dt) AS era,
         lead(dt) OVER (PARTITION BY monitor_name ORDER BY dt) AS following
  FROM checks
), starts AS (
  SELECT monitor_name, era, min(dt) AS since,
         min(CASE WHEN NOT ok THEN dt WHEN following IS NULL OR following > dt + INTERVAL 1 HOUR THEN dt + INTERVAL 1 HOUR END) AS down_from
  FROM eras GROUP BY monitor_name, era
), spans AS (SELECT *, lead(since) OVER (PARTITION BY monitor_name ORDER BY era) AS up_again FROM starts)
SELECT monitor_name, down_from, up_again,
       CAST(floor((epoch_us(coalesce(up_again, newest)) - epoch_us(down_from)) / 1000000.0) AS BIGINT) AS down_seconds
FROM spans, (SELECT max(dt) AS newest FROM monitor_checks) WHERE down_from <= newest
"""
