"""Quantizer jobs over the message feed and the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import quantize as Q
from newsflow.session import checkpoint_root, scratch_path
from newsflow.sinks.reports import delivered
from newsflow.sources.messages import parse_update_messages as _parse
from newsflow.sources.messages import rejected_messages
from newsflow.sources.tables import read_table


def parse_update_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the wire log; empty messages skipped, unparsable ones left out."""
    return _parse(read_table(spark, tables_dir, "update_messages"))


def quarantine_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The quarantine table at ``root`` (a fresh one by default) after every unreadable message was added once,
    with its text and the reason."""
    rejected = rejected_messages(read_table(spark, tables_dir, "update_messages"))
    return delivered(spark, rejected, root or scratch_path(spark, "message-quarantine"), ["received_ts", "message"])


def drop_replays(spark: SparkSession, tables_dir: str, delay: int = 240) -> DataFrame:
    """Each update once, first received, dropping those received after their slot end plus ``delay``."""
    from newsflow.operators.feed import drop_replays as _drop
    return _drop(_parse(read_table(spark, tables_dir, "update_messages"), keep_text=True), delay)


def dropped_replays(spark: SparkSession, tables_dir: str, delay: int = 240) -> DataFrame:
    """How many messages the replay policy drops, per reason (late, duplicate)."""
    from newsflow.operators.feed import dropped_by_reason
    return dropped_by_reason(_parse(read_table(spark, tables_dir, "update_messages"), keep_text=True), delay)


def quantize_count_updates(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Nine-level quantizer over each country's article-count messages, relearned every 96."""
    return Q.quantize_feed(read_table(spark, tables_dir, "update_messages"), "count", n, k)


def quantize_tone_updates(spark: SparkSession, tables_dir: str, n: int = Q.TONE_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Nine-level quantizer over each country's last-tone messages, relearned every 27."""
    return Q.quantize_feed(read_table(spark, tables_dir, "update_messages"), "tone", n, k)


def quantization_error(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Per country, how far the nine-level states of its count feed lie from the counts."""
    return Q.quantization_error(quantize_count_updates(spark, tables_dir, n, k))


def tone_quantization_error(spark: SparkSession, tables_dir: str, n: int = Q.TONE_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Per listed country, how far the nine-level states of its tone feed lie from the last tones."""
    errors = Q.quantization_error(quantize_tone_updates(spark, tables_dir, n, k))
    return read_table(spark, tables_dir, "peer_countries").join(errors, "peer").select(
        "country", "peer", "observations", "mean_abs_error", "max_abs_error", "relative_error")


def state_grids(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Grid of every full block of count observations per peer."""
    return Q.feed_grids(read_table(spark, tables_dir, "update_messages"), "count", n, k)


def quantize_stored_counts(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """The quantizer over each country's stored count history, in sequence order."""
    return Q.quantize_stored(read_table(spark, tables_dir, "country_counts"), n, k)


def compare_quantizer_settings(spark: SparkSession, tables_dir: str, ns: tuple = (27, 96, 1000), ks: tuple = (5, 9, 17)) -> DataFrame:
    """Accuracy and state changes of the quantizer over the stored counts for each block length and number of levels."""
    checkpoint_root(spark)
    numbered = Q.number_stored(read_table(spark, tables_dir, "country_counts")).checkpoint(eager=True)
    return Q.compare_settings(numbered, list(ns), list(ks))


def quantize_stored_tones(spark: SparkSession, tables_dir: str, n: int = Q.TONE_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """The quantizer over each country's stored article tones, in sequence order, relearned every 27."""
    return Q.quantize_stored(read_table(spark, tables_dir, "article_tones"), n, k, value="tone")


def warm_start_sample(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK) -> DataFrame:
    """Each peer's last n stored counts by record id (text order), oldest first."""
    return Q.warm_start_sample(read_table(spark, tables_dir, "country_counts"), n)


def warm_start_quantize(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """The count feed quantized after seeding each peer with its stored history."""
    return Q.warm_start_quantize(read_table(spark, tables_dir, "country_counts"),
                                 read_table(spark, tables_dir, "update_messages"), n, k)


def state_change_feed(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Per peer, the ordered grid, state and start events a device sends."""
    messages = read_table(spark, tables_dir, "update_messages")
    numbered = Q.number_observations(Q.feed_observations(messages, "count"), ["received_ts", "message"])
    grids = Q.block_grids(numbered, n, k)
    quantized = Q.select_states(numbered, grids, n)
    return Q.state_change_feed(quantized, grids, n)


def recent_grids(spark: SparkSession, tables_dir: str, limit: int = 5000, n: int = 1000, k: int = Q.LEVELS) -> DataFrame:
    """Grids over each peer's newest stored tones, blocks counted from newest to oldest."""
    return Q.recent_grids(read_table(spark, tables_dir, "article_tones"), limit, n, k)


def network_aggregates(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS) -> DataFrame:
    """Exact sum, mean, minimum, maximum and count of the peers' current states per epoch.

    The quantized states feed several branches of the aggregate plan, so they are written
    once to the shared checkpoint folder and read from there."""
    checkpoint_root(spark)
    states = quantize_count_updates(spark, tables_dir, n, k).checkpoint(eager=True)
    return Q.network_aggregates(states)


# Reference statements (DuckDB dialect). The grid is written lo, lo+s, lo+s+s, ... so that
# DuckDB adds the step repeatedly, left to right, exactly as the quantizer does.
def _grid_sql(k: int) -> str:
    return "[" + ", ".join("lo" + "+s" * j for j in range(k)) + "]"


PARSED_MESSAGES_SQL = """
WITH msgs AS (
  SELECT received_ts, message, replace(message, '''', '"') AS j FROM update_messages
  WHERE trim(message) NOT IN ('', '{}')
), typed AS (
  SELECT received_ts, message,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.dt'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN strptime(json_extract_string(j, '$.dt'), '%Y-%m-%d %H:%M:%S') END AS dt,
    TRY_CAST(json_extract_string(j, '$.peer') AS INTEGER) AS peer,
    json_extract_string(j, '$.gkgrecordid') AS gkgrecordid,
    TRY_CAST(json_extract_string(j, '$.globaleventid') AS BIGINT) AS globaleventid,
    TRY_CAST(json_extract_string(j, '$.sqldate') AS INTEGER) AS sqldate,
    json_extract_string(j, '$.ActionGeo_CountryCode') AS country,
    TRY_CAST(json_extract_string(j, '$.AvgTone') AS DOUBLE) AS tone,
    TRY_CAST(json_extract_string(j, '$.EventCount') AS BIGINT) AS event_count
  FROM msgs WHERE json_valid(j)
), parsed AS (
  SELECT *, CASE WHEN event_count > 0 THEN 'count' ELSE 'tone' END AS kind FROM typed WHERE peer IS NOT NULL
)
"""

PARSE_UPDATE_MESSAGES_SQL = PARSED_MESSAGES_SQL + """
SELECT received_ts, dt, peer, gkgrecordid, globaleventid, sqldate, country, tone, event_count, kind FROM parsed
"""


DROP_REPLAYS_SQL = PARSED_MESSAGES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY peer, gkgrecordid, kind ORDER BY received_ts, message) AS r,
         try_strptime(substr(gkgrecordid, 1, 14), '%Y%m%d%H%M%S') + INTERVAL 1140 SECOND AS deadline
  FROM parsed
)
SELECT received_ts, dt, peer, gkgrecordid, sqldate, country, tone, event_count, kind
FROM ranked WHERE r = 1 AND received_ts <= deadline AND regexp_full_match(substr(gkgrecordid, 1, 14), '[0-9]{14}')
"""


def quantize_sql(obs_cte: str, n: int, k: int) -> str:
    return f"""
, obs AS ({obs_cte})
, numbered AS (SELECT *, row_number() OVER (PARTITION BY peer ORDER BY o1, o2, o3) AS i FROM obs)
, blocks AS (
  SELECT peer, (i - 1) // {n} AS block, min(value) AS lo, max(value) AS hi, count(*) AS c
  FROM numbered GROUP BY peer, (i - 1) // {n}
)
, grids AS (
  SELECT peer, block, lo, hi, {_grid_sql(k).replace('+s', '+((hi - lo) / {0}.0)'.format(k - 1))} AS grid
  FROM blocks WHERE c = {n}
)
, emitted AS (
  SELECT e.peer, e.i AS obs, e.received_ts, e.gkgrecordid, e.value, g.block, g.grid
  FROM numbered e JOIN grids g ON g.peer = e.peer AND g.block = e.i // {n} - 1
  WHERE e.i >= {n}
)
, choices AS (
  SELECT peer, obs, received_ts, gkgrecordid, value, block, j AS state_id, grid[j + 1] AS state,
         row_number() OVER (PARTITION BY peer, obs ORDER BY abs(grid[j + 1] - value), j) AS pick
  FROM emitted, range({k}) t(j)
)
, quantized AS (
  SELECT peer, obs, received_ts, gkgrecordid, value, block, CAST(state_id AS INTEGER) AS state_id, state
  FROM choices WHERE pick = 1
)
"""


_COUNT_OBS = ("SELECT DISTINCT peer, received_ts AS o1, message AS o2, '' AS o3, received_ts, gkgrecordid, "
              "CAST(event_count AS DOUBLE) AS value FROM parsed WHERE kind = 'count' AND event_count IS NOT NULL")
_TONE_OBS = ("SELECT DISTINCT peer, received_ts AS o1, message AS o2, '' AS o3, received_ts, gkgrecordid, "
             "tone AS value FROM parsed WHERE kind = 'tone' AND tone IS NOT NULL AND NOT isnan(tone)")

_QUANTIZED_COLUMNS = "SELECT peer, obs, received_ts, gkgrecordid, value, block, state_id, state FROM quantized"

QUANTIZE_COUNT_UPDATES_SQL = PARSED_MESSAGES_SQL + quantize_sql(_COUNT_OBS, 96, 9) + _QUANTIZED_COLUMNS
QUANTIZE_TONE_UPDATES_SQL = PARSED_MESSAGES_SQL + quantize_sql(_TONE_OBS, 27, 9) + _QUANTIZED_COLUMNS

QUANTIZATION_ERROR_SQL = QUANTIZE_COUNT_UPDATES_SQL.replace(_QUANTIZED_COLUMNS, "") + """
SELECT peer, count(*) AS observations, avg(abs(value - state)) AS mean_abs_error,
       max(abs(value - state)) AS max_abs_error,
       sum(abs(value - state)) / nullif(sum(abs(value)), 0) AS relative_error
FROM quantized GROUP BY peer
"""

STATE_GRIDS_SQL = PARSED_MESSAGES_SQL + quantize_sql(_COUNT_OBS, 96, 9) + """
SELECT peer, block, lo AS min, hi AS max, grid FROM grids
"""

QUANTIZE_STORED_COUNTS_SQL = "WITH parsed AS (SELECT 1)" + quantize_sql(
    "SELECT peer, seq_id AS o1, 0 AS o2, 0 AS o3, dt AS received_ts, gkgrecordid, "
    "CAST(event_count AS DOUBLE) AS value FROM country_counts", 96, 9) + _QUANTIZED_COLUMNS

QUANTIZE_STORED_TONES_SQL = "WITH parsed AS (SELECT 1)" + quantize_sql(
    "SELECT peer, seq_id AS o1, 0 AS o2, 0 AS o3, dt AS received_ts, gkgrecordid, "
    "CAST(tone AS DOUBLE) AS value FROM article_tones WHERE NOT isnan(tone)", 27, 9) + _QUANTIZED_COLUMNS

WARM_START_SAMPLE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY peer ORDER BY gkgrecordid DESC, seq_id DESC) AS rn
  FROM country_counts WHERE peer IS NOT NULL
)
SELECT peer, CAST(row_number() OVER (PARTITION BY peer ORDER BY rn DESC) AS INTEGER) AS pos,
       seq_id, gkgrecordid, event_count
FROM ranked WHERE rn <= 96
"""

WARM_START_QUANTIZE_SQL = PARSED_MESSAGES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY peer ORDER BY gkgrecordid DESC, seq_id DESC) AS rn
  FROM country_counts WHERE peer IS NOT NULL
), sample AS (
  SELECT peer, row_number() OVER (PARTITION BY peer ORDER BY rn DESC) AS pos, dt, gkgrecordid, event_count
  FROM ranked WHERE rn <= 96
)""" + quantize_sql(
    "SELECT peer, 0 AS o1, pos AS o2, NULL::TIMESTAMP AS o3, '' AS o4, dt AS received_ts, gkgrecordid, "
    "CAST(event_count AS DOUBLE) AS value FROM sample "
    "UNION ALL SELECT * FROM (SELECT DISTINCT peer, 1 AS o1, 0 AS o2, received_ts AS o3, message AS o4, received_ts, "
    "gkgrecordid, CAST(event_count AS DOUBLE) AS value FROM parsed WHERE kind = 'count' AND event_count IS NOT NULL)",
    96, 9).replace("ORDER BY o1, o2, o3)", "ORDER BY o1, o2, o3, o4)") + _QUANTIZED_COLUMNS

STATE_CHANGE_FEED_SQL = PARSED_MESSAGES_SQL + quantize_sql(_COUNT_OBS, 96, 9) + """
, events AS (
  SELECT q.peer, q.obs, 'grid' AS event, 0 AS rank_in_obs, NULL::INTEGER AS state_id, NULL::DOUBLE AS state, g.grid
  FROM quantized q JOIN grids g ON g.peer = q.peer AND g.block = q.block WHERE q.obs % 96 = 0
  UNION ALL
  SELECT peer, obs, 'state', 1, state_id, state, NULL::DOUBLE[] FROM quantized
  UNION ALL
  SELECT peer, obs, 'start', 2, NULL, NULL, NULL FROM quantized WHERE obs = 96
)
SELECT peer, row_number() OVER (PARTITION BY peer ORDER BY obs, rank_in_obs) AS seq, obs, event, state_id, state, grid
FROM events
"""

RECENT_GRIDS_SQL = """
WITH ranked AS (
  SELECT peer, tone, row_number() OVER (PARTITION BY peer ORDER BY seq_id DESC) AS rn
  FROM article_tones WHERE peer IS NOT NULL
), blocks AS (
  SELECT peer, CAST((rn - 1) // 1000 AS INTEGER) AS block, min(tone) AS lo, max(tone) AS hi, count(*) AS c
  FROM ranked WHERE rn <= 5000 GROUP BY peer, (rn - 1) // 1000
)
SELECT peer, block, lo AS min, hi AS max, """ + _grid_sql(9).replace("+s", "+((hi - lo) / 8.0)") + """ AS grid
FROM blocks WHERE c = 1000
"""

NETWORK_AGGREGATES_SQL = QUANTIZE_COUNT_UPDATES_SQL.replace(_QUANTIZED_COLUMNS, "") + """
, em AS (
  SELECT peer, obs, state, CAST(epoch(strptime(substr(gkgrecordid, 1, 14), '%Y%m%d%H%M%S')) AS BIGINT) AS epoch
  FROM quantized WHERE regexp_full_match(substr(gkgrecordid, 1, 14), '[0-9]{14}')
), axis AS (SELECT DISTINCT epoch FROM em)
, current AS (
  SELECT a.epoch, e.peer, arg_max(e.state, e.obs) AS state
  FROM axis a JOIN em e ON e.epoch <= a.epoch GROUP BY a.epoch, e.peer
)
SELECT epoch, sum(state) AS sum, avg(state) AS avg, min(state) AS min, max(state) AS max, count(*) AS count
FROM current GROUP BY epoch
"""

DROPPED_REPLAYS_SQL = PARSED_MESSAGES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY peer, gkgrecordid, kind ORDER BY received_ts, message) AS r,
         CASE WHEN regexp_full_match(substr(gkgrecordid, 1, 14), '[0-9]{14}')
              THEN try_strptime(substr(gkgrecordid, 1, 14), '%Y%m%d%H%M%S') + INTERVAL 1140 SECOND END AS deadline
  FROM parsed
), verdicts AS (
  SELECT CASE WHEN deadline IS NULL OR received_ts > deadline THEN 'late' WHEN r > 1 THEN 'duplicate' END AS drop_reason
  FROM ranked
)
SELECT drop_reason, count(*) AS messages FROM verdicts WHERE drop_reason IS NOT NULL GROUP BY drop_reason
"""

TONE_QUANTIZATION_ERROR_SQL = QUANTIZE_TONE_UPDATES_SQL.replace(_QUANTIZED_COLUMNS, "") + """
SELECT c.country, c.peer, count(*) AS observations, avg(abs(value - state)) AS mean_abs_error,
       max(abs(value - state)) AS max_abs_error, sum(abs(value - state)) / nullif(sum(abs(value)), 0) AS relative_error
FROM quantized q JOIN peer_countries c ON c.peer = q.peer GROUP BY c.country, c.peer
"""

COMPARE_QUANTIZER_SETTINGS_SQL = " UNION ALL ".join(
    "SELECT * FROM (WITH parsed AS (SELECT 1)" + quantize_sql(
        "SELECT peer, seq_id AS o1, 0 AS o2, 0 AS o3, dt AS received_ts, gkgrecordid, "
        "CAST(event_count AS DOUBLE) AS value FROM country_counts", n, k) + f"""
, changes AS (SELECT *, lag(state) OVER (PARTITION BY peer ORDER BY obs) AS before FROM quantized)
SELECT {n} AS n, {k} AS k, count(*) AS observations, avg(abs(state - value)) AS mean_abs_error,
       count(*) FILTER (WHERE state <> before) AS state_changes FROM changes)""" for n in (27, 96, 1000) for k in (5, 9, 17))
