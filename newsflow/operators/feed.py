"""Update messages for the peers, and the late and duplicate policy for the message feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import float_text
from newsflow.functions.timecols import SLOT_SECONDS, slot_ts

_COUNT_TEMPLATE = ("{'dt': '%s', 'peer': %d, 'gkgrecordid': '%s', 'sqldate': %d, "
                   "'ActionGeo_CountryCode': '%s', 'EventCount': %d}")
_TONE_TEMPLATE = ("{'dt': '%s', 'peer': %d, 'gkgrecordid': '%s', 'sqldate': %d, "
                  "'ActionGeo_CountryCode': '%s', 'AvgTone': %s}")
_EVENT_TEMPLATE = ("{'dt': '%s', 'peer': %d, 'globaleventid': %d, 'sqldate': %d, "
                   "'ActionGeo_CountryCode': '%s', 'AvgTone': %s}")


def count_messages(counts: DataFrame) -> DataFrame:
    """``file, peer, country, message``: the count message of each file and country."""
    msg = F.format_string(_COUNT_TEMPLATE, F.date_format("dt", "yyyy-MM-dd HH:mm:ss"), F.col("peer"),
                          F.col("gkgrecordid"), F.col("sqldate"), F.col("country"), F.col("event_count"))
    return counts.select("file", "peer", "country", msg.alias("message"))


def tone_messages(tones: DataFrame) -> DataFrame:
    """``file, peer, country, message``: the last-tone message of each file and country."""
    msg = F.format_string(_TONE_TEMPLATE, F.date_format("dt", "yyyy-MM-dd HH:mm:ss"), F.col("peer"),
                          F.col("gkgrecordid"), F.col("sqldate"), F.col("country"), float_text(F.col("tone")))
    return tones.select("file", "peer", "country", msg.alias("message"))


def event_messages(events: DataFrame, run_ts) -> DataFrame:
    """``country, peer, globaleventid, message`` for events published by the incremental job
    at ``run_ts`` (a timestamp column)."""
    msg = F.format_string(_EVENT_TEMPLATE, F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"), F.col("peer"),
                          F.col("globaleventid"), F.col("sqldate"), F.col("country"), float_text(F.col("tone")))
    return events.select("country", "peer", "globaleventid", msg.alias("message"))


REPLAY_KEY = ["peer", "gkgrecordid", "kind"]
KEPT_COLUMNS = ["received_ts", "dt", "peer", "gkgrecordid", "sqldate", "country", "tone", "event_count", "kind"]


def on_time(delay: int = 240) -> Column:
    """True when a message was received by its slot end plus ``delay`` seconds; false when
    it came later or its record id names no slot."""
    slot_end = F.timestamp_add("SECOND", F.lit(SLOT_SECONDS + delay), slot_ts(F.col("gkgrecordid")))
    return F.coalesce(F.col("received_ts") <= slot_end, F.lit(False))


def replay_keys(parsed: DataFrame, delay: int = 240) -> DataFrame:
    """One row per ``(peer, gkgrecordid, kind)``: its first received copy (lowest
    ``received_ts``, then message text) as the kept columns, with ``_late`` and ``_on_time``
    copy counts.

    This is an aggregate rather than a window over the key: copies are combined in each task
    before the shuffle, so an update replayed millions of times still sends one row per task.
    A key's slot end is fixed, so its first copy is on time whenever any copy is.
    """
    rest = [c for c in KEPT_COLUMNS if c not in REPLAY_KEY and c != "received_ts"]
    ok = on_time(delay)
    return (parsed.groupBy(*REPLAY_KEY).agg(
        F.min(F.struct("received_ts", "message", *rest)).alias("_first"),
        F.count_if(~ok).alias("_late"),
        F.count_if(ok).alias("_on_time"))
        .select(*REPLAY_KEY, "_first.received_ts", *[F.col(f"_first.{c}").alias(c) for c in rest],
                "_late", "_on_time"))


def drop_replays(parsed: DataFrame, delay: int = 240) -> DataFrame:
    """Each update once, first received, and only when it arrived in time."""
    return replay_keys(parsed, delay).where(F.col("_on_time") > 0).select(*KEPT_COLUMNS)


def reason_rows(late: Column, duplicate: Column) -> list[Column]:
    """``drop_reason, messages`` columns from two per-reason totals (use in ``select`` then
    keep ``messages > 0``)."""
    return [F.inline(F.array(F.struct(F.lit("late").alias("drop_reason"), late.alias("messages")),
                             F.struct(F.lit("duplicate").alias("drop_reason"), duplicate.alias("messages"))))]


def dropped_by_reason(parsed: DataFrame, delay: int = 240) -> DataFrame:
    """How many messages the policy dropped, per reason: ``late`` (received after the slot end
    plus ``delay``, or without a slot) and ``duplicate`` (an on-time copy after the first)."""
    per_key = replay_keys(parsed, delay)
    totals = per_key.agg(F.sum("_late").alias("late"),
                         F.sum(F.greatest(F.col("_on_time") - F.lit(1), F.lit(0))).alias("duplicate"))
    return totals.select(*reason_rows(F.col("late"), F.col("duplicate"))).where(F.col("messages") > 0)
