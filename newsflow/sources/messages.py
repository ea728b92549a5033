"""The wire log of update messages: single-quoted dict literals, one per country and slot.

A message looks like ``{'dt': '2024-03-04 00:16:39', 'peer': 9, 'gkgrecordid': '...',
'globaleventid': 0, 'sqldate': 20240304, 'ActionGeo_CountryCode': 'FR', 'AvgTone': 0.0,
'EventCount': 17}``; numbers may also arrive quoted. The whole text must be one flat dict, so
messages that were cut short or run together are set aside, not half read. ``None`` is a NULL
and ``nan`` a NaN. Values are taken as text first and typed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEYS = ["dt", "peer", "gkgrecordid", "globaleventid", "sqldate", "ActionGeo_CountryCode",
                "AvgTone", "EventCount"]
# Possessive quantifiers: long texts are matched without backtracking.
_NUMBER = r"[+-]?(?:inf|nan|(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_TEXT = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_PAIR = rf"(?s)({_TEXT})\s*+:\s*+({_TEXT}|{_NUMBER}|None|True|False)"
_DICT = rf"{_PAIR}(?:\s*+,\s*+{_PAIR})*+".replace("(?s)", "")
_DICT = rf"(?s)\A\s*+\{{\s*+(?:{_DICT}\s*+,?)?\s*+\}}\s*+\z"
DATETIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"

PARSED_COLUMNS = ["received_ts", "dt", "peer", "gkgrecordid", "globaleventid", "sqldate", "country",
                  "tone", "event_count", "kind"]


def wall_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; NULL when it has another shape or names no real time."""
    return F.when(text.rlike(DATETIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))


def _typed(messages: DataFrame) -> DataFrame:
    """Every message but '' and '{}' with its typed values and, when it can't be read, the reason."""
    text = F.col("message")
    unquoted = lambda v: F.when(v.rlike("^['\"]"), F.regexp_replace(F.substr(v, F.lit(2), F.length(v) - 2), r"""\\(['"\\])""", "$1")) \
        .when(v != "None", v)
    matches = lambda group: F.reverse(F.transform(F.regexp_extract_all("message", F.lit(_PAIR), F.lit(group)), unquoted))
    # The optimizer copies expressions into every column that uses them, but not across a generator: so each runs
    # once for a message. A key given twice counts with its last value, as in Python.
    pairs = messages.where(~F.coalesce(text.isin("", "{}"), F.lit(False))).select("received_ts", "message", F.inline(F.array(F.struct(
        F.coalesce(text.rlike(_DICT), F.lit(False)).alias("_is_dict"), matches(1).alias("_keys"), matches(2).alias("_values")))))
    raw = pairs.select("received_ts", "message", "_is_dict", F.inline(F.array(F.struct(*[
        F.get("_values", (F.array_position("_keys", F.lit(k)) - 1).cast("int")).alias(f"_{k}") for k in MESSAGE_KEYS]))))
    typed = {
        "dt": wall_time(F.col("_dt")), "peer": F.col("_peer").try_cast("int"), "gkgrecordid": F.col("_gkgrecordid"),
        "globaleventid": F.col("_globaleventid").try_cast("bigint"), "sqldate": F.col("_sqldate").try_cast("int"),
        "country": F.col("_ActionGeo_CountryCode"),
        "tone": F.when(F.col("_AvgTone").rlike(rf"^{_NUMBER}$"), F.col("_AvgTone").try_cast("double")),
        "event_count": F.col("_EventCount").try_cast("bigint"),
    }
    unfit = F.lit(False)
    for key, column in zip(MESSAGE_KEYS, typed):
        unfit = unfit | (F.col(f"_{key}").isNotNull() & F.col(column).isNull())
    rows = raw.withColumns({k: v for k, v in typed.items()})
    return rows.select(
        "received_ts", "message", *typed, F.when(F.col("event_count") > 0, F.lit("count")).otherwise(F.lit("tone")).alias("kind"),
        F.when(~F.col("_is_dict"), F.lit("text")).when(F.col("peer").isNull(), F.lit("peer")).when(unfit, F.lit("value")).alias("reason"))


def parse_update_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed rows of every readable message; empty messages are skipped and repeats are
    kept. Columns: ``received_ts, dt, peer, gkgrecordid, globaleventid, sqldate,
    country, tone, event_count, kind``, plus the raw ``message`` with ``keep_text``."""
    cols = PARSED_COLUMNS + (["message"] if keep_text else [])
    return _typed(messages).where(F.col("reason").isNull()).select(*cols)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """``received_ts, message, reason`` of messages that can't be read: ``text`` (not one dict),
    ``peer`` (no integer peer) or ``value`` (another value that does not fit its column)."""
    return _typed(messages).where(F.col("reason").isNotNull()).select("received_ts", "message", "reason")
