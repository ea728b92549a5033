"""Raw article lines -> verdicts and typed article rows.

Input lines carry ``file, line_no, landed_ts, value``. A file can land more than once; only
its earliest landing is used, and exact copies of a line collapse to one row per
``(file, line_no)``. Each line gets the first failing check as its reason (see
``newsflow.functions.lines``); rejected lines are kept with their text for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import lines as L
from newsflow.functions.timecols import SLOT_SECONDS, seconds_between, slot_ts


def first_landing(lines: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Rows of each file's earliest landing, or of its landing in ``landings`` (one row of
    ``file, landed_ts`` per file); copies are not yet removed.

    Adaptive execution broadcasts the landings when they are small and shuffles otherwise. An
    inner join, unlike a semi join, stays above the columns computed from ``lines``, so what
    is shuffled then are the columns given here and not the text that they were parsed from.
    """
    if landings is None:
        landings = lines.groupBy("file").agg(F.min("landed_ts").alias("landed_ts"))
    return lines.join(landings, ["file", "landed_ts"])


def _codes(peers: DataFrame) -> DataFrame:
    return peers.select(F.col("country").alias("_code"), F.col("peer").alias("_peer"))


# Parsed pieces the counting jobs read (per-file counts, last tones, tone facts, parsed files).
COUNTED = ["batch_ts", "gkgrecordid", "sqldate", "country", "peer", "tone"]


def judge(lines: DataFrame, peers: DataFrame, keep_value: bool | str = True) -> DataFrame:
    """Every line of every landing, copies included, with its ``reason`` and parsed pieces as
    for ``verdicts``. A line is judged by its own text, so nothing is shuffled."""
    p = L.parse_columns(F.col("value"))
    parsed = lines.select("file", "line_no", "landed_ts", "value", *[c.alias(k) for k, c in p.items()])
    joined = parsed.join(_codes(peers), F.col("loc_country") == F.col("_code"), "left")
    reason = L.verdict_reason(F.col("undecoded"), F.col("n_fields"), F.col("record_id"), F.col("n_tones"),
                              F.col("tone"), F.col("locations"), F.col("n_loc_parts"),
                              F.col("loc_type_text"), F.col("_peer").isNotNull())
    kept = reason.isNull()
    value = F.when(L.status_of(reason) == "rejected", F.col("value")) if keep_value == "rejected" else F.col("value")
    return joined.select(
        "file", "line_no", "landed_ts",
        *([value.alias("value")] if keep_value else []),
        reason.alias("reason"),
        F.when(kept, F.col("record_id")).alias("gkgrecordid"),
        F.when(kept, L.serial_of(F.col("record_id"))).alias("serial"),
        slot_ts(F.col("file")).alias("batch_ts"),
        F.when(kept, L.sqldate_of(F.col("record_id"))).alias("sqldate"),
        F.when(kept, F.col("source")).alias("source"),
        F.when(kept, F.col("url")).alias("url"),
        F.when(kept, F.col("loc_type_text").try_cast("int")).alias("location_type"),
        F.when(kept, F.col("loc_country")).alias("country"),
        F.when(kept, F.col("_peer")).alias("peer"),
        F.when(kept, F.col("tone")).alias("tone"),
    )


def verdicts(lines: DataFrame, peers: DataFrame, keep_value: bool | str = True,
             columns: list[str] | None = None) -> DataFrame:
    """One row per distinct line of each file's first landing with ``status``, ``reason``
    and the parsed pieces: ``gkgrecordid, serial, batch_ts, sqldate, source, url,
    location_type, country, peer, tone`` (typed pieces are NULL unless the line is kept).

    ``columns`` limits the parsed pieces to those named, before copies are removed, so the
    shuffle that removes them carries only what the caller reads. ``keep_value="rejected"``
    keeps the text of rejected lines only.
    """
    landings = lines.groupBy("file").agg(F.min("landed_ts").alias("landed_ts"))
    out = first_landing(judge(lines, peers, keep_value), landings)
    if columns is None:
        out = out.drop("landed_ts")
    else:
        out = out.select("file", "line_no", *(["value"] if keep_value else []), "reason", *columns)
    return distinct_lines(out)


def distinct_lines(judged: DataFrame) -> DataFrame:
    """Lines of one landing per file, each once, with their ``status``: copies of a line within
    a landing are identical rows, so a hash distinct removes them."""
    return judged.distinct().withColumn("status", L.status_of(F.col("reason")))


def classify_lines(lines: DataFrame, peers: DataFrame, strict: bool = False) -> DataFrame:
    """``file, line_no, status, reason, value`` for every distinct line.

    With ``strict`` the first rejected line fails the job, as a parser that stops on bad
    input would; otherwise rejected lines stay in the output for quarantine.
    """
    v = verdicts(lines, peers).select("file", "line_no", "status", "reason", "value")
    if strict:
        v = v.withColumn("status", F.when(
            F.col("status") == "rejected",
            F.raise_error(F.concat(F.lit("rejected line "), F.col("file"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(" reason "), F.col("reason"))),
        ).otherwise(F.col("status")))
    return v


def quarantine(verdict_rows: DataFrame) -> DataFrame:
    """Rejected lines with their reason and original text."""
    return verdict_rows.where(F.col("status") == "rejected").select("file", "line_no", "reason", "value")


def extract_articles(lines: DataFrame, peers: DataFrame) -> DataFrame:
    """One typed row per kept line: the article's id, time, source, URL and first location."""
    return (verdicts(lines, peers, keep_value=False).where(F.col("reason").isNull())
            .select("file", "line_no", "gkgrecordid", "serial", "batch_ts", "sqldate", "source", "url",
                    "location_type", "country", "peer", "tone"))


def parse_report(verdict_rows: DataFrame) -> DataFrame:
    """Per file: lines, warnings (decode, width, missing location), missing locations,
    rejected, filtered and kept lines. Filtered lines are not warnings."""
    r, s = F.col("reason"), F.col("status")
    return verdict_rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r.isin(*L.WARNING_REASONS)).alias("warnings"),
        F.count_if(r == "location").alias("missing_locations"),
        F.count_if(s == "rejected").alias("rejected"),
        F.count_if(s == "filtered").alias("filtered"),
        F.count_if(s == "kept").alias("kept"),
    )


def cap_lines(lines: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` lines of each file's first landing, whatever their content."""
    if n < 1:
        raise ValueError("n must be at least 1")
    capped = lines.where(F.col("line_no") <= F.lit(n))
    return first_landing(capped).select("file", "line_no", "value").distinct()


def news_items(lines: DataFrame) -> DataFrame:
    """Article listing for every country code, keeping articles without a location.

    A line is listed when it has 27 fields and a well-formed record id; its country is
    part 2 of the first location as written, NULL when there is none.
    """
    p = L.parse_columns(F.col("value"))
    rows = first_landing(lines.select("file", "line_no", "landed_ts", *[c.alias(k) for k, c in p.items()]))
    ok = (F.col("n_fields") == L.FIELD_COUNT) & F.col("record_id").rlike(L.RECORD_ID_PATTERN)
    has_loc = (F.col("locations") != "") & (F.col("n_loc_parts") >= L.MIN_LOCATION_PARTS)
    return (rows.where(ok).select(
        "file", "line_no",
        slot_ts(F.col("file")).alias("dt"),
        F.col("record_id").alias("gkgrecordid"),
        L.sqldate_of(F.col("record_id")).alias("sqldate"),
        F.when(has_loc, F.col("loc_country")).alias("country"),
        F.col("source").alias("src"),
        F.col("url"),
    ).distinct())


def file_landings(lines: DataFrame, max_delay: int = 240) -> DataFrame:
    """Per file: slot, landings, first and last landing, delay after the slot ended, lateness
    and the lines of its first landing."""
    per_landing = (lines.select("file", "landed_ts", "line_no").distinct()
                   .groupBy("file", "landed_ts").agg(F.count(F.lit(1)).alias("_lines")))
    per_file = per_landing.groupBy("file").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
        F.min_by("_lines", "landed_ts").alias("lines"),
    )
    slot = slot_ts(F.col("file"))
    slot_end = F.timestamp_add("SECOND", F.lit(SLOT_SECONDS), slot)
    delay = seconds_between(slot_end, F.col("first_landed_ts"))
    return per_file.select(
        "file", slot.alias("slot_ts"), "landings", "first_landed_ts", "last_landed_ts",
        delay.alias("delay_seconds"), (delay > F.lit(max_delay)).alias("late"), "lines",
    )
