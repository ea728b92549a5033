"""Pipeline health: monitor routing and status, freshness, coverage, duplicates and progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.ordering import number_rows, running_max
from newsflow.functions.timecols import seconds_between

MONITORS = ["News Download", "Aggregation Event Rrd"]  # download check, aggregation check
STATUS_CLASSES = ["ok", "warning", "error"]
MAX_AGE_SECONDS = 3600
COUNT_KEY = ["epoch", "peer", "gkgrecordid", "sqldate", "country", "event_count"]


def _as_of(df: DataFrame, as_of) -> Column:
    """A fixed time, or by default the newest ``dt`` of ``df`` (a scalar subquery)."""
    if as_of is None:
        return df.select(F.max("dt")).scalar()
    return F.lit(as_of).cast("timestamp_ntz")


def route_monitoring(checks: DataFrame) -> DataFrame:
    """Every check with ``status_class``: ok, warning or error when the status is exactly
    that text (case-sensitive, untrimmed), else other."""
    cls = F.when(F.col("status").isin(*STATUS_CLASSES), F.col("status")).otherwise(F.lit("other"))
    return checks.withColumn("status_class", cls)


def latest_checks(checks: DataFrame, names: list[str] | None = None, as_of=None) -> DataFrame:
    """Per named monitor (exact name), its check with the highest ``seq_id`` and its age in whole seconds."""
    names = MONITORS if names is None else names
    mine = checks.where(F.col("monitor_name").isin(*names))
    top = mine.groupBy("monitor_name").agg(F.max("seq_id").alias("seq_id"))
    latest = mine.join(top, ["monitor_name", "seq_id"], "left_semi")
    return latest.select("seq_id", "dt", "monitor_name", "action", "status", "msg",
                         seconds_between(F.col("dt"), _as_of(checks, as_of)).alias("age_seconds"))


def global_status(checks: DataFrame, names: list[str] | None = None, as_of=None,
                  max_age: int = MAX_AGE_SECONDS) -> DataFrame:
    """One row: a fresh-and-ok flag for the download and the aggregation monitor, an overall
    status (1 when both are set) and the largest age among the latest checks."""
    names = MONITORS if names is None else names
    latest = latest_checks(checks, names, as_of)

    def flag(name: str) -> Column:
        good = (F.col("monitor_name") == name) & (F.col("status") == "ok") & (F.col("age_seconds") < max_age)
        return F.coalesce(F.max(F.when(good, 1).otherwise(0)), F.lit(0)).cast("int")

    row = latest.agg(flag(names[0]).alias("flag_download"), flag(names[1]).alias("flag_aggregation"),
                     F.max("age_seconds").alias("max_age_seconds"))
    both = ((F.col("flag_download") == 1) & (F.col("flag_aggregation") == 1)).cast("int")
    return row.select("flag_download", "flag_aggregation", both.alias("status"), "max_age_seconds")


def monitor_daily(checks: DataFrame) -> DataFrame:
    """Per day, monitor and status as written: checks run and the last check time."""
    return checks.groupBy(F.to_date("dt").alias("day"), "monitor_name", "status").agg(
        F.count(F.lit(1)).alias("checks"), F.max("dt").alias("last_dt"))


def freshness(estimates: DataFrame) -> DataFrame:
    """Latest dt per non-NULL peer, plus a row with NULL peer for the whole table."""
    rolled = estimates.rollup("peer").agg(F.max("dt").alias("last_dt"), F.grouping("peer").alias("_all"))
    return rolled.where((F.col("_all") == 1) | F.col("peer").isNotNull()).select("peer", "last_dt")


def coverage(estimates: DataFrame) -> DataFrame:
    """One row: rows, first and last dt, and the epoch span in whole hours."""
    return estimates.agg(
        F.count(F.lit(1)).alias("rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.floor((F.max("epoch") - F.min("epoch")) / F.lit(3600)).cast("bigint").alias("span_hours"))


def uptime(table: DataFrame, as_of: Column) -> DataFrame:
    """One row: first and last dt, their gap, last epoch, epoch range, rows, and time since the first row."""
    return table.agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                     F.max("epoch").alias("last_epoch"), (F.max("epoch") - F.min("epoch")).alias("epoch_range"),
                     F.count(F.lit(1)).alias("rows")).select(
        "first_dt", "last_dt", seconds_between(F.col("first_dt"), F.col("last_dt")).alias("elapsed_seconds"),
        "last_epoch", "epoch_range", "rows",
        seconds_between(F.col("first_dt"), as_of).alias("since_first_seconds"))


def compare_uptime(tables: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Labelled uptime rows, one per table."""
    rows = [uptime(df, as_of).select(F.lit(label).alias("source"), "*") for label, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def duplicate_keys(counts: DataFrame) -> DataFrame:
    """(epoch, peer) keys with more than one stored count; NULL epochs excluded."""
    return (counts.where(F.col("epoch").isNotNull()).groupBy("epoch", "peer")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Stored counts without replayed copies: rows equal in epoch, peer, record id, sqldate,
    country and count (NULL epochs alike) keep their lowest ``seq_id``.

    One hash aggregate on the copy key, combined map-side, so a key with many copies is
    reduced before the shuffle."""
    kept = counts.groupBy(*COUNT_KEY).agg(F.min("seq_id").alias("seq_id"), F.min_by("dt", "seq_id").alias("dt"))
    return kept.select("seq_id", "dt", *COUNT_KEY)


def table_progress(counts: DataFrame, lb: int | None = None) -> DataFrame:
    """One row: rows, highest ``seq_id``, and rows at or above ``lb`` (NULL without ``lb``)."""
    from_lb = F.count_if(F.col("seq_id") >= F.lit(lb)) if lb is not None else F.lit(None).cast("bigint")
    return counts.agg(F.count(F.lit(1)).alias("rows"), F.max("seq_id").alias("max_seq_id"),
                      from_lb.alias("rows_from_lb"))


def outages(checks: DataFrame, max_age: int = 3600) -> DataFrame:
    """``monitor_name, down_from, up_again, down_seconds``: the longest spans in which a monitor's latest check was
    not ok or at least ``max_age`` seconds old, up to the newest check of the table. ``up_again`` is NULL while
    the monitor is still down.

    At most one outage follows each ok check and one precedes the first. Ok checks are numbered by day ranges and
    joined with the next, so no task holds a monitor's whole history."""
    name, day = "monitor_name", F.date_trunc("day", F.col("dt"))
    end = checks.select(F.max("dt")).scalar()
    at = checks.groupBy(name, "dt").agg(F.coalesce(F.max_by("status", "seq_id") == "ok", F.lit(False)).alias("ok"))
    oks = number_rows(at.where("ok").select(name, "dt"), ["dt"], day, group=[name], name="run")
    eras = oks.select(name, "run", F.col("dt").alias("since")).unionByName(
        at.select(name).distinct().select(name, F.lit(0).cast("bigint").alias("run"), F.lit(None).cast("timestamp_ntz").alias("since")))
    followed = eras.join(oks.select(name, (F.col("run") - 1).alias("run"), F.col("dt").alias("up_again")), [name, "run"], "left")
    failed = running_max(at.withColumn("_ok_dt", F.when(F.col("ok"), F.col("dt"))), [name], F.col("dt"), day, "_ok_dt", "_since").where(
        ~F.col("ok")).groupBy(F.col(name).alias("_name"), "_since").agg(F.min("dt").alias("failed"))
    stale = F.timestamp_add("SECOND", F.lit(max_age), F.col("since"))
    spans = followed.join(failed, (F.col(name) == F.col("_name")) & F.col("since").eqNullSafe(F.col("_since")), "left").select(
        name, F.least("failed", stale).alias("down_from"), "up_again")
    return spans.where((F.col("down_from") <= end) & (F.col("up_again").isNull() | (F.col("down_from") < F.col("up_again")))).select(
        name, "down_from", "up_again", seconds_between(F.col("down_from"), F.coalesce("up_again", end)).alias("down_seconds"))
