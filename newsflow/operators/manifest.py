"""The feed manifest: listed batch files, and the listed article files that never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.timecols import slot_ts

ARTICLE_SUFFIX = ".articles.csv.zip"


def _file_of(url) -> F.Column:
    return F.regexp_replace(F.substring_index(url, "/", -1), "\\.zip$", "")


def manifest_batches(manifest: DataFrame) -> DataFrame:
    """One row per listed url: file, kind, slot, first and last listing, size and checksum of
    the newest listing (largest size on ties) and the number of listings."""
    file = _file_of(F.col("url"))
    kind = F.substring_index(F.regexp_replace(file, "\\.csv$", ""), ".", -1)
    newest = F.max_by(F.struct("size", "checksum"), F.struct("listed_ts", "size", "checksum"))
    per_url = manifest.groupBy("url").agg(
        F.min("listed_ts").alias("first_listed_ts"), F.max("listed_ts").alias("last_listed_ts"),
        newest.alias("_newest"), F.count(F.lit(1)).alias("listings"))
    return per_url.select(
        "url", file.alias("file"), kind.alias("kind"), slot_ts(file).alias("slot_ts"),
        "first_listed_ts", "last_listed_ts", F.col("_newest.size").alias("size"),
        F.col("_newest.checksum").alias("checksum"), "listings")


def pending_batches(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed article files that never appear in the landed lines (exact text), with their
    slot, first listing and number of listings."""
    listed = manifest.where(F.col("url").endswith(ARTICLE_SUFFIX)).groupBy(_file_of(F.col("url")).alias("file")).agg(
        F.min("listed_ts").alias("first_listed_ts"), F.count(F.lit(1)).alias("listings"))
    landed = lines.select("file").distinct()
    missing = listed.join(landed, "file", "left_anti")
    return missing.select("file", slot_ts(F.col("file")).alias("slot_ts"), "first_listed_ts", "listings")


def missing_slots(lines: DataFrame, step: int = 900, chunk: int = 4096) -> DataFrame:
    """Quarter-hour slots between the first and the last landed slot with no landed file.

    The expected slots are generated in chunks spread over tasks (a year is 35,040 slots),
    then anti-joined with the slots that landed."""
    from newsflow.functions.timecols import epoch_seconds, from_epoch

    landed = lines.select(epoch_seconds(slot_ts(F.col("file"))).alias("epoch")).where(F.col("epoch").isNotNull()) \
        .distinct()
    bounds = landed.agg(F.min("epoch").alias("lo"), F.max("epoch").alias("hi"))
    starts = bounds.select("hi", F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence(
        F.col("lo"), F.col("hi"), F.lit(step * chunk).cast("bigint")))).alias("start"))
    expected = starts.repartition("start").select(F.explode(F.sequence(
        F.col("start"), F.least(F.col("hi"), F.col("start") + F.lit(step * (chunk - 1))),
        F.lit(step).cast("bigint"))).alias("epoch"))
    gaps = expected.join(landed, "epoch", "left_anti")
    return gaps.select(from_epoch(F.col("epoch")).alias("slot_ts"), "epoch")
