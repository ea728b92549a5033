"""The late and duplicate policy on the live message stream.

Each micro-batch is parsed and reduced to one row per ``(peer, gkgrecordid, kind)`` with the
batch policy's aggregate (``operators.feed.replay_keys``). A key's first on-time copy is kept
unless an earlier batch already stored the key, in which case all its on-time copies are
duplicates. The batch's drop counts are stored under its batch id before the kept rows are
appended, and both writes skip what is already stored, so a micro-batch replayed after a
failure changes nothing. The drop table belongs with the stream's checkpoint (batch ids
restart with a new checkpoint). With messages arriving in receipt order the stored result
equals the batch policy over the whole log.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.timecols import SLOT_SECONDS
from newsflow.operators.feed import KEPT_COLUMNS as KEPT
from newsflow.operators.feed import REPLAY_KEY as KEY
from newsflow.operators.feed import reason_rows, replay_keys
from newsflow.sinks.facts import append_once
from newsflow.sinks.tables import read_current
from newsflow.sources.messages import parse_update_messages


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, kept_root: str, dropped_root: str,
                  delay: int) -> None:
    per_key = replay_keys(parse_update_messages(batch, keep_text=True), delay)
    stored = read_current(spark, kept_root)
    earliest = batch.agg(F.min("received_ts")).first()[0] if stored is not None else None
    if stored is None or earliest is None:
        flagged = per_key.withColumn("_stored", F.lit(False))
    else:
        # Only keys whose slot ends (plus the delay) at or after the batch's earliest receipt
        # can make an on-time copy a duplicate; record ids start with the slot time as
        # fixed-width digits, so the bound is a text range that reaches the Parquet scan.
        oldest_slot = earliest - datetime.timedelta(seconds=SLOT_SECONDS + delay)
        recent = stored.where(F.col("gkgrecordid") >= F.lit(oldest_slot.strftime("%Y%m%d%H%M%S")))
        seen = recent.select(*KEY).distinct().withColumn("_stored", F.lit(True))
        flagged = per_key.join(seen, KEY, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    flagged = flagged.persist()
    try:
        repeats = F.when(F.col("_stored"), F.col("_on_time")).otherwise(
            F.greatest(F.col("_on_time") - F.lit(1), F.lit(0)))
        totals = flagged.agg(F.coalesce(F.sum("_late"), F.lit(0)).alias("late"),
                             F.coalesce(F.sum(repeats), F.lit(0)).alias("duplicate"))
        drops = totals.select(*reason_rows(F.col("late"), F.col("duplicate"))) \
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Drop counts first: if the run fails before the kept rows are stored, the replayed
        # batch skips these counts and still stores its kept rows.
        append_once(spark, drops.select("batch_id", "drop_reason", "messages"), dropped_root,
                    ["batch_id", "drop_reason"])
        fresh = flagged.where((F.col("_on_time") > 0) & ~F.col("_stored")).select(*KEPT)
        append_once(spark, fresh, kept_root, KEY)
    finally:
        flagged.unpersist()


def start_replay_policy(spark: SparkSession, messages: DataFrame, kept_root: str, dropped_root: str,
                        checkpoint: str, delay: int = 240, available_now: bool = True) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, kept_root, dropped_root, delay)

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dropped_counts(spark: SparkSession, dropped_root: str) -> DataFrame | None:
    """Messages dropped so far, per reason."""
    stored = read_current(spark, dropped_root)
    if stored is None:
        return None
    return (stored.groupBy("drop_reason").agg(F.sum("messages").alias("messages"))
            .where(F.col("messages") > 0))
