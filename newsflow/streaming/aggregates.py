"""Network aggregates refreshed as selected states arrive from the quantizer stream.

Each micro-batch of quantized rows is appended to the states table (keyed by peer and
observation, so a replayed batch adds nothing). The aggregates from the batch's earliest
epoch on are then recomputed from the states table -- earlier peers enter as one seed row
each -- and written with the untouched older epochs as a new version of the aggregates
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.timecols import epoch_seconds, slot_ts
from newsflow.operators.quantize import network_aggregates
from newsflow.sinks.facts import append_once
from newsflow.sinks.tables import read_current, write_new_version


def refresh(spark: SparkSession, batch: DataFrame, states_root: str, aggregates_root: str) -> None:
    """Store a batch of quantized rows and refresh the aggregates it can change."""
    first = batch.agg(F.min(epoch_seconds(slot_ts(F.col("gkgrecordid"))))).first()[0]
    if first is None:
        return
    append_once(spark, batch, states_root, ["peer", "obs"])
    states = read_current(spark, states_root)
    fresh = network_aggregates(states, since_epoch=int(first))
    old = read_current(spark, aggregates_root)
    merged = fresh if old is None else old.where(F.col("epoch") < F.lit(int(first))).unionByName(fresh)
    write_new_version(spark, merged, aggregates_root)


def start_network_aggregates(spark: SparkSession, quantized: DataFrame, states_root: str, aggregates_root: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``refresh`` for every micro-batch of a quantized stream."""

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh(spark, batch, states_root, aggregates_root)

    writer = quantized.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
