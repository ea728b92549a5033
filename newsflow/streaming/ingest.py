"""Streaming ingest of landed article files.

Landed lines arrive as a file stream (``file, line_no, landed_ts, value``). The lines of one
landing may be spread over several input files and micro-batches. Each micro-batch goes
through the batch operators in ``foreachBatch``:

1. a file's first landing is the one used, whichever batch brings its lines; lines of other
   landings and lines taken before (in the ledger) are dropped;
2. lines get their verdicts; rejected ones go to the quarantine table;
3. kept lines are counted (or their last tone taken) per file and country, and this part of
   the file's result is appended to the table; ``stored_results`` merges the parts;
4. once lines of a later landing have come, a file is complete and its messages go to the
   update feed.

Every write is an append that first drops keys already stored, so a micro-batch replayed
after a failure or restart changes nothing. Progress lives in the stream checkpoint under
the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators import counts as C
from newsflow.operators import ingest as I
from newsflow.operators.feed import count_messages, tone_messages
from newsflow.sinks.facts import append_once, append_with_seq_id, stored_max
from newsflow.sinks.tables import append_to_current, read_current
from newsflow.sources.tables import NEWS_LINES


@dataclass
class IngestTargets:
    """Where a file-ingest stream writes; a ``None`` table or feed switches that output off."""
    ledger: str
    table: str | None = None
    feed: str | None = None
    quarantine: str | None = None
    kind: str = "count"   # "count": article counts; "tone": last tone per file and country

    @property
    def parts(self) -> str:
        """The table of partial results; without a table they are kept beside the ledger."""
        return self.table or f"{self.ledger.rstrip('/')}-parts"


def read_landed_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from a folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(NEWS_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def process_batch(spark: SparkSession, batch: DataFrame, peers: DataFrame, targets: IngestTargets) -> None:
    """Run one micro-batch of landed lines through validation, counting and both sinks."""
    # A cached shuffle keeps all its partitions, each a task and an output file in every step
    # below. As many as the batch was read in are enough.
    partitions = max(1, batch.rdd.getNumPartitions())
    # Names and times are read by themselves first, so that lines are parsed and kept only once, below.
    landings = batch.groupBy("file").agg(F.min("landed_ts").alias("landed_ts"), F.max("landed_ts").alias("newest"))
    landings = landings.coalesce(partitions).persist()
    verdicts = None
    try:
        first, last, newest = landings.agg(F.min("file"), F.max("file"), F.max("newest")).first()
        if first is None:
            return
        # Stored tables are looked up only within the batch's range of file names.
        within = {"file": (first, last)}
        used = landings.select("file", "landed_ts")
        taken = read_current(spark, targets.ledger)
        if taken is not None:
            taken = taken.where(F.col("file").between(first, last))
            begun = taken.groupBy("file").agg(F.min("landed_ts").alias("begun"))
            used = used.join(begun, "file", "left").select("file", F.coalesce("begun", "landed_ts").alias("landed_ts"))
        judged = I.judge(batch, peers, keep_value="rejected").select(
            "file", "line_no", "landed_ts", "value", "reason", *I.COUNTED)
        verdicts = I.distinct_lines(I.first_landing(judged, used))
        if taken is not None:
            verdicts = verdicts.join(taken.select("file", "line_no"), ["file", "line_no"], "left_anti")
        verdicts = verdicts.coalesce(partitions).persist()
        fresh = not verdicts.isEmpty()
        if fresh:
            kept = verdicts.where(F.col("reason").isNull())
            rows = (C.batch_counts if targets.kind == "count" else C.batch_last_tone)(kept, span=True)
            # Parts of a file share no line, so the last line tells them apart.
            append_with_seq_id(spark, rows, targets.parts, ["file", "country", "last_line"], ["dt", "file", "country"],
                               F.col("dt"), within=within)
            if targets.quarantine:
                append_once(spark, I.quarantine(verdicts), targets.quarantine, ["file", "line_no"], within=within)
        if targets.feed:
            publish_complete(spark, targets, before=newest, files=(first, last))
        # The ledger is written last: a batch that fails before this point is redone in full,
        # and the keyed appends above skip what it had already stored.
        if fresh:
            append_to_current(spark, verdicts.select("file", "landed_ts", "line_no"), targets.ledger)
    finally:
        if verdicts is not None:
            verdicts.unpersist()
        landings.unpersist()


def publish_complete(spark: SparkSession, targets: IngestTargets, before: datetime | None = None,
                     files: tuple[str, str] | None = None) -> None:
    """Append to the feed the messages of files that landed earlier than ``before``, each once.

    The stream calls this in every micro-batch, where only files newer than the newest sent
    one or in the range ``files`` can be due. Call it without bounds when all landings are
    known to be complete, e.g. after the last file, so that the newest one is sent too."""
    parts, sent = read_current(spark, targets.parts), read_current(spark, targets.feed)
    if parts is None:
        return
    time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    if before is not None:
        parts = parts.where(F.col("landed_ts") < time(before))
        newest_sent = stored_max(spark, targets.feed, "landed_ts")
        if newest_sent is not None and files is not None:
            due = (F.col("landed_ts") >= time(newest_sent)) | F.col("file").between(*files)
            parts, sent = parts.where(due), sent.where(due)
    to_messages = count_messages if targets.kind == "count" else tone_messages
    messages = to_messages(merge_parts(parts, targets.kind)).join(parts.select("file", "landed_ts").distinct(), "file")
    if sent is not None:
        messages = messages.join(sent.select("file", "country"), ["file", "country"], "left_anti")
    append_to_current(spark, messages.select("file", "peer", "country", "message", "landed_ts"), targets.feed)


def start_ingest(spark: SparkSession, lines: DataFrame, peers: DataFrame, targets: IngestTargets,
                 checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the file-ingest stream; ``available_now`` processes what has landed and stops."""
    peers = peers.select("country", "peer")

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, peers, targets)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


COUNT_COLUMNS = ["file", "epoch", "dt", "peer", "country", "sqldate", "gkgrecordid", "event_count"]
TONE_COLUMNS = ["file", "epoch", "dt", "peer", "country", "gkgrecordid", "sqldate", "tone"]


def merge_parts(parts: DataFrame, kind: str) -> DataFrame:
    """One row per file and country from the partial results of the batches that brought its lines."""
    groups = parts.groupBy("file", "epoch", "dt", "peer", "country")
    if kind == "count":
        return groups.agg(F.min_by("sqldate", "first_line").alias("sqldate"), F.max_by("gkgrecordid", "last_line").alias("gkgrecordid"),
                          F.sum("event_count").alias("event_count")).select(*COUNT_COLUMNS)
    latest = groups.agg(F.max_by(F.struct("gkgrecordid", "sqldate", "tone"), "last_line").alias("_last"))
    return latest.select("file", "epoch", "dt", "peer", "country", "_last.*").select(*TONE_COLUMNS)


def stored_results(spark: SparkSession, targets: IngestTargets) -> DataFrame | None:
    """What the stream has stored so far, in the batch job's rows and columns."""
    parts = read_current(spark, targets.parts)
    return None if parts is None else merge_parts(parts, targets.kind)
