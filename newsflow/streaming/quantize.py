"""The streaming quantizer: per-peer count-based tumbling blocks over the message feed.

The feed is keyed by peer. For each peer the state store keeps only what the next row
needs -- the number of observations so far, the current block's minimum and maximum, the
current grid and the order key of the last row taken -- never the rows themselves. Rows
reach a micro-batch unordered, so each peer's rows are sorted by ``(received_ts,
message)`` first; rows at or below the stored order key (repeats, or rows older than what
was already taken) leave the state untouched. The grid and nearest-level rules are those
of ``newsflow.operators.quantize``.

A warm start seeds each peer with its stored history (the warm-start sample of
``newsflow.operators.quantize``). The sample is written once, on the first start, to a seed
table; the stream reads that table as a second file source, so the seed rows arrive in the
first micro-batch, sort before the feed and are taken only into a fresh state. A restart
finds the seed file already consumed in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsflow.operators.quantize import COUNT_BLOCK, LEVELS, OUTPUT, change_events, warm_start_observations
from newsflow.sinks.tables import current_path, write_new_version
from newsflow.sources.messages import parse_update_messages
from newsflow.sources.tables import UPDATE_MESSAGES

STATE_SCHEMA = ("count long, block_min double, block_max double, grid array<double>, "
                "last_ts timestamp_ntz, last_message string")
CHANGE_SCHEMA = "peer int, seq bigint, obs bigint, event string, state_id int, state double, grid array<double>"
OBSERVATION_SCHEMA = ("peer int, src int, pos bigint, received_ts timestamp_ntz, message string, "
                      "gkgrecordid string, value double")
OUTPUT_SCHEMA = ("peer int, obs long, received_ts timestamp_ntz, gkgrecordid string, value double, "
                 "block long, state_id int, state double")


def grid_levels(lo: float, hi: float, k: int) -> list[float]:
    """k levels from lo by repeated addition of (hi - lo) / (k - 1)."""
    step = (hi - lo) / (k - 1)
    levels = [lo]
    for _ in range(k - 1):
        levels.append(levels[-1] + step)
    return levels


def nearest(levels: list[float], value: float) -> tuple[int, float]:
    """Index and level nearest ``value``; the lowest index wins a tie."""
    best = 0
    for j in range(1, len(levels)):
        if abs(levels[j] - value) < abs(levels[best] - value):
            best = j
    return best, levels[best]


def quantize_peer(n: int, k: int, grids: bool = False):
    """The per-peer state function for ``applyInPandasWithState``. With ``grids``, an observation that closes a
    block also carries the block's grid.

    Rows carry ``src``: 0 for seed rows (stored history, numbered by ``pos``), 1 for the
    feed. Seed rows sort first and fill only a state that did not exist before this call."""

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        peer = int(key[0])
        rows = pd.concat(list(batches), ignore_index=True)
        order = ["src", "pos", "received_ts", "message"]
        rows = rows.drop_duplicates(order).sort_values(order)
        fresh = not state.exists
        if state.exists:
            count, lo, hi, grid, last_ts, last_msg = state.get
            grid = list(grid) if grid is not None else None
        else:
            count, lo, hi, grid, last_ts, last_msg = 0, None, None, None, None, None
        out = []
        for r in rows.itertuples(index=False):
            ts = pd.Timestamp(r.received_ts)
            if r.src == 0:
                if not fresh:
                    continue
            elif last_ts is not None and (ts, r.message) <= (pd.Timestamp(last_ts), last_msg):
                continue
            count += 1
            value = float(r.value)
            if (count - 1) % n == 0:
                lo, hi = value, value
            else:
                lo, hi = min(lo, value), max(hi, value)
            if count % n == 0:
                grid = grid_levels(lo, hi, k)
            if count >= n:
                state_id, level = nearest(grid, value)
                row = (peer, count, ts, r.gkgrecordid, value, count // n - 1, state_id, level)
                out.append((*row, grid if count % n == 0 else None) if grids else row)
            if r.src != 0:
                last_ts, last_msg = ts.to_pydatetime(), r.message
        state.update((count, lo, hi, grid, last_ts, last_msg))
        if out:
            yield pd.DataFrame(out, columns=[*OUTPUT, "grid"] if grids else OUTPUT)

    return step


def count_observations(messages: DataFrame) -> DataFrame:
    """Count observations of a message stream: ``peer, src = 1, pos = 0, received_ts, message,
    gkgrecordid, value``."""
    parsed = parse_update_messages(messages, keep_text=True)
    return (parsed.where((F.col("kind") == "count") & F.col("event_count").isNotNull())
            .select("peer", F.lit(1).alias("src"), F.lit(0).cast("bigint").alias("pos"), "received_ts", "message",
                    "gkgrecordid", F.col("event_count").cast("double").alias("value")))


def quantized_stream(messages: DataFrame, n: int = COUNT_BLOCK, k: int = LEVELS,
                     seeds: DataFrame | None = None) -> DataFrame:
    """Quantized observations of a message stream, one row per emitted observation.

    ``seeds`` is an optional stream of seed observations (``OBSERVATION_SCHEMA``, ``src = 0``)."""
    obs = count_observations(messages)
    if seeds is not None:
        obs = seeds.select(*obs.columns).unionByName(obs)
    return obs.groupBy("peer").applyInPandasWithState(
        quantize_peer(n, k), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def state_changes(messages: DataFrame, n: int = COUNT_BLOCK, k: int = LEVELS) -> DataFrame:
    """The events that devices send as messages arrive: grids, selected states and start markers (``change_events``).

    An event's place in its peer's feed follows from the observation's number, which the state keeps, so a restart
    in the middle of a block neither repeats nor renumbers anything."""
    quantized = count_observations(messages).groupBy("peer").applyInPandasWithState(
        quantize_peer(n, k, grids=True), f"{OUTPUT_SCHEMA}, grid array<double>", STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return change_events(quantized, n)


def start_state_changes(messages: DataFrame, feed_dir: str, checkpoint: str, n: int = COUNT_BLOCK, k: int = LEVELS,
                        available_now: bool = True) -> StreamingQuery:
    """Append the devices' events to the feed at ``feed_dir``, each peer's in ``seq`` order. The sink commits a whole
    micro-batch or nothing, and readers of the folder see committed events only."""
    writer = (state_changes(messages, n, k).writeStream.format("parquet")
              .option("path", feed_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def seed_table(spark: SparkSession, history: DataFrame, seed_dir: str, n: int = COUNT_BLOCK) -> str:
    """The committed seed table under ``seed_dir``, written from ``history`` (stored counts)
    the first time and kept as it is afterwards, so every restart sees the same seeds."""
    path = current_path(spark, seed_dir)
    if path is None:
        path = write_new_version(spark, warm_start_observations(history, n), seed_dir)
    return path


def read_seeds(spark: SparkSession, seed_path: str) -> DataFrame:
    """The seed table as a file stream; it holds one committed write, read in full at once."""
    return spark.readStream.schema(OBSERVATION_SCHEMA).parquet(seed_path)


def read_messages(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of wire messages from a folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(UPDATE_MESSAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def start_quantizer(spark: SparkSession, messages: DataFrame, output_dir: str, checkpoint: str,
                    n: int = COUNT_BLOCK, k: int = LEVELS, available_now: bool = True,
                    history: DataFrame | None = None, seed_dir: str | None = None) -> StreamingQuery:
    """Write selected states to a Parquet feed; per-peer state lives in the checkpoint.

    With ``history`` (stored counts) and ``seed_dir`` the quantizer starts warm: each peer
    is first seeded with its last n stored counts, as ``warm_start_quantize`` does in batch."""
    seeds = None
    if history is not None:
        if seed_dir is None:
            raise ValueError("a warm start needs seed_dir, a shared folder for the seed table")
        seeds = read_seeds(spark, seed_table(spark, history, seed_dir, n))
    writer = (quantized_stream(messages, n, k, seeds).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
