"""The adaptive quantizer: each peer's series reduced to the nearest of k levels.

Number a peer's observations i = 1, 2, ... in a total order. Observation i falls in block
``(i - 1) div n``. A full block gives a grid of k levels from its minimum to its maximum
(see ``newsflow.functions.grids.level_grid``). Nothing is emitted while i < n; from i = n on,
observation i is quantized against the grid of block ``(i div n) - 1`` -- so the row that
closes a block already uses that block's new grid, and so do the next n - 1 rows. The
selected state is the nearest level, the lowest level id winning a tie.

Everything runs as joins and aggregates keyed by ``(peer, block)``; a block holds at most n
rows, so no task has to hold a whole peer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions.grids import level_grid, nearest_level
from newsflow.functions.ordering import number_rows, running_max
from newsflow.functions.timecols import epoch_seconds, slot_ts
from newsflow.sources.messages import parse_update_messages

OUTPUT = ["peer", "obs", "received_ts", "gkgrecordid", "value", "block", "state_id", "state"]
COUNT_BLOCK = 96
TONE_BLOCK = 27
LEVELS = 9
OBS_RANGE = 100_000  # observations of one peer compared in order in one task
SEQ_BUCKET = 100_000  # sequence ids numbered together in one task


def _check(n: int, k: int) -> None:
    if n < 1:
        raise ValueError("block size n must be at least 1")
    if k < 2:
        raise ValueError("k must be at least 2 levels")


def feed_observations(messages: DataFrame, kind: str = "count") -> DataFrame:
    """Observations of the message feed: ``peer, received_ts, message, gkgrecordid, value``.

    Rows equal in ``received_ts`` and ``message`` count once. ``count`` observations are count
    messages with a count; ``tone`` observations are tone messages with a non-NaN tone.
    """
    parsed = parse_update_messages(messages.select("received_ts", "message").distinct(), keep_text=True)
    if kind == "count":
        obs = parsed.where((F.col("kind") == "count") & F.col("event_count").isNotNull()) \
            .withColumn("value", F.col("event_count").cast("double"))
    elif kind == "tone":
        obs = parsed.where((F.col("kind") == "tone") & F.col("tone").isNotNull() & ~F.isnan("tone")) \
            .withColumn("value", F.col("tone"))
    else:
        raise ValueError(f"unknown observation kind {kind!r}")
    return obs.select("peer", "received_ts", "message", "gkgrecordid", "value")


def stored_observations(stored: DataFrame, value: str = "event_count") -> DataFrame:
    """Observations from a stored table (counts or tones), in ``seq_id`` order:
    ``peer, seq_id, received_ts, gkgrecordid, value``; NULL or NaN values are left out."""
    v = F.col(value).cast("double")
    return stored.where(F.col("peer").isNotNull() & v.isNotNull() & ~F.isnan(v)).select(
        "peer", "seq_id", F.col("dt").alias("received_ts"), "gkgrecordid", v.alias("value"))


def number_observations(obs: DataFrame, order: list[str], bucket=None) -> DataFrame:
    """Add ``obs`` (1, 2, ... per peer in ``order``); ``peer`` plus ``order`` must be unique.

    ``bucket`` must not decrease along ``order``; by default it is the day of the first
    order column, a time, so one task numbers at most a day of one peer's observations."""
    if bucket is None:
        bucket = F.date_trunc("day", F.col(order[0]))
    return number_rows(obs, order, bucket, group=["peer"], name="obs")


def block_grids(numbered: DataFrame, n: int, k: int = LEVELS) -> DataFrame:
    """``peer, block, min, max, grid`` for every full block of n observations."""
    _check(n, k)
    blocks = (numbered.withColumn("block", F.floor((F.col("obs") - 1) / F.lit(n)).cast("bigint"))
              .groupBy("peer", "block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("min"), F.max("value").alias("max")))
    return (blocks.where(F.col("_n") == F.lit(n))
            .select("peer", "block", "min", "max", level_grid(F.col("min"), F.col("max"), k).alias("grid")))


def select_states(numbered: DataFrame, grids: DataFrame, n: int, keep: list[str] | tuple = ()) -> DataFrame:
    """Quantize every observation from the n-th on against the grid of block ``(obs div n) - 1``;
    ``keep`` names further columns of ``grids`` to carry along."""
    emitted = (numbered.where(F.col("obs") >= F.lit(n))
               .withColumn("block", (F.floor(F.col("obs") / F.lit(n)) - 1).cast("bigint")))
    joined = emitted.join(grids.select("peer", "block", "grid", *keep), ["peer", "block"], "inner")
    best = nearest_level(F.col("grid"), F.col("value"))
    return joined.select(*[c for c in joined.columns if c != "grid"],
                         best["state_id"].alias("state_id"), best["state"].alias("state"))


def quantize(numbered: DataFrame, n: int, k: int = LEVELS) -> DataFrame:
    """The whole quantizer over numbered observations (``peer, obs, value, ...``)."""
    _check(n, k)
    return select_states(numbered, block_grids(numbered, n, k), n)


def quantize_feed(messages: DataFrame, kind: str = "count", n: int = COUNT_BLOCK, k: int = LEVELS) -> DataFrame:
    """Quantized message feed: one row per emitted observation."""
    numbered = number_observations(feed_observations(messages, kind), ["received_ts", "message"])
    return quantize(numbered, n, k).select(*OUTPUT)


def number_stored(stored: DataFrame, value: str = "event_count") -> DataFrame:
    """The observations of a stored table, numbered per peer in ``seq_id`` order."""
    return number_observations(stored_observations(stored, value), ["seq_id"], bucket=F.floor(F.col("seq_id") / F.lit(SEQ_BUCKET)))


def quantize_stored(stored: DataFrame, n: int = COUNT_BLOCK, k: int = LEVELS, value: str = "event_count") -> DataFrame:
    """Quantized stored history of ``value`` (``event_count`` of the counts, ``tone`` of the
    tones), ordered by ``seq_id``."""
    return quantize(number_stored(stored, value), n, k).select(*OUTPUT)


def feed_grids(messages: DataFrame, kind: str = "count", n: int = COUNT_BLOCK, k: int = LEVELS) -> DataFrame:
    numbered = number_observations(feed_observations(messages, kind), ["received_ts", "message"])
    return block_grids(numbered, n, k)


def _raise_group_limit(spark: SparkSession, limit: int) -> None:
    # Let the optimizer cut each peer to its newest rows before the shuffle (a per-task top-n).
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < limit:
        spark.conf.set(key, str(limit))


def _warm_tail(counts: DataFrame, n: int) -> DataFrame:
    _raise_group_limit(counts.sparkSession, n)
    newest = Window.partitionBy("peer").orderBy(F.col("gkgrecordid").desc(), F.col("seq_id").desc())
    tail = (counts.where(F.col("peer").isNotNull())
            .withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= F.lit(n)))
    oldest_first = Window.partitionBy("peer").orderBy(F.col("_rn").desc())
    return tail.select("peer", F.row_number().over(oldest_first).cast("int").alias("pos"),
                       "seq_id", "gkgrecordid", "event_count", "dt")


def warm_start_sample(counts: DataFrame, n: int = COUNT_BLOCK) -> DataFrame:
    """Per peer, the last ``min(n, rows)`` stored counts by record id compared as text (ties by
    ``seq_id``), numbered ``pos`` 1.. from oldest to newest.

    The window keeps at most n rows per peer; the optimizer applies that limit inside each
    task before the shuffle, so a large peer sends only its n newest rows per task."""
    return _warm_tail(counts, n).drop("dt")


def warm_start_observations(counts: DataFrame, n: int = COUNT_BLOCK) -> DataFrame:
    """The warm-start sample as observations that precede the feed: ``peer, src = 0, pos,
    received_ts`` (the row's ``dt``), ``message = ''``, ``gkgrecordid, value``."""
    return _warm_tail(counts, n).select(
        "peer", F.lit(0).alias("src"), F.col("pos").cast("bigint").alias("pos"), F.col("dt").alias("received_ts"),
        F.lit("").alias("message"), "gkgrecordid", F.col("event_count").cast("double").alias("value"))


def warm_start_quantize(counts: DataFrame, messages: DataFrame, n: int = COUNT_BLOCK, k: int = LEVELS) -> DataFrame:
    """Quantize the count feed after seeding each peer with its warm-start sample.

    The sample's rows are observations 1..m of their peer (value ``event_count``, time its
    ``dt``); the peer's count messages follow. A full sample (m = n) emits its grid and
    state at once, on observation n; a short one pre-fills the first block.
    """
    seeded = warm_start_observations(counts, n)
    feed = feed_observations(messages, "count").select(
        "peer", F.lit(1).alias("src"), F.lit(0).cast("bigint").alias("pos"), "received_ts", "message",
        "gkgrecordid", "value")
    numbered = number_observations(
        seeded.unionByName(feed), ["src", "pos", "received_ts", "message"],
        bucket=F.when(F.col("src") == 0, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.date_trunc("day", F.col("received_ts"))))
    return quantize(numbered, n, k).select(*OUTPUT)


def state_change_feed(quantized: DataFrame, grids: DataFrame, n: int = COUNT_BLOCK) -> DataFrame:
    """The ordered feed a device sends, per peer (see ``change_events``)."""
    return change_events(quantized.join(grids.select("peer", "block", "grid"), ["peer", "block"], "left"), n)


def change_events(quantized: DataFrame, n: int = COUNT_BLOCK) -> DataFrame:
    """The events of quantized observations, which carry the ``grid`` of a block that they close: at each block end
    the new grid, then the selected state of every observation, and after the first state a start marker.

    Event positions follow from the observation number alone, so no window is needed:
    before observation i come i - n states, (i - 1) div n grids and, after the first
    observation, the start marker.
    """
    i = F.col("obs")
    base = (i - F.lit(n)) + F.floor((i - 1) / F.lit(n)) + F.when(i > F.lit(n), 1).otherwise(0)
    is_grid = F.pmod(i, F.lit(n)) == 0
    state_seq = base + F.when(is_grid, 2).otherwise(1)
    events = F.filter(F.array(
        F.struct(F.lit("grid").alias("event"), (base + 1).cast("bigint").alias("seq"),
                 F.when(is_grid, F.lit(True)).otherwise(F.lit(False)).alias("on")),
        F.struct(F.lit("state").alias("event"), state_seq.cast("bigint").alias("seq"), F.lit(True).alias("on")),
        F.struct(F.lit("start").alias("event"), (state_seq + 1).cast("bigint").alias("seq"),
                 (i == F.lit(n)).alias("on")),
    ), lambda e: e["on"])
    exploded = quantized.select("peer", "obs", "state_id", "state", "grid", F.explode(events).alias("e"))
    ev = F.col("e.event")
    return exploded.select(
        "peer", F.col("e.seq").alias("seq"), "obs", ev.alias("event"),
        F.when(ev == "state", F.col("state_id")).alias("state_id"),
        F.when(ev == "state", F.col("state")).alias("state"),
        F.when(ev == "grid", F.col("grid")).alias("grid"),
    )


def recent_grids(tones: DataFrame, limit: int = 5000, n: int = 1000, k: int = LEVELS) -> DataFrame:
    """Grids over each peer's newest ``min(limit, rows)`` tones by ``seq_id``, in blocks counted
    from newest to oldest; a partial last block is dropped."""
    _check(n, k)
    _raise_group_limit(tones.sparkSession, limit)
    newest = Window.partitionBy("peer").orderBy(F.col("seq_id").desc())
    recent = (tones.where(F.col("peer").isNotNull())
              .withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= F.lit(limit)))
    blocks = (recent.withColumn("block", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("int"))
              .groupBy("peer", "block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("tone").alias("min"), F.max("tone").alias("max")))
    return (blocks.where(F.col("_n") == F.lit(n))
            .select("peer", "block", "min", "max", level_grid(F.col("min"), F.col("max"), k).alias("grid")))


def current_states(selected: DataFrame, axis: DataFrame, peers: Column, seed: DataFrame | None = None,
                   bucket_seconds: int = 86400) -> DataFrame:
    """``epoch, peer, state`` at every epoch of ``axis``: the state of the peer's highest-numbered observation at
    or before it. ``selected`` has ``peer, epoch, obs, state``; ``peers`` is their array (one per country), and
    peers without an earlier observation are left out.

    Each peer's best observation is carried forward along the epoch axis with bucketed running maxima."""
    per_epoch = selected.groupBy("peer", "epoch").agg(F.max(F.struct("obs", "state")).alias("_best"))
    filled = axis.select("epoch", F.explode(peers).alias("peer")).join(per_epoch, ["peer", "epoch"], "left")
    if seed is not None:
        filled = filled.unionByName(seed)
    current = running_max(filled, ["peer"], F.col("epoch"), F.floor(F.col("epoch") / F.lit(bucket_seconds)), "_best", "_current")
    return current.where(F.col("_current").isNotNull()).select("epoch", "peer", F.col("_current.state").alias("state"))


def network_aggregates(quantized: DataFrame, bucket_seconds: int = 86400, since_epoch: int | None = None) -> DataFrame:
    """Exact network-wide ``sum, avg, min, max, count`` of the peers' current states at each epoch where some
    observation was emitted; an observation's epoch is the slot of its record id.

    With ``since_epoch`` only epochs from there on are produced; observations before it
    enter as one seed row per peer, so a refresh reads all observations once but builds
    the epoch-by-peer table only for the new epochs.
    """
    em = (quantized.withColumn("epoch", epoch_seconds(slot_ts(F.col("gkgrecordid"))))
          .where(F.col("epoch").isNotNull()))
    peers = em.select(F.collect_set("peer")).scalar()
    recent, seed = em, None
    if since_epoch is not None:
        recent = em.where(F.col("epoch") >= F.lit(since_epoch))
        seed = (em.where(F.col("epoch") < F.lit(since_epoch)).groupBy("peer").agg(F.max(F.struct("obs", "state")).alias("_best"))
                .select("peer", F.lit(since_epoch - 1).cast("bigint").alias("epoch"), "_best"))
    current = current_states(recent, recent.select("epoch").distinct(), peers, seed, bucket_seconds)
    if since_epoch is not None:
        current = current.where(F.col("epoch") >= F.lit(since_epoch))
    return current.groupBy("epoch").agg(
        F.sum("state").alias("sum"), F.avg("state").alias("avg"), F.min("state").alias("min"), F.max("state").alias("max"),
        F.count(F.lit(1)).alias("count"))


def measure_slots(slots: DataFrame, n: int = COUNT_BLOCK, k: int = LEVELS) -> DataFrame:
    """States that countries select from their articles per slot: ``peer, epoch, obs, value, state`` and more.
    ``slots`` has ``peer, epoch, value``, one row per peer and epoch."""
    return quantize(number_observations(slots, ["epoch"], F.floor(F.col("epoch") / 86400)), n, k)


def compare_settings(numbered: DataFrame, ns: list[int], ks: list[int]) -> DataFrame:
    """``n, k, observations, mean_abs_error, state_changes`` of the quantizer for every block length n and number of
    levels k, over all peers. A change is a state other than the same peer's previous one.

    States are compared in ranges of observation numbers; the last of a range also enters the next."""
    runs = []
    for n in ns:
        _check(n, min(ks))
        grids = block_grids(numbered, n, ks[0]).select("peer", "block", F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), level_grid(F.col("min"), F.col("max"), k).alias("grid")) for k in ks])).alias("g"))
        states = select_states(numbered, grids.select("peer", "block", "g.grid", "g.k"), n, keep=["k"])
        runs.append(states.select(F.lit(n).alias("n"), "k", "peer", "obs", "value", "state"))
    states = reduce(DataFrame.unionByName, runs)
    own = F.floor(F.col("obs") / OBS_RANGE)
    ranged = states.withColumn("_range", F.explode(F.sequence(own, F.floor((F.col("obs") + 1) / OBS_RANGE))))
    before = F.lag("state").over(Window.partitionBy("n", "k", "peer", "_range").orderBy("obs"))
    found = ranged.withColumn("_before", before).where(F.col("_range") == own).groupBy("n", "k").agg(
        F.count("obs").alias("observations"), F.avg(F.abs(F.col("state") - F.col("value"))).alias("mean_abs_error"),
        F.count_if(F.col("state") != F.col("_before")).alias("state_changes"))
    settings = numbered.sparkSession.createDataFrame([(n, k) for n in ns for k in ks], "n int, k int")
    return settings.join(found, ["n", "k"], "left").fillna(0, ["observations", "state_changes"])


def quantization_error(quantized: DataFrame) -> DataFrame:
    """Per peer, how far the selected states lie from the observed values: emitted
    observations, mean and largest absolute difference, and the total absolute difference
    over the total absolute value (NULL when every value is 0). One aggregation with a
    map-side partial step, so a busy peer is combined before the shuffle."""
    err = F.abs(F.col("value") - F.col("state"))
    return quantized.groupBy("peer").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(err).alias("mean_abs_error"),
        F.max(err).alias("max_abs_error"),
        F.try_divide(F.sum(err), F.sum(F.abs(F.col("value")))).alias("relative_error"),
    )
