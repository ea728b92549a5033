"""Reconcile the peers' estimates with the true totals, as the daily comparison report does.

The report reads a *sample*: the newest rows of one network by sequence id. From it come
two time axes (the observed epochs, and a gap-free one), the per-peer means of active rows,
each peer's values carried forward along the axis, and the true total as of each epoch.
Per-peer work is keyed by ``(peer, bucket of the axis)`` and whole-axis work by buckets of
the axis, so neither a busy peer nor a long axis lands in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.ordering import fill_forward, number_rows
from newsflow.sources.tables import MEASURES

AXIS_BUCKET_SECONDS = 30 * 86400  # epochs of one month are numbered together
FILL_BUCKET_ROWS = 2048           # axis positions carried forward together
PEER_COUNT = 28
SPAN = 86400  # seconds of one network's state changes that are replayed together
NETWORK_MEASURES = ["sum", "avg", "max", "min", "count"]


def _all_null_safe_mean(c: Column) -> Column:
    """Mean that is NULL when any input is NULL, as the report's mean does."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def _id_range(estimates: DataFrame, network: int, rows: int, anchor: int | None) -> DataFrame:
    # The bound enters as a literal, so it reaches the Parquet scan and an append-ordered
    # table is read only near its tail (row groups below the bound are skipped).
    mine = estimates.where(F.col("network") == F.lit(network))
    if anchor is None:
        return mine.where(F.lit(False))
    if rows == -1:
        return mine
    return mine.where(F.col("seq_id") >= F.lit(anchor - (rows - 1)))


def estimate_tail(estimates: DataFrame, network: int = 0, rows: int = 50000) -> DataFrame:
    """Rows of ``network`` with ``seq_id >= max(seq_id) - (rows - 1)``, the maximum taken over
    the whole table (all networks); ``rows = -1`` keeps all the network's rows.

    The maximum is computed first, as one aggregated value, so the id bound is pushed down."""
    if rows == -1:
        return estimates.where(F.col("network") == F.lit(network))
    top = estimates.agg(F.max("seq_id")).first()[0]
    return _id_range(estimates, network, rows, top)


def estimate_tail_as_of(estimates: DataFrame, network: int, rows: int, last_epoch) -> DataFrame:
    """As ``estimate_tail``, anchored at the highest ``seq_id`` among rows with epoch <=
    ``last_epoch`` (a number or a column; over the whole table), with no upper bound.
    No anchor, no rows."""
    bound = last_epoch if isinstance(last_epoch, Column) else F.lit(last_epoch)
    anchor = estimates.where(F.col("epoch") <= bound).agg(F.max("seq_id")).first()[0]
    return _id_range(estimates, network, rows, anchor)


def observed_scaffold(sample: DataFrame) -> DataFrame:
    """``epoch, idx``: the sample's distinct non-NULL epochs, numbered 1.. ascending."""
    epochs = sample.where(F.col("epoch").isNotNull()).select("epoch").distinct()
    return number_rows(epochs, ["epoch"], F.floor(F.col("epoch") / F.lit(AXIS_BUCKET_SECONDS))).select("epoch", "idx")


def dense_scaffold(sample: DataFrame, step: int = 900, chunk: int = 4096) -> DataFrame:
    """``epoch, idx``: every ``lo + j * step`` from ``lo + step`` up to ``hi - step``, with lo
    and hi the sample's smallest and largest epochs; ``idx = j``.

    The axis is generated in chunks of ``chunk`` epochs spread over tasks, so a long axis
    is not built by one task."""
    if step < 1:
        raise ValueError("step must be positive")
    bounds = sample.agg(F.min("epoch").alias("lo"), F.max("epoch").alias("hi"))
    first, last = F.col("lo") + F.lit(step), F.col("hi") - F.lit(step)
    starts = bounds.select("lo", "hi", F.explode(F.when(
        first <= last, F.sequence(first, last, F.lit(step * chunk).cast("bigint")))).alias("start"))
    epochs = starts.repartition("start").select(
        "lo", F.explode(F.sequence(F.col("start"), F.least(F.col("hi") - F.lit(step),
                                                           F.col("start") + F.lit(step * (chunk - 1))),
                                   F.lit(step).cast("bigint"))).alias("epoch"))
    return epochs.select("epoch", ((F.col("epoch") - F.col("lo")) / F.lit(step)).cast("bigint").alias("idx"))


def observed_peers(sample: DataFrame) -> DataFrame:
    """Distinct non-NULL peers of the sample, active or not."""
    return sample.where(F.col("peer").isNotNull()).select("peer").distinct()


def peer_epoch_means(sample: DataFrame) -> DataFrame:
    """Active rows per (epoch, peer): means of state, avg and sum (NULL if any input is NULL) and the row count."""
    active = sample.where(F.col("active") & F.col("epoch").isNotNull() & F.col("peer").isNotNull())
    return active.groupBy("epoch", "peer").agg(
        _all_null_safe_mean(F.col("state")).alias("mean_state"),
        _all_null_safe_mean(F.col("avg")).alias("mean_avg"),
        _all_null_safe_mean(F.col("sum")).alias("mean_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def _per_peer_axis(axis: DataFrame, peers: DataFrame) -> DataFrame:
    # The observed peers are one small list (node numbers), read once as a scalar subquery;
    # every axis epoch gets one row per peer -- the report's epoch-by-peer table itself.
    peer_list = peers.select(F.array_sort(F.collect_set("peer"))).scalar()
    return axis.select("epoch", "idx", F.explode(peer_list).alias("peer"))


def align_peers(axis: DataFrame, peers: DataFrame, means: DataFrame) -> DataFrame:
    """Every axis epoch and observed peer with that peer's mean state and sum estimate (NULL in gaps)."""
    grid = _per_peer_axis(axis, peers)
    return grid.join(means.select("epoch", "peer", "mean_state", "mean_sum"), ["epoch", "peer"], "left") \
        .select("epoch", "idx", "peer", "mean_state", "mean_sum")


def forward_fill_peers(aligned: DataFrame, default: float = 0.0) -> DataFrame:
    """Carry each peer's mean state and sum estimate forward along the axis, each on its own
    and without limit; before a peer's first value, ``default``."""
    filled = fill_forward(aligned, ["peer"], F.col("idx"), F.floor(F.col("idx") / F.lit(FILL_BUCKET_ROWS)),
                          {"mean_state": "_state", "mean_sum": "_est"})
    return filled.select("epoch", "idx", "peer",
                         F.coalesce(F.col("_state"), F.lit(default)).alias("state"),
                         F.coalesce(F.col("_est"), F.lit(default)).alias("est"))


def carried_totals(filled: DataFrame) -> DataFrame:
    """Per axis epoch: the total of carried states, and the carried estimates summed and
    divided by the number of observed peers (so a peer not yet seen counts as 0)."""
    return filled.groupBy("epoch", "idx").agg(
        F.sum("state").alias("state_total"),
        (F.sum("est") / F.count(F.lit(1))).alias("estimate_mean"),
    )


def true_totals(counts: DataFrame, keep_null: bool = False) -> DataFrame:
    """Per epoch: the sum of stored counts (replays included, as stored) and the latest write time."""
    src = counts if keep_null else counts.where(F.col("epoch").isNotNull())
    return src.groupBy("epoch").agg(F.sum("event_count").alias("true_total"), F.max("dt").alias("dt"))


def asof_truth(axis: DataFrame, totals: DataFrame, bucket_seconds: int = AXIS_BUCKET_SECONDS) -> DataFrame:
    """For each axis epoch, the latest true total at or before it (no tolerance), or NULLs.

    Axis and totals are one union ordered by epoch, totals first on ties; the last total is
    carried forward bucket by bucket, so no single task holds the whole axis."""
    marks = axis.select("epoch", "idx", F.lit(1).alias("_kind"),
                        F.lit(None).cast("bigint").alias("_t_epoch"), F.lit(None).cast("bigint").alias("_t_total"))
    truth = totals.where(F.col("epoch").isNotNull()).select(
        "epoch", F.lit(None).cast("bigint").alias("idx"), F.lit(0).alias("_kind"),
        F.col("epoch").alias("_t_epoch"), F.col("true_total").cast("bigint").alias("_t_total"))
    both = marks.unionByName(truth)
    filled = fill_forward(both, [], F.col("epoch") * 2 + F.col("_kind"),
                          F.floor(F.col("epoch") / F.lit(bucket_seconds)),
                          {"_t_epoch": "true_epoch", "_t_total": "_total_filled"})
    # Totals are never NULL, so the carried epoch and total always come from the same row.
    return filled.where(F.col("_kind") == 1).select(
        "epoch", "idx", "true_epoch", F.col("_total_filled").alias("true_total"))


def comparison_series(means: DataFrame, truth: DataFrame, carried: DataFrame) -> DataFrame:
    """Long report table ``epoch, field, aggregate``: ``peerN`` mean sum estimates where they
    exist (not filled); ``true_total``, ``state_total`` and ``estimate_mean`` for every axis epoch."""
    peers = means.where(F.col("mean_sum").isNotNull()).select(
        "epoch", F.format_string("peer%d", F.col("peer")).alias("field"), F.col("mean_sum").alias("aggregate"))
    true_rows = truth.select("epoch", F.lit("true_total").alias("field"),
                             F.col("true_total").cast("double").alias("aggregate"))
    totals = carried.select("epoch", F.col("state_total").cast("double"), F.col("estimate_mean").cast("double")) \
        .unpivot("epoch", ["state_total", "estimate_mean"], "field", "aggregate")
    return peers.unionByName(true_rows).unionByName(totals)


PLOT_FIELDS = ["true_total", "state_total", "estimate_mean"] + [f"peer{i}" for i in range(1, PEER_COUNT + 1)]


def plot_table(series: DataFrame, days: float | None = None, as_of_epoch: int | None = None) -> DataFrame:
    """One wide row per axis epoch: the three totals and ``peer1`` .. ``peer28``.

    With ``days``, only epochs in ``(as_of - days, as_of]`` are kept."""
    rows = series
    if days is not None:
        if as_of_epoch is None:
            raise ValueError("as_of is required with days")
        rows = rows.where((F.col("epoch") > F.lit(as_of_epoch - int(days * 86400)))
                          & (F.col("epoch") <= F.lit(as_of_epoch)))
    wide = rows.groupBy("epoch").pivot("field", PLOT_FIELDS).agg(F.max("aggregate"))
    return wide.select("epoch", *[F.col(f).cast("double").alias(f) for f in PLOT_FIELDS])


def average_baseline(sample: DataFrame) -> DataFrame:
    """Per non-NULL epoch: the number of active rows and the mean state over them (NULL when
    there are none or any is NULL)."""
    active = F.coalesce(F.col("active"), F.lit(False))
    n = F.count_if(active)
    return sample.where(F.col("epoch").isNotNull()).groupBy("epoch").agg(
        n.alias("rows"),
        F.when((n > 0) & (F.count_if(active & F.col("state").isNotNull()) == n),
               F.avg(F.when(active, F.col("state")))).alias("mean_state"),
    )


def count_baseline(sample: DataFrame) -> DataFrame:
    """Per non-NULL epoch: the number of active rows, 0 when all are inactive."""
    return sample.where(F.col("epoch").isNotNull()).groupBy("epoch").agg(
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_rows"))


def _on_axis(axis: DataFrame, sample: DataFrame, measure: str) -> DataFrame:
    rows = sample.where(F.col("epoch").isNotNull()).select("epoch", "seq_id", "peer", measure)
    return axis.join(rows, "epoch", "left")


def average_report(axis: DataFrame, sample: DataFrame) -> DataFrame:
    """Each sample row on the gap-free axis with its ``avg`` beside the epoch's mean-state
    baseline; an axis epoch without rows gets one row with NULL ``seq_id, peer, avg``."""
    base = average_baseline(sample)
    return _on_axis(axis, sample, "avg").join(base, "epoch", "left").select(
        "epoch", "idx", "seq_id", "peer", "avg", "rows", "mean_state")


def count_report(axis: DataFrame, sample: DataFrame) -> DataFrame:
    """Each sample row on the gap-free axis with its ``count`` estimate beside the epoch's
    number of active rows (0 when none)."""
    base = count_baseline(sample)
    return _on_axis(axis, sample, "count").join(base, "epoch", "left").select(
        "epoch", "idx", "seq_id", "peer", "count", F.coalesce(F.col("active_rows"), F.lit(0)).alias("active_rows"))


def sample_summary(sample: DataFrame, measure: str = "sum") -> DataFrame:
    """One row: rows, distinct peers, and the ranges of dt, epoch and ``measure``."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    return sample.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("peer").alias("peers"),
        F.min("dt").alias("min_dt"), F.max("dt").alias("max_dt"),
        F.min("epoch").alias("min_epoch"), F.max("epoch").alias("max_epoch"),
        F.min(measure).cast("double").alias("min_value"), F.max(measure).cast("double").alias("max_value"),
    )


def estimate_totals(estimates: DataFrame) -> DataFrame:
    """Per non-NULL epoch, all networks: latest dt, sum of states and sum of sum estimates."""
    return estimates.where(F.col("epoch").isNotNull()).groupBy("epoch").agg(
        F.max("dt").alias("dt"), F.sum("state").alias("state_total"), F.sum("sum").alias("sum_total"))


def estimate_consensus(estimates: DataFrame) -> DataFrame:
    """Per non-NULL epoch, all networks: sum of states, mean and spread of the sum estimates."""
    return estimates.where(F.col("epoch").isNotNull()).groupBy("epoch").agg(
        F.sum("state").alias("state_total"), F.avg("sum").alias("estimate_mean"),
        (F.max("sum") - F.min("sum")).alias("estimate_range"))


def accuracy_report(totals: DataFrame, consensus: DataFrame) -> DataFrame:
    """True totals beside the estimates of the same epoch (joined on epoch only, never on peer).

    Both sides are reduced to one row per epoch before the join."""
    return totals.join(consensus, "epoch", "left").select(
        "epoch", "dt", "true_total", "state_total", "estimate_mean", "estimate_range")


def _truth_in_span(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The aggregates over peers at every epoch of one network's span: each peer's state is carried to its next change."""
    # Epochs without a change have a row without peer; the table is as long as the span and as wide as the network.
    changes = rows.dropna(subset=["peer"]).pivot(index="epoch", columns="peer", values="state")
    states = changes.reindex(sorted(rows["epoch"].unique())).ffill()
    states = states[states.index >= key[1] * SPAN]
    found = pd.DataFrame({m: getattr(states, how)(axis=1) for m, how in
                          zip(NETWORK_MEASURES, ("sum", "mean", "max", "min", "count"))}).astype("float64")
    found = found[found["count"] > 0]
    return found.rename_axis("epoch").reset_index().assign(network=key[0] if pd.notna(key[0]) else None)[["network", "epoch", *NETWORK_MEASURES]]


def network_truth(rows: DataFrame) -> DataFrame:
    """``network, epoch, sum, avg, max, min, count`` of the peers' current states at every epoch of ``rows`` (active
    rows with ``network, peer, epoch, state``) where some peer has one.

    A peer's state at an epoch is the mean of its rows at its latest epoch with a state. Only changes travel: each
    task takes one network's changes within ``SPAN`` seconds, and the states that peers bring into that time."""
    span = F.floor(F.col("epoch") / SPAN).cast("bigint").alias("span")
    changes = rows.where(F.col("state").isNotNull()).groupBy("network", "peer", "epoch").agg(F.avg("state").alias("state")).withColumn("span", span)
    last = changes.groupBy("network", "peer", "span").agg(F.max(F.struct("epoch", "state")).alias("last"))
    spans = rows.groupBy("network", span).agg(F.min("epoch").alias("epoch"))
    until = F.lead("span").over(Window.partitionBy("network", "peer").orderBy("span"))
    newest = spans.groupBy("network").agg(F.max("span").alias("newest"))
    held = last.withColumn("until", until).join(newest, last["network"].eqNullSafe(newest["network"])).select(
        last["network"], "peer", F.col("last.epoch").alias("epoch"), F.col("last.state").alias("state"), "span", F.coalesce("until", "newest").alias("until"))
    brought = held.where("until > span").withColumn("span", F.explode(F.sequence(F.col("span") + 1, F.col("until"))))
    columns = ["network", "span", "epoch", "peer", "state"]
    asked = rows.select("network", span, "epoch").distinct().select("network", "span", "epoch", F.lit(None).cast("int").alias("peer"), F.lit(None).cast("double").alias("state"))
    moves = changes.select(columns).unionByName(brought.select(columns)).unionByName(asked)
    schema = "network int, epoch bigint, " + ", ".join(f"`{m}` double" for m in NETWORK_MEASURES)
    return moves.groupBy("network", "span").applyInPandas(_truth_in_span, schema)


def network_estimate_error(estimates: DataFrame) -> DataFrame:
    """``network, measure, estimates, mean_error, mean_abs_error, max_abs_error``: how far the peers' estimates of the
    network-wide aggregates lie from the truth at their epoch. NaN counts as NULL; inactive rows, and those without
    epoch or peer, are left out. Rows without a network form a network of their own."""
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
    rows = estimates.where(F.col("active") & F.col("epoch").isNotNull() & F.col("peer").isNotNull()).select(
        "network", "peer", "epoch", number("state"), *map(number, NETWORK_MEASURES))
    truth = network_truth(rows).select(F.col("network").alias("_network"), F.col("epoch").alias("_epoch"), *[F.col(m).alias(f"true_{m}") for m in NETWORK_MEASURES])
    met = rows.join(truth, rows["network"].eqNullSafe(truth["_network"]) & (rows["epoch"] == truth["_epoch"]))
    errors = met.select("network", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), (F.col(m) - F.col(f"true_{m}")).alias("error")) for m in NETWORK_MEASURES]))).where(F.col("error").isNotNull())
    return errors.groupBy("network", "measure").agg(
        F.count("error").alias("estimates"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("max_abs_error"))
