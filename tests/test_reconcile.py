"""Axes, forward fill, as-of lookup and report edge cases on small built series."""

import os
import random

from pyspark.sql import functions as F

from newsflow.functions.ordering import fill_forward
from newsflow.operators import reconcile as R

EST = ("seq_id long, dt timestamp_ntz, network int, peer int, epoch long, active boolean, state double, "
       "avg double, sum double, max double, min double, count double")


def test_fill_forward_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for peer in (1, 2, 3):
        for idx in range(1, 200):
            a = rnd.choice([None, None, float(rnd.randint(0, 9))])
            b = rnd.choice([None, float(rnd.randint(0, 9))])
            rows.append((peer, idx, a, b))
    df = spark.createDataFrame(rows, "peer int, idx long, a double, b double")
    got = fill_forward(df, ["peer"], F.col("idx"), F.floor(F.col("idx") / 16), {"a": "fa", "b": "fb"})
    got = {(r.peer, r.idx): (r.fa, r.fb) for r in got.collect()}
    last = {}
    for peer, idx, a, b in sorted(rows):
        la, lb = last.get(peer, (None, None))
        la = a if a is not None else la
        lb = b if b is not None else lb
        last[peer] = (la, lb)
        assert got[(peer, idx)] == (la, lb)


def test_asof_truth_ties_gaps_and_no_match(spark):
    axis = spark.createDataFrame([(100, 1), (200, 2), (250, 3), (400, 4)], "epoch long, idx long")
    totals = spark.createDataFrame([(150, 5, None), (200, 7, None), (390, 9, None)],
                                   "epoch long, true_total long, dt timestamp_ntz")
    got = {r.epoch: (r.true_epoch, r.true_total) for r in R.asof_truth(axis, totals, bucket_seconds=100).collect()}
    assert got == {100: (None, None), 200: (200, 7), 250: (200, 7), 400: (390, 9)}
    empty = totals.limit(0)
    assert all(r.true_epoch is None for r in R.asof_truth(axis, empty).collect())


def test_dense_scaffold_short_spans(spark):
    def axis(epochs):
        rows = [(i, None, 0, 1, e, True, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i, e in enumerate(epochs)]
        return sorted((r.epoch, r.idx) for r in R.dense_scaffold(spark.createDataFrame(rows, EST), 900).collect())
    assert axis([0, 900]) == []
    assert axis([0, 1800]) == [(900, 1)]
    assert axis([0, 2000, 500]) == [(900, 1)]
    assert axis([]) == []
    assert len(axis([0, 900 * 10000])) == 9999


def test_means_are_null_when_any_input_is_null(spark):
    rows = [(1, None, 0, 1, 900, True, 2.0, None, 4.0, 0.0, 0.0, 1.0),
            (2, None, 0, 1, 900, True, 4.0, 1.0, 6.0, 0.0, 0.0, 1.0),
            (3, None, 0, 2, 900, False, 9.0, 9.0, 9.0, 0.0, 0.0, 1.0)]
    sample = spark.createDataFrame(rows, EST)
    got = R.peer_epoch_means(sample).collect()
    assert [(r.peer, r.mean_state, r.mean_avg, r.mean_sum, r.rows) for r in got] == [(1, 3.0, None, 5.0, 2)]
    base = R.average_baseline(sample).first()
    assert (base.rows, base.mean_state) == (2, 3.0)


def test_estimate_tail_range_spans_all_networks(spark):
    rows = [(i, None, i % 2, 1, 900 * i, True, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(1, 11)]
    est = spark.createDataFrame(rows, EST)
    assert sorted(r.seq_id for r in R.estimate_tail(est, 0, 4).collect()) == [8, 10]
    assert sorted(r.seq_id for r in R.estimate_tail(est, 1, -1).collect()) == [1, 3, 5, 7, 9]
    assert sorted(r.seq_id for r in R.estimate_tail_as_of(est, 0, 2, 900 * 4).collect()) == [4, 6, 8, 10]
    assert R.estimate_tail_as_of(est, 0, 2, 0).count() == 0


def test_report_tables_are_replaced_on_refresh(spark, scratch, sf001):
    from newsflow.plans import reconcile as RP
    from newsflow.sinks.tables import read_current
    root = os.path.join(scratch, "plot")
    first = RP.plot_table(spark, sf001, out_dir=root)
    newest, rows_first = first.agg(F.max("epoch"), F.count(F.lit(1))).first()
    second = RP.plot_table(spark, sf001, out_dir=root, days=1, as_of_epoch=newest).count()
    assert 0 < second <= rows_first
    assert read_current(spark, root).count() == second
    assert sorted(d for d in os.listdir(root) if d.startswith("version=")) == ["version=00000001", "version=00000002"]
    series_root = os.path.join(scratch, "series")
    RP.comparison_series(spark, sf001, out_dir=series_root)
    RP.comparison_series(spark, sf001, out_dir=series_root)
    assert read_current(spark, series_root).count() == RP.comparison_series(spark, sf001).count()


def test_history_window_keeps_whole_days(spark):
    import datetime as dt
    from newsflow.operators import profiles as P
    from newsflow.sources.tables import PEER_ESTIMATES
    # Made-up estimate rows around the window's edges, one without a time.
    times = [dt.datetime(2024, 3, 3, 23, 59, 59), dt.datetime(2024, 3, 4, 0, 0), dt.datetime(2024, 3, 5, 23, 59, 59, 999999),
             dt.datetime(2024, 3, 6, 0, 0), None]
    rows = [(i, t, 0, 1, 1000 - i, True, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i, t in enumerate(times)]
    est = spark.createDataFrame(rows, PEER_ESTIMATES)
    got = [r.seq_id for r in P.history_window(est, "2024-03-04 18:00:00", dt.date(2024, 3, 5)).collect()]
    assert got == [2, 1]
