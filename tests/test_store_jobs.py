"""Stored outputs: event appends that resume, routed checks, cache refresh, replay stream."""

import os

from pyspark.sql import functions as F

from newsflow.operators import feed as FD
from newsflow.operators import health as H
from newsflow.plans import activity as AC
from newsflow.plans import events as EV
from newsflow.plans import health as HP
from newsflow.plans import ingest as I
from newsflow.plans import quantize as QP
from newsflow.plans import store as ST
from newsflow.sinks.tables import read_current
from newsflow.sources.messages import parse_update_messages
from newsflow.sources.tables import read_table
from newsflow.streaming import quantize as SQ
from newsflow.streaming import replays as RP
from tests.test_streaming import _landing_file


def test_incremental_fetch_resumes_from_stored_maximum(spark, scratch, sf001):
    root = os.path.join(scratch, "events")
    all_rows = EV.event_incremental(spark, sf001).count()
    first = EV.store_incremental_events(spark, sf001, root, lb=None).count()
    assert first == all_rows
    assert EV.store_incremental_events(spark, sf001, root).count() == 0
    stored = read_current(spark, root)
    assert stored.count() == all_rows
    assert stored.agg(F.min("seq_id"), F.max("seq_id")).first() == (1, all_rows)


def test_backfill_commits_in_date_ranges(spark, scratch, sf001):
    root = os.path.join(scratch, "backfill")
    lo, hi = read_table(spark, sf001, "event_records").agg(F.min("sqldate"), F.max("sqldate")).first()
    EV.store_backfill_events(spark, sf001, root, lo, hi, dates_per_commit=30)
    EV.store_backfill_events(spark, sf001, root, lo, hi, dates_per_commit=30)
    want = EV.event_backfill(spark, sf001, lo, hi)
    got = read_current(spark, root)
    assert got.count() == want.count()
    assert sorted(map(tuple, got.drop("seq_id").collect())) == sorted(map(tuple, want.collect()))


def test_replay_stream_equals_batch_policy(spark, scratch, sf001):
    messages = read_table(spark, sf001, "update_messages")
    lo, hi = messages.agg(F.min("received_ts"), F.max("received_ts")).first()
    mid = lo + (hi - lo) / 2
    landing = os.path.join(scratch, "landing")
    for i, part in enumerate([messages.where(F.col("received_ts") < mid), messages.where(F.col("received_ts") >= mid)]):
        _landing_file(spark, part.collect(), "received_ts timestamp_ntz, message string", landing, f"m{i}",
                      1_700_000_000 + i)
        RP.start_replay_policy(spark, SQ.read_messages(spark, landing, 1), os.path.join(scratch, "kept"),
                               os.path.join(scratch, "dropped"), os.path.join(scratch, "ckpt")).awaitTermination()
    parsed = parse_update_messages(messages, keep_text=True)
    want = sorted(map(tuple, FD.drop_replays(parsed).collect()))
    got = sorted(map(tuple, read_current(spark, os.path.join(scratch, "kept")).select(*RP.KEPT).collect()))
    assert got == want
    want_drops = {r.drop_reason: r.messages for r in FD.dropped_by_reason(parsed).collect()}
    got_drops = {r.drop_reason: r.messages for r in RP.dropped_counts(spark, os.path.join(scratch, "dropped")).collect()}
    assert got_drops == want_drops


def test_replay_stream_counts_copies_across_batches(spark, scratch):
    import datetime as dt
    # Made-up wire log in two arrival batches: key A kept in the first and copied on time in
    # the second (twice, exact copies); key B kept in the first and copied in the second after
    # its deadline (older than the stored keys the second batch looks up); key C with a record
    # id that names no slot.
    def msg(peer, rid, count):
        return (f"{{'dt': '2024-03-04 00:15:00', 'peer': {peer}, 'gkgrecordid': '{rid}', "
                f"'sqldate': 20240304, 'ActionGeo_CountryCode': 'FR', 'EventCount': {count}}}")
    t = dt.datetime(2024, 3, 4, 0, 16)
    first = [(t, msg(1, "20240304000000-1", 4)), (dt.datetime(2024, 3, 3, 23, 46), msg(2, "20240303233000-2", 5))]
    second = [(t + dt.timedelta(minutes=2), msg(1, "20240304000000-1", 4))] * 2 + \
             [(t + dt.timedelta(hours=2), msg(2, "20240303233000-2", 5)),
              (t + dt.timedelta(hours=2), msg(3, "late-id-3", 1))]
    landing = os.path.join(scratch, "landing")
    kept, dropped = os.path.join(scratch, "kept"), os.path.join(scratch, "dropped")
    for i, rows in enumerate([first, second]):
        _landing_file(spark, rows, "received_ts timestamp_ntz, message string", landing, f"m{i}", 1_700_000_000 + i)
        RP.start_replay_policy(spark, SQ.read_messages(spark, landing, 1), kept, dropped,
                               os.path.join(scratch, "ckpt")).awaitTermination()
    everything = spark.createDataFrame(first + second, "received_ts timestamp_ntz, message string")
    parsed = parse_update_messages(everything, keep_text=True)
    assert sorted(map(tuple, read_current(spark, kept).select(*RP.KEPT).collect())) == \
        sorted(map(tuple, FD.drop_replays(parsed).collect()))
    got = {r.drop_reason: r.messages for r in RP.dropped_counts(spark, dropped).collect()}
    assert got == {r.drop_reason: r.messages for r in FD.dropped_by_reason(parsed).collect()}
    assert got == {"duplicate": 2, "late": 2}
    assert read_current(spark, kept).count() == 2


def test_jobs_add_nothing_when_run_again(spark, scratch, sf001):
    jobs = [I.store_article_tones, I.publish_country_updates, EV.publish_event_updates, HP.route_monitoring, QP.quarantine_messages,
            HP.deduplicate_stored_counts, EV.purge_events]
    for job in jobs:
        root = os.path.join(scratch, job.__name__)
        first = job(spark, sf001, root=root)
        want = sorted(map(str, first.collect()))
        assert want and first.columns == job(spark, sf001, root=root).columns
        assert sorted(map(str, read_current(spark, root).select(first.columns).collect())) == want, job.__name__


def test_outages_of_hand_written_checks(spark):
    # made-up checks: failing from the start, ok, late by an hour exactly, then stale, then failing until the end
    rows = [("00:10", "error", 1), ("00:20", "ok", 2), ("01:20", "ok", 3), ("03:00", "error", 4), ("03:30", "ok", 5), ("03:40", "ok", 6),
            ("03:40", "error", 7), ("04:00", "warning", 8)]
    checks = spark.createDataFrame([("m", f"2024-03-04 {t}:00", s, i) for t, s, i in rows],
                                   "monitor_name string, dt string, status string, seq_id long").withColumn("dt", F.col("dt").cast("timestamp_ntz"))
    got = [(r.down_from.strftime("%H:%M"), r.up_again and r.up_again.strftime("%H:%M"), r.down_seconds)
           for r in H.outages(checks).orderBy("down_from").collect()]
    assert got == [("00:10", "00:20", 600), ("02:20", "03:30", 4200), ("03:40", None, 1200)]


def test_measurement_stores_counts_and_rejected_lines_once(spark, scratch, sf001):
    root = os.path.join(scratch, "activity")
    first = sorted(map(str, AC.measure_news_activity(spark, sf001, root=root).collect()))
    sizes = [read_current(spark, f"{root}/{t}").count() for t in ("counts", "rejected")]
    assert first == sorted(map(str, AC.measure_news_activity(spark, sf001, root=root).collect()))
    assert min(sizes) > 0 and sizes == [read_current(spark, f"{root}/{t}").count() for t in ("counts", "rejected")]


def test_counts_and_rejected_lines_are_stored_once(spark, scratch, sf0001):
    want = sorted(map(tuple, I.country_batch_counts(spark, sf0001).collect()))
    for _ in range(2):
        assert sorted(map(tuple, ST.store_country_counts(spark, sf0001, root=scratch).collect())) == want
    stored = read_current(spark, f"{scratch}/counts")
    assert stored.agg(F.min("seq_id"), F.max("seq_id"), F.count_distinct("seq_id")).first() == (1, len(want), len(want))
    rejected = I.classify_lines(spark, sf0001).where("status = 'rejected'").select("file", "line_no", "reason", "value")
    assert sorted(map(tuple, read_current(spark, f"{scratch}/rejected").select(rejected.columns).collect())) == sorted(map(tuple, rejected.collect()))


def test_event_jobs_store_and_announce(spark, scratch, sf0001):
    events, feed = os.path.join(scratch, "events"), os.path.join(scratch, "feed")
    want = EV.event_incremental(spark, sf0001).count()
    assert ST.fetch_new_events(spark, sf0001, root=events).count() == want
    assert ST.fetch_new_events(spark, sf0001, root=events).count() == 0
    ids = [r.globaleventid for r in ST.backfill_events(spark, sf0001, root=events).collect()]
    assert ids == sorted(ids) and len(ids) == want == read_current(spark, events).count()
    for _ in range(2):
        latest = ST.announce_latest_events(spark, sf0001, root=feed)
        assert latest.count() == read_current(spark, feed).count() > 0
