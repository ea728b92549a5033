"""Streams equal their batch jobs, also across a stop and restart on the same checkpoint."""

import datetime as dt
import os

import pytest
from newsflow.operators import quantize as Q
from newsflow.sinks.tables import read_current
from newsflow.streaming import ingest as S
from newsflow.streaming import quantize as SQ
from tests.test_ingest import PEERS, line

LINES = "file string, line_no long, landed_ts timestamp_ntz, value string"


def _landing_file(spark, rows, schema, folder, name, mtime):
    staging = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(staging, part), target)
    os.utime(target, (mtime, mtime))


@pytest.mark.parametrize("kind", ["count", "tone"])
def test_small_batch_adds_one_file_to_the_ledger(spark, scratch, kind):
    name, t = "20240304000000.s00.articles.csv", dt.datetime(2024, 3, 4, 0, 16)
    batch = spark.createDataFrame([(name, n, t, line(record_id=f"20240304000000-{n}", locations="1#x#UK"))
                                   for n in range(50)], LINES).coalesce(1)
    targets = S.IngestTargets(ledger=os.path.join(scratch, "ledger"), table=os.path.join(scratch, "parts"), kind=kind)
    S.process_batch(spark, batch, spark.createDataFrame(PEERS, "country string, peer int"), targets)
    ledger = read_current(spark, targets.ledger)
    assert ledger.count() == 50 and len(ledger.inputFiles()) == 1


@pytest.mark.parametrize("kind", ["count", "tone"])
def test_lines_of_a_batch_are_kept_once(spark, scratch, kind, monkeypatch):
    name, t = "20240304000000.s00.articles.csv", dt.datetime(2024, 3, 4, 0, 16)
    batch = spark.createDataFrame([(name, 1, t, line(record_id="20240304000000-1", locations="1#x#UK"))], LINES)
    persist, cached = type(batch).persist, []

    def noted(df, *args):
        cached.append(df.columns)
        return persist(df, *args)

    monkeypatch.setattr(type(batch), "persist", noted)
    targets = S.IngestTargets(ledger=os.path.join(scratch, "ledger"), table=os.path.join(scratch, "parts"), kind=kind)
    S.process_batch(spark, batch, spark.createDataFrame(PEERS, "country string, peer int"), targets)
    assert len([columns for columns in cached if "line_no" in columns]) == 1


def test_quantizer_stream_equals_batch_across_restart(spark, scratch):
    t0 = dt.datetime(2024, 3, 4)
    msgs = []
    for j in range(40):
        for peer, country in ((9, "FR"), (28, "UK")):
            ts = t0 + dt.timedelta(minutes=15 * j, seconds=peer)
            rid = (t0 + dt.timedelta(minutes=15 * j)).strftime("%Y%m%d%H%M%S") + f"-{j}"
            count = (j * peer) % 13 + 1
            # Made-up wire messages in the peers' dict format.
            msgs.append((ts, "{'dt': '%s', 'peer': %d, 'gkgrecordid': '%s', 'globaleventid': 0, 'sqldate': %s, "
                             "'ActionGeo_CountryCode': '%s', 'AvgTone': 0.0, 'EventCount': %d}"
                         % (ts.strftime("%Y-%m-%d %H:%M:%S"), peer, rid, rid[:8], country, count)))
    msgs.append(msgs[5])            # received twice
    msgs.append((t0, "{}"))         # empty message
    schema = "received_ts timestamp_ntz, message string"
    landing = os.path.join(scratch, "messages")
    out, ckpt = os.path.join(scratch, "states"), os.path.join(scratch, "ckpt")
    cut = [0, 30, 55, len(msgs)]
    for i in range(3):
        chunk = sorted(msgs[cut[i]:cut[i + 1]])
        _landing_file(spark, chunk, schema, landing, f"m{i}", 1_700_000_000 + i)
        SQ.start_quantizer(spark, SQ.read_messages(spark, landing, 1), out, ckpt, n=7, k=5).awaitTermination()
    got = sorted(map(tuple, spark.read.schema(SQ.OUTPUT_SCHEMA).parquet(out).collect()))
    want = sorted(map(tuple, Q.quantize_feed(spark.createDataFrame(msgs, schema), "count", 7, 5).collect()))
    assert got == want and len(got) == 2 * (40 - 6)


def test_state_changes_equal_the_batch_feed_across_restarts_in_mid_block(spark, scratch):
    t0 = dt.datetime(2024, 3, 4)
    msgs = [_count_message(t0 + dt.timedelta(minutes=15 * j, seconds=peer), peer, f"20240304{j:06d}-{j}", country, (j * peer) % 13 + 1)
            for j in range(30) for peer, country in ((9, "FR"), (28, "UK"))]
    msgs.append(msgs[-1])           # received twice
    schema = "received_ts timestamp_ntz, message string"
    landing, feed, ckpt = (os.path.join(scratch, d) for d in ("messages", "feed", "ckpt"))
    for i, (a, b) in enumerate(((0, 5), (5, 25), (25, 26), (26, len(msgs)))):   # blocks are 7 long
        _landing_file(spark, msgs[a:b], schema, landing, f"m{i}", 1_700_000_000 + i)
        SQ.start_state_changes(SQ.read_messages(spark, landing, 1), feed, ckpt, n=7, k=5).awaitTermination()
    numbered = Q.number_observations(Q.feed_observations(spark.createDataFrame(msgs, schema)), ["received_ts", "message"])
    grids = Q.block_grids(numbered, 7, 5)
    want = sorted(map(repr, Q.state_change_feed(Q.select_states(numbered, grids, 7), grids, 7).collect()))
    got = spark.read.schema(SQ.CHANGE_SCHEMA).parquet(feed).collect()
    assert sorted(map(repr, got)) == want
    for peer in (9, 28):
        mine = [r for r in got if r.peer == peer]
        assert sorted(r.seq for r in mine) == list(range(1, 24 + 4 + 1 + 1)) and sum(r.event == "start" for r in mine) == 1


COUNTS = ("seq_id long, dt timestamp_ntz, epoch long, peer int, gkgrecordid string, sqldate int, "
          "country string, event_count long")


def _count_message(ts, peer, rid, country, count):
    # Made-up wire message in the peers' dict format.
    return (ts, "{'dt': '%s', 'peer': %d, 'gkgrecordid': '%s', 'globaleventid': 0, 'sqldate': %s, "
                "'ActionGeo_CountryCode': '%s', 'AvgTone': 0.0, 'EventCount': %d}"
            % (ts.strftime("%Y-%m-%d %H:%M:%S"), peer, rid, rid[:8], country, count))


def test_warm_started_stream_equals_batch_warm_start(spark, scratch):
    n, k = 5, 4
    t0 = dt.datetime(2024, 3, 1)
    history = []
    # Peer 3 has a full sample (more than n stored rows, only the newest n by record id are
    # taken) and sends no message; peer 9 has a short sample; peer 28 has no history.
    for j, (peer, country) in enumerate([(3, "DE")] * 8 + [(9, "FR")] * 2):
        ts = t0 + dt.timedelta(minutes=15 * j)
        rid = ts.strftime("%Y%m%d%H%M%S") + f"-{j}"
        history.append((j + 1, ts, int(ts.timestamp()), peer, rid, int(rid[:8]), country, (7 * j) % 11))
    history.append((11, t0, int(t0.timestamp()), 9, "20240301000000-9", 20240301, "FR", 4))   # repeated record id
    msgs = []
    for j in range(12):
        ts = dt.datetime(2024, 3, 4) + dt.timedelta(minutes=15 * j)
        rid = ts.strftime("%Y%m%d%H%M%S") + f"-{j}"
        msgs.append(_count_message(ts, 9, rid, "FR", j % 6))
        msgs.append(_count_message(ts + dt.timedelta(seconds=3), 28, rid, "UK", (j * j) % 9))
    msgs.append(msgs[4])            # received twice
    schema = "received_ts timestamp_ntz, message string"
    stored = spark.createDataFrame(history, COUNTS)
    landing = os.path.join(scratch, "messages")
    out, ckpt, seeds = (os.path.join(scratch, d) for d in ("states", "ckpt", "seeds"))
    cut = [0, 9, 17, len(msgs)]
    for i in range(3):
        _landing_file(spark, sorted(msgs[cut[i]:cut[i + 1]]), schema, landing, f"m{i}", 1_700_000_000 + i)
        SQ.start_quantizer(spark, SQ.read_messages(spark, landing, 1), out, ckpt, n=n, k=k,
                           history=stored, seed_dir=seeds).awaitTermination()
    got = sorted(map(tuple, spark.read.schema(SQ.OUTPUT_SCHEMA).parquet(out).collect()))
    want = sorted(map(tuple, Q.warm_start_quantize(stored, spark.createDataFrame(msgs, schema), n, k).collect()))
    assert got == want
    per_peer = {p: sum(1 for r in got if r[0] == p) for p in (3, 9, 28)}
    # Peer 3 emits once, on its n-th (seeded) observation. Peer 9 has 3 seeds (two record ids
    # and a repeated one) and 10 count messages; peer 28 has 8. A zero count is a tone message.
    assert per_peer == {3: 1, 9: 3 + 10 - n + 1, 28: 8 - n + 1}
