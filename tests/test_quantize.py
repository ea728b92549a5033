"""The quantizer: a recorded device run, a brute-force model, numbering and the stream."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.ordering import number_rows
from newsflow.operators import quantize as Q
from newsflow.streaming.quantize import grid_levels, nearest

# A recorded warm start of one device (tone feed, n = 27, k = 9): its 27 stored tones in
# record-id text order, the grid it logged and the state it selected for the last tone.
RECORDED_TONES = [
    -2.9585798816568, -7.51708428246014, 0.384985563041386, -1.1363636363636398, -1.71073094867807,
    -7.83410138248848, -1.3496932515337399, -4.04411764705882, -8.24742268041237, -9.25925925925926,
    1.7711171662125302, 4.91935483870968, -0.9523809523809521, -7.7267637178051505, -7.590759075907591,
    0.256629597946963, -7.39795918367347, -3.0612244897959195, -6.95970695970696, 0.27624309392265195,
    3.6529680365296797, -9.13140311804009, -9.10780669144981, -8.6734693877551, 1.6091954022988502,
    -5.14469453376206, -7.9664570230608,
]
RECORDED_GRID = [
    -9.25925925925926, -7.486932497013142, -5.714605734767025, -3.9422789725209073, -2.16995221027479,
    -0.3976254480286725, 1.374701314217445, 3.1470280764635623, 4.91935483870968,
]
RECORDED_STATE = (1, -7.486932497013142)


def series_frame(spark, rows):
    return spark.createDataFrame(rows, "peer int, seq_id long, received_ts timestamp_ntz, gkgrecordid string, value double")


def test_recorded_grid_and_state(spark):
    t0 = dt.datetime(2018, 3, 27, 18, 50, 29)
    rows = [(9, i, t0, f"20180327164500-{i}", v) for i, v in enumerate(RECORDED_TONES, start=1)]
    numbered = Q.number_observations(series_frame(spark, rows), ["seq_id"], bucket=F.lit(0))
    grids = Q.block_grids(numbered, n=27).collect()
    assert [list(g.grid) for g in grids] == [RECORDED_GRID]
    out = Q.select_states(numbered, Q.block_grids(numbered, 27), 27).collect()
    assert [(r.obs, r.state_id, r.state) for r in out] == [(27, *RECORDED_STATE)]
    assert grid_levels(min(RECORDED_TONES), max(RECORDED_TONES), 9) == RECORDED_GRID


def brute_quantize(values, n, k):
    """Straightforward model of the quantizer over one peer's ordered values."""
    out, grid = [], None
    for i, v in enumerate(values, start=1):
        if i % n == 0:
            block = values[i - n:i]
            grid = grid_levels(min(block), max(block), k)
        if i >= n:
            sid, level = nearest(grid, v)
            out.append((i, i // n - 1, sid, level))
    return out


@pytest.mark.parametrize("n,k", [(1, 2), (3, 9), (5, 4), (96, 9)])
def test_matches_brute_force(spark, n, k):
    rnd = random.Random(n * 100 + k)
    t0 = dt.datetime(2024, 3, 4)
    rows, expected = [], []
    for peer, size in [(1, 250), (2, 7), (3, 0), (28, 101)]:
        values = [float(rnd.choice([rnd.randint(1, 40), 7, 7, 7])) for _ in range(size)]
        rows += [(peer, j, t0 + dt.timedelta(minutes=15 * j), f"20240304000000-{j}", v) for j, v in enumerate(values)]
        expected += [(peer, *r) for r in brute_quantize(values, n, k)]
    numbered = Q.number_observations(series_frame(spark, rows), ["seq_id"], bucket=F.floor(F.col("seq_id") / 16))
    got = Q.quantize(numbered, n, k).select("peer", "obs", "block", "state_id", "state").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_constant_block_and_ties(spark):
    assert nearest([0.0, 1.0, 2.0], 0.5) == (0, 0.0)
    assert nearest([3.0] * 9, 3.0) == (0, 3.0)
    rows = [(1, j, dt.datetime(2024, 3, 4), "x", 5.0) for j in range(4)]
    numbered = Q.number_observations(series_frame(spark, rows), ["seq_id"], bucket=F.lit(0))
    out = Q.quantize(numbered, 2, 9).collect()
    assert {(r.state_id, r.state) for r in out} == {(0, 5.0)}


def test_number_rows_spreads_a_hot_group(spark):
    df = spark.range(0, 30000).select(F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 10).alias("g"),
                                      ((F.col("id") * 7919) % 30011).alias("o"))
    n = number_rows(df, ["o"], F.floor(F.col("o") / 1000), ["g"])
    rows = n.groupBy("g").agg(F.min("idx"), F.max("idx"), F.count(F.lit(1)), F.count_distinct("idx")).collect()
    for r in rows:
        assert r[1] == 1 and r[2] == r[3] == r[4]
    ordered = n.where("g = 0").orderBy("o").select("idx").collect()
    assert [r.idx for r in ordered] == list(range(1, len(ordered) + 1))


def test_state_change_feed_positions(spark):
    rows = [(1, j, dt.datetime(2024, 3, 4), "x", float(j % 4)) for j in range(7)]
    numbered = Q.number_observations(series_frame(spark, rows), ["seq_id"], bucket=F.lit(0))
    grids = Q.block_grids(numbered, 3)
    feed = Q.state_change_feed(Q.select_states(numbered, grids, 3), grids, 3).orderBy("seq").collect()
    assert [(r.seq, r.obs, r.event) for r in feed] == [
        (1, 3, "grid"), (2, 3, "state"), (3, 3, "start"), (4, 4, "state"), (5, 5, "state"),
        (6, 6, "grid"), (7, 6, "state"), (8, 7, "state")]


def test_warm_start_sample_text_order(spark):
    schema = T.StructType.fromDDL("seq_id long, dt timestamp_ntz, epoch long, peer int, gkgrecordid string, "
                                  "sqldate int, country string, event_count long")
    ids = ["20180327164500-2348", "20180327164500-236", "20180327164500-2410", "20180327164500-2052"]
    rows = [(i, dt.datetime(2018, 3, 27), 0, 9, g, 20180327, "FR", i) for i, g in enumerate(ids)]
    sample = Q.warm_start_sample(spark.createDataFrame(rows, schema), n=3).orderBy("pos").collect()
    assert [r.gkgrecordid for r in sample] == ["20180327164500-2348", "20180327164500-236", "20180327164500-2410"]


def test_stored_tones_follow_sequence_ids(spark):
    rng = random.Random(7)
    rows = []
    for peer in (3, 9):
        for s in range(1, 41):
            tone = rng.choice([float("nan"), -2.5, 0.0, 1.25]) if s % 9 == 0 else rng.uniform(-10, 10)
            rows.append((s * 10 + peer, dt.datetime(2024, 3, 4), peer, f"20240304000000-{s}", 20240304, "FR", tone))
    rng.shuffle(rows)
    tones = spark.createDataFrame(
        rows, "seq_id long, dt timestamp_ntz, peer int, gkgrecordid string, sqldate int, country string, tone double")
    got = sorted((r.peer, r.obs, r.block, r.state_id, r.state)
                 for r in Q.quantize_stored(tones, n=6, k=5, value="tone").collect())
    want = []
    for peer in (3, 9):
        series = [t for s, _, p, _, _, _, t in sorted(rows) if p == peer and t == t]
        want += [(peer, *r) for r in brute_quantize(series, 6, 5)]
    assert got == sorted(want)


def test_replay_policy_with_a_hot_key_matches_brute_force(spark):
    # Made-up wire log: one update replayed 600 times (exact copies, later copies and late
    # ones), a few ordinary updates, one without a slot and one received late.
    from newsflow.operators.feed import drop_replays, dropped_by_reason
    from newsflow.sources.messages import parse_update_messages

    def msg(peer, rid, count, tag=""):
        return (f"{{'dt': '2024-03-04 00:15:00', 'peer': {peer}, 'gkgrecordid': '{rid}', "
                f"'sqldate': 20240304, 'ActionGeo_CountryCode': 'FR', 'EventCount': {count}}}{tag}")

    base = dt.datetime(2024, 3, 4, 0, 16, 0)
    rows = []
    for i in range(600):
        rows.append((base + dt.timedelta(seconds=i % 7), msg(9, "20240304000000-1", 5, " " * (i % 3))))
    rows += [(base + dt.timedelta(hours=1), msg(9, "20240304000000-1", 5))]          # late copy
    rows += [(base, msg(p, f"20240304001500-{p}", p)) for p in range(1, 5)]
    rows += [(base, msg(5, "nodate-5", 3)), (base + dt.timedelta(hours=3), msg(6, "20240304000000-6", 2))]
    parsed = parse_update_messages(spark.createDataFrame(rows, "received_ts timestamp_ntz, message string"),
                                   keep_text=True)
    local = parsed.collect()

    def deadline(rid):
        try:
            return dt.datetime.strptime(rid[:14], "%Y%m%d%H%M%S") + dt.timedelta(seconds=900 + 240)
        except ValueError:
            return None

    groups = {}
    for r in local:
        groups.setdefault((r.peer, r.gkgrecordid, r.kind), []).append(r)
    kept, late, dup = [], 0, 0
    for key, copies in groups.items():
        copies.sort(key=lambda r: (r.received_ts, r.message))
        limit = deadline(key[1])
        for j, r in enumerate(copies):
            if limit is None or r.received_ts > limit:
                late += 1
            elif j > 0:
                dup += 1
            else:
                kept.append((r.received_ts, r.peer, r.gkgrecordid, r.event_count))
    got = sorted((r.received_ts, r.peer, r.gkgrecordid, r.event_count) for r in drop_replays(parsed).collect())
    assert got == sorted(kept)
    drops = {r.drop_reason: r.messages for r in dropped_by_reason(parsed).collect()}
    assert drops == {"late": late, "duplicate": dup}
    assert dup == 599 and late == 3
