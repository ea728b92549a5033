"""The prefix trie against a plain dictionary of prefixes."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import prefixes


def trie(convs):
    """Nodes of ``convs`` (id to a tuple of turns), each measure by its definition."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    kids = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members} if len(members) < 3000 else children(members)

    def leaves(p):
        return sum(map(leaves, kids[p])) if kids[p] else 1

    def saved(p):
        return (len(members[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(map(saved, kids[p]))

    out = []
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p))
        out.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(kids[p]), leaves(p), saved(p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def children(members):
    out = {p: [] for p in members}
    for p in members:
        if p:
            out[p[:-1]].append(p)
    return out


def made_up_turns():
    """Turns from a few short texts, so that prefixes branch often; some conversations are copies, one is long."""
    rng = random.Random(2)
    rows = []
    for c in range(600):
        rows += [(c, t, rng.choice(["user", None]), rng.choice(["", "a", "bb", None])) for t in range(rng.randrange(1, 8))]
    rows += [(c, t, "user", "same") for c in range(700, 900) for t in range(4)]
    return rows + [(1000, t, "user", "long") for t in range(300)] + [(1001, t, "user", "long") for t in range(250)] + [(None, 1, "user", "x"), (5, None, "user", "first")]


@pytest.fixture(scope="module")
def made(spark):
    return spark.createDataFrame(made_up_turns(), "conv_id long, turn int, role string, text string").withColumn("key", F.lit("clash")).cache()


def sequences(rows):
    convs = {}
    for c, t, role, text in sorted(((r[0], r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] is not None)):
        convs.setdefault(c, []).append((role, text))
    return {c: tuple(v) for c, v in convs.items()}


@pytest.mark.parametrize("size", [prefixes.RANGE, 7])
def test_trie_equals_a_dictionary_of_prefixes(made, size, monkeypatch):
    monkeypatch.setattr(prefixes, "RANGE", size)  # small ranges: most nodes cross borders
    found = prefixes.prefix_trie(prefixes.conversation_keys(made)).collect()
    assert sorted(map(tuple, found), key=repr) == trie(sequences(made_up_turns()))


def test_branches_of_all_conversations(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet")
    made_up = [(100, 1, "user", "b"), (100, 2, "user", "c"), (101, 1, "user", "x"), (101, 2, "user", "y"), (999, 1, "user", "no base"), (998, 1, "user", "no base")]
    turns = spark.read.parquet(path).unionByName(spark.createDataFrame(made_up, "conv_id long, turn long, role string, text string"))
    own = sequences([(r["conv_id"], r["turn"], r["role"], r["text"]) for r in turns.collect()])
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    rebuilt = {c: own.get(c - c % 100, ())[:taken[c]] + own[c][taken[c]:] for c in own}
    assert () in rebuilt.values()
    found = prefixes.prefix_trie(prefixes.branch(prefixes.conversation_keys(turns))).collect()
    assert sorted(map(tuple, found), key=repr) == trie(rebuilt)


def test_range_minimum():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 5, 50)
    table = prefixes.RangeMinimum(x)
    for i in range(50):
        for least in range(6):
            right = next((k for k in range(50 - i) if x[i + k] < least), 50 - i)
            left = next((k for k in range(i + 1) if x[i - k] < least), i + 1)
            assert table.reach(np.array([i]), np.array([least]), 1) == right
            assert table.reach(np.array([i]), np.array([least]), -1) == left
        assert all(table.lowest(np.array([i]), np.array([j])) == x[i:j + 1].min() for j in range(i, 50))


def test_empty_table(spark, made):
    assert prefixes.prefix_trie(prefixes.conversation_keys(made.limit(0))).count() == 0
