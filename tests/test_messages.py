"""Messages written by hand for these tests: readable forms, and every reason to set one aside."""

import datetime
import math

import pytest

from newsflow.sources.messages import parse_update_messages, rejected_messages

AT = datetime.datetime(2024, 3, 4)
GOOD = {
    "{'peer': 3, 'sqldate': '20240304', 'EventCount': 7}": (3, 20240304, None, 7, "count"),
    "  {'peer': '3', 'AvgTone': nan, 'EventCount': 0, }\n": (3, None, math.nan, 0, "tone"),
    "{'peer': 4, 'AvgTone': None, 'dt': None}": (4, None, None, None, "tone"),
    "{'peer': 4, 'AvgTone': -1.5e0, 'note': 'it\\'s {odd}, \\'peer\\': 9'}": (4, None, -1.5, None, "tone"),
    "{'peer': 1, 'peer': 2}": (2, None, None, None, "tone"),
}
BAD = {
    "{'peer': 3} and more": "text",
    "{'peer': 3}{'peer': 4}": "text",
    "{'peer': 3, 'dt': '2024-": "text",
    " ": "text",
    "{ }": "peer",
    "{'peer': None}": "peer",
    "{'peer': 'x', 'sqldate': 'y'}": "peer",
    "{'peer': 3, 'dt': '2024-13-45 00:00:00'}": "value",
    "{'peer': 3, 'AvgTone': '1.5d'}": "value",
    "{'peer': 3, 'EventCount': 1.5}": "value",
}


@pytest.fixture(scope="module")
def messages(spark):
    texts = [*GOOD, *BAD, "", "{}", "{'peer': 3, 'note': '" + "long " * 100_000 + "'}"]
    return spark.createDataFrame([(AT, t) for t in texts], "received_ts timestamp_ntz, message string")


def test_readable_messages(messages):
    rows = {r.message: (r.peer, r.sqldate, r.tone, r.event_count, r.kind) for r in parse_update_messages(messages, keep_text=True).collect()}
    assert len(rows) == len(GOOD) + 1
    for text, want in GOOD.items():
        assert all(a == b or (a != a and b != b) for a, b in zip(rows[text], want)), (text, rows[text])


def test_unreadable_messages_keep_their_text_and_reason(messages):
    assert {r.message: r.reason for r in rejected_messages(messages).collect()} == BAD
