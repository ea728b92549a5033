"""Line verdicts, extraction and per-file counts on small hand-built lines."""

import datetime as dt
from newsflow.operators import ingest as I

PEERS = [("AU", 1), ("FR", 9), ("UK", 28)]
T0 = dt.datetime(2024, 3, 4, 0, 16, 0)
T1 = dt.datetime(2024, 3, 4, 1, 0, 0)


def line(record_id="20240304000000-1", source="src.example", url="https://src.example/a",
         locations="1#Paris, FR#FR#FR11#1#0#0#1#1", tones="-2.5,1,2,3,4,5,6", fields=27):
    # Made-up article line: only fields 0, 3, 4, 10 and 15 carry meaning.
    parts = [""] * fields
    values = {0: record_id, 3: source, 4: url, 10: locations, 15: tones}
    for i, v in values.items():
        if i < fields:
            parts[i] = v
    return "\t".join(parts)


def frame(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, landed_ts timestamp_ntz, value string")


def peers(spark):
    return spark.createDataFrame(PEERS, "country string, peer int")


F1 = "20240304000000.s00.articles.csv"
F2 = "20240304001500.s00.articles.csv"

CASES = [
    (1, line(), "kept"),
    (2, line(locations="1#Par\ufffdis, FR#FR"), "decode"),
    (3, line(fields=26), "fields"),
    (4, line(fields=28), "fields"),
    (5, line(record_id="20240304000000-T7"), "id"),
    (6, line(tones="1,2,3,4,5,6"), "tone"),
    (7, line(tones="n/a,1,2,3,4,5,6"), "tone"),
    (8, line(locations=""), "location"),
    (9, line(locations="1#Paris, FR"), "location"),
    (10, line(locations="X#Paris, FR#FR"), "type"),
    (11, line(locations="0#Paris, FR#FR"), "filtered_type"),
    (12, line(locations="1#x#fr"), "filtered_country"),
    (13, line(locations="1#x# FR"), "filtered_country"),
    (14, line(locations="2#x#US;1#y#FR"), "filtered_country"),
    (15, line(record_id="20240303234500-9", locations="4#x#UK"), "kept"),
    (16, line(record_id="20240304000000-2913", locations="3#x#FR", tones="4.5,0,0,0,0,0,0"), "kept"),
    (17, line(record_id="20240304000000-92", locations="1#x#FR#more;5#y#AU", tones="1e1,0,0,0,0,0,0"), "kept"),
]


def test_verdicts_follow_check_order(spark):
    rows = [(F1, n, T0, v) for n, v, _ in CASES]
    got = {r.line_no: (r.status, r.reason) for r in I.classify_lines(frame(spark, rows), peers(spark)).collect()}
    for n, _, want in CASES:
        status = "kept" if want == "kept" else ("filtered" if want.startswith("filtered") else "rejected")
        assert got[n] == (status, None if want == "kept" else want), n


def test_copies_and_relanding_count_once(spark):
    rows = [(F1, n, T0, v) for n, v, _ in CASES]
    rows += [(F1, 1, T0, CASES[0][1])]                      # a copy within the landing
    rows += [(F1, n, T1, v) for n, v, _ in CASES]           # the whole file landed again later
    rows += [(F1, 99, T1, line(record_id="20240304000000-99"))]  # only in the later landing
    lines = frame(spark, rows)
    v = I.classify_lines(lines, peers(spark))
    assert v.count() == len(CASES)
    report = I.parse_report(I.verdicts(lines, peers(spark))).first()
    assert report.lines == report.rejected + report.filtered + report.kept == len(CASES)
    assert report.kept == 4 and report.filtered == 4
    assert report.warnings == 5 and report.missing_locations == 2


def _brute_counts(rows):
    """Per (file, country): count, sqldate of the first kept line, id of the last (file order)."""
    out = {}
    for file, n, _, value in sorted(rows, key=lambda r: (r[0], r[1])):
        p = value.split("\t")
        country = p[10].split(";")[0].split("#")[2]
        key = (file, country)
        cnt, first, _ = out.get(key, (0, int(p[0][:8]), None))
        out[key] = (cnt + 1, first, p[0])
    return out


def test_strict_mode_fails_on_rejected_line(spark):
    import pytest
    rows = [(F1, 1, T0, line()), (F1, 2, T0, line(fields=20))]
    with pytest.raises(Exception):
        I.classify_lines(frame(spark, rows), peers(spark), strict=True).collect()


def test_cap_lines_keeps_rejected_lines(spark):
    rows = [(F1, n, T0, v) for n, v, _ in CASES]
    capped = I.cap_lines(frame(spark, rows), n=3).collect()
    assert sorted(r.line_no for r in capped) == [1, 2, 3]


def test_file_landings_delay_rounds_down(spark):
    rows = [(F1, 1, dt.datetime(2024, 3, 4, 0, 14, 59, 500000), "x"),
            (F1, 1, dt.datetime(2024, 3, 4, 0, 20, 1), "x"),
            (F2, 1, dt.datetime(2024, 3, 4, 0, 34, 1), "x"), (F2, 2, dt.datetime(2024, 3, 4, 0, 34, 1), "x")]
    got = {r.file: r for r in I.file_landings(frame(spark, rows)).collect()}
    assert got[F1].landings == 2 and got[F1].delay_seconds == -1 and not got[F1].late and got[F1].lines == 1
    assert got[F2].delay_seconds == 241 and got[F2].late and got[F2].lines == 2
