"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["peer_countries", "news_lines", "news_manifest", "event_records", "update_messages",
          "country_counts", "article_tones", "peer_estimates", "monitor_checks"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _rows_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _coarse(row):
    return tuple(float(f"{v:.4g}") if isinstance(v, float) else (v is None, str(v)) for v in row)


def _close_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close_value(x, y) for x, y in zip(a, b))
    return a == b


def _close(got, expected, ordered: bool) -> bool:
    """Rows equal up to a relative 1e-6 on floats (sums of doubles depend on their order)."""
    if not ordered:
        got = sorted(got, key=lambda r: tuple(map(str, _coarse(r))))
        expected = sorted(expected, key=lambda r: tuple(map(str, _coarse(r))))
    return all(_close_value(a, b) for a, b in zip(got, expected))


def compare(df, sql: str, tables_dir: str, ordered: bool = False) -> tuple[bool, str]:
    """True when the Spark rows equal the DuckDB rows as a multiset (or list when ordered)."""
    con = duck(tables_dir)
    cols, expected = _rows_duck(con, sql)
    got = _rows_spark(df)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} sql {cols}"
    if ordered:
        same = got == expected
    else:
        same = Counter(got) == Counter(expected)
    if not same and len(got) == len(expected):
        same = _close(got, expected, ordered)
    if same:
        return True, f"{len(got)} rows"
    g, e = Counter(got), Counter(expected)
    only_g = list((g - e).elements())[:5]
    only_e = list((e - g).elements())[:5]
    return False, f"spark {len(got)} rows, sql {len(expected)} rows; spark only {only_g}; sql only {only_e}"
