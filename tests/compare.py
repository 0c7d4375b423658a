"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "store_objects",
    "uri_records",
    "text_records",
    "document_records",
    "offloaded_records",
    "term_frequency_records",
    "search_index",
    "documents",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
            out.append(("f", round(v[1], 6)))
        else:
            out.append(repr(v))
    return tuple(repr(x) for x in out)


def _close(a, b):
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f" and isinstance(b, tuple) and len(b) == 2 and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    gs = sorted(got, key=_key)
    ws = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(gs, ws) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
