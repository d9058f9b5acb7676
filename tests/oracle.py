"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("edges", "edge_lines", "follow_events", "profiles", "spam_labels", "signups", "signup_follows")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, digits: int = 9) -> None:
    expected = normalise(duck(folder).execute(sql).fetchall(), digits)
    got = normalise(spark_rows(df), digits)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    mism = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
