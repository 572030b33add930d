"""Comparison helpers: a DataFrame against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from learnrank.sources.schemas import TABLE_NAMES


def normalise(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "asDict"):
        return normalise(tuple(value), places)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(normalise(v, places) for v in r) for r in df.collect()), key=sort_key)


def duckdb_rows(folder: str, sql: str, places: int = 6):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(normalise(v, places) for v in r) for r in cur.fetchall()), key=sort_key)
    return cols, rows


def equal(a, b, places: int = 6) -> bool:
    """Equal values; floats may lie on either side of a rounding border, as sums depend on their order."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1.5 * 10.0 ** -places
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(equal(x, y, places) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, folder: str, sql: str, places: int = 6):
    cols, expected = duckdb_rows(folder, sql, places)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df, places)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert equal(g, e, places), (g, e)
