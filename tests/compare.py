"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["player_seasons", "actor_films", "games", "game_details", "teams", "web_events"]
JSON_COLUMNS = {"properties"}


def _num(v: float) -> float:
    if math.isnan(v) or math.isinf(v):
        return v
    return float(f"{v:.10g}")


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date, dt.datetime)):
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else _num(float(v))
    if isinstance(v, float):
        return _num(v)
    return v


def norm_json(text):
    if text is None:
        return None
    obj = json.loads(text)
    return tuple(sorted((k, norm(tuple(x) if isinstance(x, list) else x)) for k, x in obj.items()))


def rows_of(columns: list[str], rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(norm_json(v) if c in JSON_COLUMNS else norm(v) for c, v in zip(columns, r))] += 1
    return out


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{source_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """The Spark result has the SQL result's columns and exactly its rows (as a multiset)."""
    con = duck(source_dir)
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = rows_of(df.columns, df.collect())
    want = rows_of(expected_cols, rel.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
