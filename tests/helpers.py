"""Shared helpers for the tests: DuckDB views over a table folder and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

DUMP_TABLES = ("name_basics", "title_basics", "title_ratings", "title_principals", "person_vectors")


def data_dir(scale: str) -> str:
    """The folder holding the tables of one scale, e.g. ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for table in DUMP_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb_connection(folder)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _normal(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v, digits) for v in value)
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return int(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _normal(value.item(), digits)
    return value


def rows_of(frame, columns: list[str] | None = None, digits: int = 6) -> Counter:
    """A multiset of normalised row tuples from a Spark DataFrame, pandas frame or list of Rows."""
    if hasattr(frame, "toPandas"):
        frame = frame.toPandas()
    if isinstance(frame, pd.DataFrame):
        cols = columns or list(frame.columns)
        records = frame[cols].itertuples(index=False, name=None)
    else:
        cols = columns
        records = [tuple(r[c] for c in cols) if cols else tuple(r) for r in frame]
    return Counter(tuple(_normal(v, digits) for v in rec) for rec in records)


def assert_same_rows(actual, expected, columns: list[str] | None = None, digits: int = 6) -> None:
    """Assert two tables hold the same multiset of rows after rounding doubles to ``digits`` places."""
    a = rows_of(actual, columns, digits)
    e = rows_of(expected, columns, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
