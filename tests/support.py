"""Helpers shared by the tests: DuckDB views over the test tables, row normalisation."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
