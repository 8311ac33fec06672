"""Helpers for tests: building small ledgers and comparing with DuckDB."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb

LEDGER_SCHEMA = (
    "source_file string, Type string, Date string, Num string, Name string, Memo string, "
    "Account string, Amount string, merchType string, Category string, Location string"
)


def ledger_rows(spark, rows, source_file="AP_Analysis_Report_20250825_060000.csv"):
    """A ledger from dicts; missing columns are null."""
    cols = ["Type", "Date", "Num", "Name", "Memo", "Account", "Amount", "merchType", "Category", "Location"]
    data = [tuple([r.get("source_file", source_file)] + [r.get(c) for c in cols]) for r in rows]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def duckdb_over(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(str(folder), "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_as_sql(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    got, want = as_multiset(df.collect()), as_multiset(rel.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
