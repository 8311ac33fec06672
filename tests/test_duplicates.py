"""Duplicate lines: the two-phase search equals grouping whole lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from payledger.operators.duplicates import duplicate_lines
from tests.helpers import as_multiset, ledger_rows

# Invented lines; nulls, empty text and near-copies included.
ROWS = [
    {"Name": "Acme", "Amount": "5", "Memo": "a"},
    {"Name": "Acme", "Amount": "5", "Memo": "a"},
    {"Name": "Acme", "Amount": "5", "Memo": "a"},
    {"Name": "Acme", "Amount": "5", "Memo": "a "},
    {"Name": None, "Amount": None},
    {"Name": None, "Amount": None},
    {"Name": "", "Amount": None},
    {"Name": "Birch", "Amount": "1"},
    {"Name": "Birch", "Amount": "1", "source_file": "other.csv"},
]


def _brute_force(df):
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def test_matches_brute_force(spark):
    df = ledger_rows(spark, ROWS)
    got = duplicate_lines(df)
    assert got.columns == df.columns + ["occurrences"]
    assert as_multiset(got.collect()) == as_multiset(_brute_force(df).collect())
    assert sorted(r.occurrences for r in got.collect()) == [2, 3]


def test_many_candidates_take_one_shuffle(spark, capsys):
    df = ledger_rows(spark, ROWS)
    got = duplicate_lines(df, broadcast_rows=0)
    got.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("hashpartitioning(") == 1
    assert as_multiset(got.collect()) == as_multiset(_brute_force(df).collect())


def test_no_duplicates(spark):
    unique = ledger_rows(spark, ROWS[3:4] + ROWS[6:8])
    assert duplicate_lines(unique).count() == 0
