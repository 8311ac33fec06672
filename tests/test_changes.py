"""Extract changes: new, gone and changed line identities between two extracts."""

from __future__ import annotations

import datetime

import pytest

from payledger.operators import changes
from payledger.operators.changes import extract_changes, previous_extract
from tests.helpers import ledger_rows

OLD, NEW = "AP_Analysis_Report_20250818_060000.csv", "AP_Analysis_Report_20250825_060000.csv"


def _line(source, num, amount, memo="m"):
    return {"source_file": source, "Num": num, "Amount": amount, "Memo": memo, "Name": "Acme"}


def test_statuses(spark):
    rows = [
        _line(OLD, "same", "10"), _line(NEW, "same", "$10.00"),          # unchanged: same total
        _line(OLD, "amt", "10"), _line(NEW, "amt", "(10)"),               # changed amount
        _line(OLD, "twice", "5"), _line(NEW, "twice", "5"), _line(NEW, "twice", "0"),  # extra line
        _line(OLD, "gone", "1"),
        _line(NEW, "new", "tbd"),
        _line(OLD, None, "2", memo=None), _line(NEW, None, "2", memo=None),  # nulls match nulls
        _line("other.csv", "new", "3"),
    ]
    got = {(r.Num, r.status, r.old_lines, r.new_lines) for r in extract_changes(ledger_rows(spark, rows), OLD, NEW).collect()}
    assert got == {("amt", "changed", 1, 1), ("twice", "changed", 1, 2), ("gone", "gone", 1, 0), ("new", "new", 0, 1)}


def test_previous_is_last_week(spark):
    ts = datetime.datetime(2025, 8, 25)
    listing = spark.createDataFrame(
        [(NEW, False, 10, ts), ("AP_Analysis_Report_20250825_055959.csv", False, 10, ts), (OLD, False, 10, ts),
         ("AP_Analysis_Report_20250811_060000.csv", False, 0, ts)],
        "path string, is_dir boolean, size_bytes bigint, modified_at timestamp",
    )
    assert previous_extract(listing, NEW) == OLD
    with pytest.raises(FileNotFoundError):
        previous_extract(listing, "AP_Analysis_Report_20250811_060000.csv")


def test_lines_before_the_older_extract_are_not_new(spark):
    rows = [
        _line(OLD, "a", "1") | {"Date": "8/1/2025"}, _line(NEW, "a", "1") | {"Date": "8/1/2025"},
        _line(NEW, "long ago", "1") | {"Date": "7/31/2025"}, _line(NEW, "late", "1") | {"Date": "8/1/2025"},
        _line(NEW, "unreadable", "1") | {"Date": "soon"},
    ]
    got = {r.Num: r.status for r in extract_changes(ledger_rows(spark, rows), OLD, NEW).collect()}
    assert got == {"long ago": "earlier", "late": "new", "unreadable": "new"}


def test_more_lines_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(changes, "LINES_PER_TASK", 10)
    rows = [_line(source, f"{n}", "1") for n in range(45) for source in (OLD, NEW)] + [_line(NEW, "44", "1"), _line(NEW, "x", "1")]
    got = extract_changes(ledger_rows(spark, rows), OLD, NEW)
    assert {(r.Num, r.status) for r in got.collect()} == {("44", "changed"), ("x", "new")}
    assert got.rdd.getNumPartitions() == 10
