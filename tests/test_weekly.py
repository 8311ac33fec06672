"""The weekly sheet: week labels, roll-forward, long form and the fiscal calendar."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from payledger.operators.calendar import fiscal_calendar, fiscal_week_labels


def _sheet(spark):
    # Invented vendors and amounts.
    rows = [
        ("Acme", None, Decimal("1.5"), None, Decimal("2")),
        (None, "blank row", None, None, None),
        ("Acme", None, Decimal("3"), Decimal("4"), None),
    ]
    schema = ("Vendor string, Notes string, period_1_week_1 decimal(38,6), "
              "wk_1_total_est_period_1_week_1 decimal(38,6), period_3_week_13 decimal(38,6)")
    return spark.createDataFrame(rows, schema)


def test_fiscal_labels_and_calendar(spark):
    years = spark.createDataFrame(
        [(2023, datetime.date(2023, 1, 30), 53), (2024, datetime.date(2024, 2, 5), 52)],
        "fiscal_year int, start_date date, week_count int",
    )
    labels = {(r.fiscal_year, r.week): r for r in fiscal_week_labels(years).collect()}
    assert len(labels) == 105
    assert labels[(2023, 53)].period == 12 and labels[(2023, 53)].label == "Period 12- Week 53"
    assert labels[(2024, 5)].period == 2 and labels[(2024, 5)].week_start == datetime.date(2024, 3, 4)
    periods = [labels[(2024, w)].period for w in range(1, 53)]
    assert [periods.count(p) for p in range(1, 13)] == [4, 5, 4] * 4
    days = fiscal_calendar(years)
    assert days.count() == 7 * 105
    day = days.where(days.day == datetime.date(2024, 2, 4)).first()
    assert (day.fiscal_year, day.fiscal_week, day.fiscal_period) == (2023, 53, 12)
