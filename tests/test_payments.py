"""Reports on payments against plain-Python versions. All ledger lines here are made up for the tests."""

from __future__ import annotations

import datetime
import random
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, median

import pytest

from payledger.config import NULL_TOKENS
from payledger.operators.payments import double_payments, payment_forecast, unusual_payments
from payledger.operators.settlement import payable_aging, payment_timing
from tests.helpers import ledger_rows

FIRST = datetime.date(2024, 6, 1)
PAID = {"Account": "21110 Trade", "Type": "Bill Payment", "merchType": "Merch", "Category": "Home Services"}
NAMES = ["Acme", "ACME ", "acme", "Élan", "Élan", "Bolt", "NA", None, "Solo"]


def lines(rng, count, names=NAMES):
    for _ in range(count):
        day = FIRST + datetime.timedelta(days=rng.randrange(450))
        amount = rng.choice(["-100.00", "-100", "250.5", "-31.07", "0", "tbd", f"{rng.randrange(-90_000, 9_000)}.{rng.randrange(10)}"])
        yield PAID | {
            "Name": rng.choice(names), "Num": rng.choice(["P1", "P2", "P3", None, "N/A", f"P{rng.randrange(50)}"]), "Amount": amount,
            "Date": rng.choice([day.isoformat(), f"{day.month}/{day.day}/{day.year}", "soon" if rng.random() < 0.1 else day.isoformat()])}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = list(lines(rng, 1500))
    return found + found[:100] + [PAID | {"Name": "Solo", "Num": "X", "Amount": "-9", "Type": "Check"}]


def day_of(row):
    text = row.get("Date") or ""
    if "/" in text:
        month, day, year = map(int, text.split("/"))
        return datetime.date(year, month, day)
    return datetime.date.fromisoformat(text) if text[:1].isdigit() else None


def amount_of(row):
    return None if row["Amount"] == "tbd" else Decimal(row["Amount"])


def person(name):
    return unicodedata.normalize("NFC", name.strip()).casefold()


def payments(rows):
    return [r for r in rows if r["Type"] == "Bill Payment" and r["Name"] not in (None, *NULL_TOKENS) and amount_of(r)]


def test_double_payments(spark, rows):
    groups = defaultdict(list)
    for r in payments(rows):
        if day_of(r) and r["Num"] not in (None, *NULL_TOKENS):
            groups[person(r["Name"]), amount_of(r)].append((day_of(r), r["Num"], r["Name"]))
    expected = Counter()
    for (_, amount), found in groups.items():
        runs = []
        for line in sorted(found):
            if runs and (line[0] - runs[-1][-1][0]).days <= 14:
                runs[-1].append(line)
            else:
                runs.append([line])
        for run in runs:
            numbers = sorted({n for _, n, _ in run})
            if len(numbers) > 1:
                expected[min(n for *_, n in run), amount, run[0][0], run[-1][0], tuple(numbers), len(run)] += 1
    result = double_payments(ledger_rows(spark, rows)).collect()
    assert Counter((r.vendor, r.amount, r.first_date, r.last_date, tuple(r.documents), r.line_count) for r in result) == expected
    assert len(expected) > 10


@pytest.mark.parametrize("factor", [10, Decimal("1.5")])
def test_unusual_payments(spark, rows, factor):
    sizes = defaultdict(list)
    for r in payments(rows):
        sizes[person(r["Name"])].append(abs(amount_of(r)))
    usual = {k: Decimal(median(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for k, v in sizes.items()}
    expected = Counter(
        (r["Name"], None if r["Num"] in NULL_TOKENS else r["Num"], day_of(r), amount_of(r), usual[person(r["Name"])])
        for r in payments(rows) if abs(amount_of(r)) >= factor * usual[person(r["Name"])])
    assert Counter(map(tuple, unusual_payments(ledger_rows(spark, rows), factor).collect())) == expected
    assert factor == 10 or len(expected) > 100


def test_forecast_looks_only_at_what_was_known(spark, rows):
    last = datetime.date(2025, 8, 24)
    sums = Counter()
    for r in payments(rows):
        if day_of(r) and day_of(r) <= last:
            sums[day_of(r) - datetime.timedelta(days=day_of(r).weekday())] += amount_of(r)
    out = {r.week_start: r for r in payment_forecast(ledger_rows(spark, rows), last).collect()}
    monday = last - datetime.timedelta(days=6)
    back = lambda day, weeks: day - datetime.timedelta(weeks=weeks)
    assert sorted(out) == sorted(back(monday, w) for w in range(-4, 52))
    for start, row in out.items():
        latest = monday if start > monday else back(start, 4)
        assert row.payment == (None if start > monday else sums[start])
        assert row.forecast == pytest.approx(float(mean(sums[back(latest, w)] for w in range(13))), abs=1e-6)
    with pytest.raises(ValueError):
        payment_forecast(ledger_rows(spark, rows), datetime.date(2025, 8, 23))


def settled_in_turn(rows):
    """Each settling amount pays the oldest open one, piece by piece."""
    owed, settling, pieces = defaultdict(list), defaultdict(list), Counter()
    for r in sorted(payments(rows), key=lambda r: day_of(r) or datetime.date.max):
        if day_of(r):
            (owed if amount_of(r) > 0 else settling)[r["Name"]].append([day_of(r), abs(amount_of(r))])
    for vendor, credits in settling.items():
        for day, money in credits:
            for item in owed[vendor]:
                paid = min(money, item[1])
                money, item[1] = money - paid, item[1] - paid
                if paid:
                    pieces[vendor, item[0], day] += paid
    return owed, settling, pieces


def test_payment_timing_and_aging_settle_the_oldest_first(spark):
    rng = random.Random(5)
    rows = [r | {"Amount": r["Amount"].removeprefix("-")} if rng.random() < 0.5 else r for r in lines(rng, 600, ["Acme", "acme", "Bolt", "Credit"])]
    rows = [r for r in rows if r["Name"] != "Credit" or r["Amount"].startswith("-")]
    owed, settling, pieces = settled_in_turn(rows)
    ledger = ledger_rows(spark, rows)
    timing = payment_timing(ledger).collect()
    assert {(r.vendor, r.owed_date, r.settled_date): r.amount for r in timing} == dict(pieces)
    assert all(r.days == (r.settled_date - r.owed_date).days for r in timing)
    cut_off = datetime.date(2025, 8, 24)
    aged = {r.Vendor: r for r in payable_aging(ledger, cut_off).collect()}
    assert set(aged) == {"Acme", "acme", "Bolt", "Credit"}
    for vendor, row in aged.items():
        brackets = [Decimal(0)] * 4
        for day, money in owed[vendor]:
            brackets[sum((cut_off - day).days > edge for edge in (30, 60, 90))] += money
        assert list(row)[1:6] == [*brackets, sum(brackets)]
        total = sum(amount_of(r) for r in rows if r["Name"] == vendor and day_of(r) and amount_of(r))
        assert row.open_total - row.unapplied_credit == total and 0 in (row.open_total, row.unapplied_credit)


def test_ledger_text_is_parsed_once(spark, rows):
    for report in (double_payments, unusual_payments):
        plan = report(ledger_rows(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
        assert "posting_date#" in plan and "Amount#" not in plan
