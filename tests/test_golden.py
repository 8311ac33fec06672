"""The weekly report end to end on a hand-worked ledger of twenty lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from payledger.operators.filters import filter_ledger
from tests.helpers import ledger_rows

# Invented ledger lines; Memo says what should happen to each.
GOLDEN = [
    ("8/18/2025", "Acme", "21109 Accrued", "Item Receipt", "$1,000.00", "Merch", "Home Services", "accrued: first day"),
    ("8/19/2025", "Acme", "21142 Clearing", "Vendor Bill", "200.50", "Merch", " HOME SERVICES ", "accrued: beats bill"),
    ("8/20/2025", "Acme", "21110 Trade", "Bill", "300", "Merch", "Home Services", "bill: alias"),
    ("8/21/2025", "Acme", "21142 Clearing", "Vendor Credit", "($50.25)", "Merch", "Home Services", "bill: negative"),
    ("8/24/2025", "Acme", "21110 Trade", "BillPayment", "(400.00)", "Merch", "Home Services", "payment: last day"),
    ("8/22/2025", "Acme", "21109 Accrued", "Journal Entry", "10", "Merch", "Home Services", "adjustments"),
    ("8/22/2025", "Acme", None, "Journal", "5", "Merch", "Home Services", "adjustments: null account"),
    ("8/22/2025", "Birch", " 21117", "Journal", "70", "Merch", "Home Services", "bill: journal on bill account"),
    ("8/22/2025", "Birch", "131509 Sub", "Vendor  Prepayment", "80", "Merch", "Home Services", "payment"),
    ("8/22/2025", "Cedar", "21110 Trade", "VendorCredit", "90", "Merch", "Home Services", "other: no alias"),
    ("8/22/2025", "acme", "21110 Trade", "Bill", "1", "Merch", "Home Services", "bill: another vendor"),
    ("8/22/2025", None, "21110 Trade", "Bill", "2", "Merch", "Home Services", "dropped: null vendor"),
    ("8/22/2025", "NA", "21110 Trade", "Bill", "3", "Merch", "Home Services", "dropped: null token"),
    ("8/17/2025", "Acme", "21110 Trade", "Bill", "4", "Merch", "Home Services", "dropped: too early"),
    ("8/25/2025", "Dune", "21110 Trade", "Bill", "6", "Merch", "Home Services", "dropped: too late"),
    ("soon", "Acme", "21110 Trade", "Bill", "7", "Merch", "Home Services", "dropped: bad date"),
    ("8/22/2025", "Elm", "21110 Trade", "Bill", "(0.00)", "Merch", "Home Services", "filtered: zero"),
    ("8/22/2025", "Elm", "21110 Trade", "Bill", "12.5 CR", "Merch", "Home Services", "filtered: not a number"),
    ("8/22/2025", "Acme", "21110 Trade", "Bill", "8", "merch", "Home Services", "filtered: case"),
    ("8/22/2025", "Acme", "21110 Trade", "Bill", "9", "Merch", "Home  Services", "filtered: inner spaces"),
]
KEYS = ("Date", "Name", "Account", "Type", "Amount", "merchType", "Category", "Memo")
START, END = "2025-08-18", "2025-08-24"


@pytest.fixture()
def golden(spark):
    return ledger_rows(spark, [dict(zip(KEYS, r)) for r in GOLDEN])


def _dec(*xs):
    return tuple(Decimal(x) for x in xs)


def test_filter_names_first_missing_column(golden):
    with pytest.raises(KeyError, match="merchType"):
        filter_ledger(golden.drop("merchType", "Category"))
    with pytest.raises(KeyError, match="Amount"):
        filter_ledger(golden.drop("amount").drop("Amount"))


def test_column_names_are_case_sensitive(golden):
    with pytest.raises(KeyError, match="Amount"):
        filter_ledger(golden.withColumnRenamed("Amount", "AMOUNT"))
