"""Laws the jobs keep on generated ledgers (Hypothesis builds the rows)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from payledger.operators.cleanse import clean_null_tokens
from payledger.operators.filters import filter_date_window, filter_ledger
from tests.helpers import as_multiset, ledger_rows

TYPES = ["Bill", "BILL", " Vendor  Bill ", "Bill Credit", "Item Receipt", "Vendor Credit", "Journal",
         "Journal Entry", "BillPayment", "Vendor Prepayment", "VendorPrepayment Application", "Check", None, ""]
ACCOUNTS = ["21109 Accrued", "21142 Clearing", "21110 Trade", " 21117", "13150 Prepay", "211090 x", "50000", None, "NULL"]
AMOUNTS = ["10", "(2.50)", "$1,000.00", "-3", "0", "(0.00)", "tbd", None, "1e2", " 7.25 "]
DATES = ["8/18/2025", "8/19/2025", "2025-08-20", "8/24/2025 0:00:00", "8/25/2025", "8/17/2025", "soon", None]
NAMES = ["Acme", "acme", "Birch", "Birch ", "NA", None, ""]
MERCH = ["Merch", "merch", "Merch ", None]
CATEGORY = ["Home Services", " home services", "Home  Services", "Retail", None]

line = st.fixed_dictionaries({
    "Type": st.sampled_from(TYPES), "Account": st.sampled_from(ACCOUNTS), "Amount": st.sampled_from(AMOUNTS),
    "Date": st.sampled_from(DATES), "Name": st.sampled_from(NAMES), "merchType": st.sampled_from(MERCH),
    "Category": st.sampled_from(CATEGORY),
})
ledgers = st.lists(line, min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
START, END = datetime.date(2025, 8, 18), datetime.date(2025, 8, 24)


@SETTINGS
@given(ledgers, st.integers(min_value=0, max_value=6))
def test_adjacent_windows_add_up(spark, rows, split):
    df = ledger_rows(spark, rows)
    mid = START + datetime.timedelta(days=split)
    whole = as_multiset(filter_date_window(df, START, END).collect())
    left = as_multiset(filter_date_window(df, START, mid).collect())
    right = as_multiset(filter_date_window(df, mid + datetime.timedelta(days=1), END).collect()) if mid < END else {}
    assert whole == left + (right or type(left)())
