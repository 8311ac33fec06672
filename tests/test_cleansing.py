"""Column-level cleansing: amounts, dates, account codes, types, null tokens."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.config import NULL_TOKENS
from payledger.functions import cleansing as C

D = datetime.date


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


AMOUNTS = [
    ("$1,234.50", Decimal("1234.50")),
    ("($1,234.50)", Decimal("-1234.50")),
    ("$(5)", Decimal("-5")),
    ("-$5", Decimal("-5")),
    ("(5", Decimal("-5")),
    ("5)", Decimal("5")),
    ("1e3", Decimal("1000")),
    ("0.004", Decimal("0.004")),
    ("1.234,56", Decimal("1.23456")),
    (" \t1.5 ", Decimal("1.5")),
    ("+7", Decimal("7")),
    (".5", Decimal("0.5")),
    ("0.0000005", Decimal("0.000001")),
    ("-0.00", Decimal("0")),
    ("(0.00)", Decimal("0")),
    ("(-5)", None),
    ("5-", None),
    ("1d", None),
    ("NaN", None),
    ("12.5 CR", None),
    ("1 234.00", None),
    ("USD 100.00", None),
    ("١٢٣", None),
    ("--", None),
    ("$", None),
    ("", None),
    (None, None),
    ("12345678901234567890123", None),
    ("5\x01", None),
    ("\x005", None),
    ("+.5e-1", Decimal("0.05")),
    ("0E38", Decimal("0")),
    ("-0.0e99", Decimal("0")),
    ("1E38", None),
    ("1e", None),
    (".", None),
]


def test_parse_amount(spark):
    got = _apply(spark, C.parse_amount, [a for a, _ in AMOUNTS])
    assert got == [e for _, e in AMOUNTS]


def test_amount_or_zero_keeps_every_row(spark):
    got = _apply(spark, C.amount_or_zero, [a for a, _ in AMOUNTS])
    assert got == [Decimal(0) if e is None else e for _, e in AMOUNTS]


def test_amount_or_zero_passes_numbers(spark):
    got = _apply(spark, lambda c: C.amount_or_zero(c, numeric=True), [Decimal("-3.25"), None], "decimal(28,6)")
    assert got == [Decimal("-3.25"), Decimal(0)]


DATES = [
    ("8/18/2025", D(2025, 8, 18)),
    ("08/05/2025", D(2025, 8, 5)),
    ("2025-08-05", D(2025, 8, 5)),
    ("2025-8-5", D(2025, 8, 5)),
    ("8/5/2025 0:00:00", D(2025, 8, 5)),
    ("2025-08-05T00:00:00", D(2025, 8, 5)),
    ("2025-08-05 13:45", D(2025, 8, 5)),
    (" 8/18/2025\t", D(2025, 8, 18)),
    ("2024-02-29", D(2024, 2, 29)),
    ("2025-02-30", None),
    ("31/12/2025", None),
    ("13/5/2025", None),
    ("20250818", None),
    ("Aug 18 2025", None),
    ("8/5/2025T00:00", None),
    ("soon", None),
    ("", None),
    (None, None),
]


def test_parse_posting_date(spark):
    got = _apply(spark, C.parse_posting_date, [d for d, _ in DATES])
    assert got == [e for _, e in DATES]


@pytest.mark.parametrize("text,expected", DATES)
def test_python_bound_parser_agrees(text, expected):
    assert C.parse_date_value(text) == expected


ACCOUNTS = [
    ("21109 Accrued", 21109),
    ("211090 Reserve", 21109),
    ("21109-Accrued", 21109),
    ("01234 x", 1234),
    (" \t21117", 21117),
    ("2110 Trade", None),
    ("A21109", None),
    ("Suspense", None),
    ("２１１１０ Trade", None),
    ("NULL", None),
    ("", None),
    (None, None),
]


def test_account_code(spark):
    got = _apply(spark, C.account_code, [a for a, _ in ACCOUNTS])
    assert got == [e for _, e in ACCOUNTS]


TYPES = [
    (" Vendor  Bill ", "vendor bill", "vendor bill"),
    ("Bill\tPayment", "bill payment", "bill payment"),
    ("Bill Payment", "bill payment", "bill payment"),
    ("Vendor　Bill", "vendor bill", "vendor bill"),
    ("BILL", "bill", "vendor bill"),
    ("VendorBill", "vendorbill", "vendor bill"),
    ("Journal Entry", "journal entry", "journal"),
    ("ItemReceipt", "itemreceipt", "item receipt"),
    ("BillPayment", "billpayment", "bill payment"),
    ("VendorPrepayment", "vendorprepayment", "vendor prepayment"),
    ("VendorPrepayment Application", "vendorprepayment application", "vendor prepayment application"),
    ("BillCredit", "billcredit", "billcredit"),
    ("VendorCredit", "vendorcredit", "vendorcredit"),
    ("JournalEntry", "journalentry", "journalentry"),
    ("Check", "check", "check"),
    ("", "", ""),
    (None, None, None),
]


def test_normalise_and_alias(spark):
    values = [t for t, _, _ in TYPES]
    assert _apply(spark, C.normalise_type, values) == [n for _, n, _ in TYPES]
    assert _apply(spark, C.canonical_type, values) == [c for _, _, c in TYPES]


def test_normalise_is_idempotent(spark):
    values = [t for t, _, _ in TYPES]
    once = _apply(spark, C.normalise_type, values)
    assert _apply(spark, C.normalise_type, once) == once


def test_null_tokens(spark):
    kept = ["NA ", " NA", "Null", "  ", "none", "Acme"]
    got = _apply(spark, C.null_tokens_to_null, list(NULL_TOKENS) + kept + [None])
    assert got == [None] * len(NULL_TOKENS) + kept + [None]


def test_strip_matches_python_for_unicode_space(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    values = [f"{s}x{s}y{s}" for s in spaces]
    assert _apply(spark, C.strip_ws, values) == [v.strip() for v in values]


def test_amount_matches_shape_rule(spark):
    import re

    shape = re.compile(C.AMOUNT_SHAPE)
    samples = ["1", "-1.5", "1e3", "1E+3", "+.5", "5.", ".", "e5", "1e5.5", "--5", "+-5", "1.2.3", "0x10",
               "5\x01", "\x1f5", "١", "５", "1_000", "Infinity", "NaN", "1d", "1f", " 1", "1 "]
    got = _apply(spark, lambda c: C.parse_amount(c).isNotNull(), samples)
    assert got == [bool(shape.match(s.strip().translate(str.maketrans("(", "-", "$,)")))) for s in samples]


def test_huge_exponents(spark):
    from payledger.functions.cleansing import parse_amount

    values = {"1e-30000000": 0, "1e-700000000": 0, "1e-99999999999": 0, "1e2000000000": None, "0e99999999999": 0,
              "1.5e3": 1500, "25e-1": 2.5, "1e-6": 1e-6, "1e21": 1e21, "1e22": None, "e5": None, "1e": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_amount("v").alias("a")).collect()
    assert {r.v: None if r.a is None else float(r.a) for r in rows} == values
