"""Generated text: the Spark expressions agree with plain-Python versions of the rules."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payledger.functions import cleansing as C

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
AMOUNT_ALPHABET = "0123456789$,()+-.eE 1\t x"
DATE_ALPHABET = "0123456789/-: T"


def _amount(text):
    if text is None:
        return None
    t = text.strip().replace("$", "").replace(",", "").replace(")", "").replace("(", "-")
    if not re.match(C.AMOUNT_SHAPE, t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if len(value.as_tuple().digits) <= 28 and abs(value) < Decimal(10) ** 22 else None


def _run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.text(AMOUNT_ALPHABET, max_size=12), min_size=50, max_size=200))
def test_amounts_agree(spark, texts):
    texts = texts + ["1e21", "9" * 22 + ".5", "9" * 23, "0.0000005", "-0.0000005", "1e-7"]
    assert _run(spark, C.parse_amount, texts) == [_amount(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(DATE_ALPHABET, max_size=19), min_size=50, max_size=200))
def test_dates_agree(spark, texts):
    texts = texts + ["2/29/2024", "2/29/2025", "2025-2-29", "12/31/2025 23:59:59", "2025-12-31T1:00"]
    assert _run(spark, C.parse_posting_date, texts) == [C.parse_date_value(t) for t in texts]


def test_python_dates_reject_time_only_forms():
    assert C.parse_date_value("8/5/2025T00:00") is None
    assert C.parse_date_value(datetime.datetime(2025, 8, 5, 13, 0)) == datetime.date(2025, 8, 5)
