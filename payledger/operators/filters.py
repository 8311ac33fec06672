"""Row filters of the weekly report.

Each filter has a predicate form (a boolean Column that is never null, for
counting and auditing) and a DataFrame form. All are narrow: no shuffle.
The DataFrame forms state an exact match on the bare column, which Catalyst
pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from payledger.config import AMOUNT_TYPE, DEFAULT_WINDOW, NULL_TOKENS
from payledger.functions.cleansing import is_null_or_token, parse_amount, parse_posting_date, strip_ws
from payledger.operators.validate import require_first, validate_window


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(df: DataFrame, name: str) -> bool:
    """True when column ``name`` already holds numbers rather than text."""
    return isinstance(df.schema[name].dataType, NumericType)


def amount_value(df: DataFrame, name: str) -> Column:
    """The amount column as ``decimal(28,6)``: parsed from text, or cast if numeric."""
    return F.col(name).cast(AMOUNT_TYPE) if is_numeric(df, name) else parse_amount(name)


def parsed_once(df: DataFrame) -> DataFrame:
    """The same rows; filters on them use the computed columns as they are.

    Spark moves a filter below the columns it names and writes their
    expressions out again there, as often as the filter's conditions name
    them. It moves none below ``inline``, so that each text is parsed once.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def nonzero_amount(amount: Column | str, numeric: bool = False) -> Column:
    """True when the amount parses to a non-zero number; never null."""
    value = _col(amount) if numeric else parse_amount(amount)
    return F.coalesce(value != 0, F.lit(False))


def exact_match(c: Column | str, value: str) -> Column:
    """Case- and space-sensitive equality, a null counting as ``""``; never null."""
    c = _col(c)
    if value == "":
        return c.isNull() | (c == "")
    return F.coalesce(c == value, F.lit(False))


def _where_equal(df: DataFrame, name: str, value: str) -> DataFrame:
    """Keep rows by :func:`exact_match`, stated so that the scan can test it."""
    return df.where(F.col(name) == value if value else exact_match(name, value))


def tolerant_match(c: Column | str, value: str) -> Column:
    """Equality after stripping outer white space and lower-casing the column.

    The value is lower-cased but not stripped; inner spacing matters and a
    null counts as ``""``. Never null.
    """
    return F.lower(strip_ws(F.coalesce(_col(c), F.lit("")))) == value.lower()


# Windows up to this many days are tested as a set of days (see date_in).
_MAX_SET_DAYS = 366


def date_in(posting_date: Column | str, start: datetime.date, end: datetime.date) -> Column:
    """True when the date lies in ``[start, end]``; null for a null date.

    Spark generates no shared subexpressions inside filters, so a range test
    (``>=`` and ``<=``) would parse the date text twice per row. A set test
    over the window's days (a hash lookup) references it once; very long
    windows fall back to the range test.
    """
    d = _col(posting_date)
    n = (end - start).days + 1
    if 0 < n <= _MAX_SET_DAYS:
        return d.isin([start + datetime.timedelta(days=i) for i in range(n)])
    return d.between(F.lit(start), F.lit(end))


def in_window(posting_date: Column | str, start, end) -> Column:
    """True when the date lies in ``[start, end]``; never null."""
    s, e = validate_window(start, end)
    return F.coalesce(date_in(posting_date, s, e), F.lit(False))


def has_vendor(name: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the vendor name is neither null nor a missing-value token."""
    return ~is_null_or_token(name, tokens)


def ledger_filter_condition(
    amount: Column | str = "Amount",
    merch: Column | str = "merchType",
    category: Column | str = "Category",
    keep_merch_value: str = "Merch",
    keep_category_value: str = "Home Services",
    numeric_amount: bool = False,
) -> Column:
    """The weekly report's row filter as one predicate; never null.

    Conjuncts are evaluated left to right and stop at the first false one,
    so the cheap text tests come before the amount parse.
    """
    return (
        exact_match(merch, keep_merch_value)
        & tolerant_match(category, keep_category_value)
        & nonzero_amount(amount, numeric_amount)
    )


def filter_nonzero_amount(df: DataFrame, amount_col: str = "Amount") -> DataFrame:
    """Keep rows whose amount parses to a non-zero number; Amount becomes that number."""
    require_first(df, [amount_col])
    parsed = df.withColumn(amount_col, amount_value(df, amount_col))
    return parsed.where(F.col(amount_col) != 0)


def filter_merch_type(df: DataFrame, value: str = "Merch", merch_col: str = "merchType") -> DataFrame:
    """Keep rows whose merchandise type equals ``value`` exactly."""
    require_first(df, [merch_col])
    return _where_equal(df, merch_col, value)


def filter_category(df: DataFrame, value: str = "Home Services", category_col: str = "Category") -> DataFrame:
    """Keep rows whose category matches ``value`` ignoring case and outer space."""
    require_first(df, [category_col])
    return df.where(tolerant_match(category_col, value))


def filter_date_window(
    df: DataFrame,
    start=DEFAULT_WINDOW[0],
    end=DEFAULT_WINDOW[1],
    date_col: str = "Date",
    out_col: str = "posting_date",
) -> DataFrame:
    """Keep rows whose posting date lies in the window, adding the parsed date."""
    require_first(df, [date_col])
    s, e = validate_window(start, end)
    dated = df.withColumn(out_col, parse_posting_date(date_col))
    return dated.where(date_in(out_col, s, e))


def drop_null_vendor(df: DataFrame, vendor_col: str = "Name", tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Drop rows without a vendor name (null or a missing-value token)."""
    require_first(df, [vendor_col])
    return df.where(has_vendor(vendor_col, tokens))


def filter_ledger(
    df: DataFrame,
    *,
    amount_col: str = "Amount",
    merch_col: str = "merchType",
    category_col: str = "Category",
    keep_merch_value: str = "Merch",
    keep_category_value: str = "Home Services",
) -> DataFrame:
    """The weekly report's filter: non-zero amount, one merchandise type, one category.

    All columns pass through; Amount is replaced by its parsed value. The
    column checks name the first missing of amount, merchandise type and
    category, in that order. Idempotent: a parsed amount parses to itself.
    """
    require_first(df, [amount_col, merch_col, category_col])
    parsed = _where_equal(df, merch_col, keep_merch_value).withColumn(amount_col, amount_value(df, amount_col))
    return parsed.where(
        ledger_filter_condition(
            amount_col, merch_col, category_col, keep_merch_value, keep_category_value, numeric_amount=True
        )
    )
