"""Vendor totals over many periods at once: fiscal weeks and requested windows.

A period's days are expanded into rows, which turns the range test ``day
between start and end`` into an equi-join on the day. The period side is
broadcast only when its row count, checked with one small job first, is
within ``broadcast_rows``; otherwise Spark shuffles both sides on the day.
Where lines would be joined through a shuffle, or could match several
periods (overlapping windows), each vendor's lines are first totalled per
posting day (a partial and final hash aggregate, so no vendor's lines meet
in one task): the join input then grows with vendors x days, not with lines.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.config import AMOUNT_TYPE, MEASURES, TOTAL_TYPE, RuleSet
from payledger.functions.cleansing import (
    account_code,
    canonical_type,
    null_tokens_to_null,
    parse_posting_date,
)
from payledger.functions.rules import classify, measure
from payledger.functions.fiscal import period_of_week, report_label
from payledger.operators.calendar import fiscal_calendar, fiscal_week_labels
from payledger.operators.filters import amount_value, parsed_once
from payledger.operators.validate import check_windows, require_all

BROADCAST_ROWS = 2_000_000
_NAMES = [m[2] for m in MEASURES]


def classified_lines(
    df: DataFrame,
    *,
    date_col: str = "Date",
    amount_col: str = "Amount",
    account_col: str = "Account",
    type_col: str = "Type",
    vendor_col: str = "Name",
    rules: RuleSet | None = None,
) -> DataFrame:
    """One row per line with a vendor and a readable date: day, amount and class."""
    require_all(df, [date_col, amount_col, account_col, type_col, vendor_col])
    amount = F.coalesce(amount_value(df, amount_col), F.lit(0).cast(AMOUNT_TYPE))
    typed = df.select(
        null_tokens_to_null(vendor_col).alias("Vendor"),
        parse_posting_date(date_col).alias("posting_date"),
        amount.alias("amount_value"),
        account_code(account_col).alias("account_code"),
        canonical_type(type_col).alias("type_canonical"),
    )
    # A separate projection: the rule chain reads code and type as columns.
    classed = typed.select(
        "Vendor", "posting_date", "amount_value",
        classify("account_code", "type_canonical", rules).alias("line_class"),
    )
    return parsed_once(classed).where(F.col("Vendor").isNotNull() & F.col("posting_date").isNotNull())


def _sum_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    # The measures are summed over the line_class attribute computed once
    # below the aggregate, rather than projected as four columns that would
    # each repeat the classification.
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.sum(measure("line_class", "amount_value", m[0])).cast(TOTAL_TYPE).alias(m[2]) for m in MEASURES],
    )


def _sum_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        *[F.sum(n).cast(TOTAL_TYPE).alias(n) for n in _NAMES],
    )


def daily_vendor_totals(df: DataFrame, **columns) -> DataFrame:
    """Per vendor and posting day: line count and the four measures.

    Lines without a readable date or a vendor are left out; an unreadable
    amount counts as zero (pass a filtered ledger to apply the weekly filter).
    """
    return _sum_lines(classified_lines(df, **columns), ["Vendor", "posting_date"])


def vendor_fiscal_week_totals(
    df: DataFrame, fiscal_years: DataFrame, *, broadcast_rows: int = BROADCAST_ROWS, **columns
) -> DataFrame:
    """Per vendor and fiscal week: line count and the four measures.

    Each day lies in at most one fiscal week, so when the calendar is small
    enough to broadcast the lines are joined to it map-side and aggregated
    once. A larger calendar is joined to per-day vendor totals instead.
    Days outside every fiscal year of ``fiscal_years`` are left out.
    """
    rows = fiscal_years.agg(F.sum(F.col("week_count") * 7)).first()[0] or 0
    calendar = fiscal_calendar(fiscal_years).select("day", "fiscal_year", "fiscal_week")
    keys = ["Vendor", "fiscal_year", "fiscal_week"]
    if rows <= broadcast_rows:
        lines = classified_lines(df, **columns)
        weekly = _sum_lines(lines.join(F.broadcast(calendar), lines["posting_date"] == calendar["day"]), keys)
    else:
        daily = daily_vendor_totals(df, **columns)
        weekly = _sum_totals(daily.join(calendar, daily["posting_date"] == calendar["day"]), keys)
    return weekly.select(
        "Vendor", "fiscal_year", "fiscal_week",
        period_of_week("fiscal_week").alias("fiscal_period"),
        report_label(period_of_week("fiscal_week"), "fiscal_week").alias("week_label"),
        "line_count", *_NAMES,
    )


def window_vendor_totals(
    df: DataFrame, windows: DataFrame, *, broadcast_rows: int = BROADCAST_ROWS, **columns
) -> DataFrame:
    """Per valid requested window and vendor: line count and the four measures.

    Invalid windows (unreadable or reversed bounds) are left out; overlapping
    windows each count their lines.
    """
    valid = check_windows(windows).where(F.col("valid"))
    rows = valid.agg(F.sum(F.datediff("end_day", "start_day") + 1)).first()[0] or 0
    days = valid.select("window_id", F.explode(F.sequence("start_day", "end_day")).alias("day"))
    daily = daily_vendor_totals(df, **columns)
    days = F.broadcast(days) if rows <= broadcast_rows else days
    joined = daily.join(days, daily["posting_date"] == F.col("day"))
    return _sum_totals(joined, ["window_id", "Vendor"])


def year_over_year(
    df: DataFrame, fiscal_years: DataFrame, fiscal_year: int, last_day: datetime.date, **columns
) -> DataFrame:
    """The four measures per vendor and period beside those of the same weeks a fiscal year earlier.

    Compared are the weeks of ``fiscal_year`` that end by ``last_day``. Rows
    with a null period sum up the year to date, rows with a null vendor all
    vendors. Lines are totalled per vendor and week before the sums of sums.
    """
    weeks = fiscal_week_labels(fiscal_years)
    compared = weeks.where((F.col("fiscal_year") == fiscal_year) & (F.col("week_end") <= F.lit(last_day))).select(F.col("week").alias("fiscal_week"))
    totals = vendor_fiscal_week_totals(df, fiscal_years, **columns).where(F.col("fiscal_year").isin(fiscal_year, fiscal_year - 1))
    # A year has at most 53 weeks.
    totals = totals.join(F.broadcast(compared), "fiscal_week", "left_semi")
    zero = F.lit(0).cast(TOTAL_TYPE)
    this_year, both = F.col("fiscal_year") == fiscal_year, []
    for suffix, own in (("", this_year), ("_last_year", ~this_year)):
        both += [F.when(own, F.col(n)).otherwise(zero).alias(n + suffix) for n in _NAMES]
    sums = [n + suffix for suffix in ("", "_last_year") for n in _NAMES]
    periods = totals.select("Vendor", F.col("fiscal_period").cast("int").alias("period"), *both).groupBy("Vendor", "period").agg(
        *[F.sum(n).cast(TOTAL_TYPE).alias(n) for n in sums])
    return periods.cube("Vendor", "period").agg(*[F.sum(n).cast(TOTAL_TYPE).alias(n) for n in sums])
