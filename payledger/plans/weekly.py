"""Jobs over the wide weekly payable sheet and the fiscal-year table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.config import MEASURES
from payledger.operators import calendar
from payledger.operators import weekly as sheet_ops
from payledger.operators.filters import filter_ledger
from payledger.operators.periods import vendor_fiscal_week_totals
from payledger.operators.summary import vendor_totals
from payledger.plans.tables import keep_table, newest_extract_lines, table

_LOG = logging.getLogger(__name__)
FISCAL_YEAR = 2025


def _net_total():
    """All four measures together."""
    return sum((F.col(name) for _, _, name in MEASURES[1:]), F.col(MEASURES[0][2]))


def week_label_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the weekly sheet with its position and week number."""
    return sheet_ops.week_label_table(table(spark, data_dir, "payable_weekly"))


def next_fiscal_week(spark: SparkSession, data_dir: str, is_53_week: bool = False) -> DataFrame:
    """The week the sheet rolls forward to, its period and column label.

    Raises ``ValueError`` when no column carries a week or the year is full.
    """
    return sheet_ops.next_week_table(table(spark, data_dir, "payable_weekly"), is_53_week)


def weekly_column_append(spark: SparkSession, data_dir: str, is_53_week: bool = False, fill=None) -> DataFrame:
    """The weekly sheet with the next fiscal week's column appended, every cell ``fill``; the log names the column."""
    rolled, label = sheet_ops.append_week_column(table(spark, data_dir, "payable_weekly"), is_53_week, fill)
    _LOG.info("Appended column %s", label)
    return rolled


def weekly_sheet_update(spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR, out: str | None = None) -> DataFrame:
    """The weekly sheet with the next fiscal week's column, filled with each vendor's net total for that week.

    The totals are those of the weekly report over the newest extract. Vendors
    that the sheet doesn't know yet get a row. The sheet is written as a table,
    at ``out`` or else in the shared folder; the log names the new column.
    Raises ``ValueError`` when no column carries a week or the year is full.
    """
    sheet = table(spark, data_dir, "payable_weekly")
    weeks = calendar.fiscal_week_labels(table(spark, data_dir, "fiscal_years")).where(F.col("fiscal_year") == fiscal_year)
    long_year = not weeks.where("week = 53").isEmpty()
    coming = sheet_ops.next_week(sheet.columns, long_year)
    dates = weeks.where(F.col("week") == coming.next_week).first()
    if dates is None:
        raise ValueError(f"The fiscal years hold no week {coming.next_week} of {fiscal_year}")
    lines = filter_ledger(newest_extract_lines(spark, data_dir))
    totals = vendor_totals(lines, dates["week_start"], dates["week_end"], headings=False, order=False)
    updated, label = sheet_ops.fill_next_week(sheet, totals.select("Vendor", _net_total().alias("total")), long_year)
    _LOG.info("Appended and filled column %s", label)
    return keep_table(updated, "weekly_sheet", out)


def weekly_sheet_reconciliation(spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR) -> DataFrame:
    """Cells of the weekly sheet that differ from what the newest extract now gives for their vendor and week."""
    lines = filter_ledger(newest_extract_lines(spark, data_dir))
    weekly = vendor_fiscal_week_totals(lines, table(spark, data_dir, "fiscal_years")).where(F.col("fiscal_year") == fiscal_year)
    totals = weekly.select("Vendor", F.col("fiscal_week").alias("week"), _net_total().alias("total"))
    return sheet_ops.compare_with_ledger(table(spark, data_dir, "payable_weekly"), totals)


def weekly_report_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly sheet as one row per vendor row and week column with a value."""
    return sheet_ops.weekly_long(table(spark, data_dir, "payable_weekly"))


def weekly_roll_forward_year(
    spark: SparkSession, data_dir: str, is_53_week: bool = False, sheet_out: str | None = None
) -> DataFrame:
    """The columns added when the sheet is rolled forward to the end of the fiscal year.

    The rolled sheet is written as a table at ``sheet_out``, if given. Columns
    are only ever appended, so its columns up to a step's label are the sheet
    after that step.
    """
    sheet = table(spark, data_dir, "payable_weekly")
    if sheet_out:
        keep_table(sheet_ops.roll_forward_year(sheet, is_53_week).sheet, "rolled_sheet", sheet_out)
    return sheet_ops.roll_forward_steps(sheet, is_53_week)


def fiscal_week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week of each fiscal year with its period, label and dates."""
    return calendar.fiscal_week_labels(table(spark, data_dir, "fiscal_years"))


def fiscal_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the fiscal years with its fiscal year, week, period and label."""
    return calendar.fiscal_calendar(table(spark, data_dir, "fiscal_years"))
