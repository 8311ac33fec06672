"""The 4-5-4 fiscal calendar, generated from a table of fiscal years.

Each year row is expanded with ``sequence`` + ``explode`` on the executors;
the year table is small and the output grows with the years it lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.config import PERIOD_ENDS
from payledger.functions.fiscal import period_of_week, report_label


def fiscal_week_labels(
    years: DataFrame, year_col: str = "fiscal_year", start_col: str = "start_date",
    weeks_col: str = "week_count", period_ends=PERIOD_ENDS,
) -> DataFrame:
    """One row per fiscal year and week: period, report label, first and last day."""
    weeks = years.select(
        F.col(year_col).alias("fiscal_year"),
        F.col(start_col).alias("start_date"),
        F.explode(F.sequence(F.lit(1), F.col(weeks_col))).alias("week"),
    )
    week_start = F.date_add("start_date", (F.col("week") - 1) * 7)
    return weeks.select(
        "fiscal_year",
        F.col("week").cast("int").alias("week"),
        period_of_week("week", period_ends).alias("period"),
        report_label(period_of_week("week", period_ends), "week").alias("label"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
    )


def fiscal_calendar(
    years: DataFrame, year_col: str = "fiscal_year", start_col: str = "start_date",
    weeks_col: str = "week_count", period_ends=PERIOD_ENDS,
) -> DataFrame:
    """One row per calendar day of the fiscal years: year, week, period and label."""
    days = years.select(
        F.col(year_col).alias("fiscal_year"),
        F.col(start_col).alias("start_date"),
        F.explode(
            F.sequence(F.col(start_col), F.date_add(F.col(start_col), F.col(weeks_col) * 7 - 1))
        ).alias("day"),
    )
    week = (F.floor(F.datediff("day", "start_date") / 7) + 1).cast("int")
    return days.select(
        "day",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        week.alias("fiscal_week"),
        period_of_week(week, period_ends).alias("fiscal_period"),
        report_label(period_of_week(week, period_ends), week).alias("week_label"),
    )
