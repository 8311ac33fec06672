"""What is still owed to vendors, and what was settled when: oldest items first.

Positive amounts are owed and negative ones settle them. Lines are first
summed (a partial and final hash aggregate): per vendor and age bracket for
what is owed, per vendor and posting day for what settled when. Running sums go
over a vendor's days, never over its lines: a vendor with a third of the ledger
costs no more than its calendar.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.config import CLASS_OTHER, DEFAULT_WINDOW, TOTAL_TYPE
from payledger.functions.cleansing import parse_date_value
from payledger.operators.periods import classified_lines

#: Last day of each age bracket but the last.
AGE_BRACKETS = (30, 60, 90)
SETTLED_CLASSES = ("bill", "payment")


def _daily(lines: DataFrame) -> DataFrame:
    """Per vendor and posting day: what was owed and what settled, both positive."""
    amount = F.col("amount_value")
    zero = F.lit(0).cast(TOTAL_TYPE)
    return lines.groupBy("Vendor", "posting_date").agg(
        F.sum(F.greatest(amount, zero)).cast(TOTAL_TYPE).alias("owed"),
        F.sum(F.greatest(-amount, zero)).cast(TOTAL_TYPE).alias("settled"))


def payable_aging(df: DataFrame, cut_off: datetime.date = DEFAULT_WINDOW[1], **columns) -> DataFrame:
    """Per vendor: what is owed at the end of ``cut_off``, by age, and credit that nothing is left to settle with.

    All settling amounts up to that day pay off the oldest owed ones, whatever
    their own dates. Lines of no report class, later lines and those without a
    vendor or a readable date are left out; an unreadable amount counts as zero.
    """
    day = parse_date_value(cut_off)
    if day is None:
        raise ValueError(f"The cut-off date {cut_off!r} is not a date")
    lines = classified_lines(df, **columns).where((F.col("line_class") != CLASS_OTHER) & (F.col("posting_date") <= F.lit(day)))
    amount, age = F.col("amount_value"), F.datediff(F.lit(day), "posting_date")
    zero = F.lit(0).cast(TOTAL_TYPE)

    def total(part: Column) -> Column:
        return F.coalesce(F.sum(part).cast(TOTAL_TYPE), zero)

    lows = [0, *(last + 1 for last in AGE_BRACKETS)]
    names = [*(f"days_{low}_{high}" for low, high in zip(lows, AGE_BRACKETS, strict=False)), f"days_over_{AGE_BRACKETS[-1]}"]
    brackets = [(age >= low) & (age <= high) for low, high in zip(lows, AGE_BRACKETS, strict=False)] + [age >= lows[-1]]
    sums = lines.groupBy("Vendor").agg(
        total(F.when(amount < 0, -amount)).alias("settled"),
        *[total(F.when((amount > 0) & bracket, amount)).alias(name) for name, bracket in zip(names, brackets, strict=True)])
    # What settles reaches a bracket once all older ones are paid off.
    left, unpaid = -F.col("settled"), {}
    for name in reversed(names):
        left = (left + F.col(name)).cast(TOTAL_TYPE)
        unpaid[name] = F.greatest(F.least(F.col(name), left), zero)
    return sums.select(
        "Vendor", *[unpaid[name].alias(name) for name in names],
        F.greatest(left, zero).alias("open_total"), F.greatest((-left).cast(TOTAL_TYPE), zero).alias("unapplied_credit"))


def payment_timing(df: DataFrame, classes: Sequence[str] = SETTLED_CLASSES, **columns) -> DataFrame:
    """Which money settled which: per vendor, day owed and day settled, the amount and the days between.

    A vendor's owed days laid end to end, and its settling days likewise, cut
    the same line of money into pieces. Between two cuts lies money of one owed
    and one settling day, found as the next cut of each kind, so days are never
    paired up to be compared.
    """
    daily = _daily(classified_lines(df, **columns).where(F.col("line_class").isin(list(classes))))
    running = Window.partitionBy("Vendor").orderBy("posting_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = daily.select("Vendor", "posting_date", *[
        F.when(F.col(side) > 0, F.sum(side).over(running)).alias(side) for side in ("owed", "settled")])
    day, none = F.col("posting_date"), F.lit(None).cast("date")
    ends = summed.select("Vendor", F.inline(F.array(
        F.struct(F.col("owed").alias("cut"), day.alias("owed_date"), none.alias("settled_date")),
        F.struct(F.col("settled").alias("cut"), none.alias("owed_date"), day.alias("settled_date"))))).where("cut is not null")
    cuts = ends.groupBy("Vendor", "cut").agg(F.min("owed_date").alias("owed_date"), F.min("settled_date").alias("settled_date"))
    order = Window.partitionBy("Vendor").orderBy("cut")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = cuts.select(
        F.col("Vendor").alias("vendor"),
        F.first("owed_date", ignorenulls=True).over(rest).alias("owed_date"),
        F.first("settled_date", ignorenulls=True).over(rest).alias("settled_date"),
        (F.col("cut") - F.coalesce(F.lag("cut").over(order), F.lit(0))).cast(TOTAL_TYPE).alias("amount"),
    ).where("owed_date is not null and settled_date is not null")
    return pieces.withColumn("days", F.datediff("settled_date", "owed_date"))
