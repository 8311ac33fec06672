"""Payments worth a second look: made twice, or far above what the vendor usually gets.

Vendors are told apart as people read their names: case, outer white space and
Unicode composition don't count (an ICU collation). Only distinct spellings are
compared that way, since it takes long; lines go by the first spelling of their
vendor, as plain text. Lines are counted per day
or per amount before any ordered window, so a vendor with a third of all
payments never meets in one task line by line.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.config import AMOUNT_TYPE, DEFAULT_WINDOW, TOTAL_TYPE, RuleSet
from payledger.functions.cleansing import (
    account_code,
    canonical_type,
    null_tokens_to_null,
    parse_posting_date,
    strip_ws,
)
from payledger.functions.rules import classify
from payledger.operators.filters import amount_value, parsed_once
from payledger.operators.names import NAME_COLLATION
from payledger.operators.periods import classified_lines
from payledger.operators.validate import require_all
from payledger.plans.tables import keep_table

#: Payments of one run lie at most this many days apart.
RUN_GAP_DAYS = 14
#: Times the usual size from which a payment is unusual.
UNUSUAL_FACTOR = Decimal(10)


def vendor_key(name: Column | str) -> Column:
    """A name as people compare it."""
    return F.collate(strip_ws(name), NAME_COLLATION)


def parsed_payments(df: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Lines of class payment with a vendor and a non-zero amount: Name, Num, posting_date, amount."""
    require_all(df, ["Date", "Amount", "Account", "Type", "Name", "Num"])
    raw = ["Name", "Num", "Date", "Amount"]
    typed = df.select(*raw, account_code("Account").alias("account_code"), canonical_type("Type").alias("type_canonical"))
    classed = parsed_once(typed.select(*raw, classify("account_code", "type_canonical", rules).alias("line_class")))
    # Only payments have their dates and amounts parsed.
    return classed.where(F.col("line_class") == "payment").select(
        null_tokens_to_null("Name").alias("Name"), null_tokens_to_null("Num").alias("Num"),
        parse_posting_date("Date").alias("posting_date"), amount_value(df, "Amount").alias("amount"),
    ).where(F.col("Name").isNotNull() & (F.col("amount") != 0))


def payment_lines(df: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """The parsed payments with ``key``, the first of the vendor's spellings.

    They are kept as a table in the shared folder, so that the ledger's text
    is parsed once, however often they are read.
    """
    paid = keep_table(parsed_payments(df, rules), "payment_lines")
    spellings = paid.select("Name").distinct().withColumn("read_as", vendor_key("Name"))
    vendors = spellings.groupBy("read_as").agg(F.min("Name").alias("key"))
    return paid.join(spellings.join(vendors, "read_as").select("Name", "key"), "Name").select("key", "Name", "Num", "posting_date", "amount")


def double_payments(df: DataFrame, gap_days: int = RUN_GAP_DAYS) -> DataFrame:
    """Runs of payments of one amount to one vendor, close in time and under several document numbers.

    A run goes on while each payment is at most ``gap_days`` after the one
    before. Lines without a number or a readable date are left out, and lines
    repeated under one number alone make no run.
    """
    lines = payment_lines(df).where("Num is not null and posting_date is not null")
    same = ["key", "amount"]
    documents = lines.groupBy(*same, "posting_date", "Num").agg(F.min("Name").alias("Name"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*same).orderBy("posting_date")
    gap = F.datediff("posting_date", F.lag("posting_date").over(order))
    days = documents.select(*same, "posting_date").distinct().withColumn(
        "begins", F.when(gap.isNull() | (gap > gap_days), F.col("posting_date")))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = days.select(*same, "posting_date", F.last("begins", ignorenulls=True).over(so_far).alias("first_date"))
    found = documents.join(runs, [*same, "posting_date"]).groupBy(*same, "first_date").agg(
        F.min("Name").alias("vendor"), F.max("posting_date").alias("last_date"),
        F.sort_array(F.collect_set("Num")).alias("documents"), F.sum("n").alias("line_count"))
    return found.where(F.size("documents") > 1).select("vendor", "amount", "first_date", "last_date", "documents", "line_count")


def usual_amounts(payments: DataFrame) -> DataFrame:
    """The median size of each vendor's payments, exact to six places (half-up between the middle two).

    Sizes are counted in narrow brackets first; only those of the brackets
    that hold the middle payments are put in order.
    """
    size = F.abs("amount").cast(AMOUNT_TYPE)
    sizes = payments.groupBy("key", size.alias("size")).agg(F.count(F.lit(1)).alias("n"))
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.col("size").cast("double"))) - 3)
    sizes = sizes.withColumn("bracket", F.floor(F.col("size").cast("double") / scale) * scale)
    upward = Window.partitionBy("key").orderBy("bracket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brackets = sizes.groupBy("key", "bracket").agg(F.sum("n").alias("n")).select(
        "key", "bracket", (F.sum("n").over(upward) - F.col("n")).alias("below"), F.sum("n").over(upward).alias("up_to"),
        F.sum("n").over(Window.partitionBy("key")).alias("all"))
    low, high = F.expr("(all + 1) div 2"), F.expr("all div 2 + 1")
    middle = brackets.where((F.col("below") < high) & (F.col("up_to") >= low)).drop("up_to")
    inside = Window.partitionBy("key", "bracket").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sizes.join(middle, ["key", "bracket"]).withColumn("last", F.col("below") + F.sum("n").over(inside))
    first = F.col("last") - F.col("n")
    holds = {name: F.max(F.when((first < rank) & (F.col("last") >= rank), F.col("size"))) for name, rank in (("low", low), ("high", high))}
    # Halving the difference keeps every digit of the largest amounts.
    return ranked.groupBy("key").agg(*[value.alias(name) for name, value in holds.items()]).select(
        "key", F.round(F.col("low") + (F.col("high") - F.col("low")) * F.lit(Decimal("0.5")), 6).cast(TOTAL_TYPE).alias("usual_amount"))


def unusual_payments(df: DataFrame, factor: Decimal | int = UNUSUAL_FACTOR) -> DataFrame:
    """Payments of at least ``factor`` times the vendor's median size: one row a line, as it stands in the ledger."""
    payments = payment_lines(df)
    times = F.lit(Decimal(factor).quantize(Decimal("0.1")))
    judged = payments.join(usual_amounts(payments), "key")
    return judged.where(F.abs("amount") >= F.col("usual_amount").cast(AMOUNT_TYPE) * times).select(
        "Name", "Num", "posting_date", "amount", "usual_amount")


def payment_forecast(
    df: DataFrame, last_day: datetime.date = DEFAULT_WINDOW[1], *, weeks: int = 52, ahead: int = 4, averaged: int = 13, **columns
) -> DataFrame:
    """Payments of the last ``weeks`` weeks with what was expected of them, and of the ``ahead`` weeks to come.

    What is expected is the mean of the last ``averaged`` full weeks known when
    the forecast is made: all of them for a coming week, and for a past week
    those that had ended ``ahead`` weeks earlier, so that past errors show what
    to expect of the longest look ahead. ``last_day`` is a Sunday.
    """
    monday = last_day - datetime.timedelta(days=6)
    if monday.weekday():
        raise ValueError(f"The last known day {last_day} is not a Sunday")
    paid = classified_lines(df, **columns).where((F.col("line_class") == "payment") & (F.col("posting_date") <= F.lit(last_day)))
    week = F.floor(F.datediff("posting_date", F.lit(monday)) / 7).cast("int").alias("week")
    sums = paid.groupBy(week).agg(F.sum("amount_value").cast(TOTAL_TYPE).alias("payment"))
    # One row a week, so the ordered window and the join see a year and a half of rows, whatever the ledger's size.
    calendar = df.sparkSession.range(1 - weeks - ahead - averaged, ahead + 1).select(F.col("id").cast("int").alias("week"))
    known = calendar.join(sums, "week", "left").withColumn(
        "payment", F.when(F.col("week") <= 0, F.coalesce("payment", F.lit(0).cast(TOTAL_TYPE))))
    back = Window.orderBy("week").rowsBetween(1 - ahead - averaged, -ahead)
    return known.select(
        "week", "payment", F.avg("payment").over(back).alias("past"),
        F.avg("payment").over(Window.orderBy("week").rowsBetween(1 - averaged, 0)).alias("now"),
    ).withColumn("coming", F.max(F.when(F.col("week") == 0, F.col("now"))).over(Window.partitionBy())).where(
        F.col("week") > -weeks).select(
        F.date_add(F.lit(monday), F.col("week") * 7).alias("week_start"), "payment",
        F.when(F.col("week") > 0, F.col("coming")).otherwise(F.col("past")).cast("double").alias("forecast"))
