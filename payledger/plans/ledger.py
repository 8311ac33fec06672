"""Ledger jobs over a folder of tables, one function per job.

Each job takes a Spark session and the folder holding the Parquet tables
(``ap_extract_lines`` and ``extract_listing``; ``fiscal_years`` and
``report_windows`` for the period reports) and returns a DataFrame. The
per-line jobs are narrow projections or filters of one scan; the summaries
are one or two partial-then-final hash aggregations, and the period reports
join a size-checked broadcast of the periods. Jobs on "the newest extract"
choose it from the listing first (one tiny job) and push the name test into
the ledger scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.config import DEFAULT_WINDOW
from payledger.functions.cleansing import (
    account_code,
    amount_or_zero,
    canonical_type,
    normalise_type,
    null_tokens_to_null,
    parse_amount,
    parse_posting_date,
)
from payledger.functions.rules import measure_columns
from payledger.operators import (
    audit,
    changes,
    cleanse,
    duplicates,
    filters,
    names,
    payments,
    periods,
    settlement,
    summary,
    validate,
)
from payledger.plans.tables import keep_table, ledger_lines, newest_extract_lines, newest_extract_name, table

START, END = DEFAULT_WINDOW


def vendor_window_totals(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """The weekly report: per-vendor accrued purchases, adjustments, bills and payments.

    Newest extract, default filter, one reporting window; sorted by vendor.
    """
    lines = filters.filter_ledger(newest_extract_lines(spark, data_dir))
    return summary.vendor_totals(lines, start, end)


def null_token_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with missing-value tokens turned into nulls."""
    return cleanse.clean_null_tokens(ledger_lines(spark, data_dir))


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw amount with its exact parsed value (null when not a number)."""
    lines = ledger_lines(spark, data_dir)
    return lines.select("Amount", parse_amount("Amount").alias("amount_value"))


def amount_or_zero_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw amount with its parsed value, unreadable amounts counting as zero."""
    lines = ledger_lines(spark, data_dir)
    numeric = filters.is_numeric(lines, "Amount")
    return lines.select("Amount", amount_or_zero("Amount", numeric).alias("amount_value"))


def posting_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw posting date with the calendar date it denotes (null when unreadable)."""
    lines = ledger_lines(spark, data_dir)
    return lines.select("Date", parse_posting_date("Date").alias("posting_date"))


def account_code_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw account with its five-digit account code."""
    lines = ledger_lines(spark, data_dir)
    return lines.select("Account", account_code("Account").alias("account_code"))


def type_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw transaction type, trimmed, lower-cased and single-spaced."""
    lines = ledger_lines(spark, data_dir)
    return lines.select("Type", normalise_type("Type").alias("type_norm"))


def type_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw transaction type with its canonical name."""
    lines = ledger_lines(spark, data_dir)
    return lines.select("Type", canonical_type("Type").alias("type_canonical"))


def ledger_cleanse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The classified newest extract, written as a table (at ``out`` if given) and read back.

    One row per line: vendor, parsed date, amount, account code, canonical
    type, class and whether the weekly filter keeps it, beside the raw text.
    """
    lines = newest_extract_lines(spark, data_dir)
    amount = filters.amount_value(lines, "Amount")
    typed = lines.select(
        null_tokens_to_null("Name").alias("Name"),
        "Date", "Amount", "Account", "Type", "merchType", "Category",
        parse_posting_date("Date").alias("posting_date"),
        F.coalesce(amount, F.lit(0).cast("decimal(28,6)")).alias("amount_value"),
        account_code("Account").alias("account_code"),
        canonical_type("Type").alias("type_canonical"),
        filters.ledger_filter_condition(amount, numeric_amount=True).alias("passes_filter"),
    )
    classified = cleanse.with_line_class(typed).select(
        "Name", "Date", "Amount", "Account", "Type", "merchType", "Category", "posting_date",
        "amount_value", "account_code", "type_canonical", "line_class", "passes_filter",
    )
    return keep_table(classified, "classified_ledger", out)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns the filter and the vendor totals need, and whether the ledger has them."""
    return validate.required_columns_report(ledger_lines(spark, data_dir))


def ledger_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every extract kept by the weekly filter, Amount parsed."""
    return filters.filter_ledger(ledger_lines(spark, data_dir))


def nonzero_amount_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount is a non-zero number, Amount parsed."""
    return filters.filter_nonzero_amount(ledger_lines(spark, data_dir))


def merch_type_filter(spark: SparkSession, data_dir: str, value: str = "Merch") -> DataFrame:
    """Lines whose merchandise type equals ``value`` exactly."""
    return filters.filter_merch_type(ledger_lines(spark, data_dir), value)


def category_filter(spark: SparkSession, data_dir: str, value: str = "Home Services") -> DataFrame:
    """Lines whose category matches ``value`` ignoring case and outer space."""
    return filters.filter_category(ledger_lines(spark, data_dir), value)


def date_window_filter(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Lines whose posting date lies in the window, with the parsed date."""
    return filters.filter_date_window(ledger_lines(spark, data_dir), start, end)


def null_vendor_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that name a vendor."""
    return filters.drop_null_vendor(ledger_lines(spark, data_dir))


def _flag(spark: SparkSession, data_dir: str, rule: str, out_col: str) -> DataFrame:
    lines = ledger_lines(spark, data_dir).select("Account", "Type")
    return cleanse.with_rule_flag(cleanse.with_type_fields(lines), rule, out_col)


def payment_rule_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's account and type with whether the payment rule matches."""
    return _flag(spark, data_dir, "payment", "is_payment")


def accrual_rule_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's account and type with whether the accrued-purchase rule matches."""
    return _flag(spark, data_dir, "accrued", "is_accrual")


def bill_rule_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's account and type with whether the bill rule matches."""
    return _flag(spark, data_dir, "bill", "is_bill")


def adjustment_rule_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's account and type with whether the adjustment rule matches."""
    return _flag(spark, data_dir, "adjustments", "is_adjustment")


def transaction_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's account and type with its one class."""
    lines = ledger_lines(spark, data_dir).select("Account", "Type")
    return cleanse.with_line_class(cleanse.with_type_fields(lines))


def measure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of the newest extract with its amount spread into the four measures."""
    lines = newest_extract_lines(spark, data_dir)
    amount = F.coalesce(filters.amount_value(lines, "Amount"), F.lit(0).cast("decimal(28,6)"))
    typed = lines.select(
        "Name",
        account_code("Account").alias("account_code"),
        canonical_type("Type").alias("type_canonical"),
        amount.alias("amount_value"),
    )
    classed = cleanse.with_line_class(typed).select("Name", "line_class", "amount_value")
    return classed.select("Name", "line_class", "amount_value", *measure_columns("line_class", "amount_value"))


def class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (account code, canonical type) pair of the newest extract with its class and count."""
    return summary.class_matrix(newest_extract_lines(spark, data_dir))


def ledger_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: lines read, column count and lines kept by the weekly filter."""
    return summary.ledger_row_counts(ledger_lines(spark, data_dir))


def vendor_class_control_totals(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Per vendor of the weekly report: line counts, lines of class other and amounts."""
    return summary.vendor_class_control_totals(newest_extract_lines(spark, data_dir), start, end)


def rejected_line_audit(spark: SparkSession, data_dir: str, start=START, end=END, out: str | None = None) -> DataFrame:
    """Lines of the newest extract the weekly report leaves out, with the first reason.

    Written to a quarantine table, at ``out`` or else in the shared folder,
    and read back.
    """
    lines = newest_extract_lines(spark, data_dir)
    rejected = audit.rejected_lines(lines, start, end).drop("source_file")
    return keep_table(rejected, "rejected_lines", out)


def extract_control_totals(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Per extract file: rows read, filtered, in the window, vendors and the four totals."""
    return summary.extract_control_totals(ledger_lines(spark, data_dir), start, end)


def type_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction types of the newest extract with canonical type, known flag and count."""
    return summary.type_value_profile(newest_extract_lines(spark, data_dir))


def extract_vendor_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vendors per extract file."""
    return summary.approx_vendor_counts(ledger_lines(spark, data_dir))


def vendor_fiscal_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and fiscal week of the newest extract: line count and the four measures.

    The weekly report for every week at once, on the 4-5-4 fiscal calendar;
    the default filter applies and days outside every fiscal year drop.
    """
    lines = filters.filter_ledger(newest_extract_lines(spark, data_dir))
    return periods.vendor_fiscal_week_totals(lines, table(spark, data_dir, "fiscal_years"))


def window_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid requested window and vendor: line count and the four measures.

    Runs the weekly report for every window users asked for in one pass over
    the newest extract; invalid windows are left out.
    """
    lines = filters.filter_ledger(newest_extract_lines(spark, data_dir))
    return periods.window_vendor_totals(lines, table(spark, data_dir, "report_windows"))


def vendor_report_preview(spark: SparkSession, data_dir: str, start=START, end=END, n: int = 5) -> DataFrame:
    """The first five vendors of the weekly report by name, for a quick look."""
    lines = filters.filter_ledger(newest_extract_lines(spark, data_dir))
    return summary.preview(summary.vendor_totals(lines, start, end, order=False), n)


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines occurring more than once, identically, within an extract, with their count."""
    return duplicates.duplicate_lines(ledger_lines(spark, data_dir))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor names of the newest extract that differ only by case, Unicode form or outer space."""
    return names.vendor_name_variants(newest_extract_lines(spark, data_dir))


def extract_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest extract that are new, gone or changed since last week's extract.

    Last week's extract is the latest one stamped at least seven days before
    the newest, so a re-run or aborted export minutes earlier is never the
    baseline.
    """
    listing = table(spark, data_dir, "extract_listing")
    newest = newest_extract_name(spark, data_dir)
    older = changes.previous_extract(listing, newest)
    return changes.extract_changes(ledger_lines(spark, data_dir), older, newest)


def payable_aging(spark: SparkSession, data_dir: str, cut_off=END) -> DataFrame:
    """What is still owed to each vendor at the cut-off date, by age, and credit left over."""
    return settlement.payable_aging(filters.filter_ledger(newest_extract_lines(spark, data_dir)), cut_off)


def payment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payments and credits settled which bills, oldest first, and how many days later."""
    return settlement.payment_timing(filters.filter_ledger(newest_extract_lines(spark, data_dir)))


def payable_year_over_year(spark: SparkSession, data_dir: str, fiscal_year: int = 2025, last_day=END) -> DataFrame:
    """The four measures per vendor and fiscal period beside the same weeks of the year before, with totals."""
    lines = filters.filter_ledger(newest_extract_lines(spark, data_dir))
    return periods.year_over_year(lines, table(spark, data_dir, "fiscal_years"), fiscal_year, last_day)


def payment_forecast(spark: SparkSession, data_dir: str, last_day=END) -> DataFrame:
    """Payments expected in each of the next four weeks, after a year of payments and what was expected of them."""
    return payments.payment_forecast(filters.filter_ledger(newest_extract_lines(spark, data_dir)), last_day)


def unusual_payment_report(spark: SparkSession, data_dir: str, factor=payments.UNUSUAL_FACTOR) -> DataFrame:
    """Payments of at least ``factor`` times what the vendor usually gets."""
    return payments.unusual_payments(newest_extract_lines(spark, data_dir), factor)
