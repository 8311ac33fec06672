"""Whole-table cleansing and classification of ledger lines.

These are narrow projections: every output row comes from one input row,
with no shuffle, so they pipeline with the scan in one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.config import NULL_TOKENS, RuleSet
from payledger.functions.cleansing import (
    account_code,
    canonical_type,
    normalise_type,
    null_tokens_to_null,
    parse_posting_date,
)
from payledger.functions.rules import classify, measure_columns, rule_flag
from payledger.operators.filters import amount_value, ledger_filter_condition
from payledger.operators.validate import require_all


def clean_null_tokens(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
    keep: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Turn whole-value missing-value tokens into nulls in the string columns.

    ``columns`` defaults to every string column except those in ``keep``.
    Nothing is trimmed first; case matters. Idempotent.
    """
    tokens = list(tokens)
    if columns is None:
        columns = [
            f.name for f in df.schema.fields
            if f.dataType.typeName() == "string" and f.name not in keep
        ]
    return df.withColumns({c: null_tokens_to_null(c, tokens) for c in columns})


def with_type_fields(df: DataFrame, type_col: str = "Type", account_col: str = "Account") -> DataFrame:
    """Add ``account_code`` and ``type_canonical``."""
    return df.withColumns(
        {"account_code": account_code(account_col), "type_canonical": canonical_type(type_col)}
    )


def with_rule_flag(df: DataFrame, rule_name: str, out_col: str, rules: RuleSet | None = None) -> DataFrame:
    """Add the flag of one named rule over ``account_code`` and ``type_canonical``."""
    rule = (rules or RuleSet()).rule(rule_name)
    return df.withColumn(out_col, rule_flag(rule, "account_code", "type_canonical"))


def with_line_class(df: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Add ``line_class``: the first matching rule, else ``other``."""
    return df.withColumn("line_class", classify("account_code", "type_canonical", rules))


def classify_lines(
    df: DataFrame,
    *,
    date_col: str = "Date",
    amount_col: str = "Amount",
    account_col: str = "Account",
    type_col: str = "Type",
    rules: RuleSet | None = None,
) -> DataFrame:
    """Add posting_date, amount_value, account_code, type_canonical and line_class.

    An unreadable amount counts as zero; an already numeric amount passes.
    """
    require_all(df, [date_col, amount_col, account_col, type_col])
    typed = df.withColumns(
        {
            "posting_date": parse_posting_date(date_col),
            "amount_value": F.coalesce(amount_value(df, amount_col), F.lit(0).cast("decimal(28,6)")),
            "account_code": account_code(account_col),
            "type_canonical": canonical_type(type_col),
        }
    )
    return with_line_class(typed, rules)


def with_filter_flag(
    df: DataFrame,
    out_col: str = "passes_filter",
    *,
    amount_col: str = "Amount",
    merch_col: str = "merchType",
    category_col: str = "Category",
    keep_merch_value: str = "Merch",
    keep_category_value: str = "Home Services",
) -> DataFrame:
    """Add a never-null flag saying whether a row passes the weekly report filter."""
    cond = ledger_filter_condition(
        amount_value(df, amount_col), merch_col, category_col,
        keep_merch_value, keep_category_value, numeric_amount=True,
    )
    return df.withColumn(out_col, cond)


def spread_measures(df: DataFrame, class_col: str = "line_class", amount_col: str = "amount_value") -> DataFrame:
    """Add the four report measures: the amount under its class, zero elsewhere."""
    return df.select("*", *measure_columns(class_col, amount_col))


def type_norm(df: DataFrame, type_col: str = "Type") -> DataFrame:
    """Add ``type_norm``: trimmed, lower-cased, single-spaced transaction type."""
    return df.withColumn("type_norm", normalise_type(type_col))
