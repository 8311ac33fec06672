"""Column -> Column building blocks: cleansing, rules and fiscal weeks."""

from payledger.functions.cleansing import (
    account_code,
    amount_or_zero,
    canonical_type,
    is_null_or_token,
    normalise_type,
    null_tokens_to_null,
    parse_amount,
    parse_date_value,
    parse_posting_date,
    recode,
    strip_ws,
)
from payledger.functions.fiscal import (
    column_label,
    period_of,
    period_of_week,
    report_label,
    week_from_label,
    week_of_name,
)
from payledger.functions.rules import classify, measure, measure_columns, rule_flag

__all__ = [
    "account_code",
    "amount_or_zero",
    "canonical_type",
    "classify",
    "column_label",
    "is_null_or_token",
    "measure",
    "measure_columns",
    "normalise_type",
    "null_tokens_to_null",
    "parse_amount",
    "parse_date_value",
    "parse_posting_date",
    "period_of",
    "period_of_week",
    "recode",
    "report_label",
    "rule_flag",
    "strip_ws",
    "week_from_label",
    "week_of_name",
]
