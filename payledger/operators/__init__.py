"""DataFrame -> DataFrame operators of the weekly payables report."""
from payledger.operators.calendar import fiscal_calendar, fiscal_week_labels
from payledger.operators.changes import extract_changes, previous_extract
from payledger.operators.names import vendor_name_variants
from payledger.operators.duplicates import duplicate_lines
from payledger.operators.cleanse import (
    classify_lines,
    clean_null_tokens,
    spread_measures,
    with_filter_flag,
    with_line_class,
    with_rule_flag,
    with_type_fields,
)
from payledger.operators.filters import (
    drop_null_vendor,
    filter_category,
    filter_date_window,
    filter_ledger,
    filter_merch_type,
    filter_nonzero_amount,
)
from payledger.operators.validate import (
    check_windows,
    require_all,
    require_first,
    required_columns_report,
    validate_window,
)

__all__ = [
    "check_windows",
    "classify_lines",
    "clean_null_tokens",
    "drop_null_vendor",
    "duplicate_lines",
    "extract_changes",
    "filter_category",
    "filter_date_window",
    "filter_ledger",
    "filter_merch_type",
    "filter_nonzero_amount",
    "fiscal_calendar",
    "fiscal_week_labels",
    "previous_extract",
    "require_all",
    "require_first",
    "required_columns_report",
    "spread_measures",
    "validate_window",
    "vendor_name_variants",
    "with_filter_flag",
    "with_line_class",
    "with_rule_flag",
    "with_type_fields",
]
