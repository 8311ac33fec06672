"""Fixed values the ledger jobs rely on.

Everything here is a default: each operator takes these as parameters, so a
team with a different chart of accounts or extract naming passes its own.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field

from pyspark.sql.types import DecimalType

# Spreadsheet-style missing-value tokens: a cell equal to one of these, whole
# and exactly (no trimming, case-sensitive), is treated as missing.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Whole-value recoding of normalised transaction types to canonical names.
TYPE_ALIASES: dict[str, str] = {
    "bill": "vendor bill",
    "vendorbill": "vendor bill",
    "journal entry": "journal",
    "itemreceipt": "item receipt",
    "billpayment": "bill payment",
    "vendorprepayment": "vendor prepayment",
    "vendorprepayment application": "vendor prepayment application",
}

# Account codes and canonical types of the classification rules.
ACCRUED_ACCOUNTS = (21109, 21142)
BILL_ACCOUNTS = (21142, 21110, 21117)
PAYMENT_ACCOUNTS = (13150, 21110, 21117)
ACCRUED_TYPES = ("vendor bill", "bill credit", "item receipt")
BILL_TYPES = ("vendor bill", "bill credit", "vendor credit", "journal")
PAYMENT_TYPES = ("bill payment", "vendor prepayment", "vendor prepayment application")
ADJUSTMENT_TYPES = ("journal",)

# Last week of each of the first eleven 4-5-4 periods; period 12 runs to the
# end of the year (week 52, or 53 in a long year).
PERIOD_ENDS = (4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48)

# Extract file names: AP_Analysis_Report_YYYYMMDD_HHMMSS.csv, matched whole.
EXTRACT_NAME_PATTERN = r"^AP_Analysis_Report_([0-9]{8})_([0-9]{6})\.csv$"

# The reporting week the weekly job is run for by default.
DEFAULT_WINDOW = (datetime.date(2025, 8, 18), datetime.date(2025, 8, 24))

# Exact money type of a parsed amount, and of sums over it.
AMOUNT_TYPE = DecimalType(28, 6)
TOTAL_TYPE = DecimalType(38, 6)

# Ledger column names as the extract writer names them.
LEDGER_COLUMNS = (
    "Type", "Date", "Num", "Name", "Memo", "Account", "Amount",
    "merchType", "Category", "Location",
)

CLASS_OTHER = "other"


@dataclass(frozen=True)
class Rule:
    """One classification rule.

    A line matches when its canonical type is in ``types`` and its account
    code is in ``accounts`` (when given) and not in ``excluded_accounts``
    (when given). A missing account code is never in a list, so it fails an
    ``accounts`` test and passes an ``excluded_accounts`` test.
    """

    name: str
    types: tuple[str, ...]
    accounts: tuple[int, ...] | None = None
    excluded_accounts: tuple[int, ...] | None = None


@dataclass(frozen=True)
class RuleSet:
    """Ordered rules; the first matching rule names the class."""

    rules: tuple[Rule, ...] = field(default_factory=lambda: DEFAULT_RULES)
    fallback: str = CLASS_OTHER

    def rule(self, name: str) -> Rule:
        for r in self.rules:
            if r.name == name:
                return r
        raise KeyError(name)


DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("payment", PAYMENT_TYPES, accounts=PAYMENT_ACCOUNTS),
    Rule("accrued", ACCRUED_TYPES, accounts=ACCRUED_ACCOUNTS),
    Rule("bill", BILL_TYPES, accounts=BILL_ACCOUNTS),
    Rule("adjustments", ADJUSTMENT_TYPES, excluded_accounts=BILL_ACCOUNTS),
)

# Canonical types some rule knows about.
KNOWN_TYPES: tuple[str, ...] = tuple(
    dict.fromkeys(ACCRUED_TYPES + BILL_TYPES + PAYMENT_TYPES + ADJUSTMENT_TYPES)
)

# Report measure of each class, as (class, report heading, column name).
MEASURES: tuple[tuple[str, str, str], ...] = (
    ("accrued", "Accrued Purchases", "accrued_purchases"),
    ("adjustments", "Adjustments", "adjustments"),
    ("bill", "Bill", "bill"),
    ("payment", "Payment", "payment"),
)
