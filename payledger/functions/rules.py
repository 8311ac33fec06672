"""Classification rules as Column expressions.

A rule set is plain configuration (:class:`payledger.config.RuleSet`); these
functions turn it into boolean flags and one ``CASE WHEN`` chain, which
Catalyst compiles to ``In``/``InSet`` tests inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.config import AMOUNT_TYPE, MEASURES, Rule, RuleSet


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_flag(rule: Rule, code: Column | str, ctype: Column | str) -> Column:
    """True when a line matches ``rule``; never null.

    A null type matches nothing. A null account code is in no list: it
    fails an account list and passes an excluded-account list.
    """
    code, ctype = _col(code), _col(ctype)
    cond = F.coalesce(ctype.isin(list(rule.types)), F.lit(False))
    if rule.accounts is not None:
        cond = cond & F.coalesce(code.isin(list(rule.accounts)), F.lit(False))
    if rule.excluded_accounts is not None:
        cond = cond & ~F.coalesce(code.isin(list(rule.excluded_accounts)), F.lit(False))
    return cond


def classify(code: Column | str, ctype: Column | str, rules: RuleSet | None = None) -> Column:
    """The name of the first matching rule, else the fallback class."""
    rules = rules or RuleSet()
    out = None
    for rule in rules.rules:
        flag = rule_flag(rule, code, ctype)
        out = F.when(flag, rule.name) if out is None else out.when(flag, rule.name)
    return F.lit(rules.fallback) if out is None else out.otherwise(rules.fallback)


def measure(line_class: Column | str, amount: Column | str, class_name: str) -> Column:
    """The amount when the line is of ``class_name``, else zero; signs kept."""
    return F.when(_col(line_class) == class_name, _col(amount)).otherwise(
        F.lit(0).cast(AMOUNT_TYPE)
    )


def measure_columns(
    line_class: Column | str, amount: Column | str, names: str = "column"
) -> list[Column]:
    """One measure column per report class, named by heading or column name."""
    idx = 1 if names == "heading" else 2
    return [measure(line_class, amount, m[0]).alias(m[idx]) for m in MEASURES]
