"""Classification: every account x type cell of the rule matrix, and the flags."""

from __future__ import annotations

from pyspark.sql import functions as F

from payledger.config import Rule, RuleSet
from payledger.functions.rules import classify, measure_columns, rule_flag

ACCOUNTS = [13150, 21109, 21110, 21117, 21142, 50000, None]
# Expected class per canonical type, by the account codes above.
MATRIX = {
    "vendor bill": ["other", "accrued", "bill", "bill", "accrued", "other", "other"],
    "bill credit": ["other", "accrued", "bill", "bill", "accrued", "other", "other"],
    "item receipt": ["other", "accrued", "other", "other", "accrued", "other", "other"],
    "vendor credit": ["other", "other", "bill", "bill", "bill", "other", "other"],
    "journal": ["adjustments", "adjustments", "bill", "bill", "bill", "adjustments", "adjustments"],
    "bill payment": ["payment", "other", "payment", "payment", "other", "other", "other"],
    "vendor prepayment": ["payment", "other", "payment", "payment", "other", "other", "other"],
    "vendor prepayment application": ["payment", "other", "payment", "payment", "other", "other", "other"],
    "billcredit": ["other"] * 7,
    "check": ["other"] * 7,
    None: ["other"] * 7,
}


def _matrix_frame(spark):
    rows = [(t, a) for t in MATRIX for a in ACCOUNTS]
    return spark.createDataFrame(rows, "t string, a int")


def test_class_matrix(spark):
    df = _matrix_frame(spark).select("t", "a", classify("a", "t").alias("c"))
    got = {(r.t, r.a): r.c for r in df.collect()}
    for t, classes in MATRIX.items():
        for a, c in zip(ACCOUNTS, classes):
            assert got[(t, a)] == c, (t, a)


def test_flags_never_null_and_consistent(spark):
    rules = RuleSet()
    df = _matrix_frame(spark).select(
        "t", "a", classify("a", "t").alias("c"),
        *[rule_flag(r, "a", "t").alias(r.name) for r in rules.rules],
    )
    for r in df.collect():
        flags = [r[rule.name] for rule in rules.rules]
        assert None not in flags
        first = next((rule.name for rule, f in zip(rules.rules, flags) if f), "other")
        assert r.c == first


def test_adjustment_counts_missing_account(spark):
    rule = RuleSet().rule("adjustments")
    df = spark.createDataFrame([("journal", None), ("journal", 21110), (None, None)], "t string, a int")
    assert [r[0] for r in df.select(rule_flag(rule, "a", "t")).collect()] == [True, False, False]


def test_custom_rules_apply_in_order(spark):
    rules = RuleSet((Rule("first", ("x",), accounts=(1,)), Rule("second", ("x",))), fallback="none")
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 1)], "t string, a int")
    assert [r[0] for r in df.select(classify("a", "t", rules)).collect()] == ["first", "second", "none"]


def test_measures_sum_to_amount_unless_other(spark):
    df = spark.createDataFrame(
        [(c, -12.5) for c in ["accrued", "adjustments", "bill", "payment", "other"]], "c string, amt double"
    ).select("c", F.col("amt").cast("decimal(28,6)").alias("amt"))
    out = df.select("c", "amt", *measure_columns("c", "amt")).collect()
    for r in out:
        total = r.accrued_purchases + r.adjustments + r.bill + r.payment
        assert total == (0 if r.c == "other" else r.amt)
