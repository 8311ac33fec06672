"""Physical plans: no Python in the hot path, pushed filters, pruned columns, one shuffle."""

from __future__ import annotations

import contextlib
import io
import re

from payledger.operators.payments import parsed_payments
from payledger.plans import ledger


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_weekly_report_plan(spark, data_root):
    plan = _plan(ledger.vendor_window_totals(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EqualTo(source_file," in plan.split("PushedFilters: ")[1].splitlines()[0]
    read_schema = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schema and all("Memo" not in s and "Location" not in s and "Num" not in s for s in read_schema)
    assert plan.count("hashpartitioning(") == 1
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_control_totals_plan_has_partial_aggregation(spark, data_root):
    plan = _plan(ledger.extract_control_totals(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan
    assert plan.count("partial_") >= 2


def test_merchandise_type_is_tested_by_the_scan(spark, data_root):
    from payledger.plans import ledger

    for job in (ledger.merch_type_filter, ledger.ledger_filter, ledger.vendor_window_totals):
        pushed = _plan(job(spark, str(data_root / "sf0.001"))).split("PushedFilters: ")[1].splitlines()[0]
        assert "EqualTo(merchType,Merch)" in pushed, job.__name__


def test_generated_methods_are_short_enough_to_be_compiled(spark, data_root):
    # The JVM only interprets methods of more than 8000 bytes, which takes many times as long.
    for job in (ledger.nonzero_amount_filter, ledger.ledger_filter, ledger.payable_aging, ledger.payment_timing):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            code = _plan(job(spark, str(data_root / "sf0.001")), "codegen")
        finally:
            spark.conf.unset("spark.sql.adaptive.enabled")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000, job.__name__


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_settlement_reports_parse_each_date_once(spark, data_root):
    for job in (ledger.payable_aging, ledger.payment_timing):
        # One for each of the two shapes of a date.
        assert _optimized(job(spark, str(data_root / "sf0.001"))).count("try_make_timestamp_ntz") == 2, job.__name__


def test_aging_sums_each_vendor_once_and_sorts_no_days(spark, data_root):
    plan = _optimized(ledger.payable_aging(spark, str(data_root / "sf0.001")))
    assert "Window" not in plan and plan.count("Aggregate") == 1


def test_payments_are_told_apart_by_one_reading_of_their_type(spark, data_root):
    plan = _optimized(parsed_payments(ledger.ledger_lines(spark, str(data_root / "sf0.001"))))
    assert plan.count("translate(lower(") == 1
