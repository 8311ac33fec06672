"""The command line writes the report and the audit of the newest extract."""

from __future__ import annotations

from payledger.cli import main

# Invented extract lines.
TEXT = (
    "Type^Date^Num^Name^Memo^Account^Amount^merchType^Category^Location\n"
    "Bill^8/20/2025^B1^Acme^m^21110 Trade^300^Merch^Home Services^S1\n"
    "Bill^8/20/2025^B2^Acme^m^21110 Trade^x^Merch^Home Services^S1\n"
)


def test_report_and_audit(spark, tmp_folder, capsys):
    extracts = tmp_folder / "extracts"
    extracts.mkdir()
    (extracts / "AP_Analysis_Report_20250825_060000.csv").write_text(TEXT)
    window = ["--start", "2025-08-18", "--end", "2025-08-24"]
    main(["report", "--extracts", str(extracts), "--out", str(tmp_folder / "report"), *window])
    assert '"rows_read": 2' in capsys.readouterr().out
    report = spark.read.parquet(str(tmp_folder / "report")).collect()
    assert [(r.Vendor, float(r.Bill)) for r in report] == [("Acme", 300.0)]
    main(["audit", "--extracts", str(extracts), "--out", str(tmp_folder / "audit"), *window])
    audit = spark.read.parquet(str(tmp_folder / "audit")).collect()
    assert [(r.Num, r.reject_reason) for r in audit] == [("B2", "amount_unreadable")]
    main(["export", "--extracts", str(extracts), "--out", str(tmp_folder / "export")])
    assert spark.read.option("header", True).csv(str(tmp_folder / "export")).count() == 1


def test_quarantine_command(spark, tmp_folder):
    extracts = tmp_folder / "extracts"
    extracts.mkdir()
    (extracts / "AP_Analysis_Report_20250825_060000.csv").write_text(TEXT)
    args = ["quarantine", "--extracts", str(extracts), "--out", str(tmp_folder / "q"),
            "--checkpoint", str(tmp_folder / "chk"), "--start", "2025-08-18", "--end", "2025-08-24"]
    main(args)
    main(args)
    rows = spark.read.parquet(str(tmp_folder / "q")).collect()
    assert [(r.Num, r.reject_reason) for r in rows] == [("B2", "amount_unreadable")]
