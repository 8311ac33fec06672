"""Command line: the weekly report and its audit from a folder of extracts.

    python -m payledger report --extracts FOLDER --start 2025-08-18 --end 2025-08-24 --out OUT
    python -m payledger audit  --extracts FOLDER --start 2025-08-18 --end 2025-08-24 --out OUT
    python -m payledger export --extracts FOLDER --out OUT
    python -m payledger quarantine --extracts FOLDER --start ... --end ... --out OUT --checkpoint CHK

(or ``spark-submit payledger/cli.py report ...`` on a cluster)

``report`` writes the per-vendor summary, ``audit`` the lines the report
leaves out with their reason (both as Parquet), ``export`` the filtered
newest extract as comma-separated text, and ``quarantine`` appends the
failing lines of every extract that has landed since its last run (add
``--continuous`` to keep watching the folder). Counts go to standard output.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from payledger.operators.audit import rejected_lines
from payledger.plans.report import export_filtered_ledger, weekly_vendor_report
from payledger.sources.extract import load_latest_extract
from payledger.streaming.quarantine import start_extract_quarantine


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payledger", description=__doc__.split("\n", 1)[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "audit", "export", "quarantine"):
        p = sub.add_parser(name)
        p.add_argument("--extracts", required=True, help="folder of AP_Analysis_Report_*.csv extracts")
        p.add_argument("--out", required=True, help="output folder (must not exist, except for quarantine)")
        if name != "export":
            p.add_argument("--start", required=True, help="first day of the window, inclusive")
            p.add_argument("--end", required=True, help="last day of the window, inclusive")
        if name == "quarantine":
            p.add_argument("--checkpoint", required=True, help="folder that records the stream's progress")
            p.add_argument("--continuous", action="store_true", help="keep watching for new extracts")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"payledger-{args.command}").getOrCreate()
    if args.command == "report":
        report = weekly_vendor_report(spark, args.extracts, args.start, args.end)
        report.summary.write.parquet(args.out)
        print(json.dumps({"extract": report.extract_name, **report.row_counts()}))
    elif args.command == "audit":
        lines, name = load_latest_extract(spark, args.extracts)
        rejected_lines(lines, args.start, args.end).write.parquet(args.out)
        print(json.dumps({"extract": name}))
    elif args.command == "export":
        export_filtered_ledger(spark, args.extracts, args.out)
        print(json.dumps({"written": args.out}))
    else:
        query = start_extract_quarantine(
            spark, args.extracts, args.out, args.checkpoint,
            start=args.start, end=args.end, available_now=not args.continuous,
        )
        query.awaitTermination()
        print(json.dumps({"quarantine": args.out}))


if __name__ == "__main__":
    main()
