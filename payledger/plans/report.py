"""The weekly report end to end, from a folder of extract files.

``weekly_vendor_report`` is the whole job: choose the newest extract by the
stamp in its name, read it, apply the weekly filter and total the four
measures per vendor over the reporting window. Only the folder listing and
the chosen name pass through the driver; the lines stay on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.config import DEFAULT_WINDOW
from payledger.operators.filters import filter_ledger, ledger_filter_condition
from payledger.operators.summary import vendor_totals
from payledger.operators.validate import validate_window
from payledger.plans.tables import keep_table
from payledger.sources.extract import EXTRACT_GLOB, load_latest_extract, read_delimited_strings, split_extract, write_delimited
from payledger.sources.snapshots import choose_latest, list_folder


@dataclass
class WeeklyReport:
    """The report, the extract it came from and the lines behind it."""

    summary: DataFrame
    extract_name: str
    lines: DataFrame
    filtered: DataFrame

    def row_counts(self) -> dict[str, int]:
        """Lines read, columns, and lines kept by the filter, in one pass."""
        counts = self.lines.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(ledger_filter_condition()).alias("kept"),
        ).first()
        return {"rows_read": counts["rows"], "columns": len(self.lines.columns), "rows_kept": counts["kept"]}


def weekly_vendor_report(
    spark: SparkSession, extract_folder: str, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1],
    part_folders: bool = False,
) -> WeeklyReport:
    """Per-vendor accrued purchases, adjustments, bills and payments of the newest extract.

    The window is checked before the folder is listed, so a bad request
    fails at once.
    """
    validate_window(start, end)
    lines, name = load_latest_extract(spark, extract_folder, part_folders=part_folders)
    filtered = filter_ledger(lines)
    return WeeklyReport(vendor_totals(filtered, start, end), name, lines, filtered)


@dataclass
class LandedExtract:
    """An extract as tables: its name, the lines reports read, and those set aside with their text and a reason."""

    extract_name: str
    lines: DataFrame
    rejected: DataFrame

    def all_lines(self) -> DataFrame:
        """Landed and set-aside lines together: one row for every line of the file."""
        return self.lines.unionByName(self.rejected, allowMissingColumns=True)


def land_latest_extract(
    spark: SparkSession, extract_folder: str, lines_out: str, rejected_out: str, part_folders: bool = False
) -> LandedExtract:
    """Parse the newest extract once and keep it as a table at ``lines_out`` for all reports.

    Lines with more fields than the header go to ``rejected_out`` instead of
    failing the read or losing fields. A large file is read by many tasks.
    """
    path, _, _ = choose_latest(list_folder(spark, extract_folder, name_glob=EXTRACT_GLOB), include_dirs=part_folders)
    # Written once with both kinds of lines, so the text isn't parsed a second time.
    parsed = keep_table(split_extract(spark, f"{extract_folder.rstrip('/')}/{path}"), "parsed_extract")
    aside = F.col("reject_reason").isNotNull()
    lines = keep_table(parsed.where(~aside).drop("raw_line", "reject_reason"), "extract_lines", lines_out)
    rejected = keep_table(parsed.where(aside).select("raw_line", "reject_reason"), "rejected_lines", rejected_out)
    return LandedExtract(path, lines, rejected)


def export_filtered_ledger(spark: SparkSession, extract_folder: str, out_folder: str, part_folders: bool = False) -> DataFrame:
    """Write the filtered newest extract as comma-separated text and return it read back.

    One header line, columns in extract order, values as they are (outer
    spaces kept), amounts as plain decimals, null as an empty field.
    """
    lines, _ = load_latest_extract(spark, extract_folder, part_folders=part_folders)
    write_delimited(filter_ledger(lines), out_folder)
    return read_delimited_strings(spark, out_folder)
