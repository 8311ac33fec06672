"""Extract folders: choosing the newest extract, reading and writing delimited text."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from payledger.operators.filters import filter_ledger
from payledger.plans.report import export_filtered_ledger, land_latest_extract, weekly_vendor_report
from payledger.sources import catalog, choose_latest, list_folder, load_latest_extract, read_extract

HEADER = "Type^Date^Num^Name^Memo^Account^Amount^merchType^Category^Location"
# Invented extract text: quoted caret, doubled quotes, a line break inside a
# memo, outer spaces, null tokens and an empty field.
NEWEST_LINES = [
    'Bill^8/20/2025^BILL-1^Acme^"a^b"^21110 Trade^300^Merch^Home Services^S1',
    'Bill Payment^8/21/2025^^Acme^"said ""hi""\nsecond line"^21110 Trade^(40.00)^Merch^ Home Services ^S2',
    'Journal^8/22/2025^JE-1^NA^#N/A^21109 Accrued^5^Merch^Home Services^null',
    'Bill^8/22/2025^BILL-2^  Birch  ^plain^21110 Trade^0^Merch^Home Services^S3',
]


def _write(folder: Path, name: str, lines, mtime=None):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]) + "\n" if lines is not None else "")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def extract_folder(tmp_folder):
    _write(tmp_folder, "AP_Analysis_Report_20250825_060000.csv", NEWEST_LINES)
    _write(tmp_folder, "AP_Analysis_Report_20250825_055959.csv", ["Bill^8/20/2025^x^Old^m^21110^1^Merch^Home Services^S"])
    newest_mtime = datetime.datetime(2030, 1, 1).timestamp()
    _write(tmp_folder, "AP_Analysis_Report_20250818_235959.csv", ["Bill^8/20/2025^x^Old^m^21110^1^Merch^Home Services^S"], newest_mtime)
    for decoy in [
        "ap_analysis_report_20260101_000000.csv",
        "old_AP_Analysis_Report_20260101_000000.csv",
        "AP_Analysis_Report_20260101_000000.csv.bak",
        "AP_Analysis_Report_20260101_000000.CSV",
        "sub/AP_Analysis_Report_20260101_000000.csv",
    ]:
        _write(tmp_folder, decoy, ["Bill^8/20/2025^x^Decoy^m^21110^1^Merch^Home Services^S"])
    return tmp_folder


def test_listing_is_top_level(spark, extract_folder):
    rows = {r.path: r for r in list_folder(spark, str(extract_folder)).collect()}
    assert rows["sub"].is_dir and not rows["AP_Analysis_Report_20250825_060000.csv"].is_dir
    assert not any("/" in p for p in rows)


def test_newest_by_name_not_mtime(spark, extract_folder):
    lines, name = load_latest_extract(spark, str(extract_folder))
    assert name == "AP_Analysis_Report_20250825_060000.csv"
    assert lines.columns == HEADER.split("^")
    got = sorted(lines.collect(), key=lambda r: r.Num or "")
    assert len(got) == 4
    by_num = {r.Num: r for r in got}
    assert by_num["BILL-1"].Memo == "a^b"
    assert by_num[None].Memo == 'said "hi"\nsecond line'
    assert by_num[None].Category == " Home Services "
    assert by_num["JE-1"].Name is None and by_num["JE-1"].Memo is None and by_num["JE-1"].Location is None
    assert by_num["BILL-2"].Name == "  Birch  "


def test_no_matching_name(spark, tmp_folder):
    _write(tmp_folder, "README.txt", ["x"])
    with pytest.raises(FileNotFoundError):
        load_latest_extract(spark, str(tmp_folder))


def test_impossible_stamp(spark, extract_folder):
    _write(extract_folder, "AP_Analysis_Report_20251325_060000.csv", NEWEST_LINES)
    with pytest.raises(ValueError):
        load_latest_extract(spark, str(extract_folder))


def test_empty_newest_never_falls_back(spark, extract_folder):
    _write(extract_folder, "AP_Analysis_Report_20250901_000000.csv", None)
    with pytest.raises(ValueError, match="empty"):
        load_latest_extract(spark, str(extract_folder))


def test_catalog_over_listing_table(spark):
    ts = datetime.datetime(2025, 8, 20)
    listing = spark.createDataFrame(
        [
            ("AP_Analysis_Report_20250825_060000.csv", False, 10, ts),
            ("AP_Analysis_Report_20250818_060000.csv", False, 10, datetime.datetime(2030, 1, 1)),
            ("AP_Analysis_Report_20250825_060000.csv.tmp", False, 0, ts),
            ("AP_Analysis_Report_2025082_060000.csv", False, 10, ts),
            ("sub", True, 0, ts),
            ("sub/AP_Analysis_Report_20260101_000000.csv", False, 10, ts),
        ],
        "path string, is_dir boolean, size_bytes bigint, modified_at timestamp",
    )
    got = {r.path: r.snapshot_ts for r in catalog(listing).collect()}
    assert got == {
        "AP_Analysis_Report_20250825_060000.csv": datetime.datetime(2025, 8, 25, 6, 0),
        "AP_Analysis_Report_20250818_060000.csv": datetime.datetime(2025, 8, 18, 6, 0),
    }
    assert choose_latest(listing)[0] == "AP_Analysis_Report_20250825_060000.csv"
    empty = listing.where(F.col("is_dir"))
    with pytest.raises(FileNotFoundError):
        choose_latest(empty)


def test_report_from_folder(spark, extract_folder):
    report = weekly_vendor_report(spark, str(extract_folder), "2025-08-18", "2025-08-24")
    assert report.extract_name == "AP_Analysis_Report_20250825_060000.csv"
    rows = {r.Vendor: r for r in report.summary.collect()}
    # BILL-2 has a zero amount and JE-1 has no vendor, so only Acme remains.
    assert list(rows) == ["Acme"]
    assert float(rows["Acme"]["Bill"]) == 300.0 and float(rows["Acme"]["Payment"]) == -40.0
    assert report.row_counts() == {"rows_read": 4, "columns": 10, "rows_kept": 3}


def test_export_round_trip(spark, extract_folder, tmp_folder):
    out = tmp_folder / "export"
    back = export_filtered_ledger(spark, str(extract_folder), str(out))
    lines, _ = load_latest_extract(spark, str(extract_folder))
    expected = filter_ledger(lines).select(*[F.col(c).cast("string") for c in lines.columns])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert any(str(p).endswith(".csv") for p in out.iterdir())


def test_read_extract_file(spark, extract_folder):
    df = read_extract(spark, str(extract_folder / "AP_Analysis_Report_20250825_055959.csv"))
    assert df.count() == 1 and df.first().Name == "Old"


def test_spark_written_extracts(spark, tmp_folder):
    from payledger.sources import write_extract

    lines = spark.createDataFrame(
        [("Bill", "8/20/2025", "B1", "Acme", 'memo "q"\nnext', "21110", " 5 ", "Merch", "Home Services", "S")],
        ", ".join(f"{c} string" for c in HEADER.split("^")),
    )
    write_extract(lines.repartition(3), str(tmp_folder / "AP_Analysis_Report_20250825_060000.csv"))
    with pytest.raises(FileNotFoundError):
        load_latest_extract(spark, str(tmp_folder))
    got, name = load_latest_extract(spark, str(tmp_folder), part_folders=True)
    assert name == "AP_Analysis_Report_20250825_060000.csv"
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in lines.collect()]
    # An empty Spark-written extract that is newest must fail, not fall back.
    spark.createDataFrame([], "v string").write.text(str(tmp_folder / "AP_Analysis_Report_20250901_000000.csv"))
    with pytest.raises(ValueError, match="empty"):
        load_latest_extract(spark, str(tmp_folder), part_folders=True)


def test_listing_by_name(spark, extract_folder):
    names = {r.path for r in list_folder(spark, str(extract_folder), "AP_Analysis_Report_*").collect()}
    assert "sub" not in names and "ap_analysis_report_20260101_000000.csv" not in names
    assert "AP_Analysis_Report_20260101_000000.csv.bak" in names
    assert list_folder(spark, str(extract_folder), "nothing_*").count() == 0


def test_surplus_fields_are_never_cut(spark, tmp_folder):
    path = _write(tmp_folder, "AP_Analysis_Report_20250825_060000.csv", ["Bill^8/20/2025^x^Acme^m^21110^1^Merch^Home Services^S^extra"])
    for use in (lambda df: df.collect(), lambda df: df.count()):
        with pytest.raises(Exception, match="more fields than its header"):
            use(read_extract(spark, str(path)))
    with pytest.raises(Exception):
        read_extract(spark, str(path), mode="FAILFAST").collect()


def test_a_loose_separator_before_an_empty_last_column_fails_the_read(spark, tmp_folder):
    path = tmp_folder / "AP_Analysis_Report_20250825_060000.csv"
    path.write_text("Memo^Account^Amount^Location\na^b^21110 AP^5.00^\n")
    with pytest.raises(Exception, match="more fields than its header"):
        read_extract(spark, str(path)).select("Amount").collect()
    with pytest.raises(Exception, match="more fields than its header"):
        read_extract(spark, str(path), multi_line=False).select("Amount").collect()


def test_landed_and_rejected_lines_are_the_whole_file(spark, tmp_folder):
    path = tmp_folder / "AP_Analysis_Report_20250825_060000.csv"
    long = "x^" * 4000 + '""' * 4000
    good = [f'1^"{long}"^N/A', '2^"a\r\nb ^ ""c"""^ z ', "3^short", "3^short", "^^", '4^in "ner^q']
    loose = ["5^a^b^", '6^"q ^ q"^b^c', "7^^^^^^^^"]
    path.write_bytes("\r\n".join(["a^b^c", *good, *loose, ""]).encode())
    (tmp_folder / "AP_Analysis_Report_20260101_000000.csv").mkdir()
    landed = land_latest_extract(spark, str(tmp_folder), str(tmp_folder / "lines"), str(tmp_folder / "aside"))
    assert landed.extract_name == path.name
    assert sorted(map(tuple, landed.rejected.collect())) == [(line, "surplus_fields") for line in loose]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_folder / "lines")).collect()), key=str) == sorted([
        ("1", long.replace('""', '"'), None), ("2", 'a\r\nb ^ "c"', " z "), ("3", "short", None), ("3", "short", None), (None, None, None), ("4", 'in "ner', "q")], key=str)
    assert landed.all_lines().count() == len(good) + len(loose)


def test_report_checks_window_before_listing(spark, tmp_folder):
    with pytest.raises(ValueError):
        weekly_vendor_report(spark, str(tmp_folder / "missing"), "2025-08-24", "2025-08-18")


def test_crlf_extract_keeps_line_breaks_in_values(spark, tmp_folder):
    path = tmp_folder / "AP_Analysis_Report_20250825_060000.csv"
    path.write_bytes(b'a^b\r\n1^"x\r\ny"\r\n2\r\n')
    assert sorted(map(tuple, read_extract(spark, str(path)).collect())) == [("1", "x\r\ny"), ("2", None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_file_is_read_by_many_tasks(spark, tmp_folder, monkeypatch, line_end):
    from functools import partial
    from random import Random

    from payledger.sources import extract
    from payledger.sources.records import read_records

    # Made-up values, some of them badly quoted on purpose.
    values = ["", "a", " b ", 'in "ner', '"q ^ q"', f'"two{line_end}lines"', '"say ""x"""', f'"{line_end}""{line_end}^"', '""', f'x{"\r\n".replace(line_end, "") or "\n"}y', f'"{"long " * 20}{line_end}"']
    draw = Random(7)
    text = line_end.join(["a^b^c", *("^".join(['"shut" late'] * draw.choice([0, 0, 1]) + draw.choices(values, k=draw.choice([1, 2, 3, 3, 3]))) for _ in range(60)), "", " ", "last"])
    folder = tmp_folder / "parts"
    folder.mkdir()
    for name, end in (("part-0", line_end), ("part-1", f'^"never{line_end}shut')):
        (folder / name).write_bytes((text + end).encode())
    whole = extract.split_extract(spark, str(folder))
    monkeypatch.setattr(extract, "WHOLE_FILE_BYTES", 100)
    for size in (60, 333):
        monkeypatch.setattr(extract, "read_records", partial(read_records, piece_bytes=size))
        pieces = extract.split_extract(spark, str(folder))
        assert pieces.rdd.getNumPartitions() > 2 * len(text.encode()) // size
        assert sorted(map(tuple, pieces.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_relative_folder(spark, extract_folder, monkeypatch):
    import os

    here = os.path.relpath(extract_folder, spark._jvm.java.lang.System.getProperty("user.dir"))
    assert load_latest_extract(spark, here)[1] == "AP_Analysis_Report_20250825_060000.csv"


def test_impossible_stamp_fails_whatever_is_asked(spark):
    listing = spark.createDataFrame(
        [("AP_Analysis_Report_20250230_060000.csv", False, 10, datetime.datetime(2025, 8, 20))],
        "path string, is_dir boolean, size_bytes bigint, modified_at timestamp")
    for use in (lambda df: df.count(), lambda df: df.select("path").collect()):
        with pytest.raises(Exception, match="impossible extract stamp"):
            use(catalog(listing))


def test_large_extracts_are_written_as_many_files(spark, tmp_folder):
    from payledger.sources import write_extract
    from payledger.sources.extract import read_extract

    # Made-up lines, some with a quoted line break.
    lines = spark.createDataFrame([(f"{n}", "two\nlines" if n % 3 else "one") for n in range(10)], "Num string, Memo string")
    write_extract(lines.coalesce(1), str(tmp_folder / "extract"), lines_per_file=4)
    assert len(list((tmp_folder / "extract").glob("part-*.csv"))) == 3
    assert sorted(read_extract(spark, str(tmp_folder / "extract")).collect()) == sorted(lines.collect())


def test_an_export_of_many_files_reads_back_whole(spark, tmp_folder):
    from payledger.sources import write_delimited
    from payledger.sources.extract import read_delimited_strings

    lines = spark.range(10).selectExpr("cast(id as string) as Num", "' a, b ' as Memo")
    write_delimited(lines.coalesce(1), str(tmp_folder / "export"), lines_per_file=4)
    assert len(list((tmp_folder / "export").glob("part-*.csv"))) == 3
    assert sorted(read_delimited_strings(spark, str(tmp_folder / "export")).collect()) == sorted(lines.collect())


def test_the_newest_extract_is_loaded_from_many_files(spark, tmp_folder):
    from payledger.sources import write_extract
    from payledger.sources.extract import load_latest_extract

    name = "AP_Analysis_Report_20250825_060000.csv"
    lines = spark.range(10).selectExpr("cast(id as string) as Num", "'m' as Memo")
    write_extract(lines.coalesce(1), str(tmp_folder / name), lines_per_file=4)
    loaded, chosen = load_latest_extract(spark, str(tmp_folder), part_folders=True)
    assert chosen == name and loaded.rdd.getNumPartitions() <= len(list((tmp_folder / name).glob("part-*.csv"))) == 3
    assert sorted(loaded.collect()) == sorted(lines.collect())
