"""Reading and writing ledger extracts as delimited text.

Extracts are ``^``-delimited with a header and doubled quotes; every column
is read as a nullable string (no inference pass), and spreadsheet-style
missing-value tokens become nulls. Values may hold quoted line breaks, so
the reader defaults to ``multiLine``, with which Spark reads a file in one
task; larger files are first cut into records by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.config import NULL_TOKENS
from payledger.functions.cleansing import null_tokens_to_null
from payledger.sources.records import largest_file, read_records
from payledger.sources.snapshots import choose_latest, list_folder

CARET = "^"
# Folder entries worth listing when looking for extracts; the exact name
# pattern is checked afterwards.
EXTRACT_GLOB = "AP_Analysis_Report_*"
# Lines of one written file. Quoted line breaks let only one task read a file,
# so large tables are written as many files.
LINES_PER_FILE = 500_000
# Files up to this size are read by one task each.
WHOLE_FILE_BYTES = 128 << 20
# Reason for setting a line aside that has more fields than its header.
SURPLUS_FIELDS = "surplus_fields"
_RAW = "text of a line with another field count"


def read_extract(
    spark: SparkSession,
    path: str,
    *,
    sep: str = CARET,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
    null_tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    r"""Read one extract (a file, or a folder of part files) into string columns.

    Column names and order come from the header; values keep their outer
    spaces; a whole value equal to a missing-value token becomes null.
    A line with fewer fields than the header is padded with nulls; one with
    more fails the read, since an unquoted separator in a value moves every
    later field. ``mode="FAILFAST"`` rejects both. The line end is that of
    the header line, so ``\\r\\n`` inside a quoted value stays as it is.
    Raises ``ValueError`` when the extract is empty (has no header).
    """
    columns, lines = _parsed_lines(spark, path, sep, multi_line, mode)
    # Spark reads the raw text only beside another column, which the message therefore names.
    message = F.concat(
        F.lit(f"{path} has a line with more fields than its header; {columns[0]}: "), F.coalesce(F.col(f"`{columns[0]}`"), F.lit("")),
        F.lit("; line: "), F.substring(_RAW, 1, 500))
    whole = lines.where(F.when(_surplus(columns, sep), F.raise_error(message).cast("boolean")).otherwise(True))
    return whole.select(*_cleaned(columns, null_tokens))


def _parsed_lines(spark: SparkSession, path: str, sep: str, multi_line: bool, mode: str) -> tuple[list[str], DataFrame]:
    """Column names of an extract, and its lines with the text of each whose field count is not the header's."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    line_end = "\r\n" if header and header[0].endswith("\r") else "\n"
    options = {
        "sep": sep,
        "lineSep": line_end,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": mode,
        # Fields are only counted when all of them are read.
        "columnPruning": "false",
        "columnNameOfCorruptRecord": _RAW,
    }
    reader = spark.read.options(header=True, **options)
    columns = reader.csv(path).columns
    if not columns:
        raise ValueError(f"Extract {path} is empty")
    strings = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, *([_RAW] if mode == "PERMISSIVE" else [])]])
    # Single texts can't be parsed in the mode that drops malformed ones.
    if multi_line and mode != "DROPMALFORMED" and largest_file(spark, path) > WHOLE_FILE_BYTES:
        parsed = F.from_csv("value", strings.toDDL(), options)
        lines = read_records(spark, path, sep, line_end).select(F.inline(F.array(parsed)))
    else:
        lines = reader.schema(strings).csv(path)
    return columns, lines if mode == "PERMISSIVE" else lines.withColumn(_RAW, F.lit(None).cast("string"))


def _surplus(columns: list[str], sep: str) -> Column:
    """True for a line with more fields than columns; never null."""
    mark = re.escape(sep)
    # Separators within quoted fields don't count. The quantifiers are possessive: long values need no backtracking.
    bare = F.regexp_replace(_RAW, rf'(^|{mark})"[^"]*+(?:""[^"]*+)*+"', "$1")
    separators = (F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit("")))) / len(sep)
    return F.coalesce(separators >= len(columns), F.lit(False))


def _cleaned(columns: list[str], null_tokens: Iterable[str]) -> list[Column]:
    tokens = list(null_tokens)
    return [null_tokens_to_null(F.col(f"`{c}`"), tokens).alias(c) for c in columns]


def split_extract(
    spark: SparkSession, path: str, *, sep: str = CARET, multi_line: bool = True, null_tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Every line of an extract: parsed as by :func:`read_extract`, or set aside with its text.

    A line with more fields than the header has ``reject_reason``
    ``surplus_fields`` and its text in ``raw_line``, all else null; nobody can
    tell which of its separators belongs to a value. For others the two are null.
    """
    columns, lines = _parsed_lines(spark, path, sep, multi_line, "PERMISSIVE")
    surplus = _surplus(columns, sep)
    flagged = lines.select(*_cleaned(columns, null_tokens), F.when(surplus, F.col(_RAW)).alias("raw_line"))
    aside = F.col("raw_line").isNotNull()
    return flagged.select(
        *[F.when(~aside, F.col(f"`{c}`")).alias(c) for c in columns], "raw_line", F.when(aside, SURPLUS_FIELDS).alias("reject_reason"))


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists", lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write a table as delimited text with a header, values exactly as they are.

    Outer spaces are kept; values holding the separator, a quote or a line
    break are quoted with doubled inner quotes; null is an empty field. Spark
    writes the part files into the folder ``path``, each partition as files of
    at most ``lines_per_file`` lines.
    """
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", lines_per_file)
        .csv(path)
    )


def write_extract(df: DataFrame, path: str, mode: str = "errorifexists", lines_per_file: int = LINES_PER_FILE) -> None:
    """Write ledger lines as a ``^``-delimited extract."""
    write_delimited(df, path, CARET, mode, lines_per_file)


def read_delimited_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read back delimited text written by :func:`write_delimited`, all columns as strings."""
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def load_latest_extract(
    spark: SparkSession, folder: str, *, multi_line: bool = True, mode: str = "PERMISSIVE", part_folders: bool = False
) -> tuple[DataFrame, str]:
    """Choose the newest extract of a folder by the stamp in its name and read it.

    The folder is listed without recursion, and only entries named like an
    extract are looked at. ``part_folders`` also admits directories, the form
    in which Spark writes an extract. Raises ``FileNotFoundError`` when no name
    matches, and ``ValueError`` when a stamp is impossible or the newest
    extract is empty. Returns the lines and the chosen name.
    """
    listing = list_folder(spark, folder, name_glob=EXTRACT_GLOB)
    path, _, _ = choose_latest(listing, include_dirs=part_folders)
    lines = read_extract(spark, f"{folder.rstrip('/')}/{path}", multi_line=multi_line, mode=mode)
    return lines, path
