"""Input contracts: required columns and reporting-window bounds.

Column checks run on the driver against ``df.columns`` before any plan is
built, so a bad ledger fails without reading a row. Spark resolves names
case-insensitively by default, which is why the check is done in Python.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.cleansing import parse_date_value, parse_posting_date

FILTER_COLUMNS = ("Amount", "merchType", "Category")
TOTALS_COLUMNS = ("Date", "Amount", "Account", "Type", "Name")


def require_first(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``KeyError`` naming the first of ``names`` that is missing."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise KeyError(f"The ledger lacks {name}; it has {', '.join(df.columns)}")


def require_all(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``KeyError`` listing every missing name of ``names``, sorted."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise KeyError(f"The ledger lacks {missing}; it has {', '.join(df.columns)}")


def required_columns_report(
    df: DataFrame,
    filter_columns: Sequence[str] = FILTER_COLUMNS,
    totals_columns: Sequence[str] = TOTALS_COLUMNS,
) -> DataFrame:
    """One row per required column: who needs it and whether it is present.

    Built from the schema only; no row of ``df`` is read.
    """
    present = set(df.columns)
    rows = []
    for name in dict.fromkeys(tuple(filter_columns) + tuple(totals_columns)):
        in_filter, in_totals = name in filter_columns, name in totals_columns
        needed_by = "both" if in_filter and in_totals else ("filter" if in_filter else "totals")
        rows.append((name, needed_by, name in present))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, needed_by string, present boolean"
    )


def validate_window(start, end) -> tuple[datetime.date, datetime.date]:
    """Parse both bounds to days; raise ``ValueError`` if unreadable or reversed.

    Strings follow the posting-date rules; dates and datetimes are accepted
    as they are (datetimes lose the time of day). Equal bounds are valid.
    """
    s, e = parse_date_value(start), parse_date_value(end)
    for bound, given, day in (("first", start, s), ("last", end, e)):
        if day is None:
            raise ValueError(f"The window's {bound} day is {given!r}; write it as M/D/YYYY or YYYY-MM-DD")
    if s > e:
        raise ValueError(f"The window ends on {e}, before it starts on {s}")
    return s, e


def window_check_columns(start: Column | str, end: Column | str) -> list[Column]:
    """start_day, end_day, valid and reason for windows held in a table."""
    s, e = parse_posting_date(start), parse_posting_date(end)
    reason = (
        F.when(s.isNull(), "missing_start")
        .when(e.isNull(), "missing_end")
        .when(s > e, "reversed")
    )
    return [
        s.alias("start_day"),
        e.alias("end_day"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    ]


def check_windows(
    windows: DataFrame, id_col: str = "window_id", start_col: str = "start_date", end_col: str = "end_date"
) -> DataFrame:
    """Validate every requested window of a table, keeping invalid ones with a reason."""
    return windows.select(F.col(id_col), *window_check_columns(start_col, end_col))
