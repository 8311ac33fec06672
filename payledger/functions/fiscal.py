"""4-5-4 fiscal calendar arithmetic.

A fiscal year has twelve periods of 4, 5 and 4 weeks in turn; the last
period absorbs week 53 of a long year. Weekly report columns carry the week
in their names, so the week pattern below is shared by the Spark column
expression (for long tables) and by the driver-side helpers (for schemas).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.config import PERIOD_ENDS

# A week label anywhere in a name, any case: "period", separators, the period
# digits, at least one separator, "week", separators, the week digits. A
# separator is an underscore, a hyphen or white space. The period is not
# checked; the week is the last group.
WEEK_LABEL_PATTERN = r"(?i)period[-_\s]*([0-9]+)[-_\s]+week[-_\s]*([0-9]+)"
_PY_WEEK_LABEL = re.compile(WEEK_LABEL_PATTERN, re.ASCII)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_from_label(c: Column | str) -> Column:
    """Week number of a label such as ``period_2__week_5``, else null."""
    c = _col(c)
    return F.when(c.rlike(WEEK_LABEL_PATTERN), F.regexp_extract(c, WEEK_LABEL_PATTERN, 2).cast("int"))


def period_of_week(week: Column | str, period_ends=PERIOD_ENDS) -> Column:
    """1 + the number of period ends below ``week``."""
    ends = F.array(*[F.lit(e) for e in period_ends])
    return (F.size(F.filter(ends, lambda e: e < _col(week))) + 1).cast("int")


def report_label(period: Column | str, week: Column | str) -> Column:
    """Report heading of a week: ``Period 5- Week 21``."""
    return F.format_string("Period %d- Week %d", _col(period), _col(week))


def column_label(period: Column | str, week: Column | str) -> Column:
    """Sheet column name of a week: ``period_5_week_21``."""
    return F.format_string("period_%d_week_%d", _col(period), _col(week))


# --- driver-side helpers over column names ---------------------------------


def week_of_name(name: str) -> int | None:
    """Week number in a column name, or None."""
    m = _PY_WEEK_LABEL.search(name)
    return int(m.group(2)) if m else None


def period_of(week: int, period_ends=PERIOD_ENDS) -> int:
    """Period number of a week number."""
    return 1 + sum(1 for e in period_ends if e < week)


def column_name_of(period: int, week: int) -> str:
    return f"period_{period}_week_{week}"


def report_name_of(period: int, week: int) -> str:
    return f"Period {period}- Week {week}"
