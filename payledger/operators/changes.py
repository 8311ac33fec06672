"""What changed between two extracts: lines new, gone, or with other amounts.

Extract lines carry no id, so a line is identified by all its columns but
the amount. Per identity the job counts the lines and totals the parsed
amounts (unreadable amounts count as zero) in each extract, and keeps the
identities whose counts or totals differ:

- ``new``: only in the newer extract;
- ``gone``: only in the older one;
- ``changed``: in both, with a different line count or amount total;
- ``earlier``: only in the newer one, dated before the older one's first
  day, so that the older one could not hold it.

Both extracts are compared in one aggregation keyed by the identity (nulls
equal to nulls), so no join and no per-line pairing is needed. Nearly every
line has an identity of its own: lines are therefore dealt out by identity
before they are totalled, to more tasks the more lines there are, and a task
holds the same number of identities whatever the size of the extracts.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.config import AMOUNT_TYPE, TOTAL_TYPE
from payledger.functions.cleansing import parse_posting_date
from payledger.operators.filters import amount_value
from payledger.operators.validate import require_all
from payledger.sources.snapshots import catalog

#: Lines, on average, whose identities one task holds.
LINES_PER_TASK = 250_000


def previous_extract(listing: DataFrame, newest: str, min_gap: datetime.timedelta = datetime.timedelta(days=7)) -> str:
    """The latest qualifying extract stamped at least ``min_gap`` before ``newest``.

    Raises ``FileNotFoundError`` when there is none.
    """
    extracts = catalog(listing)
    stamps = extracts.where(F.col("path") == newest).select("snapshot_ts").collect()
    if not stamps:
        raise FileNotFoundError(f"{newest} is not an extract of the listing")
    cutoff = stamps[0]["snapshot_ts"] - min_gap
    rows = extracts.where(F.col("snapshot_ts") <= F.lit(cutoff)).agg(
        F.max_by("path", "snapshot_ts").alias("path")
    ).collect()
    if not rows or rows[0]["path"] is None:
        raise FileNotFoundError(f"No extract at least {min_gap.days} days older than {newest}")
    return rows[0]["path"]


def extract_changes(
    lines: DataFrame,
    older: str,
    newer: str,
    *,
    source_col: str = "source_file",
    amount_col: str = "Amount",
    date_col: str = "Date",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Identities whose line count or amount total differs between two extracts."""
    require_all(lines, [source_col, amount_col, date_col])
    keys = list(identity or [c for c in lines.columns if c not in (source_col, amount_col)])
    pair = lines.where(F.col(source_col).isin(older, newer))
    is_new = F.col(source_col) == newer
    posted = parse_posting_date(date_col)
    first_day, count = pair.agg(F.min(F.when(~is_new, posted)), F.count(F.lit(1))).first()
    amount = F.coalesce(amount_value(pair, amount_col), F.lit(0).cast(AMOUNT_TYPE))
    compared = pair.repartition(1 + count // LINES_PER_TASK, *keys).groupBy(*keys).agg(
        F.count_if(~is_new).alias("old_lines"),
        F.count_if(is_new).alias("new_lines"),
        F.coalesce(F.sum(F.when(~is_new, amount)), F.lit(0)).cast(TOTAL_TYPE).alias("old_amount"),
        F.coalesce(F.sum(F.when(is_new, amount)), F.lit(0)).cast(TOTAL_TYPE).alias("new_amount"),
    )
    status = (
        F.when((F.col("old_lines") == 0) & (posted < F.lit(first_day)), "earlier")
        .when(F.col("old_lines") == 0, "new")
        .when(F.col("new_lines") == 0, "gone")
        .when((F.col("old_lines") != F.col("new_lines")) | (F.col("old_amount") != F.col("new_amount")), "changed")
    )
    return compared.withColumn("status", status).where(F.col("status").isNotNull())
