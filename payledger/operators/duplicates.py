"""Lines that occur more than once, identically, in an extract.

Totals count every repeated line, so repeats are a control point before the
weekly report. Grouping whole lines would shuffle every line in full (memos
run to kilobytes), so the search runs in two phases:

1. each line is reduced to a 64-bit hash of all its columns and only the
   hashes are aggregated (a partial then final count); hashes seen more than
   once are the candidates;
2. lines whose hash is a candidate are kept with a broadcast semi-join and
   grouped by their full content, so hash collisions cannot produce a false
   duplicate.

Only candidate lines, a small share, are then shuffled in full. With more
candidates than may be broadcast, a semi-join would shuffle every line in full
anyway, so all lines are grouped directly: one more scan and one shuffle. A
line repeated very many times is collapsed map-side in each phase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def duplicate_lines(
    df: DataFrame, columns: Sequence[str] | None = None, *, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Every distinct line occurring more than once, with ``occurrences``.

    Lines are compared on ``columns`` (default: all), nulls equal to nulls.
    """
    cols = list(columns or df.columns)
    hashed = df.select(*cols, F.xxhash64(*[F.col(c) for c in cols]).alias("line_hash"))
    repeated = (
        hashed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("line_hash")
    )
    candidates = repeated.count()
    if candidates == 0:
        return hashed.where(F.lit(False)).select(*cols, F.lit(0).cast("bigint").alias("occurrences"))
    if candidates <= broadcast_rows:
        matched = hashed.join(F.broadcast(repeated), "line_hash", "left_semi")
    else:
        matched = df
    return (
        matched.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
