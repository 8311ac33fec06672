"""Repeated lines: runs of three lines that an earlier place already holds.

Every three consecutive lines make a window, known by its hash. Of a window
found in several places the first one, by document id and position, stays; the
lines under the later ones go. Overlapping windows merge, since their covered
positions are united before lines are removed.

Lines are compared without outer white space. Windows of blank lines alone
don't count, and neither do documents of fewer than three lines. A null text
has no lines and stays null. Rows repeated in full stand in the same place and
share one verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.scratch import written

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _covered_starts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each document with something to remove: its key and the starts of later windows."""
    windows = written(
        documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
                         F.transform(_lines(F.col(text_col)), lambda x: F.btrim(x, F.lit(" \t\r\v\f"))).alias("lines"))
        .where(F.size("lines") >= WINDOW)
        .select("id", "key", F.posexplode(F.expr(
            f"transform(sequence(0, size(lines) - {WINDOW}), i -> if("
            "lines[i] = '' and lines[i + 1] = '' and lines[i + 2] = '', null, "
            "struct(xxhash64(lines[i], lines[i + 1], lines[i + 2]) as wide, hash(lines[i], lines[i + 1], lines[i + 2]) as narrow)))"
        )).alias("start", "window"))
        .where("window is not null").select("id", "key", "start", "window.*"),
        "line-windows")
    place = F.struct("id", "key", "start")
    repeated = written(
        windows.groupBy("wide", "narrow").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("wide", "narrow", "first"),
        "repeated-windows")
    return (
        windows.join(repeated, ["wide", "narrow"]).where(~place.eqNullSafe(F.col("first")))
        .groupBy("key").agg(F.collect_set("start").alias("starts"))
    )


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the text without repeated lines, and with ``n_lines`` and ``n_lines_removed``.

    The two replace input columns of the same names.
    """
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    joined = rows.join(_covered_starts(documents, id_col, text_col), "key", "left").withColumn(
        "lines", _lines(F.col("text")))
    covered = F.flatten(F.transform("starts", lambda s: F.array(*[s + i for i in range(WINDOW)])))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered)
    kept = F.when(F.col("starts").isNull(), F.col("lines")).otherwise(
        F.transform(left, lambda i: F.get(F.col("lines"), i)))
    done = joined.withColumn("kept", kept)
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    cleaned = F.col("row").withField(f"`{text_col}`", F.array_join("kept", "\n"))
    return done.select(
        cleaned.alias("row"), F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_lines_removed"),
    ).select(*[F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in ("n_lines", "n_lines_removed")], "n_lines", "n_lines_removed")
