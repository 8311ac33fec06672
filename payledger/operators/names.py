"""Vendor names that differ only by case, Unicode form or outer white space.

Totals group vendors by their exact name, so ``Acme``, ``ACME``, ``Acme ``
and a decomposed-accent copy of a name are separate vendors. This report
lists such spellings side by side so they can be merged at the source. It
compares names under Spark's ICU collation ``UNICODE_CI`` after trimming
outer white space: case-insensitive and canonical-equivalence aware, but
accent-sensitive (``Électricité`` and ``Electricite`` stay apart).

Both aggregations run over distinct spellings, never over whole groups of
lines: each vendor's lines are first counted per exact spelling (a partial
and final hash aggregate), and only those few rows are grouped by the
collated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.cleansing import null_tokens_to_null, strip_ws

NAME_COLLATION = "UNICODE_CI"


def vendor_name_variants(df: DataFrame, vendor_col: str = "Name", collation: str = NAME_COLLATION) -> DataFrame:
    """Spellings of names that match another spelling, with line counts.

    One row per exact spelling whose group holds at least two spellings:
    ``name_group`` (the group's most used spelling; the smallest on a tie),
    ``Vendor``, ``line_count`` and ``spellings`` (spellings in the group).
    """
    spellings = (
        df.select(null_tokens_to_null(vendor_col).alias("Vendor"))
        .where(F.col("Vendor").isNotNull())
        .groupBy("Vendor")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .withColumn("name_key", F.collate(strip_ws("Vendor"), collation))
    )
    groups = (
        spellings.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.min_by("Vendor", F.struct(-F.col("line_count"), F.col("Vendor"))).alias("name_group"),
        )
        .where(F.col("spellings") > 1)
    )
    return spellings.join(groups, "name_key").select("name_group", "Vendor", "line_count", "spellings")
