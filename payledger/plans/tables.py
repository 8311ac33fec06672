"""Reading the input tables and keeping written results.

Input tables are Parquet files named after the table in one folder. Reads
declare no schema of their own: the file's schema is the contract, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.session import fresh_path
from payledger.sources.snapshots import choose_latest


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every extract, with the extract's name in ``source_file``."""
    return table(spark, data_dir, "ap_extract_lines")


def newest_extract_name(spark: SparkSession, data_dir: str) -> str:
    """Name of the newest extract of the folder described by ``extract_listing``."""
    path, _, _ = choose_latest(table(spark, data_dir, "extract_listing"))
    return path


def newest_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest extract only; the name test is pushed into the scan."""
    name = newest_extract_name(spark, data_dir)
    return ledger_lines(spark, data_dir).where(F.col("source_file") == name)


def keep_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    Without a path the table goes to a new folder, begun with ``name``, in the
    shared folder. A path that exists is never overwritten. The written table
    is the job's result and also ends the lineage, so later reads neither
    recompute the plan nor depend on lost executors.
    """
    spark = df.sparkSession
    path = path or fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
