"""Intermediate tables: written once, read by the steps after them."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from payledger.session import fresh_path

#: Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _place(spark: SparkSession, path: str):
    """The folder as Hadoop knows it, and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def small_batches(spark: SparkSession) -> None:
    """Let texts travel to Python workers ``BATCH_BYTES`` at a time, unless the session has its own limit.

    Spark's default of 64 MiB is held several times over by each running task, by Spark and by its worker.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return it read back.

    This ends the lineage: a lost executor costs no earlier step. The folder
    is new for each call and goes when the application ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    folder, files = _place(spark, path)
    files.deleteOnExit(folder)
    table = spark.read.parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned, once no later step reads them."""
    for table in tables:
        folder, files = _place(table.sparkSession, _folders.pop(table))
        files.delete(folder, True)
