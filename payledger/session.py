"""Where jobs write the tables they keep.

Written tables (the classified ledger, the quarantine, exports, streaming
checkpoints) go below the shared folder the cluster names in
``spark.checkpoint.dir``. A machine-local temporary folder is only used when
that setting is unset and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder every executor can reach.")
        base = tempfile.mkdtemp(prefix="payledger-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, one per call."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
