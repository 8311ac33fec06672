"""Jobs write the tables they keep where the caller asks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from payledger.plans import ledger, weekly
from tests.helpers import as_multiset


def test_classified_ledger_and_rejected_lines(spark, data_root, tmp_folder):
    folder = str(data_root / "sf0.001")
    for job in (ledger.ledger_cleanse, ledger.rejected_line_audit):
        path = str(tmp_folder / job.__name__)
        kept = job(spark, folder, out=path)
        assert as_multiset(spark.read.parquet(path).collect()) == as_multiset(kept.collect())
        with pytest.raises(AnalysisException):
            job(spark, folder, out=path)


def test_rolled_sheet(spark, data_root, tmp_folder):
    folder, path = str(data_root / "sf0.001"), str(tmp_folder / "sheet")
    steps = weekly.weekly_roll_forward_year(spark, folder, sheet_out=path).orderBy("step").collect()
    before = spark.read.parquet(f"{folder}/payable_weekly.parquet")
    rolled = spark.read.parquet(path)
    assert rolled.columns == before.columns + [r.label for r in steps]
    assert as_multiset(rolled.select(before.columns).collect()) == as_multiset(before.collect())
