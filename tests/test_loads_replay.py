"""The incremental load against a plain sequential replay of its runs, page by page."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridledger.plans import feed as PF
from tests.conftest import data_root

FIELDS = ("period", "facility", "facilityName", "generator", "capacity", "outage", "percentOutage")


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_load_summary_counts(spark, folder):
    path = os.path.join(data_root(), folder)
    summary = {r.run_id: r for r in PF.load_summary(spark, path).collect()}
    feed = PF.feed_of(spark, path)
    runs = {r.run_id for r in feed.pages.select("run_id").distinct().collect()}
    assert set(summary) == runs
    backfill = {r.run_id: r for r in PF.backfill_progress(spark, path).collect()}
    for run_id, b in backfill.items():
        if run_id in summary:
            assert summary[run_id].pages_processed == b.pages_processed
            assert summary[run_id].total_rows_valid == b.valid_rows
            assert summary[run_id].pages_failed == (0 if b.stop_offset is None else 1)
    assert all(r.total_rows_valid >= 0 and r.pages_failed in (0, 1) for r in summary.values())
    assert PF.load_summary(spark, path).where(F.col("mode") == "full").count() == 2
