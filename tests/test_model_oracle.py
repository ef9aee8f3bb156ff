"""Model-build queries against their check SQL, on clean and on odd data."""

from __future__ import annotations

import os

import pytest

from gridledger.plans import model as PM
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "dedup_raw": (PM.dedup_raw, PM.DEDUP_RAW_SQL),
    "raw_rejects": (PM.raw_rejects, PM.RAW_REJECTS_SQL),
    "normalize_raw": (PM.normalize_raw, PM.NORMALIZE_RAW_SQL),
    "null_profile": (PM.null_profile, PM.NULL_PROFILE_SQL),
    "build_facilities": (PM.build_facilities, PM.BUILD_FACILITIES_SQL),
    "build_generators": (PM.build_generators, PM.BUILD_GENERATORS_SQL),
    "build_outages": (PM.build_outages, PM.BUILD_OUTAGES_SQL),
    "model_summary": (PM.model_summary, PM.MODEL_SUMMARY_SQL),
    "model_checks": (PM.model_checks, PM.MODEL_CHECKS_SQL),
    "raw_key_merges_after_trim": (PM.raw_key_merges_after_trim, PM.RAW_KEY_MERGES_AFTER_TRIM_SQL),
    "revision_history": (PM.revision_history, PM.REVISION_HISTORY_SQL),
    "latest_period": (PM.latest_period, PM.LATEST_PERIOD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    query, sql = CASES[name]
    assert_same(query(spark, path), duck(path), sql)
