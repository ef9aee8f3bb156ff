"""Feed-page, load and log queries against their check SQL."""

from __future__ import annotations

import os

import pytest

from gridledger.plans import feed as PF
from gridledger.plans import logs as PL
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    name: (getattr(PF, name), getattr(PF, name.upper() + "_SQL"))
    for name in (
        "page_audit",
        "page_outcomes",
        "page_records",
        "record_missing_fields",
        "rejected_records",
        "unparseable_records",
        "fetch_failure_stats",
        "feed_repeats",
        "record_extra_fields",
        "facility_conflicts",
        "generator_conflicts",
        "backfill_progress",
        "feed_coverage_check",
        "pages_until_cutoff",
        "overlap_rows",
        "ignored_revisions",
        "current_load_state",
        "resolve_cutoff",
    )
}
CASES["redact_app_log"] = (PL.redact_app_log, PL.REDACT_APP_LOG_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    query, sql = CASES[name]
    assert_same(query(spark, path), duck(path), sql)


def test_page_bodies_are_parsed_once(spark, sf0001):
    plan = PF.page_records(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") == 1
