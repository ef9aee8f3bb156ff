"""A small hand-made landing with known answers: keep-last, trimming, zero capacity, rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from gridledger.operators import model as M
from gridledger.operators.dedup import dedup_raw
from gridledger.operators.validate import raw_rejects
from gridledger.plans.model import model_of
from gridledger.schemas import RAW_SCHEMA

# Made-up feed rows for the test.
ROWS = [
    ("2026-03-27", "7311", "Alder Reach", "1", "812.4", "0", "0", 1, 1),
    ("2026-03-27", "7311", "Alder Reach", "2", "1000", "250", "25", 1, 2),
    ("2026-03-27", "46", "Birch Point", "1", "1200", "1200", "100", 1, 3),
    ("2026-03-27", "46", "Birch Point", "1", "1200", "600", "50", 1, 4),
    ("2026-03-27", "900", "Cedar Bay", "1", "0", "0", "0", 1, 5),
    ("2026-03-26", " 46 ", "Birch Point\t", "2", "800", "200", "25", 1, 6),
    ("2026-03-26", "46", "Birch Point", "1", "1200", "0", "0", 1, 7),
    ("2026-03-26", "7311", "Alder Reach", "1", None, "0", "0", 1, 8),
    ("2026-03-26", "7311", "  ", "2", "1000", "0", "0", 1, 9),
    ("2026-03-25", "7311", "Alder Reach", "1", "812.4", "812.4", "100", 1, 10),
]


@pytest.fixture(scope="module")
def landing(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_counts(landing):
    raw = dedup_raw(landing)
    m = model_of(raw)
    assert raw_rejects(landing).count() == 2
    assert raw.count() == 7
    assert m.facilities.count() == 3
    assert m.generators.count() == 5
    assert m.outages.count() == 7
    assert {r.missing[0] for r in raw_rejects(landing).collect()} == {"capacity", "facilityName"}


def test_facility_view_is_ratio_of_sums(landing):
    view = model_of(dedup_raw(landing)).facility_view
    got = {
        (r.period_date.isoformat(), r.facility_id): (r.total_capacity_mw, r.total_outage_mw, r.percent_outage)
        for r in view.collect()
    }
    assert got[("2026-03-27", "7311")] == pytest.approx((1812.4, 250.0, 13.793864489075258))
    assert got[("2026-03-27", "46")] == (1200.0, 600.0, 50.0)
    assert got[("2026-03-27", "900")] == (0.0, 0.0, 0.0)
    assert got[("2026-03-26", "46")] == (2000.0, 200.0, 10.0)
    assert got[("2026-03-25", "7311")] == (812.4, 812.4, 100.0)
    assert len(got) == 5


def test_trim_merge_keeps_smallest_period_then_largest_facility(spark):
    rows = [
        ("2026-01-01", "46", "Birch Point", "1", "10", "1", "10", 1, 1),
        ("2026-01-01", " 46", "Birch Point", "1", "10", "2", "20", 1, 2),
    ]
    base = M.normalize(dedup_raw(spark.createDataFrame(rows, RAW_SCHEMA)), keep_raw_key=True)
    fact = M.build_outages(base).collect()
    assert len(fact) == 1 and fact[0].outage_mw == 1.0
    assert fact[0].period_date == dt.date(2026, 1, 1)


def test_conflicts_are_reported(spark):
    rows = [
        ("2026-01-01", "1_2", "A", "3", "1", "0", "0", 1, 1),
        ("2026-01-01", "1", "A", "2_3", "1", "0", "0", 1, 2),
        ("2026-01-02", "1", "B", "9", "1", "0", "0", 1, 3),
    ]
    base = M.normalize(dedup_raw(spark.createDataFrame(rows, RAW_SCHEMA)))
    report = {r.check_name: r.violations for r in M.model_checks(base, base).collect()}
    assert report["generator_keys"] == 1
    assert report["facility_names"] == 1
