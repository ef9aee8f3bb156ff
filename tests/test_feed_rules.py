"""JSON rules and run roles on hand-made pages with known answers."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from gridledger.operators import loads as L
from gridledger.plans.feed import Feed, backfill_progress, ignored_revisions, incremental_result, overlap_rows, pages_until_cutoff, reload_rows
from gridledger.schemas import FEED_PAGES_SCHEMA
from gridledger.sources import pages as P

RUNS = "run_id long, feed string, requested_mode string, trigger string, started_at timestamp, page_length int"


def record(day, outage, generator="1"):
    return {"period": day, "facility": "9", "facilityName": "Alder Reach", "generator": generator, "capacity": "100", "outage": outage, "percentOutage": "1"}


def page(run, offset, rows, status=200, attempt=1):
    body = rows if isinstance(rows, str) else json.dumps({"response": {"total": 9, "data": rows}})
    return (run * 1000 + offset * 10 + attempt, run, offset, 2, attempt, dt.datetime(2026, 1, 1), status, body)


def feed(spark, pages, modes):
    runs = [(i + 1, "north", mode, "api", dt.datetime(2026, 1, 1), 2) for i, mode in enumerate(modes)]
    return Feed(pages=spark.createDataFrame(pages, FEED_PAGES_SCHEMA), runs=spark.createDataFrame(runs, RUNS))


def test_number_text(spark):
    # made-up records; the last repeats a key
    numbers = ["1e3", "1e-7", "300.0", "1.50", "300", "-2.5E2", "0e0", "1e30", '"1e3"', '"300.0"', "true", "12345678901234567890", "0.1"]
    body = '{"response":{"total":3,"data":[%s,{"period":"a","period":"b"}]}}' % ",".join(f'{{"capacity":{n},"more":{n}}}' for n in numbers)
    pages = spark.createDataFrame([page(1, 0, body)], FEED_PAGES_SCHEMA)
    want = ["1000", "0.0000001", "300", "1.5", "300", "-250", "0", "1.0E30", "1e3", "300.0", "true", "12345678901234567890", "0.1"]
    assert [r.capacity for r in P.page_records(pages).orderBy("position").collect()] == [*want, None]
    assert [r.value for r in P.record_extra_fields(pages).orderBy("position").collect()] == want
    assert P.page_records(pages).orderBy("position").collect()[-1].period == "b"
    assert P.page_audit(pages).first()["class"] == "ok"


def test_record_parsing_is_compiled(spark, capsys):
    # the JVM interprets methods of more than 8,000 bytes for ever
    docs = spark.createDataFrame([page(1, 0, [])], FEED_PAGES_SCHEMA).select("run_id", "page_offset", F.try_parse_json("body").alias("doc"))
    L.checked_records(P.record_fields(P.explode_records(docs))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_one_parse_gives_the_same_records_and_summary(spark):
    rows = [record("2026-01-04", "1"), record("no day", "1"), record("2026-01-05", " "), 7]
    north = feed(spark, [page(1, 0, rows), page(1, 2, []), page(1, 4, "", 500), page(1, 6, "{"), page(1, 6, rows[:1], attempt=2)], ["full"])
    parsed = north.parsed_once()
    for lazy, stored in ((north.checked, parsed.checked), (north.summary, parsed.summary)):
        assert lazy.columns == stored.columns
        assert sorted(lazy.collect(), key=str) == sorted(stored.collect(), key=str)
    assert parsed.summary.count() == 4


def test_a_full_run_that_ended_is_not_resumed(spark):
    days = ["2026-01-04", "2026-01-03", "2026-01-02", "2026-01-01"]
    full = [page(1, i, [record(days[i], "1")]) for i in range(4)]
    # the next run re-sends an old day on its first page, which an incremental load ignores
    later = [page(2, 0, [record("2026-01-05", "5"), record("2026-01-01", "7")])]
    north = feed(spark, full + later, ["full", "auto"])
    assert {r.period: r.outage for r in reload_rows(north).collect()} == dict.fromkeys(days, "1")
    assert {r.period: r.outage for r in incremental_result(north)[0].collect()} == {**dict.fromkeys(days, "1"), "2026-01-05": "5"}


@pytest.mark.parametrize("status", [500, 401])
def test_a_full_run_that_stopped_is_resumed(spark, status):
    first = [page(1, 0, [record("2026-01-04", "1")]), page(1, 2, "", status), page(1, 4, [record("2026-01-01", "1")])]
    second = [page(2, 2, [record("2026-01-03", "2")]), page(2, 4, [record("2026-01-01", "2")])]
    north = feed(spark, first + second, ["full", "auto"])
    assert {r.period: r.outage for r in reload_rows(north).collect()} == {"2026-01-04": "1", "2026-01-03": "2", "2026-01-01": "2"}


def outages(table):
    return {r.period: r.outage for r in table.collect()}


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_convert_records_again(spark):
    pages = spark.createDataFrame([page(1, 0, [record("2026-01-04", "1")])], FEED_PAGES_SCHEMA)
    valid = L.checked_records(P.page_records(pages)).where("valid")
    assert not [line for line in plan_of(valid).splitlines() if "Filter" in line and "variant_get(rec" in line]
    assert valid.count() == 1


@pytest.mark.parametrize("query", [overlap_rows, ignored_revisions, pages_until_cutoff, backfill_progress])
def test_cutoff_reports_parse_pages_once(spark, tmp_path, query):
    north = feed(spark, [page(1, i, [record(f"2026-01-{20 - 9 * i}", "1")]) for i in range(2)], ["full"])
    north.pages.write.parquet(f"{tmp_path}/feed_pages.parquet")
    north.runs.write.parquet(f"{tmp_path}/load_runs.parquet")
    assert "parse_json" not in plan_of(query(spark, str(tmp_path)))


def test_the_last_of_equal_attempts_counts(spark):
    first, second = page(1, 0, [record("2026-01-04", "1")]), page(1, 0, [record("2026-01-04", "2")])
    later = (second[0] + 1, *second[1:])
    pages = spark.createDataFrame([later, first, page(1, 0, "", status=500, attempt=0)], FEED_PAGES_SCHEMA)
    last = P.final_attempts(pages).collect()
    assert [(row.fetch_id, row.attempt, row.attempts) for row in last] == [(later[0], 1, 3)]
