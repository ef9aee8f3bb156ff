"""Queries over landed feed pages and load runs: audits, records, loads and their summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.parse import parse_iso_day
from gridledger.operators import loads as L
from gridledger.operators.model import facility_conflicts as _facility_conflicts
from gridledger.operators.model import generator_conflicts as _generator_conflicts
from gridledger.operators.model import trimmed_identity
from gridledger.operators.validate import present_fields, unparseable_fields
from gridledger.plans import sqlparts as S
from gridledger.plans.model import landing, latest_period
from gridledger.session import work_dir
from gridledger.schemas import RAW_FIELDS, RAW_KEY
from gridledger.sources import pages as P
from gridledger.sources.tables import read_table, stored_once

# How far before the newest received day the default cutoff lies.
DEFAULT_CUTOFF_DAYS = 7


@dataclass(frozen=True)
class Feed:
    """Landed pages of a deployment and the frames derived from them.

    Lazy by default. :meth:`parsed_once` parses the bodies a single time and
    keeps the checked records and the page summary as tables in the shared
    checkpoint folder, for jobs that use them in several branches of one plan.
    """

    pages: DataFrame
    runs: DataFrame
    checked_frame: DataFrame | None = None
    summary_frame: DataFrame | None = None

    @property
    def outcomes(self) -> DataFrame:
        return P.page_outcomes(self.pages)

    @property
    def records(self) -> DataFrame:
        return P.page_records(self.pages)

    @property
    def checked(self) -> DataFrame:
        if self.checked_frame is not None:
            return self.checked_frame
        return L.checked_records(self.records)

    @property
    def summary(self) -> DataFrame:
        if self.summary_frame is not None:
            return self.summary_frame
        return L.page_summary(self.outcomes, self.checked)

    def parsed_once(self) -> "Feed":
        place = work_dir(self.pages.sparkSession, "parsed_pages")
        parsed = stored_once(L.checked_records(P.pages_with_records(self.pages)), f"{place}/parsed")
        checked = parsed.where("position is not null").drop(*P.OUTCOME)
        summary = stored_once(L.summary_of_parsed(parsed), f"{place}/summary")
        return Feed(pages=self.pages, runs=self.runs, checked_frame=checked, summary_frame=summary)

    @property
    def roles(self) -> DataFrame:
        return L.run_roles(self.runs, self.summary)


def feed_of(spark: SparkSession, folder: str) -> Feed:
    return Feed(pages=read_table(spark, folder, "feed_pages"), runs=read_table(spark, folder, "load_runs"))


def page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Response class and error text of every fetch attempt."""
    return P.page_audit(read_table(spark, folder, "feed_pages"))


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final outcome of every requested page after retries."""
    return P.page_outcomes(read_table(spark, folder, "feed_pages"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every good page, in arrival order."""
    return P.page_records(read_table(spark, folder, "feed_pages"))


def record_extra_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of each record beyond the required seven, with their values as text."""
    return P.record_extra_fields(read_table(spark, folder, "feed_pages"))


def record_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """For every received record, the required fields that are absent, null or blank."""
    checked = L.checked_records(page_records(spark, folder))
    return checked.select(*P.RECORD_KEY, "missing", "valid")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: received records that fail the presence check, with the missing fields."""
    checked = L.checked_records(page_records(spark, folder))
    return checked.where(~F.col("valid")).select(*P.RECORD_KEY, "missing", *RAW_FIELDS)


def unparseable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose period or measures would not parse, with the failing fields."""
    records = page_records(spark, folder).where(present_fields())
    bad = records.withColumn("bad", unparseable_fields()).where(F.size("bad") > 0)
    return bad.select(*P.RECORD_KEY, "bad", "period", "capacity", "outage", "percentOutage")


def fetch_failure_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and response class: attempts, distinct pages, and pages that finally succeeded."""
    pages = read_table(spark, folder, "feed_pages")
    audit = P.page_audit(pages).select("run_id", "page_offset", "class")
    good = P.page_outcomes(pages).select("run_id", "page_offset", "good")
    joined = audit.join(good, ["run_id", "page_offset"], "left")
    return joined.groupBy("run_id", "class").agg(
        F.count("*").cast("bigint").alias("attempts"),
        F.count_distinct("page_offset").cast("bigint").alias("pages"),
        F.count_distinct(F.when(F.col("good"), F.col("page_offset"))).cast("bigint").alias("recovered"),
    )


def feed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keys one run received more than once, and whether the copies were identical."""
    records = page_records(spark, folder).where(present_fields())
    position = F.col("page_offset") * F.lit(1000000) + F.col("position")
    grouped = records.groupBy("run_id", *RAW_KEY).agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct(*RAW_FIELDS)).alias("_versions"),
        F.min(position).alias("first_position"),
        F.max(position).alias("last_position"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "run_id",
        *RAW_KEY,
        F.col("copies").cast("bigint"),
        (F.col("_versions") == 1).alias("identical"),
        F.col("first_position").cast("bigint"),
        F.col("last_position").cast("bigint"),
    )


def all_received_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed identity of every valid record received: raw landing rows and good-page records."""
    raw = landing(spark, folder).where(present_fields()).select(*RAW_FIELDS)
    received = page_records(spark, folder).where(present_fields()).select(*RAW_FIELDS)
    return trimmed_identity(raw.unionByName(received))


def facility_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Facility ids received with more than one name, across everything received."""
    return _facility_conflicts(all_received_identity(spark, folder)).select(
        "facility_id", "names", F.col("name_count").cast("bigint")
    )


def generator_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Generator ids received with more than one facility id or generator code."""
    return _generator_conflicts(all_received_identity(spark, folder))


def backfill_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Where each forced full run stopped and how much it kept, as saved for a resume."""
    feed = feed_of(spark, folder).parsed_once()
    return L.backfill_progress(feed.summary, feed.checked, feed.runs)


def reload_rows(feed: Feed) -> DataFrame:
    return L.latest_by_key(L.full_reload_contributions(feed.checked, feed.summary, feed.roles))


def incremental_parts(feed: Feed, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records that the incremental runs merge into the reloaded rows ``stored``, plan of each run)."""
    plan = L.incremental_plan(feed.summary, feed.roles, L.start_watermarks(stored))
    return L.incremental_contributions(feed.checked, plan), plan


def incremental_result(feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(final raw rows after every incremental run, per-run plan with cutoffs and scan ends)."""
    reloaded = L.full_reload_contributions(feed.checked, feed.summary, feed.roles)
    new, plan = incremental_parts(feed, L.latest_by_key(reloaded))
    cols = ["feed", *RAW_FIELDS, "run_id", "page_offset", "position"]
    return L.latest_by_key(reloaded.select(*cols).unionByName(new.select(*cols))), plan


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run counters of a load: rows reported, valid, invalid; pages processed and failed."""
    feed = feed_of(spark, folder).parsed_once()
    summary = feed.summary
    roles = feed.roles
    _, plan = incremental_result(feed)
    reported = summary.where("good").groupBy("run_id").agg(
        F.min_by("total_reported", "page_offset").alias("total_reported")
    )
    full_stops = summary.groupBy("run_id").agg(
        F.min(F.when(~F.col("good"), F.col("page_offset"))).alias("full_end")
    )
    runs = (
        summary.select("run_id").distinct()
        .join(roles.select("run_id", "mode"), "run_id", "left")
        .join(full_stops, "run_id", "left")
        .join(plan.select("run_id", "cutoff", "scan_end", "stop_is_good"), "run_id", "left")
    )
    runs = runs.withColumn("mode", F.coalesce("mode", F.lit("incremental")))
    is_full = F.col("mode") == "full"
    end = F.when(is_full, F.col("full_end")).otherwise(F.col("scan_end"))
    ended_by_failure = F.when(is_full, F.col("full_end").isNotNull()).otherwise(
        F.coalesce(F.col("stop_is_good") == F.lit(False), F.lit(False))
    )
    runs = runs.withColumn("end", end).withColumn("failed", ended_by_failure)
    # Pages scanned: below the end, plus the end page itself when it was a good stop page.
    scanned_page = F.col("end").isNull() | (F.col("page_offset") < F.col("end")) | (
        (F.col("page_offset") == F.col("end")) & F.col("good")
    )
    pages = summary.join(runs.select("run_id", "end", "mode", "cutoff"), "run_id").where(scanned_page)
    page_counts = pages.groupBy("run_id").agg(
        F.count_if("good").alias("pages_processed"),
        F.sum(F.when(F.col("good"), F.col("n_invalid"))).alias("total_rows_invalid"),
    )
    checked = feed.checked.join(
        pages.where(
            F.col("good") & (F.col("end").isNull() | (F.col("page_offset") < F.col("end")))
        ).select("run_id", "page_offset", "mode", "cutoff"),
        ["run_id", "page_offset"],
    )
    counted = F.col("valid") & (
        (F.col("mode") == "full")
        | (
            F.col("period_date").isNotNull()
            & (F.col("cutoff").isNull() | (F.col("period_date") >= F.col("cutoff")))
        )
    )
    valid_counts = checked.groupBy("run_id").agg(F.count_if(counted).alias("total_rows_valid"))
    out = runs.join(reported, "run_id", "left").join(page_counts, "run_id", "left").join(
        valid_counts, "run_id", "left"
    )
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "run_id",
        "mode",
        F.coalesce(F.col("total_reported"), F.lit(0)).cast("bigint").alias("total_rows_reported"),
        zero("total_rows_valid"),
        zero("total_rows_invalid"),
        zero("pages_processed"),
        F.when(F.col("failed"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("pages_failed"),
    )


def feed_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a feed reported against rows its full reload actually received."""
    feed = feed_of(spark, folder).parsed_once()
    summary = feed.summary
    roles = feed.roles
    used = L.full_load_pages(summary, roles)
    full_runs = roles.where(F.col("role") == "full").select("feed", "run_id", "page_length")
    reported = (
        summary.where("good")
        .join(full_runs, "run_id")
        .groupBy("feed")
        .agg(F.min_by("total_reported", "page_offset").alias("reported"))
    )
    received = used.join(summary.select("run_id", "page_offset", "n_records"), ["run_id", "page_offset"]).groupBy(
        "feed"
    ).agg(F.sum("n_records").alias("received"))
    keys = reload_rows(feed).groupBy("feed").agg(F.count("*").alias("distinct_keys"))
    # pages expected from the total, less the good ones among them; no list of offsets is built
    expected = full_runs.join(reported, "feed").where(F.col("reported") > 0).select("feed", "reported", "page_length")
    good = summary.where("good").join(roles.where(F.col("role").isin("full", "resume")).select("run_id", "feed"), "run_id")
    aligned = (F.col("page_offset") < F.col("reported")) & (F.col("page_offset") % F.col("page_length") == 0)
    missing = expected.join(good.select("feed", "page_offset"), "feed", "left").groupBy("feed", "reported", "page_length").agg(
        F.count_distinct(F.when(aligned, F.col("page_offset"))).alias("n")
    ).select("feed", (F.ceil(F.col("reported") / F.col("page_length")) - F.col("n")).alias("missing_pages"))
    out = (
        full_runs.select("feed")
        .join(reported, "feed", "left")
        .join(received, "feed", "left")
        .join(keys, "feed", "left")
        .join(missing, "feed", "left")
    )
    received_col = F.coalesce(F.col("received"), F.lit(0)).cast("bigint")
    return out.select(
        "feed",
        F.col("reported").cast("bigint").alias("reported"),
        received_col.alias("received"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.col("missing_pages"), F.lit(0)).cast("bigint").alias("missing_pages"),
        (received_col - F.col("reported").cast("bigint")).alias("difference"),
    )


def default_cutoff(checked: DataFrame) -> Column:
    """Scalar subquery: a week before the newest valid day received."""
    newest = checked.where("valid").select(F.max("period_date"))
    return F.date_sub(newest.scalar(), DEFAULT_CUTOFF_DAYS)


def _cutoff(checked: DataFrame, cutoff: str | None) -> Column:
    return default_cutoff(checked) if cutoff is None else F.lit(cutoff).cast("date")


def pages_until_cutoff(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Per run: the page where an incremental scan with the cutoff stops, and pages scanned."""
    feed = feed_of(spark, folder).parsed_once()
    checked = feed.checked
    return L.cutoff_stops(checked, feed.summary, _cutoff(checked, cutoff))


def _records_before_stop(spark: SparkSession, folder: str, cutoff: str | None) -> tuple[DataFrame, Column]:
    feed = feed_of(spark, folder).parsed_once()
    checked = feed.checked
    c = _cutoff(checked, cutoff)
    stops = L.cutoff_stops(checked, feed.summary, c)
    return L.records_before_stop(checked, feed.summary, stops), c


def overlap_rows(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Valid records an incremental scan keeps: before the stop page, dated on or after the cutoff."""
    rows, c = _records_before_stop(spark, folder, cutoff)
    kept = rows.where(F.col("period_date").isNotNull() & (F.col("period_date") >= c))
    return kept.select(*P.RECORD_KEY, *RAW_FIELDS, "period_date")


def ignored_revisions(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Records a scan reads but drops because they are dated before the cutoff."""
    rows, c = _records_before_stop(spark, folder, cutoff)
    kept = rows.where(F.col("period_date").isNotNull() & (F.col("period_date") < c))
    return kept.select(*P.RECORD_KEY, "period", "facility", "generator", "outage", "period_date")


def received_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(stored, new) valid rows with their ``source`` and arrival (newer, load, part, place).

    Stored rows are those of the raw landing, new ones the records of all automatic runs. Every stored row arrived
    before every new one. Neither side is deduplicated: merging them keeps the last arrived row of each key, which
    does both in one step.
    """
    text = [F.col(c).cast("string").alias(c) for c in RAW_FIELDS]
    stored = landing(spark, folder).where(present_fields()).select(
        *text, F.lit("stored").alias("source"), F.lit(0).alias("newer"), F.col("load_id").alias("load"), F.col("seq").alias("part"), F.lit(0).cast("bigint").alias("place")
    )
    feed = feed_of(spark, folder)
    automatic = feed.runs.where("requested_mode = 'auto'").select("run_id")
    new = feed.records.where(present_fields()).join(automatic, "run_id").select(
        *text, F.lit("new").alias("source"), F.lit(1).alias("newer"), F.col("run_id").alias("load"), F.col("page_offset").alias("part"), F.col("position").cast("bigint").alias("place")
    )
    return stored, new


def current_load_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's newest saved load state, with missing fields filled from the defaults."""
    state = read_table(spark, folder, "load_state")
    runs = read_table(spark, folder, "load_runs").select("run_id", "feed")
    newest = state.join(runs, "run_id").groupBy("feed").agg(
        F.max_by(F.struct(*state.columns), F.struct("saved_at", "run_id")).alias("s")
    )
    return newest.select(
        "feed",
        F.col("s.run_id").alias("run_id"),
        F.coalesce(F.col("s.full_extract_completed"), F.lit(False)).alias("full_extract_completed"),
        F.col("s.next_offset").alias("next_offset"),
        F.col("s.last_successful_period").alias("last_successful_period"),
        F.col("s.saved_at").alias("last_run_at"),
        parse_iso_day(F.col("s.last_successful_period")).alias("watermark"),
    )


def resolve_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoff the next incremental load of each feed would use, and the resulting mode."""
    runs = read_table(spark, folder, "load_runs").select(F.col("run_id").alias("load_id"), "feed")
    raw_feeds = landing(spark, folder).select("load_id").join(runs, "load_id").select("feed").distinct()
    valid_feeds = (
        landing(spark, folder).where(present_fields()).select("load_id").join(runs, "load_id")
        .select("feed").distinct().withColumn("has_valid", F.lit(True))
    )
    saved = current_load_state(spark, folder).select("feed", F.col("watermark").alias("saved"))
    latest = latest_period(spark, folder).select("feed", F.col("latest_period").alias("latest"))
    feeds = raw_feeds.unionByName(saved.select("feed")).distinct()
    out = feeds.join(saved, "feed", "left").join(latest, "feed", "left").join(valid_feeds, "feed", "left")
    cutoff = F.coalesce("saved", "latest")
    mode = F.when(cutoff.isNotNull() & F.coalesce(F.col("has_valid"), F.lit(False)), F.lit("incremental")).otherwise(
        F.lit("full")
    )
    return out.select("feed", "saved", "latest", cutoff.alias("cutoff"), mode.alias("mode"))


# Check SQL (DuckDB) for the feed queries with their default parameters.
_ERROR_TEXT = (
    "CASE WHEN class = 'ok' THEN NULL WHEN class = 'network' THEN 'network failure' ELSE "
    + S.redact(
        "coalesce(CASE WHEN json_type(jb) = 'OBJECT' THEN coalesce("
        "json_extract_string(jb, '$.error'), json_extract_string(jb, '$.message')) END, "
        f"CASE WHEN length(trim(body, '{S.WS_BLANK}')) > 0 THEN trim(body, '{S.WS_BLANK}') END, 'no details')"
    )
    + " END"
)
PAGE_AUDIT_SQL = S.with_pages(
    f"SELECT fetch_id, run_id, page_offset, attempt, http_status, class, {_ERROR_TEXT} AS error_text FROM fetches"
)
PAGE_OUTCOMES_SQL = S.with_pages("SELECT * FROM outcomes")
PAGE_RECORDS_SQL = S.with_pages(f"SELECT run_id, page_offset, position, {S.FIELD_LIST} FROM records")
RECORD_MISSING_FIELDS_SQL = S.with_pages("SELECT run_id, page_offset, position, missing, valid FROM checked")
REJECTED_RECORDS_SQL = S.with_pages(
    f"SELECT run_id, page_offset, position, missing, {S.FIELD_LIST} FROM checked WHERE NOT valid"
)
_BAD = (
    f"list_filter([CASE WHEN {S.day('period')} IS NULL THEN 'period' END, "
    + ", ".join(f"CASE WHEN {S.measure(c)} IS NULL THEN '{c}' END" for c in ("capacity", "outage", "percentOutage"))
    + "], lambda x: x IS NOT NULL)"
)
UNPARSEABLE_RECORDS_SQL = S.with_pages(
    f"SELECT * FROM (SELECT run_id, page_offset, position, {_BAD} AS bad, period, capacity, outage, percentOutage "
    "FROM checked WHERE valid) WHERE len(bad) > 0"
)
FETCH_FAILURE_STATS_SQL = S.with_pages(
    "SELECT f.run_id, f.class, count(*) AS attempts, count(DISTINCT f.page_offset) AS pages, "
    "count(DISTINCT CASE WHEN o.good THEN f.page_offset END) AS recovered "
    "FROM fetches f LEFT JOIN outcomes o USING (run_id, page_offset) GROUP BY f.run_id, f.class"
)
FEED_REPEATS_SQL = S.with_pages(
    "SELECT run_id, period, facility, generator, count(*) AS copies, "
    f"count(DISTINCT ({S.FIELD_LIST})) = 1 AS identical, "
    "min(page_offset * 1000000 + position) AS first_position, max(page_offset * 1000000 + position) AS last_position "
    "FROM checked WHERE valid GROUP BY run_id, period, facility, generator HAVING count(*) > 1"
)
RECORD_EXTRA_FIELDS_SQL = S.with_pages(
    "SELECT run_id, page_offset, position, key, json_extract_string(rec, '$.\"' || key || '\"') AS value FROM ("
    "SELECT run_id, page_offset, position, rec, unnest(json_keys(rec)) AS key FROM records "
    "WHERE json_type(rec) = 'OBJECT') "
    f"WHERE key NOT IN ({', '.join(repr(c) for c in S.FIELDS)})"
)
_IDENTITY = (
    f"identity AS (SELECT {S.strip('facility')} AS facility_id, {S.strip('facilityName')} AS facility_name, "
    f"{S.strip('generator')} AS generator_code, {S.strip('facility')} || '_' || {S.strip('generator')} AS generator_id "
    f"FROM (SELECT {S.FIELD_LIST} FROM outage_raw WHERE {S.all_present()} "
    f"UNION ALL SELECT {S.FIELD_LIST} FROM checked WHERE valid))"
)
FACILITY_CONFLICTS_SQL = S.with_pages(
    "SELECT facility_id, list_sort(list(DISTINCT facility_name)) AS names, count(DISTINCT facility_name) AS name_count "
    "FROM identity GROUP BY facility_id HAVING count(DISTINCT facility_name) > 1",
    _IDENTITY,
)
GENERATOR_CONFLICTS_SQL = S.with_pages(
    "SELECT generator_id, list_sort(list(DISTINCT {'facility_id': facility_id, 'generator_code': generator_code})) "
    "AS pairs FROM identity GROUP BY generator_id "
    "HAVING count(DISTINCT facility_id) > 1 OR count(DISTINCT generator_code) > 1",
    _IDENTITY,
)
BACKFILL_PROGRESS_SQL = S.with_pages(
    "SELECT r.run_id, st.stop_offset, coalesce(st.auth, false) AS auth_failure, "
    "st.stop_offset IS NULL AND NOT coalesce(st.auth, false) AS completed, "
    "CAST(CASE WHEN coalesce(st.auth, false) THEN 0 ELSE coalesce(k.pages, 0) END AS BIGINT) AS pages_processed, "
    "CAST(CASE WHEN coalesce(st.auth, false) THEN 0 ELSE coalesce(k.valid_rows, 0) END AS BIGINT) AS valid_rows, "
    "CAST(CASE WHEN coalesce(st.auth, false) THEN 0 ELSE coalesce(k.invalid_rows, 0) END AS BIGINT) AS invalid_rows, "
    "CAST(CASE WHEN coalesce(st.auth, false) THEN 0 ELSE coalesce(kr.kept, 0) END AS BIGINT) AS kept_rows "
    "FROM (SELECT run_id FROM load_runs WHERE requested_mode = 'full') r "
    "LEFT JOIN (SELECT run_id, min(CASE WHEN NOT good THEN page_offset END) AS stop_offset, "
    "  bool_or(final_status IN (401, 403)) AS auth FROM summary GROUP BY run_id) st USING (run_id) "
    "LEFT JOIN (SELECT s.run_id, count(*) AS pages, sum(n_valid) AS valid_rows, sum(n_invalid) AS invalid_rows "
    "  FROM summary s JOIN (SELECT run_id, min(CASE WHEN NOT good THEN page_offset END) AS stop FROM summary "
    "  GROUP BY run_id) x USING (run_id) WHERE s.good AND (x.stop IS NULL OR s.page_offset < x.stop) "
    "  GROUP BY s.run_id) k USING (run_id) "
    "LEFT JOIN (SELECT c.run_id, count(DISTINCT (c.period, c.facility, c.generator)) AS kept FROM checked c "
    "  JOIN summary s USING (run_id, page_offset) JOIN (SELECT run_id, min(CASE WHEN NOT good THEN page_offset END) "
    "  AS stop FROM summary GROUP BY run_id) x USING (run_id) "
    "  WHERE c.valid AND s.good AND (x.stop IS NULL OR c.page_offset < x.stop) GROUP BY c.run_id) kr USING (run_id)"
)
FULL_RELOAD_SQL = S.with_pages("SELECT * FROM reload_rows", S.RELOAD_CTES)
FEED_COVERAGE_CHECK_SQL = S.with_pages(
    "SELECT f.feed, rep.reported, CAST(coalesce(rc.received, 0) AS BIGINT) AS received, "
    "CAST(coalesce(dk.n, 0) AS BIGINT) AS distinct_keys, CAST(coalesce(mp.n, 0) AS BIGINT) AS missing_pages, "
    "coalesce(rc.received, 0) - rep.reported AS difference "
    "FROM full_run f "
    "LEFT JOIN (SELECT f.feed, arg_min(s.total_reported, s.page_offset) AS reported FROM full_run f "
    "  JOIN summary s ON s.run_id = f.full_run_id WHERE s.good GROUP BY f.feed) rep USING (feed) "
    "LEFT JOIN (SELECT p.feed, sum(s.n_records) AS received FROM reload_pages p JOIN summary s "
    "  USING (run_id, page_offset) GROUP BY p.feed) rc USING (feed) "
    "LEFT JOIN (SELECT feed, count(*) AS n FROM reload_rows GROUP BY feed) dk USING (feed) "
    "LEFT JOIN (SELECT e.feed, count(*) AS n FROM (SELECT f.feed, unnest(range(0, rep.reported, r.page_length)) "
    "  AS page_offset FROM full_run f JOIN runs r ON r.run_id = f.full_run_id JOIN (SELECT f.feed, "
    "  arg_min(s.total_reported, s.page_offset) AS reported FROM full_run f JOIN summary s "
    "  ON s.run_id = f.full_run_id WHERE s.good GROUP BY f.feed) rep ON rep.feed = f.feed "
    "  WHERE rep.reported > 0) e "
    "  WHERE NOT EXISTS (SELECT 1 FROM summary s JOIN runs r ON r.run_id = s.run_id "
    "    LEFT JOIN full_run f2 ON f2.feed = r.feed LEFT JOIN resume_run rr ON rr.feed = r.feed "
    "    WHERE s.good AND r.feed = e.feed AND s.page_offset = e.page_offset "
    "    AND (s.run_id = f2.full_run_id OR s.run_id = rr.resume_run_id)) GROUP BY e.feed) mp USING (feed)",
    S.RELOAD_CTES,
)
_CUTOFF_CTES = (
    f"cutoff AS (SELECT max(period_date) - INTERVAL {DEFAULT_CUTOFF_DAYS} DAY AS c FROM checked WHERE valid),\n"
    "stops AS (SELECT run_id, min(CASE WHEN newest < (SELECT CAST(c AS DATE) FROM cutoff) THEN page_offset END) "
    "AS stop_offset FROM summary WHERE good GROUP BY run_id),\n"
    "before_stop AS (SELECT c.* FROM checked c JOIN summary s USING (run_id, page_offset) "
    "LEFT JOIN stops st USING (run_id) WHERE c.valid AND s.good "
    "AND (st.stop_offset IS NULL OR c.page_offset < st.stop_offset))"
)
PAGES_UNTIL_CUTOFF_SQL = S.with_pages(
    "SELECT r.run_id, st.stop_offset, CAST(coalesce(sc.n, 0) AS BIGINT) AS pages_scanned "
    "FROM (SELECT DISTINCT run_id FROM summary) r LEFT JOIN stops st USING (run_id) "
    "LEFT JOIN (SELECT s.run_id, count(*) AS n FROM summary s LEFT JOIN stops st USING (run_id) "
    "  WHERE s.good AND (st.stop_offset IS NULL OR s.page_offset <= st.stop_offset) GROUP BY s.run_id) sc "
    "USING (run_id)",
    _CUTOFF_CTES,
)
OVERLAP_ROWS_SQL = S.with_pages(
    f"SELECT run_id, page_offset, position, {S.FIELD_LIST}, period_date FROM before_stop "
    "WHERE period_date >= (SELECT CAST(c AS DATE) FROM cutoff)",
    _CUTOFF_CTES,
)
IGNORED_REVISIONS_SQL = S.with_pages(
    "SELECT run_id, page_offset, position, period, facility, generator, outage, period_date FROM before_stop "
    "WHERE period_date < (SELECT CAST(c AS DATE) FROM cutoff)",
    _CUTOFF_CTES,
)
MERGED_ROWS_SQL = (
    "(SELECT *, row_number() OVER (PARTITION BY period, facility, generator "
    "ORDER BY src DESC, a DESC, b DESC, c DESC) AS rn FROM ("
    f"SELECT {S.FIELD_LIST}, 'stored' AS source, 0 AS src, load_id AS a, seq AS b, 0 AS c FROM dedup "
    f"UNION ALL SELECT {S.FIELD_LIST}, 'new', 1, ch.run_id, ch.page_offset, ch.position FROM checked ch "
    "JOIN load_runs lr ON lr.run_id = ch.run_id WHERE ch.valid AND lr.requested_mode = 'auto'))"
)
UPSERT_RAW_SQL = S.with_pages(f"SELECT {S.FIELD_LIST}, source FROM {MERGED_ROWS_SQL} WHERE rn = 1", S.MODEL_CTES.strip())
REBUILD_BLOCKED_MODEL_SQL = S.with_pages(
    "SELECT period_date, generator_id, generator_code, facility_id, n.facility_name, capacity_mw, outage_mw, percent_outage FROM ("
    "SELECT * EXCLUDE (facility_name) FROM kept QUALIFY row_number() OVER (PARTITION BY period_date, generator_id "
    "ORDER BY period, facility DESC, generator DESC) = 1) JOIN newest_names n USING (facility_id)",
    f"{S.MODEL_CTES.strip()}, typed AS (SELECT {S.day('period')} AS period_date, {S.strip('facility')} AS facility_id, "
    f"{S.strip('facilityName')} AS facility_name, {S.strip('generator')} AS generator_code, "
    f"{S.strip('facility')} || '_' || {S.strip('generator')} AS generator_id, {S.measure('capacity')} AS capacity_mw, "
    f"{S.measure('outage')} AS outage_mw, {S.measure('percentOutage')} AS percent_outage, period, facility, generator, src, a, b, c "
    f"FROM {MERGED_ROWS_SQL} WHERE rn = 1), "
    "readable AS (SELECT * FROM typed WHERE period_date IS NOT NULL AND capacity_mw IS NOT NULL AND outage_mw IS NOT NULL AND percent_outage IS NOT NULL), "
    "owners AS (SELECT generator_id, facility_id, generator_code FROM readable "
    "QUALIFY row_number() OVER (PARTITION BY generator_id ORDER BY period_date, src, a, b, c) = 1), "
    "kept AS (SELECT * FROM readable SEMI JOIN owners USING (generator_id, facility_id, generator_code)), "
    "newest_names AS (SELECT facility_id, facility_name FROM kept "
    "QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY period_date DESC, src DESC, a DESC, b DESC, c DESC) = 1)",
)
CURRENT_LOAD_STATE_SQL = (
    "SELECT feed, run_id, coalesce(full_extract_completed, false) AS full_extract_completed, next_offset, "
    "last_successful_period, saved_at AS last_run_at, "
    f"{S.iso_day('last_successful_period')} AS watermark FROM ("
    "SELECT r.feed, s.*, row_number() OVER (PARTITION BY r.feed ORDER BY s.saved_at DESC, s.run_id DESC) AS rn "
    "FROM load_state s JOIN load_runs r USING (run_id)) WHERE rn = 1"
)
RESOLVE_CUTOFF_SQL = S.with_model(
    f", state AS ({CURRENT_LOAD_STATE_SQL}), "
    "latest AS (SELECT feed, max(d) AS latest_period FROM (SELECT r.feed, "
    f"{S.day('x.period')} AS d FROM dedup x JOIN load_runs r ON r.run_id = x.load_id) WHERE d IS NOT NULL "
    "GROUP BY feed), "
    "feeds AS (SELECT DISTINCT r.feed FROM outage_raw o JOIN load_runs r ON r.run_id = o.load_id "
    "UNION SELECT feed FROM state), "
    "valid_feeds AS (SELECT DISTINCT r.feed FROM valid_raw o JOIN load_runs r ON r.run_id = o.load_id) "
    "SELECT f.feed, s.watermark AS saved, l.latest_period AS latest, coalesce(s.watermark, l.latest_period) AS cutoff, "
    "CASE WHEN coalesce(s.watermark, l.latest_period) IS NOT NULL AND v.feed IS NOT NULL THEN 'incremental' "
    "ELSE 'full' END AS mode FROM feeds f LEFT JOIN state s USING (feed) LEFT JOIN latest l USING (feed) "
    "LEFT JOIN valid_feeds v USING (feed)"
)
