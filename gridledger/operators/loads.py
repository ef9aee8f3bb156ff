"""Full, resumed and incremental loads over landed feed pages.

A load is expressed as "which received records contribute, in which arrival
order" followed by one keep-last aggregation, instead of replaying upserts
one run at a time. The only sequential part, the watermark that each
incremental run inherits from the previous one, is a fold over one summary
row per page; it runs per feed in ``applyInPandas`` and never sees a record.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.parse import parse_day
from gridledger.operators.dedup import keep_last
from gridledger.operators.validate import missing_fields
from gridledger.schemas import RAW_FIELDS, RAW_KEY
from gridledger.sources.pages import OUTCOME, PAGE_KEY

RELOAD_COLUMNS = ("feed", *RAW_FIELDS, "run_id", "page_offset")


def checked_records(records: DataFrame) -> DataFrame:
    """Page records with ``missing``, ``valid`` and the trimmed, parsed ``period_date``."""
    return (
        records.withColumn("missing", missing_fields())
        .withColumn("valid", F.size("missing") == 0)
        .withColumn("period_date", parse_day("period"))
    )


def page_summary(outcomes: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per landed page: outcome plus record counts and newest valid parsed day.

    Records are reduced to their page with a partial aggregate (a page holds
    at most ``page_length`` records, so no key is hot).
    """
    per_page = checked.groupBy(*PAGE_KEY).agg(*_record_counts())
    return _summary_columns(outcomes.join(per_page, list(PAGE_KEY), "left"))


def summary_of_parsed(parsed: DataFrame) -> DataFrame:
    """The page summary from rows that hold a page's outcome beside each record; see ``pages_with_records``."""
    outcome = [F.first(c).alias(c) for c in OUTCOME]
    return _summary_columns(parsed.groupBy(*PAGE_KEY).agg(*outcome, *_record_counts()))


def _record_counts() -> list[Column]:
    record = F.col("position").isNotNull()
    return [
        F.count("position").alias("n_records"),
        F.count_if(record & F.col("valid")).alias("n_valid"),
        F.count_if(record & ~F.col("valid")).alias("n_invalid"),
        F.max(F.when(F.col("valid"), F.col("period_date"))).alias("newest"),
    ]


def _summary_columns(pages: DataFrame) -> DataFrame:
    return pages.select(
        "run_id",
        "page_offset",
        "good",
        "final_status",
        "total_reported",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        "newest",
    )


def run_roles(load_runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Each run with its feed and role.

    ``full`` is the feed's latest run with requested mode 'full'. If it stopped at a failed page, the feed's next
    run by run_id resumes it (``resume``). Every later run is ``incremental``; earlier runs are ``earlier``.
    """
    w = Window.partitionBy("feed").orderBy("run_id")
    runs = load_runs.select("run_id", "feed", "requested_mode", "page_length").withColumn(
        "_prev_mode", F.lag("requested_mode").over(w)
    )
    last_full = runs.where(F.col("requested_mode") == "full").groupBy("feed").agg(
        F.max("run_id").alias("full_run_id")
    )
    stopped = summary.where(~F.col("good")).select(F.col("run_id").alias("full_run_id")).distinct()
    resume = (
        runs.join(last_full.join(stopped, "full_run_id", "left_semi"), "feed")
        .where(F.col("run_id") > F.col("full_run_id"))
        .groupBy("feed")
        .agg(F.min("run_id").alias("resume_run_id"))
    )
    roles = runs.join(last_full, "feed", "left").join(resume, "feed", "left")
    role = (
        F.when(F.col("run_id") == F.col("full_run_id"), F.lit("full"))
        .when(F.col("run_id") == F.col("resume_run_id"), F.lit("resume"))
        .when(F.col("run_id") > F.col("full_run_id"), F.lit("incremental"))
        .otherwise(F.lit("earlier"))
    )
    follows_full = (F.col("_prev_mode") == "full") & (role != "incremental")
    load_mode = F.when((F.col("requested_mode") == "full") | follows_full, F.lit("full")).otherwise(F.lit("incremental"))
    return roles.select(
        "run_id",
        "feed",
        "requested_mode",
        "page_length",
        "full_run_id",
        "resume_run_id",
        role.alias("role"),
        load_mode.alias("mode"),
    )


def backfill_progress(summary: DataFrame, checked: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Where each forced full run stopped and how much it kept, for a later resume."""
    full_runs = load_runs.where(F.col("requested_mode") == "full").select("run_id")
    per_run = summary.groupBy("run_id").agg(
        F.min(F.when(~F.col("good"), F.col("page_offset"))).alias("stop_offset"),
        F.max(F.col("final_status").isin(401, 403)).alias("_auth"),
    )
    runs = full_runs.join(per_run, "run_id", "left").withColumn(
        "auth_failure", F.coalesce(F.col("_auth"), F.lit(False))
    )
    before_stop = (F.col("stop_offset").isNull()) | (F.col("page_offset") < F.col("stop_offset"))
    kept_pages = summary.join(runs.select("run_id", "stop_offset"), "run_id").where(
        F.col("good") & before_stop
    )
    page_counts = kept_pages.groupBy("run_id").agg(
        F.count("*").alias("pages_processed"),
        F.sum("n_valid").alias("valid_rows"),
        F.sum("n_invalid").alias("invalid_rows"),
    )
    kept_keys = (
        checked.where("valid")
        .join(kept_pages.select(*PAGE_KEY), list(PAGE_KEY))
        .select("run_id", *RAW_KEY)
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("kept_rows"))
    )
    out = runs.join(page_counts, "run_id", "left").join(kept_keys, "run_id", "left")

    def zero_if_auth(c: str) -> Column:
        count = F.coalesce(F.col(c), F.lit(0))
        return F.when(F.col("auth_failure"), F.lit(0)).otherwise(count).cast("bigint").alias(c)

    return out.select(
        "run_id",
        "stop_offset",
        "auth_failure",
        (F.col("stop_offset").isNull() & ~F.col("auth_failure")).alias("completed"),
        zero_if_auth("pages_processed"),
        zero_if_auth("valid_rows"),
        zero_if_auth("invalid_rows"),
        zero_if_auth("kept_rows"),
    )


def full_load_pages(summary: DataFrame, roles: DataFrame) -> DataFrame:
    """Pages whose records make up each feed's full reload.

    The full run's pages below its first failed page, and the resume run's
    good pages at or above that offset.
    """
    full_stop = (
        summary.join(roles.where(F.col("role") == "full").select("run_id", "feed"), "run_id")
        .groupBy("feed")
        .agg(F.min(F.when(~F.col("good"), F.col("page_offset"))).alias("full_stop"))
    )
    pages = summary.join(
        roles.where(F.col("role").isin("full", "resume")).select("run_id", "feed", "role"), "run_id"
    ).join(full_stop, "feed", "left")
    from_full = (F.col("role") == "full") & (
        F.col("full_stop").isNull() | (F.col("page_offset") < F.col("full_stop"))
    )
    from_resume = (F.col("role") == "resume") & F.col("good") & (
        F.col("full_stop").isNull() | (F.col("page_offset") >= F.col("full_stop"))
    )
    return pages.where(F.col("good") & (from_full | from_resume)).select(
        "feed", "run_id", "page_offset", "role"
    )


def arrival_order() -> list[Column]:
    return [F.col("run_id").desc(), F.col("page_offset").desc(), F.col("position").desc()]


def latest_by_key(contributions: DataFrame) -> DataFrame:
    """Keep the last-arrived record per feed and untrimmed raw key."""
    kept = keep_last(contributions, ["feed", *RAW_KEY], arrival_order())
    return kept.select(*RELOAD_COLUMNS)


def full_reload_contributions(checked: DataFrame, summary: DataFrame, roles: DataFrame) -> DataFrame:
    """Valid records of the pages of each feed's full reload, with their feed."""
    pages = full_load_pages(summary, roles).select("feed", *PAGE_KEY)
    return checked.where("valid").join(pages, list(PAGE_KEY))


INCREMENTAL_PLAN_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("cutoff", T.DateType()),
        T.StructField("scan_end", T.LongType()),
        T.StructField("stop_is_good", T.BooleanType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("watermark_after", T.DateType()),
    ]
)


def _plan_incremental_runs(pages: pd.DataFrame) -> pd.DataFrame:
    """Fold one feed's incremental runs in run order, carrying the watermark.

    Input rows: the pages of the feed's incremental runs that can end a scan
    (plus one row per run without pages), with the newest day read before and
    with each, and the feed's starting watermark. A run
    scans pages in offset order and ends at its first page that failed, or
    whose newest valid day is before the cutoff (that stop page adds nothing).
    Only a complete run moves the watermark, to the newest day now stored.
    """
    feed = pages["feed"].iloc[0]
    watermark = newest_stored = pages["start_watermark"].iloc[0]
    out = []
    for run_id, run_pages in pages.sort_values(["run_id", "page_offset"]).groupby("run_id", sort=True):
        cutoff, scan_end, stop_is_good, read = watermark, None, None, None
        for row in run_pages.itertuples(index=False):
            if pd.isna(row.page_offset):
                continue
            read = row.read_before
            known = not pd.isna(row.newest) and cutoff is not None and row.newest < cutoff
            if not row.good or known:
                scan_end, stop_is_good = int(row.page_offset), bool(row.good)
                break
            read = row.read_with
        complete = stop_is_good is not False
        if read is not None and not pd.isna(read) and (cutoff is None or read >= cutoff):
            newest_stored = read if newest_stored is None else max(newest_stored, read)
        if complete:
            watermark = newest_stored
        out.append((feed, int(run_id), cutoff, scan_end, stop_is_good, complete, watermark))
    return pd.DataFrame(out, columns=[f.name for f in INCREMENTAL_PLAN_SCHEMA.fields])


def incremental_plan(summary: DataFrame, roles: DataFrame, start: DataFrame) -> DataFrame:
    """Per incremental run: its cutoff, where its scan ended and whether it completed.

    ``start`` gives each feed's watermark after its full reload
    (``feed, start_watermark``). Whatever the cutoff, a scan can only end at a
    failed page or at one that is older than all before it. So a feed's fold
    gets no more rows than there are days and failed pages in its runs.
    """
    inc_runs = roles.where(F.col("role") == "incremental").select("feed", "run_id")
    order = Window.partitionBy("run_id").orderBy("page_offset")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    steps = summary.select(
        "run_id", "page_offset", "good", "newest", F.min("newest").over(before).alias("_oldest"), F.max("newest").over(before).alias("read_before"),
        F.max("newest").over(order).alias("read_with"), F.lead("page_offset").over(order).isNull().alias("_last"),
    )
    steps = steps.where(~F.col("good") | F.col("_last") | (F.col("newest").isNotNull() & (F.col("_oldest").isNull() | (F.col("newest") < F.col("_oldest")))))
    pages = inc_runs.join(steps, "run_id", "left").join(start, "feed", "left")
    return pages.groupBy("feed").applyInPandas(_plan_incremental_runs, INCREMENTAL_PLAN_SCHEMA)


def incremental_contributions(checked: DataFrame, plan: DataFrame) -> DataFrame:
    """Valid records an incremental run upserts: before its scan end, dated on or after its cutoff."""
    scanned = checked.where("valid").join(
        plan.select("feed", "run_id", "cutoff", "scan_end"), "run_id"
    )
    before_end = F.col("scan_end").isNull() | (F.col("page_offset") < F.col("scan_end"))
    keep = before_end & F.col("period_date").isNotNull() & (
        F.col("cutoff").isNull() | (F.col("period_date") >= F.col("cutoff"))
    )
    return scanned.where(keep).drop("cutoff", "scan_end")


def start_watermarks(reload_rows: DataFrame) -> DataFrame:
    """Each feed's watermark after its full reload: the newest day that parses after trimming."""
    return reload_rows.groupBy("feed").agg(F.max(parse_day("period")).alias("start_watermark"))


def cutoff_stops(checked: DataFrame, summary: DataFrame, cutoff: Column) -> DataFrame:
    """Per run: the first good page whose newest valid day is before ``cutoff``.

    ``cutoff`` may be a literal or a column of ``summary`` (a per-run cutoff).
    """
    good = summary.where("good")
    stops = good.groupBy("run_id").agg(
        F.min(F.when(F.col("newest") < cutoff, F.col("page_offset"))).alias("stop_offset")
    )
    scanned = good.join(stops, "run_id").groupBy("run_id", "stop_offset").agg(
        F.count_if(F.col("stop_offset").isNull() | (F.col("page_offset") <= F.col("stop_offset")))
        .cast("bigint")
        .alias("pages_scanned")
    )
    runs = summary.select("run_id").distinct()
    return runs.join(scanned, "run_id", "left").select(
        "run_id", "stop_offset", F.coalesce("pages_scanned", F.lit(0)).cast("bigint").alias("pages_scanned")
    )


def records_before_stop(checked: DataFrame, summary: DataFrame, stops: DataFrame) -> DataFrame:
    """Valid records on good pages before their run's stop page (all good pages without a stop)."""
    good_pages = summary.where("good").select(*PAGE_KEY)
    rows = checked.where("valid").join(good_pages, list(PAGE_KEY)).join(
        stops.select("run_id", "stop_offset"), "run_id", "left"
    )
    return rows.where(F.col("stop_offset").isNull() | (F.col("page_offset") < F.col("stop_offset")))


STATE = "feed string, full_extract_completed boolean, next_offset bigint, watermark date, read_so_far date"


def begin(runs: DataFrame, states: DataFrame) -> DataFrame:
    """The mode and start offset of one run of each feed, with the state that it starts from."""
    auto, completed = F.col("requested_mode") == "auto", F.coalesce("full_extract_completed", F.lit(False))
    incremental = auto & completed & F.col("watermark").isNotNull()
    return runs.select("run_id", "feed", "requested_mode").join(states, "feed", "left").select(
        "run_id", "feed", completed.alias("completed"), "next_offset", "watermark", "read_so_far",
        F.when(incremental, F.lit("incremental")).otherwise(F.lit("full")).alias("mode"),
        F.when(auto & ~completed, F.coalesce("next_offset", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("start_offset"),
    )


def decide(runs: DataFrame, states: DataFrame, summary: DataFrame) -> DataFrame:
    """What one run of each feed has to load, how it ends, and the state it leaves (the columns of STATE).

    ``auto`` runs are incremental once a full load has completed and left a watermark; until then they resume the
    full load at its next offset. Forced runs start at offset 0. A run reads upwards to its first page that failed;
    an incremental run also ends, without fault, at a page whose newest valid day is before the watermark.

    ``end_offset`` is that page, null if the run read all. A full load that fails at a page leaves that offset for
    the next run. ``read_so_far`` is the newest day of a full load in progress. Authentication failures, failed
    incremental runs and full loads without a valid record leave the state as it was.
    """
    begun = begin(runs, states)
    pages = begun.join(summary.select(*PAGE_KEY, "good", "final_status", "n_valid", "newest"), "run_id").where("page_offset >= start_offset")
    known_days = (F.col("mode") == "incremental") & (F.col("newest") < F.col("watermark"))
    ends = pages.where(~F.col("good") | known_days).groupBy("run_id").agg(F.min(F.struct("page_offset", "good", "final_status")).alias("end"))
    counted = (
        pages.join(ends, "run_id", "left").where("end is null or page_offset < end.page_offset")
        .groupBy("run_id").agg(F.sum("n_valid").alias("valid"), F.max("newest").alias("newest"))
    )
    out = begun.join(ends, "run_id", "left").join(counted, "run_id", "left")
    full = F.col("mode") == "full"
    status = (
        F.when(F.col("end.final_status").isin(401, 403) & ~F.col("end.good"), F.lit("auth_failed"))
        .when(~F.col("end.good"), F.lit("page_failed"))
        .when(full & (F.col("start_offset") == 0) & (F.coalesce("valid", F.lit(0)) == 0), F.lit("no_valid_rows"))
        .otherwise(F.lit("completed"))
    )
    out = out.withColumn("status", status)
    # a resumed load has also read what the runs before it did; an incremental run never goes back
    newest = F.greatest("newest", F.when(full, F.when(F.col("start_offset") > 0, F.col("read_so_far"))).otherwise(F.col("watermark")))
    done, stopped = F.col("status") == "completed", full & (F.col("status") == "page_failed")

    def after(on_done: Column, on_stop: Column, name: str) -> Column:
        return F.when(done, on_done).when(stopped, on_stop).otherwise(F.col(name))

    return out.select(
        "run_id",
        "feed",
        "mode",
        "start_offset",
        F.col("end.page_offset").alias("end_offset"),
        "status",
        after(F.lit(True), F.lit(False), "completed").alias("full_extract_completed"),
        after(F.lit(None), F.col("end.page_offset"), "next_offset").cast("bigint").alias("next_offset"),
        after(newest, F.col("watermark"), "watermark").alias("watermark"),
        after(F.lit(None), newest, "read_so_far").cast("date").alias("read_so_far"),
        F.col("watermark").alias("cutoff"),
    )
