"""Loading the live feed: pages are requested in waves, newest first, and only as far as the load needs them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridledger.operators.loads import checked_records, page_summary
from gridledger.plans.feed import Feed
from gridledger.plans.loading import FeedLoads, LoadFailed
from gridledger.schemas import FEED_PAGES_SCHEMA
from gridledger.sources import pages as P
from gridledger.sources.feed_source import fetch_pages, total_rows


def fetch_in_waves(
    spark: SparkSession, landing: str, run_id: int, start: int, watermark: dt.date | None, page_length: int = 5000, wave: int | None = None, **options
) -> Feed:
    """Land a run's pages from offset ``start`` on, until one ends the load or the feed has no more.

    A page ends the load if it failed after all retries or if its newest valid day is before ``watermark``. The
    pages of a wave (two for each core by default) are fetched in parallel and written once to the folder
    ``landing``; what they hold decides whether another wave is needed. So at most one wave is requested past the
    page that ends the load, and no page twice.
    """
    cores = spark.sparkContext.defaultParallelism
    step, total = (wave or 2 * cores) * page_length, total_rows(**options)
    for offset in range(start, total, step):
        upto = min(total, offset + step)
        fetched = fetch_pages(spark, run_id, page_length, upto, offset, tasks=cores, **options)
        fetched.write.mode("overwrite").parquet(f"{landing}/wave={offset}")
        pages = spark.read.parquet(f"{landing}/wave={offset}")
        summary = page_summary(P.page_outcomes(pages), checked_records(P.page_records(pages)))
        known = F.lit(False) if watermark is None else F.coalesce(F.col("newest") < F.lit(watermark), F.lit(False))
        if summary.where(~F.col("good") | known).limit(1).count():
            break
    landed = spark.read.schema(FEED_PAGES_SCHEMA).parquet(landing) if start < total else spark.createDataFrame([], FEED_PAGES_SCHEMA)
    return Feed(pages=landed, runs=spark.createDataFrame([(run_id,)], "run_id bigint")).parsed_once()


def load_live_feed(loads: FeedLoads, run_id: int, requested_mode: str = "auto", **options) -> dict:
    """Run one load of the live feed and return its run-log row; raises :class:`LoadFailed` if it did not complete.

    ``options`` are those of :func:`fetch_in_waves` and of the feed: url, timeout, max_retries, backoff_seconds.
    """
    landing = f"{loads.root}/landed/run_id={run_id}"
    row = loads.run(run_id, requested_mode, lambda start, watermark: fetch_in_waves(loads.spark, landing, run_id, start, watermark, **options))
    if row["status"] != "completed":
        raise LoadFailed(f"load {run_id} of feed {loads.feed} ended with {row['status']} at offset {row['end_offset']}")
    return row
