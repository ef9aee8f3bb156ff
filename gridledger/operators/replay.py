"""Many loads of many feeds at once: what each left in the raw table of its feed, without running one after another.

A feed's raw table is replaced by each full load that completes and merged with each incremental one. So a row is known
by the table that it is part of (0 for the rows taken over, one more for each completed full load) and by the load
that made it visible, its ``version``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.changes import VALUES, logged_changes
from gridledger.schemas import RAW_FIELDS, RAW_KEY

ARRIVAL = ("run_id", "page_offset", "position")
KEY = ("feed", *RAW_KEY)


def run_versions(decided: DataFrame) -> DataFrame:
    """The decided runs, each with the ``table_no`` and ``version`` of its rows; without a version they never show.

    A full load that stops leaves its rows to the run that resumes it, and they show once that one completes. A full
    load from the first page on begins anew. Windows hold the runs of one feed.
    """
    order = Window.partitionBy("feed").orderBy("run_id")
    full, done = F.col("mode") == "full", F.col("status") == "completed"
    begins = full & (F.col("start_offset") == 0) & F.col("status").isin("completed", "page_failed")
    runs = decided.withColumn("part", F.sum(begins.cast("int")).over(order))
    completed = F.sum((full & done).cast("int")).over(order) - (full & done).cast("int")
    shown = F.max(F.when(full & done, F.col("run_id"))).over(Window.partitionBy("feed", "part"))
    version = F.when(~F.col("status").isin("auth_failed", "no_valid_rows"), F.when(full, shown).otherwise(F.col("run_id")))
    return runs.select(*decided.columns, (completed + full.cast("int")).alias("table_no"), version.alias("version"))


def table_ends(runs: DataFrame) -> DataFrame:
    """The full load that replaced each table of a feed; the newest table has no row."""
    done = runs.where("mode = 'full' and status = 'completed'")
    return done.select("feed", (F.col("table_no") - 1).alias("table_no"), F.col("run_id").alias("replaced_by"))


def read_records(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """Records that the runs read, each with its run; ``usable`` tells those that a load of this kind can store."""
    rows = checked.join(runs.where("status != 'auth_failed'").select("feed", "run_id", "mode", "start_offset", "end_offset", "cutoff", "table_no", "version"), "run_id")
    read = rows.where("page_offset >= start_offset and (end_offset is null or page_offset < end_offset)")
    return read.withColumn("usable", F.col("valid") & ((F.col("mode") == "full") | F.col("period_date").isNotNull()))


def key_versions(taken_over: DataFrame, records: DataFrame, ends: DataFrame) -> DataFrame:
    """The last row that each version brought for a key, with the load that replaced its table, if any."""
    columns = [*KEY, *VALUES, *ARRIVAL, "table_no", "version"]
    merged = records.where("usable and version is not null and (mode = 'full' or period_date >= cutoff)")
    merged = merged.withColumn("position", F.col("position").cast("bigint")).select(*columns)
    old = taken_over.select(*columns[:-2], F.lit(0).alias("table_no"), F.lit(0).cast("bigint").alias("version"))
    rows = old.unionByName(merged).groupBy(*KEY, "table_no", "version").agg(F.max(F.struct(*ARRIVAL, *VALUES)).alias("row"))
    return rows.join(F.broadcast(ends), ["feed", "table_no"], "left")


def newest_tables(versions: DataFrame) -> DataFrame:
    """Rows of each feed's newest table; a key has one for each load that sent it."""
    return versions.where("replaced_by is null").select(*KEY, "row.*").select("feed", *RAW_FIELDS, *ARRIVAL)


def changes_by_version(versions: DataFrame) -> DataFrame:
    """What each load added, revised or removed, as comparing the tables before and after it would tell.

    A window holds the versions of one key. A key goes with its table, unless the load that replaced the table sent it.
    """
    in_table, by_version = (Window.partitionBy(*key).orderBy("version") for key in ((*KEY, "table_no"), KEY))
    values: Column = F.struct(*[F.col("last")[c].alias(c) for c in VALUES])
    rows = versions.repartition(*KEY).withColumn("last", F.max("row").over(in_table)).withColumn("now", values)
    rows = rows.select(*KEY, "version", "replaced_by", "now", F.lag(F.struct("now", "replaced_by")).over(by_version).alias("old"), F.lead("version").over(by_version).alias("next"))
    before = F.when(F.col("old.replaced_by").isNull() | (F.col("old.replaced_by") >= F.col("version")), F.col("old.now"))
    gone = (F.col("replaced_by") < F.col("next")) | (F.col("replaced_by").isNotNull() & F.col("next").isNull())
    nothing = F.when(F.lit(False), F.col("now"))
    sent = F.struct(F.col("version").alias("load_id"), before.alias("before"), F.col("now").alias("now"))
    removed = F.when(gone, F.struct(F.col("replaced_by").alias("load_id"), F.col("now").alias("before"), nothing.alias("now")))
    found = rows.select(*KEY, F.inline(F.array_compact(F.array(sent, removed))))
    return logged_changes(found.where(~F.col("before").eqNullSafe(F.col("now"))), "load_id", *KEY)
