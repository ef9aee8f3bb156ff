"""Versioned storage of the raw table and the model, and the run log that names the live versions.

Plain Parquet has no transactions, so every write goes to a new folder and
becomes visible only when a run-log row naming it is appended, last. A crash
mid-write leaves an unreferenced folder and the previous version readable; a
rerun writes a fresh folder. Readers resolve the live folders from the run
log.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.parse import parse_day
from gridledger.operators import model as M
from gridledger.schemas import FACILITY_COLUMNS, GENERATOR_COLUMNS, OUTAGE_COLUMNS

# Conflicting ids that the error of a failed check names; facility_conflicts and generator_conflicts give all
SHOWN = 100

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("full_extract_completed", T.BooleanType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("last_successful_period", T.StringType()),
        T.StructField("last_run_at", T.TimestampType()),
        T.StructField("raw_dir", T.StringType()),
        T.StructField("backfill_dir", T.StringType()),
        T.StructField("model_dir", T.StringType()),
    ]
)


class Deployment:
    """The storage root of one deployment: versioned raw and model folders plus the run log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    def new_dir(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def run_log(self) -> DataFrame:
        if not _exists(self.spark, self.run_log_path):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.run_log_path)

    def append_run(self, **fields) -> None:
        """Append one run-log row; this is the commit point of a run."""
        fields.setdefault("last_run_at", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        row = tuple(fields.get(f.name) for f in RUN_LOG_SCHEMA.fields)
        self.spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.run_log_path
        )

    def current(self, feed: str, column: str) -> str | None:
        """The newest non-null value of a run-log column for a feed (for example the live raw folder)."""
        log = self.run_log().where((F.col("feed") == feed) & F.col(column).isNotNull())
        row = log.orderBy(F.col("last_run_at").desc(), F.col("run_id").desc()).select(column).limit(1).collect()
        return row[0][0] if row else None

    def state(self, feed: str) -> dict:
        """The load state a feed resumes from: the newest row of a load, defaults filled in."""
        log = self.run_log().where((F.col("feed") == feed) & ~F.col("mode").isin("model", "dedup"))
        rows = log.orderBy(F.col("last_run_at").desc(), F.col("run_id").desc()).limit(1).collect()
        if not rows:
            return {"full_extract_completed": False, "next_offset": None, "last_successful_period": None}
        r = rows[0]
        return {
            "full_extract_completed": bool(r["full_extract_completed"]),
            "next_offset": r["next_offset"],
            "last_successful_period": r["last_successful_period"],
        }


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_raw(raw: DataFrame, path: str) -> None:
    """Write a deduplicated raw table partitioned by month of the parsed period, clustered for reads.

    Rows whose period does not parse land in the null partition. Within a
    month rows are ordered period descending, then facility and generator,
    which keeps each file's statistics tight for day filters. Rows are dealt by
    range, so a large month is written by several tasks.
    """
    month = F.date_format(F.trunc(parse_day("period"), "month"), "yyyy-MM")
    (
        raw.withColumn("period_month", month)
        .repartitionByRange("period_month", "period", "facility", "generator")
        .sortWithinPartitions("period_month", F.col("period").desc(), "facility", "generator")
        .write.mode("overwrite")
        .partitionBy("period_month")
        .parquet(path)
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("period_month")


def write_model(model, model_dir: str) -> None:
    """Write the three model tables into one new folder; the fact is partitioned by month."""
    model.facilities.select(*FACILITY_COLUMNS).repartitionByRange("facility_id").sortWithinPartitions("facility_id").write.mode(
        "overwrite"
    ).parquet(f"{model_dir}/facilities.parquet")
    model.generators.select(*GENERATOR_COLUMNS).repartitionByRange("facility_id", "generator_code").sortWithinPartitions(
        "facility_id", "generator_code"
    ).write.mode("overwrite").parquet(f"{model_dir}/generators.parquet")
    (
        model.outages.select(*OUTAGE_COLUMNS)
        .withColumn("period_month", F.date_format("period_date", "yyyy-MM"))
        .repartitionByRange("period_date", "generator_id")
        .sortWithinPartitions("period_month", "period_date", "generator_id")
        .write.mode("overwrite")
        .partitionBy("period_month")
        .parquet(f"{model_dir}/outages.parquet")
    )


def check_model(raw: DataFrame) -> list[dict]:
    """Run every pre-build check; returns the report rows (small) and raises when any fails."""
    M.require_columns(raw)
    base = M.normalize(raw)
    report = [r.asDict() for r in M.model_checks(raw, base).collect()]
    failed = [r for r in report if not r["passed"]]
    if failed:
        nulls = [r.asDict() for r in M.null_profile(base).where("blocking").collect()]
        facilities = [r["facility_id"] for r in M.facility_conflicts(base).limit(SHOWN).collect()]
        generators = [r["generator_id"] for r in M.generator_conflicts(base).limit(SHOWN).collect()]
        detail = f"nulls={nulls} facility_conflicts={facilities} generator_conflicts={generators}"
        raise M.ModelCheckError(f"model checks failed: {failed}; {detail}", report)
    return report
