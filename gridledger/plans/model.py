"""Raw landing, model build and model checks as queries over a folder of tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.parse import parse_day
from gridledger.operators import model as M
from gridledger.operators.dedup import dedup_raw as _dedup_raw
from gridledger.operators.dedup import keep_last
from gridledger.operators.validate import present_fields, raw_rejects as _raw_rejects
from gridledger.operators.views import facility_view as _facility_view
from gridledger.operators.views import generator_view as _generator_view
from gridledger.plans import sqlparts as S
from gridledger.schemas import RAW_FIELDS, RAW_KEY
from gridledger.sources.tables import read_table


@dataclass(frozen=True)
class Model:
    """The deduplicated raw table and everything derived from it, all lazy."""

    raw: DataFrame
    base: DataFrame
    facilities: DataFrame
    generators: DataFrame
    outages: DataFrame

    @property
    def generator_view(self) -> DataFrame:
        return _generator_view(self.facilities, self.generators, self.outages)

    @property
    def facility_view(self) -> DataFrame:
        return _facility_view(self.generator_view)


def model_of(raw: DataFrame) -> Model:
    """Derive the model from a deduplicated raw table."""
    base = M.normalize(raw, keep_raw_key=True)
    return Model(
        raw=raw,
        base=base,
        facilities=M.build_facilities(base),
        generators=M.build_generators(base),
        outages=M.build_outages(base),
    )


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outage_raw")


def model_from_landing(spark: SparkSession, folder: str) -> Model:
    return model_of(_dedup_raw(landing(spark, folder)))


def dedup_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The last-arrived valid record per untrimmed (period, facility, generator)."""
    return _dedup_raw(landing(spark, folder))


def raw_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows with a blank required field, with the list of those fields."""
    return _raw_rejects(landing(spark, folder))


def normalize_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, trimmed base rows the model is built from."""
    return M.normalize(dedup_raw(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per base column; any non-zero count blocks the build."""
    return M.null_profile(normalize_raw(spark, folder))


def build_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_landing(spark, folder).facilities


def build_generators(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_landing(spark, folder).generators


def build_outages(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_landing(spark, folder).outages


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table and the three model tables, in one row."""
    m = model_from_landing(spark, folder)
    counts = [
        m.raw.agg(F.count("*").alias("raw_rows")),
        m.facilities.agg(F.count("*").alias("facilities_rows")),
        m.generators.agg(F.count("*").alias("generators_rows")),
        m.outages.agg(F.count("*").alias("outages_rows")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.crossJoin(c)
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


def model_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All pre-build checks in one report."""
    raw = landing(spark, folder)
    absent = M.missing_columns(raw)
    filled = raw.select(
        *[F.col(c) if c not in absent else F.lit(None).cast("string").alias(c) for c in RAW_FIELDS],
        "load_id",
        "seq",
    )
    base = M.normalize(_dedup_raw(filled))
    return M.model_checks(raw, base)


def raw_key_merges_after_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys fed by more than one raw key (they differ only by surrounding white space)."""
    base = M.normalize(dedup_raw(spark, folder), keep_raw_key=True)
    winners = keep_last(
        base,
        ["period_date", "generator_id"],
        [F.col("_period").asc(), F.col("_facility").desc(), F.col("_generator").desc()],
    ).select(
        "period_date",
        "generator_id",
        F.col("load_id").alias("winner_load_id"),
        F.col("seq").alias("winner_seq"),
    )
    counts = (
        base.groupBy("period_date", "generator_id")
        .agg(F.count("*").alias("raw_rows"))
        .where(F.col("raw_rows") > 1)
    )
    return counts.join(winners, ["period_date", "generator_id"]).select(
        "period_date", "generator_id", "raw_rows", "winner_load_id", "winner_seq"
    )


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keys that arrived more than once, and whether their values changed between arrivals.

    Exact copies (same load_id and seq) count once. One aggregation per key:
    distinct arrivals are found with a partial aggregate first, so copies of
    a hot key are combined before the shuffle.
    """
    raw = landing(spark, folder).where(present_fields())
    arrivals = raw.select(*RAW_KEY, "facilityName", "capacity", "outage", "percentOutage", "load_id", "seq").distinct()
    version = F.struct("facilityName", "capacity", "outage", "percentOutage")
    grouped = arrivals.groupBy(*RAW_KEY).agg(
        F.count("*").alias("arrivals"),
        F.count_distinct("load_id").alias("loads"),
        F.count_distinct(version).alias("versions"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
        F.max_by("outage", F.struct("load_id", "seq")).alias("final_outage"),
    )
    return grouped.where(F.col("arrivals") > 1).select(
        *RAW_KEY,
        F.col("arrivals").cast("bigint"),
        F.col("loads").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_load_id",
        "last_load_id",
        (F.col("versions") > 1).alias("revised"),
        "final_outage",
    )


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """Newest parseable day in each feed's deduplicated raw rows, with its row count."""
    runs = read_table(spark, folder, "load_runs").select(F.col("run_id").alias("load_id"), "feed")
    days = dedup_raw(spark, folder).select("load_id", parse_day("period").alias("day")).where(
        F.col("day").isNotNull()
    )
    per_day = days.join(runs, "load_id").groupBy("feed", "day").agg(F.count("*").alias("rows"))
    newest = per_day.groupBy("feed").agg(
        F.max_by(F.struct("day", "rows"), "day").alias("top")
    )
    return newest.select(
        "feed",
        F.col("top.day").alias("latest_period"),
        F.col("top.rows").cast("bigint").alias("rows"),
    )


# Check SQL (DuckDB, tables as views under their names) stating what each query returns.

DEDUP_RAW_SQL = S.with_model(f"SELECT {S.FIELD_LIST}, load_id, seq FROM dedup")
RAW_REJECTS_SQL = (
    f"SELECT load_id, seq, {S.missing_list()} AS missing, {S.FIELD_LIST} FROM outage_raw "
    f"WHERE NOT ({S.all_present()})"
)
NORMALIZE_RAW_SQL = S.with_model(
    "SELECT period_date, facility_id, facility_name, generator_code, generator_id, "
    "capacity_mw, outage_mw, percent_outage, load_id, seq FROM base"
)
NULL_PROFILE_SQL = S.with_model(
    "SELECT column_name, nulls, nulls > 0 AS blocking FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM base"
        for c in (
            "period_date", "facility_id", "facility_name", "generator_code",
            "generator_id", "capacity_mw", "outage_mw", "percent_outage",
        )
    )
    + ")"
)
BUILD_FACILITIES_SQL = S.with_model("SELECT facility_id, facility_name FROM facilities")
BUILD_GENERATORS_SQL = S.with_model("SELECT generator_id, facility_id, generator_code FROM generators")
BUILD_OUTAGES_SQL = S.with_model(
    "SELECT period_date, generator_id, capacity_mw, outage_mw, percent_outage FROM outages"
)
MODEL_SUMMARY_SQL = S.with_model(
    "SELECT (SELECT count(*) FROM dedup) AS raw_rows, (SELECT count(*) FROM facilities) AS facilities_rows, "
    "(SELECT count(*) FROM generators) AS generators_rows, (SELECT count(*) FROM outages) AS outages_rows"
)
MODEL_CHECKS_SQL = S.with_model(
    "SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM ("
    "SELECT 'required_columns' AS check_name, 0 AS violations UNION ALL "
    "SELECT 'null_values', (SELECT count_if(period_date IS NULL) + count_if(facility_id IS NULL) "
    "+ count_if(facility_name IS NULL) + count_if(generator_code IS NULL) + count_if(generator_id IS NULL) "
    "+ count_if(capacity_mw IS NULL) + count_if(outage_mw IS NULL) + count_if(percent_outage IS NULL) FROM base) "
    "UNION ALL SELECT 'facility_names', (SELECT count(*) FROM (SELECT facility_id FROM base GROUP BY facility_id "
    "HAVING count(DISTINCT facility_name) > 1)) "
    "UNION ALL SELECT 'generator_keys', (SELECT count(*) FROM (SELECT generator_id FROM base GROUP BY generator_id "
    "HAVING count(DISTINCT facility_id) > 1 OR count(DISTINCT generator_code) > 1)))"
)
RAW_KEY_MERGES_AFTER_TRIM_SQL = S.with_model(
    "SELECT period_date, generator_id, raw_rows, winner_load_id, winner_seq FROM ("
    "SELECT period_date, generator_id, count(*) OVER (PARTITION BY period_date, generator_id) AS raw_rows, "
    "load_id AS winner_load_id, seq AS winner_seq, row_number() OVER (PARTITION BY period_date, generator_id "
    "ORDER BY _period ASC, _facility DESC, _generator DESC) AS rn FROM base) WHERE rn = 1 AND raw_rows > 1"
)
REVISION_HISTORY_SQL = S.with_model(
    "SELECT period, facility, generator, count(*) AS arrivals, count(DISTINCT load_id) AS loads, "
    "count(DISTINCT (facilityName, capacity, outage, percentOutage)) AS versions, min(load_id) AS first_load_id, "
    "max(load_id) AS last_load_id, count(DISTINCT (facilityName, capacity, outage, percentOutage)) > 1 AS revised, "
    "arg_max(outage, (load_id, seq)) AS final_outage "
    "FROM (SELECT DISTINCT * FROM valid_raw) GROUP BY period, facility, generator HAVING count(*) > 1"
)
LATEST_PERIOD_SQL = S.with_model(
    f"SELECT feed, max(d) AS latest_period, CAST(count_if(d = mx) AS BIGINT) AS rows FROM ("
    f"SELECT r.feed, {S.day('x.period')} AS d, max({S.day('x.period')}) OVER (PARTITION BY r.feed) AS mx "
    f"FROM dedup x JOIN load_runs r ON r.run_id = x.load_id) WHERE d IS NOT NULL GROUP BY feed"
)
UNDO_LOAD_SQL = S.with_model(
    ", undone AS (SELECT max(load_id) AS load_id FROM outage_raw), "
    "others AS (SELECT * FROM valid_raw WHERE load_id <> (SELECT load_id FROM undone) "
    "QUALIFY row_number() OVER (PARTITION BY period, facility, generator ORDER BY load_id DESC, seq DESC) = 1) "
    "SELECT d.period, d.facility, d.generator, CASE WHEN o.load_id IS NULL THEN 'removed' ELSE 'restored' END AS action, "
    "o.facilityName, o.capacity, o.outage, o.percentOutage, o.load_id FROM dedup d "
    "LEFT JOIN others o USING (period, facility, generator) WHERE d.load_id = (SELECT load_id FROM undone)"
)
LOAD_CHANGES_SQL = S.with_model(
    ", versions AS (SELECT * FROM valid_raw QUALIFY row_number() OVER (PARTITION BY period, facility, generator, load_id ORDER BY seq DESC) = 1), "
    "logged AS (SELECT *, lag(load_id) OVER w AS earlier, lag(facilityName) OVER w AS n, lag(capacity) OVER w AS c, lag(outage) OVER w AS o, "
    "lag(percentOutage) OVER w AS p FROM versions WINDOW w AS (PARTITION BY period, facility, generator ORDER BY load_id)) "
    "SELECT load_id, period, facility, generator, CASE WHEN earlier IS NULL THEN 'added' ELSE 'revised' END AS change, "
    "facilityName, capacity, outage, percentOutage, n, c, o, p FROM logged "
    "WHERE earlier IS NULL OR (n, c, o, p) <> (facilityName, capacity, outage, percentOutage)"
)
