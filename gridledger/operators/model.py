"""Normalising deduplicated raw rows into the facility, generator and outage tables.

The base frame is typed and trimmed once; the three model tables and all
pre-build checks are projections and aggregations of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.parse import parse_day, parse_measure
from gridledger.functions.text import generator_key, strip
from gridledger.operators.dedup import keep_last
from gridledger.schemas import (
    BASE_COLUMNS,
    FACILITY_COLUMNS,
    GENERATOR_COLUMNS,
    OUTAGE_COLUMNS,
    RAW_FIELDS,
)


class ModelCheckError(RuntimeError):
    """The raw data does not satisfy the model's constraints; nothing was written."""

    def __init__(self, message: str, report: list[dict] | None = None):
        super().__init__(message)
        self.report = report or []


def missing_columns(df: DataFrame, required=RAW_FIELDS) -> list[str]:
    """Required raw columns absent from the frame (names are case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required=RAW_FIELDS) -> None:
    absent = missing_columns(df, required)
    if absent:
        raise ModelCheckError(f"raw table lacks required columns: {', '.join(absent)}")


def normalize(raw: DataFrame, keep_raw_key: bool = False) -> DataFrame:
    """Typed, trimmed base rows: the eight model columns plus ``load_id`` and ``seq``.

    Identifiers and the name are trimmed of Unicode white space; the period
    is parsed as a real year-month-day; measures are parsed untrimmed. Values
    that fail to parse become null, which the null profile reports. With
    ``keep_raw_key`` the untrimmed key is carried as ``_period``,
    ``_facility`` and ``_generator`` for the fact table's tie-break.
    """
    facility_id = strip("facility")
    generator_code = strip("generator")
    cols = [
        parse_day("period").alias("period_date"),
        facility_id.alias("facility_id"),
        strip("facilityName").alias("facility_name"),
        generator_code.alias("generator_code"),
        generator_key(facility_id, generator_code).alias("generator_id"),
        parse_measure("capacity").alias("capacity_mw"),
        parse_measure("outage").alias("outage_mw"),
        parse_measure("percentOutage").alias("percent_outage"),
    ]
    extra = [c for c in ("load_id", "seq") if c in raw.columns]
    if keep_raw_key:
        cols += [
            F.col("period").alias("_period"),
            F.col("facility").alias("_facility"),
            F.col("generator").alias("_generator"),
        ]
    return raw.select(*cols, *extra)


def null_profile(base: DataFrame) -> DataFrame:
    """Null count of each base column, one row per column, in a single pass."""
    counts = base.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in BASE_COLUMNS]
    )
    long = counts.unpivot([], list(BASE_COLUMNS), "column_name", "nulls")
    return long.withColumn("blocking", F.col("nulls") > 0)


def trimmed_identity(records: DataFrame) -> DataFrame:
    """facility_id, facility_name, generator_code and generator_id of raw-shaped records."""
    facility_id = strip("facility")
    generator_code = strip("generator")
    return records.select(
        facility_id.alias("facility_id"),
        strip("facilityName").alias("facility_name"),
        generator_code.alias("generator_code"),
        generator_key(facility_id, generator_code).alias("generator_id"),
    )


def facility_conflicts(identity: DataFrame) -> DataFrame:
    """Facility ids with more than one distinct name; names sorted in binary order.

    Distinct (id, name) pairs are found first with a partial aggregate, so a
    facility with a huge share of the rows reaches the final grouping as a
    handful of rows.
    """
    pairs = identity.select("facility_id", "facility_name").distinct()
    grouped = pairs.groupBy("facility_id").agg(
        F.array_sort(F.collect_list("facility_name")).alias("names"),
        F.count("*").alias("name_count"),
    )
    return grouped.where(F.col("name_count") > 1)


def generator_conflicts(identity: DataFrame) -> DataFrame:
    """Generator ids mapping to more than one facility id or generator code.

    ``pairs`` lists the distinct (facility_id, generator_code) pairs sorted by
    facility id, then code.
    """
    pairs = identity.select("generator_id", "facility_id", "generator_code").distinct()
    grouped = pairs.groupBy("generator_id").agg(
        F.array_sort(F.collect_list(F.struct("facility_id", "generator_code"))).alias("pairs")
    )
    facilities = F.size(F.array_distinct(F.transform("pairs", lambda p: p["facility_id"])))
    codes = F.size(F.array_distinct(F.transform("pairs", lambda p: p["generator_code"])))
    return grouped.where((facilities > 1) | (codes > 1))


def build_facilities(base: DataFrame) -> DataFrame:
    """Distinct (facility_id, facility_name)."""
    return base.select(*FACILITY_COLUMNS).distinct()


def build_generators(base: DataFrame) -> DataFrame:
    """Distinct (generator_id, facility_id, generator_code)."""
    return base.select(*GENERATOR_COLUMNS).distinct()


def build_outages(base_with_key: DataFrame) -> DataFrame:
    """One reading per (period_date, generator_id).

    Several base rows share a fact key only when trimming merged two raw keys;
    the one kept has the smallest untrimmed period, then the largest untrimmed
    facility, then the largest untrimmed generator, in binary order.
    """
    kept = keep_last(
        base_with_key,
        ["period_date", "generator_id"],
        [F.col("_period").asc(), F.col("_facility").desc(), F.col("_generator").desc()],
    )
    return kept.select(*OUTAGE_COLUMNS)


def with_obstacles(base: DataFrame) -> DataFrame:
    """Base rows with the ``reason`` for which a model can't hold them; null for all others.

    These are rows with a value that doesn't parse, and those of a generator whose id another generator had
    first: on an earlier day or, on the same day, in a row that arrived earlier (``seq``). Only the pairs that lose
    an id are joined to the rows.
    """
    readable = F.lit(True)
    for c in BASE_COLUMNS:
        readable = readable & F.col(c).isNotNull()
    pair = ["generator_id", "facility_id", "generator_code"]
    claims = base.where(readable).groupBy(*pair).agg(F.min(F.struct("period_date", "seq")).alias("first"))
    claim = F.row_number().over(Window.partitionBy("generator_id").orderBy("first"))
    late = claims.withColumn("claim", claim).where("claim > 1").select(*pair, "claim")
    reason = F.when(~readable, "unreadable value").when(F.col("claim").isNotNull(), "id of another generator")
    return base.join(late, pair, "left").withColumn("reason", reason).drop("claim")


def newest_names(base: DataFrame) -> DataFrame:
    """One name for each facility: that of its newest day, in the row that arrived last."""
    name = F.max_by("facility_name", F.struct("period_date", "seq")).alias("facility_name")
    return base.groupBy("facility_id").agg(name)


def model_checks(raw: DataFrame, base: DataFrame) -> DataFrame:
    """Every pre-build check in one four-row report: name, violations, passed."""
    spark = raw.sparkSession
    absent = len(missing_columns(raw))
    nulls = null_profile(base).agg(F.sum("nulls").alias("violations")).select(
        F.lit("null_values").alias("check_name"), F.col("violations").cast("bigint")
    )
    identity = base.select(*BASE_COLUMNS[1:5])
    fac = facility_conflicts(identity).agg(F.count("*").alias("violations")).select(
        F.lit("facility_names").alias("check_name"), F.col("violations").cast("bigint")
    )
    gen = generator_conflicts(identity).agg(F.count("*").alias("violations")).select(
        F.lit("generator_keys").alias("check_name"), F.col("violations").cast("bigint")
    )
    cols = spark.createDataFrame(
        [("required_columns", absent)], "check_name string, violations bigint"
    )
    report = cols.unionByName(nulls).unionByName(fac).unionByName(gen)
    return report.withColumn("passed", F.col("violations") == 0)
