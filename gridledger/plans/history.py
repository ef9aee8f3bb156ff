"""How readings, names and capacities came to be as they are: stretches, gaps and what a reload corrects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.parse import parse_day
from gridledger.functions.text import generator_key, strip
from gridledger.operators import loads as L
from gridledger.operators import model as M
from gridledger.operators.changes import reconciled
from gridledger.operators.dedup import keep_last
from gridledger.operators.validate import present_fields, raw_rejects
from gridledger.plans import sqlparts as S
from gridledger.plans.feed import UPSERT_RAW_SQL, feed_of, received_sides
from gridledger.plans.model import landing, model_from_landing
from gridledger.schemas import RAW_FIELDS, RAW_KEY
from gridledger.sources.tables import read_table


def generator_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each generator had a facility name and capacity, over everything received.

    A stretch ends where the next reported day has another name or capacity; days without a reading end nothing,
    and a value that returns begins a new stretch. Generators are pairs of facility and code, so renames and ids
    that collide are reported, not refused. A window holds the days of one generator; rows are dealt by generator
    once, for the choice of each day's reading and for the stretches.
    """
    stored, new = received_sides(spark, folder)
    arrival = [F.col(c).desc() for c in ("newer", "load", "part", "place")]
    base = M.normalize(keep_last(stored.unionByName(new), RAW_KEY, arrival), keep_raw_key=True)
    base = base.where("period_date is not null and capacity_mw is not null")
    key = ["facility_id", "generator_code"]
    daily = keep_last(base.repartition(*key), ["period_date", *key], [F.col("_period").asc(), F.col("_facility").desc(), F.col("_generator").desc()])
    days = Window.partitionBy(*key).orderBy("period_date")
    held = F.struct("facility_name", "capacity_mw")
    changed = F.coalesce(F.lag(held).over(days) != held, F.lit(True)).cast("int")
    stretches = daily.withColumn("changed", changed).withColumn("stretch", F.sum("changed").over(days))
    return stretches.groupBy(*key, "stretch", "facility_name", "capacity_mw").agg(
        F.min("period_date").alias("valid_from"), F.max("period_date").alias("valid_to"), F.count("*").cast("bigint").alias("days")
    ).select(*key, "valid_from", "valid_to", "facility_name", "capacity_mw", "days")


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a generator has no reading, and on how many of them one was sent but rejected.

    Rejected days join the readings of their generator in day order and belong to the last reading before them, so
    no day is compared with intervals. A gap that lasts to the newest day of the view is ongoing.
    """
    view = model_from_landing(spark, folder).generator_view.select("generator_id", "facility_id", "generator_code", "period_date")
    newest = view.select(F.max("period_date")).scalar()
    facility, code = strip("facility"), strip("generator")
    rejected = raw_rejects(landing(spark, folder)).select(
        generator_key(facility, code).alias("generator_id"), facility.alias("facility_id"), code.alias("generator_code"), parse_day("period").alias("period_date")
    )
    known = view.select("generator_id", "facility_id", "generator_code").distinct()
    rejected = rejected.where(F.col("period_date") <= newest).join(known, known.columns, "left_semi")
    both = view.select("generator_id", "period_date", F.lit(True).alias("read")).unionByName(rejected.select("generator_id", "period_date", F.lit(False).alias("read")))
    days = both.groupBy("generator_id", "period_date").agg(F.max("read").alias("read"))
    order = Window.partitionBy("generator_id").orderBy("period_date")
    last = days.withColumn("last", F.max(F.when(F.col("read"), F.col("period_date"))).over(order)).where("last is not null")
    readings = last.groupBy("generator_id", "last").agg(F.count_if(~F.col("read")).cast("bigint").alias("rejected_days"))
    following = F.lead("last").over(Window.partitionBy("generator_id").orderBy("last"))
    end = F.coalesce(F.date_sub(following, 1), newest)
    gaps = readings.select("generator_id", F.date_add("last", 1).alias("start_date"), end.alias("end_date"), "rejected_days", following.isNull().alias("ongoing"))
    days_between = (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("days")
    return gaps.where("start_date <= end_date").select("generator_id", "start_date", "end_date", days_between, "rejected_days", "ongoing")


def reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each feed's full reload adds to the stored raw table, removes from it or revises."""
    runs = read_table(spark, folder, "load_runs").select(F.col("run_id").alias("load_id"), "feed")
    stored = landing(spark, folder).where(present_fields()).join(runs, "load_id")
    arrival = lambda *c: F.struct(*[F.col(name).cast("bigint").alias(f"by{i}") for i, name in enumerate(c)]).alias("arrival")
    feed = feed_of(spark, folder).parsed_once()
    reloaded = L.full_reload_contributions(feed.checked, feed.summary, feed.roles)
    return reconciled(
        stored.withColumn("place", F.lit(0)).select("feed", *RAW_FIELDS, arrival("load_id", "seq", "place")),
        reloaded.select("feed", *RAW_FIELDS, arrival("run_id", "page_offset", "position")),
    )


def _summable(c: str) -> dict[str, Column]:
    """A measure in parts whose sums can also be taken back: a decimal, or what no decimal can hold."""
    value = F.col(c)
    exact = value.try_cast("decimal(26,10)")
    endless = value.isin(float("inf"), float("-inf"))
    return {
        f"{c}_exact": F.coalesce(exact, F.lit(0).cast("decimal(26,10)")),
        f"{c}_large": F.when(exact.isNull() & ~endless & ~F.isnan(value), value).otherwise(0.0),
        f"{c}_up": F.when(value == float("inf"), 1).otherwise(0),
        f"{c}_down": F.when(value == float("-inf"), 1).otherwise(0),
        f"{c}_nan": F.when(F.isnan(value), 1).otherwise(0),
    }


def _summed(c: str) -> Column:
    up, down = F.col(f"{c}_up") > 0, F.col(f"{c}_down") > 0
    total = F.col(f"{c}_exact").cast("double") + F.col(f"{c}_large")
    return F.when((F.col(f"{c}_nan") > 0) | (up & down), float("nan")).when(up, float("inf")).when(down, float("-inf")).otherwise(total)


def fleet_outage_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's fleet outage as it stood after every load that sent a reading of the day.

    A load changes a day's sums by what its readings add, less what they replace. These differences are summed by
    day and load first and then run on from load to load, so no load is compared with the rows before it, and a
    window holds the loads of one day. Measures are summed as decimals: what is taken back leaves no rest.
    """
    runs = read_table(spark, folder, "load_runs").select(F.col("run_id").alias("load_id"), "feed")
    sent = keep_last(landing(spark, folder).where(present_fields()), [*RAW_KEY, "load_id"], [F.col("seq").desc()])
    rows = M.normalize(sent, keep_raw_key=True).where("period_date is not null").join(runs, "load_id")
    generator = Window.partitionBy("feed", "period_date", "generator_id")
    by_load = generator.orderBy("load_id")
    # raw keys that differ in white space only: the first known one stands for the generator
    rows = rows.withColumn("place", F.dense_rank().over(generator.orderBy(F.col("_period").asc(), F.col("_facility").desc(), F.col("_generator").desc())))
    rows = rows.withColumn("stands", F.col("place") == F.min("place").over(by_load))
    counted = F.col("capacity_mw").isNotNull() & F.col("outage_mw").isNotNull()
    rows = rows.withColumns({"counted": counted} | {c: F.when(counted, F.col(c)) for c in ("capacity_mw", "outage_mw")})
    parts = {"generators": F.col("counted").cast("int")} | _summable("capacity_mw") | _summable("outage_mw")
    rows = rows.withColumn("now", F.when(F.col("stands"), F.struct(*[c.alias(name) for name, c in parts.items()])))
    rows = rows.withColumn("before", F.last("now", ignorenulls=True).over(by_load.rowsBetween(Window.unboundedPreceding, -1)))
    change = [F.sum(F.col("now")[name] - F.coalesce(F.col("before")[name], F.lit(0))).alias(name) for name in parts]
    daily = rows.groupBy("feed", "period_date", "load_id").agg(*change)
    loads = Window.partitionBy("feed", "period_date").orderBy("load_id")
    known = daily.select("feed", "period_date", "load_id", *[F.sum(name).over(loads).alias(name) for name in parts])
    totals = known.select(
        "load_id", "period_date", "feed", F.col("generators").cast("bigint").alias("generators"), _summed("capacity_mw").alias("total_capacity_mw"), _summed("outage_mw").alias("total_outage_mw")
    )
    return totals.withColumn("previous_outage_mw", F.lag(F.when(F.col("generators") > 0, F.col("total_outage_mw"))).over(loads))


FLEET_OUTAGE_AS_KNOWN_SQL = S.with_model(
    f", sent AS (SELECT v.*, r.feed, {S.day('period')} AS day, {S.strip('facility')} || '_' || {S.strip('generator')} AS generator_id, "
    f"{S.measure('capacity')} AS mw, {S.measure('outage')} AS lost FROM valid_raw v JOIN load_runs r ON r.run_id = v.load_id), "
    "touched AS (SELECT DISTINCT feed, load_id, day FROM sent WHERE day IS NOT NULL), "
    "known AS (SELECT t.load_id AS after_load, s.* FROM touched t JOIN sent s ON s.feed = t.feed AND s.day = t.day AND s.load_id <= t.load_id "
    "QUALIFY row_number() OVER (PARTITION BY t.load_id, s.period, s.facility, s.generator ORDER BY s.load_id DESC, s.seq DESC) = 1), "
    "readings AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY after_load, day, generator_id "
    "ORDER BY period, facility DESC, generator DESC) = 1), "
    "totals AS (SELECT t.load_id, t.day, t.feed, count(r.day) AS generators, coalesce(sum(r.mw), 0) AS mw, coalesce(sum(r.lost), 0) AS lost "
    "FROM touched t LEFT JOIN readings r ON r.after_load = t.load_id AND r.day = t.day AND r.mw IS NOT NULL AND r.lost IS NOT NULL GROUP BY ALL) "
    "SELECT *, lag(CASE WHEN generators > 0 THEN lost END) OVER (PARTITION BY feed, day ORDER BY load_id) FROM totals"
)
GENERATOR_HISTORY_SQL = (
    f"WITH received AS ({UPSERT_RAW_SQL}), typed AS (SELECT {S.day('period')} AS day, {S.strip('facility')} AS facility_id, "
    f"{S.strip('generator')} AS generator_code, {S.strip('facilityName')} AS facility_name, {S.measure('capacity')} AS capacity_mw, "
    "period, facility, generator FROM received), "
    "daily AS (SELECT * FROM typed WHERE day IS NOT NULL AND capacity_mw IS NOT NULL QUALIFY row_number() OVER ("
    "PARTITION BY day, facility_id, generator_code ORDER BY period, facility DESC, generator DESC) = 1), "
    "marked AS (SELECT *, coalesce(lag(facility_name) OVER w = facility_name AND lag(capacity_mw) OVER w = capacity_mw, false) AS same "
    "FROM daily WINDOW w AS (PARTITION BY facility_id, generator_code ORDER BY day)), "
    "numbered AS (SELECT *, count_if(NOT same) OVER (PARTITION BY facility_id, generator_code ORDER BY day) AS stretch FROM marked) "
    "SELECT facility_id, generator_code, min(day) AS valid_from, max(day) AS valid_to, facility_name, capacity_mw, count(*) AS days "
    "FROM numbered GROUP BY facility_id, generator_code, stretch, facility_name, capacity_mw"
)
REPORTING_GAPS_SQL = S.with_model(
    f", rejected AS (SELECT DISTINCT {S.strip('facility')} AS facility_id, {S.strip('generator')} AS generator_code, {S.day('period')} AS day "
    f"FROM outage_raw WHERE NOT ({S.all_present()})), "
    "newest AS (SELECT max(period_date) AS d FROM gview), "
    "days AS (SELECT generator_id, unnest(generate_series(min(period_date), (SELECT d FROM newest), INTERVAL 1 DAY))::DATE AS day FROM gview GROUP BY generator_id), "
    "missing AS (SELECT d.generator_id, d.day, EXISTS (SELECT 1 FROM rejected r JOIN generators g USING (facility_id, generator_code) "
    "  WHERE g.generator_id = d.generator_id AND r.day = d.day) AS rejected, "
    "  d.day - CAST(row_number() OVER (PARTITION BY d.generator_id ORDER BY d.day) AS INTEGER) AS run "
    "  FROM days d ANTI JOIN gview v ON v.generator_id = d.generator_id AND v.period_date = d.day) "
    "SELECT generator_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days, count_if(rejected) AS rejected_days, "
    "max(day) = (SELECT d FROM newest) AS ongoing FROM missing GROUP BY generator_id, run"
)
_SIDE = f"feed, {S.strip('period')} AS p, {S.strip('facility')} AS f, {S.strip('generator')} AS g, facilityName, capacity, outage, percentOutage"
_SAME = " AND ".join(
    f"CASE WHEN {S.measure('o.' + c)} IS NOT NULL AND {S.measure('n.' + c)} IS NOT NULL THEN {S.measure('o.' + c)} = {S.measure('n.' + c)} ELSE o.{c} = n.{c} END"
    for c in ("capacity", "outage", "percentOutage")
)
RELOAD_CHANGES_SQL = S.with_pages(
    f"SELECT coalesce(o.feed, n.feed) AS feed, coalesce(o.p, n.p) AS period, coalesce(o.f, n.f) AS facility, coalesce(o.g, n.g) AS generator, "
    "CASE WHEN o.p IS NULL THEN 'added' WHEN n.p IS NULL THEN 'removed' ELSE 'revised' END AS change, "
    "o.facilityName, n.facilityName, o.capacity, n.capacity, o.outage, n.outage, o.percentOutage, n.percentOutage "
    "FROM old_rows o FULL JOIN new_rows n ON o.feed = n.feed AND o.p = n.p AND o.f = n.f AND o.g = n.g "
    f"WHERE o.p IS NULL OR n.p IS NULL OR NOT ({S.strip('o.facilityName')} = {S.strip('n.facilityName')} AND {_SAME})",
    S.RELOAD_CTES
    + f", new_rows AS (SELECT {_SIDE} FROM checked JOIN reload_pages USING (run_id, page_offset) WHERE valid "
    "QUALIFY row_number() OVER (PARTITION BY feed, p, f, g ORDER BY run_id DESC, page_offset DESC, position DESC) = 1), "
    f"old_rows AS (SELECT {_SIDE} FROM outage_raw JOIN load_runs ON run_id = load_id WHERE {S.all_present()} AND feed IN (SELECT feed FROM new_rows) "
    "QUALIFY row_number() OVER (PARTITION BY feed, p, f, g ORDER BY load_id DESC, seq DESC) = 1)",
)
