"""DuckDB SQL fragments that state the library's rules independently of Spark.

The check SQL of each query (a constant beside the query's code) is
composed from these pieces. Tests run it in DuckDB over the same tables and
compare the results with the Spark plans.
"""

from __future__ import annotations

from gridledger.functions.parse import MEASURE_PATTERN
from gridledger.functions.text import BLANK_EXTRA, UNICODE_WHITE_SPACE

WS = UNICODE_WHITE_SPACE
WS_BLANK = UNICODE_WHITE_SPACE + BLANK_EXTRA
FIELDS = ("period", "facility", "facilityName", "generator", "capacity", "outage", "percentOutage")
FIELD_LIST = ", ".join(FIELDS)


def strip(c: str) -> str:
    return f"trim({c}, '{WS}')"


def blank(c: str) -> str:
    return f"({c} IS NULL OR length(trim({c}, '{WS_BLANK}')) = 0)"


def all_present() -> str:
    return " AND ".join(f"NOT {blank(c)}" for c in FIELDS)


def missing_list() -> str:
    items = ", ".join(f"CASE WHEN {blank(c)} THEN '{c}' END" for c in FIELDS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def day(c: str) -> str:
    s = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"
    )


def iso_day(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def measure(c: str) -> str:
    pattern = MEASURE_PATTERN.removeprefix("^").removesuffix(r"\z")
    return f"(CASE WHEN regexp_full_match({c}, '{pattern}') THEN TRY_CAST({c} AS DOUBLE) END)"


def redact(c: str) -> str:
    """The three API key forms masked in order, every occurrence."""
    url = r"'(?i)(api_key=)[^&\s]*'"
    single = r"'(?i)(''api_key'':\s*'')[^'']*('')'"
    double = r"""'(?i)("api_key":\s*")[^"]*(")'"""
    out = f"regexp_replace({c}, {url}, '\\1***REDACTED***', 'g')"
    out = f"regexp_replace({out}, {single}, '\\1***REDACTED***\\2', 'g')"
    return f"regexp_replace({out}, {double}, '\\1***REDACTED***\\2', 'g')"


def percent(outage: str, capacity: str) -> str:
    return f"(CASE WHEN {capacity} = 0 THEN 0.0 ELSE {outage} / {capacity} * 100 END)"


def one_decimal(c: str) -> str:
    """Exact binary value rounded to a tenth, halves away from zero, sign kept."""
    a = f"abs({c})"
    tie = f"regexp_full_match(format('{{:.60f}}', {a}), '[0-9]+\\.[0-9]50*')"
    digits = f"(CASE WHEN {tie} THEN format('{{:.1f}}', {a} + 0.05) ELSE format('{{:.1f}}', {a}) END)"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NaN' "
        f"WHEN {c} = 'inf'::DOUBLE THEN 'Infinity' WHEN {c} = '-inf'::DOUBLE THEN '-Infinity' "
        f"WHEN {c} < 0 THEN '-' || {digits} ELSE {digits} END)"
    )


# The raw landing deduplicated, normalised, and the model and views built from it.
MODEL_CTES = f"""
valid_raw AS (SELECT * FROM outage_raw WHERE {all_present()}),
dedup AS (
  SELECT {FIELD_LIST}, load_id, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY period, facility, generator ORDER BY load_id DESC, seq DESC) AS rn
    FROM valid_raw) WHERE rn = 1),
base AS (
  SELECT {day('period')} AS period_date,
         {strip('facility')} AS facility_id,
         {strip('facilityName')} AS facility_name,
         {strip('generator')} AS generator_code,
         {strip('facility')} || '_' || {strip('generator')} AS generator_id,
         {measure('capacity')} AS capacity_mw,
         {measure('outage')} AS outage_mw,
         {measure('percentOutage')} AS percent_outage,
         load_id, seq, period AS _period, facility AS _facility, generator AS _generator
  FROM dedup),
facilities AS (SELECT DISTINCT facility_id, facility_name FROM base),
generators AS (SELECT DISTINCT generator_id, facility_id, generator_code FROM base),
outages AS (
  SELECT period_date, generator_id, capacity_mw, outage_mw, percent_outage FROM (
    SELECT *, row_number() OVER (PARTITION BY period_date, generator_id
                                 ORDER BY _period ASC, _facility DESC, _generator DESC) AS rn
    FROM base) WHERE rn = 1),
gview AS (
  SELECT o.period_date, o.generator_id, g.generator_code, g.facility_id, f.facility_name,
         o.capacity_mw, o.outage_mw, o.percent_outage
  FROM outages o JOIN generators g ON g.generator_id = o.generator_id
  JOIN facilities f ON f.facility_id = g.facility_id),
fview AS (
  SELECT period_date, facility_id, facility_name,
         sum(capacity_mw) AS total_capacity_mw, sum(outage_mw) AS total_outage_mw,
         {percent('sum(outage_mw)', 'sum(capacity_mw)')} AS percent_outage
  FROM gview GROUP BY period_date, facility_id, facility_name)
"""


def with_model(select: str) -> str:
    return f"WITH {MODEL_CTES}\n{select}"


# Landed pages: every attempt classified, final attempts, records of good pages.
INT_TYPES = "('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT')"
PAGES_CTES = f"""
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM feed_pages),
fetches AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL THEN 'network'
      WHEN http_status IN (401, 403) THEN 'auth'
      WHEN http_status BETWEEN 500 AND 599 THEN 'server'
      WHEN http_status >= 400 THEN 'http_error'
      WHEN jb IS NULL THEN 'invalid_json'
      WHEN json_type(jb) <> 'OBJECT' THEN 'not_object'
      WHEN json_type(jb, '$.response') IS NULL THEN 'no_response'
      WHEN json_type(jb, '$.response.data') IS NOT NULL AND json_type(jb, '$.response.data') <> 'ARRAY'
        THEN 'data_not_list'
      WHEN json_type(jb, '$.response.total') IS NOT NULL
        AND NOT (json_type(jb, '$.response.total') IN {INT_TYPES}
                 OR (json_type(jb, '$.response.total') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(jb, '$.response.total'), '[0-9]+')))
        THEN 'total_not_integer'
      ELSE 'ok' END AS class
  FROM parsed),
finals AS (
  SELECT f.*, a.attempts,
    CASE WHEN (json_type(f.jb, '$.response.total') IN {INT_TYPES}
              OR (json_type(f.jb, '$.response.total') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(f.jb, '$.response.total'), '[0-9]+')))
         THEN CAST(json_extract_string(f.jb, '$.response.total') AS BIGINT) END AS total_reported
  FROM fetches f JOIN (
    SELECT run_id, page_offset, max(attempt) AS attempt, count(*) AS attempts
    FROM feed_pages GROUP BY run_id, page_offset) a
  USING (run_id, page_offset, attempt)),
outcomes AS (
  SELECT run_id, page_offset, CAST(attempts AS BIGINT) AS attempts, http_status AS final_status,
         class AS final_class, class = 'ok' AS good, attempts > 1 AS retried,
         CASE WHEN class = 'ok' THEN CAST(coalesce(json_array_length(jb, '$.response.data'), 0) AS BIGINT) END
           AS records,
         total_reported
  FROM finals),
elements AS (
  SELECT run_id, page_offset, CAST(generate_subscripts(json_extract(jb, '$.response.data[*]'), 1) - 1 AS INTEGER)
           AS position,
         unnest(json_extract(jb, '$.response.data[*]')) AS rec
  FROM finals WHERE class = 'ok' AND json_type(jb, '$.response.data') = 'ARRAY'),
records AS (
  SELECT run_id, page_offset, position,
    {", ".join(f"CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.{c}') END AS {c}" for c in FIELDS)},
    rec
  FROM elements),
checked AS (
  SELECT *, {missing_list()} AS missing, {all_present()} AS valid, {day('period')} AS period_date FROM records),
summary AS (
  SELECT o.run_id, o.page_offset, o.good, o.final_status, o.total_reported,
         coalesce(c.n_records, 0) AS n_records, coalesce(c.n_valid, 0) AS n_valid,
         coalesce(c.n_invalid, 0) AS n_invalid, c.newest
  FROM outcomes o LEFT JOIN (
    SELECT run_id, page_offset, count(*) AS n_records, count_if(valid) AS n_valid,
           count_if(NOT valid) AS n_invalid, max(CASE WHEN valid THEN period_date END) AS newest
    FROM checked GROUP BY run_id, page_offset) c USING (run_id, page_offset))
"""


def with_pages(select: str, more: str = "") -> str:
    extra = f",\n{more}" if more else ""
    return f"WITH {PAGES_CTES}{extra}\n{select}"


# Each feed's latest forced full run and the run resuming it, and the pages they contribute.
RELOAD_CTES = """
runs AS (SELECT run_id, feed, requested_mode, page_length FROM load_runs),
full_run AS (SELECT feed, max(run_id) AS full_run_id FROM runs WHERE requested_mode = 'full' GROUP BY feed),
full_stop AS (
  SELECT f.feed, min(CASE WHEN NOT s.good THEN s.page_offset END) AS full_stop
  FROM full_run f LEFT JOIN summary s ON s.run_id = f.full_run_id GROUP BY f.feed),
resume_run AS (
  SELECT r.feed, min(r.run_id) AS resume_run_id FROM runs r JOIN full_run f ON r.feed = f.feed
  JOIN full_stop fs ON fs.feed = r.feed WHERE fs.full_stop IS NOT NULL AND r.run_id > f.full_run_id GROUP BY r.feed),
reload_pages AS (
  SELECT f.feed, s.run_id, s.page_offset FROM full_run f JOIN full_stop fs ON fs.feed = f.feed
  JOIN summary s ON s.run_id = f.full_run_id
  WHERE s.good AND (fs.full_stop IS NULL OR s.page_offset < fs.full_stop)
  UNION ALL
  SELECT r.feed, s.run_id, s.page_offset FROM resume_run r JOIN full_stop fs ON fs.feed = r.feed
  JOIN summary s ON s.run_id = r.resume_run_id
  WHERE s.good AND (fs.full_stop IS NULL OR s.page_offset >= fs.full_stop)),
reload_rows AS (
  SELECT feed, period, facility, facilityName, generator, capacity, outage, percentOutage, run_id, page_offset
  FROM (
    SELECT p.feed, c.*, row_number() OVER (PARTITION BY p.feed, c.period, c.facility, c.generator
                                           ORDER BY c.run_id DESC, c.page_offset DESC, c.position DESC) AS rn
    FROM checked c JOIN reload_pages p USING (run_id, page_offset) WHERE c.valid) WHERE rn = 1)
"""
