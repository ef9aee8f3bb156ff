"""Landed feed responses: classification, final outcomes and the records they carry.

A ``feed_pages`` table holds one row per fetch attempt of one page:
``fetch_id, run_id, page_offset, page_length, attempt, fetched_at,
http_status, body``. Bodies are parsed once into a VARIANT, so every check
and extraction is a JVM-side variant function; no Python touches a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.redact import redact_keys
from gridledger.functions.text import BLANK_EXTRA, UNICODE_WHITE_SPACE
from gridledger.schemas import RAW_FIELDS

PAGE_KEY = ("run_id", "page_offset")
RECORD_KEY = ("run_id", "page_offset", "position")
# What a load has to know of a page besides its records
OUTCOME = ("good", "final_status", "total_reported")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NO_DETAILS = "no details"
NETWORK_FAILURE = "network failure"
# Partitions that the fetches of one file split are spread over
SPREAD = 8
# Response classes in the order they are tested.
CLASSES = (
    "network",
    "auth",
    "server",
    "http_error",
    "invalid_json",
    "not_object",
    "no_response",
    "data_not_list",
    "total_not_integer",
    "ok",
)


def _doc() -> Column:
    return F.try_parse_json(F.col("body"))


def response_class(doc: Column) -> Column:
    """The first class that applies to a response, given its parsed body ``doc``.

    Whether ``data`` is a list comes first: it is told from the types alone, while the tests for a missing response
    and other data copy what they find, which is most of the body.
    """
    status = F.col("http_status")
    body = F.col("body")
    total = F.variant_get(doc, "$.response.total", "variant")
    data = F.variant_get(doc, "$.response.data", "variant")
    no_list = F.try_variant_get(doc, "$.response.data", "array<boolean>").isNull()
    total_is_integer = F.schema_of_variant(total).isin(*INTEGER_TYPES) | (
        (F.schema_of_variant(total) == "STRING")
        & F.variant_get(total, "$", "string").rlike(r"^[0-9]+\z")
    )
    return (
        F.when(status.isNull(), F.lit("network"))
        .when(status.isin(401, 403), F.lit("auth"))
        .when(status.between(500, 599), F.lit("server"))
        .when(status >= 400, F.lit("http_error"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(~body.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
        .when(no_list & F.variant_get(doc, "$.response", "variant").isNull(), F.lit("no_response"))
        .when(no_list & data.isNotNull(), F.lit("data_not_list"))
        .when(total.isNotNull() & ~total_is_integer, F.lit("total_not_integer"))
        .otherwise(F.lit("ok"))
    )


def total_reported(doc: Column) -> Column:
    """``response.total`` as an integer when it is a JSON integer or a digit string, else null."""
    total = F.variant_get(doc, "$.response.total", "variant")
    kind = F.schema_of_variant(total)
    text = F.variant_get(total, "$", "string")
    is_int = kind.isin(*INTEGER_TYPES) | ((kind == "STRING") & text.rlike(r"^[0-9]+\z"))
    return F.when(is_int, text.try_cast("bigint"))


def error_text(doc: Column, cls: Column) -> Column:
    """What went wrong, as the feed client reports it, with API keys masked.

    The body's top-level ``error`` value, else its ``message`` value, else
    the trimmed body if anything is left, else a fixed text.
    """
    body = F.col("body")
    is_object = body.rlike(r"^[ \t\n\r]*\{")
    from_key = F.when(
        is_object,
        F.coalesce(
            F.try_variant_get(doc, "$.error", "string"),
            F.try_variant_get(doc, "$.message", "string"),
        ),
    )
    trimmed = F.btrim(body, F.lit(UNICODE_WHITE_SPACE + BLANK_EXTRA))
    text = F.coalesce(from_key, F.when(F.length(trimmed) > 0, trimmed), F.lit(NO_DETAILS))
    return (
        F.when(cls == "ok", F.lit(None).cast("string"))
        .when(cls == "network", F.lit(NETWORK_FAILURE))
        .otherwise(redact_keys(text))
    )


def spread_pages(feed_pages: DataFrame) -> DataFrame:
    """Hash-partition fetches by page, into more partitions than the scan has splits.

    Parsing page bodies is the expensive step, and bodies shrink to a tenth in
    a file: a split of ordinary size holds more text than one task should
    parse, and a few big files would leave most cores idle. Attempts of one
    page land together, which the final-attempt choice then reuses.
    """
    splits = feed_pages.rdd.getNumPartitions()
    cores = feed_pages.sparkSession.sparkContext.defaultParallelism
    return feed_pages.repartition(max(cores, splits * SPREAD), *PAGE_KEY)


def classified_fetches(feed_pages: DataFrame) -> DataFrame:
    """Every fetch attempt with its parsed body ``doc``, response ``class`` and ``total_reported``.

    JSON allows a key to repeat in an object; its last value counts. Spark's parser only accepts such text with a
    session setting, which is made here.
    """
    feed_pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = _doc()
    parsed = feed_pages.withColumn("doc", doc)
    return parsed.withColumn("class", response_class(F.col("doc"))).withColumn(
        "total_reported", total_reported(F.col("doc"))
    )


def page_audit(feed_pages: DataFrame) -> DataFrame:
    """One row per fetch attempt: its response class and error text."""
    c = classified_fetches(spread_pages(feed_pages))
    return c.select(
        "fetch_id",
        "run_id",
        "page_offset",
        "attempt",
        "http_status",
        "class",
        error_text(F.col("doc"), F.col("class")).alias("error_text"),
    )


def final_attempts(feed_pages: DataFrame) -> DataFrame:
    """The highest attempt of each (run_id, page_offset), with the page's attempt count.

    If an attempt number repeats, the later fetch counts.

    The choice is made on the narrow key columns (a partial aggregate per
    page), then joined back by page alone, as the fetches are partitioned; so
    bodies are not shuffled again to pick the final attempt.
    """
    pages = spread_pages(feed_pages)
    finals = pages.groupBy(*PAGE_KEY).agg(
        F.max(F.struct("attempt", "fetch_id")).alias("last"), F.count("*").alias("attempts")
    )
    # no fetch is later than the last one, so this is equality; written as such it would become a join key
    is_last = (F.col("attempt") >= F.col("last.attempt")) & (F.col("fetch_id") >= F.col("last.fetch_id"))
    return pages.join(finals, list(PAGE_KEY)).where(is_last).drop("last")


def page_outcomes(feed_pages: DataFrame) -> DataFrame:
    """Final outcome of every requested page after retries."""
    final = classified_fetches(final_attempts(feed_pages))
    good = F.col("class") == "ok"
    records = F.when(
        good,
        F.coalesce(
            F.size(F.try_variant_get(F.col("doc"), "$.response.data", "array<variant>")).cast("bigint"),
            F.lit(0).cast("bigint"),
        ),
    )
    return final.select(
        "run_id",
        "page_offset",
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("http_status").alias("final_status"),
        F.col("class").alias("final_class"),
        good.alias("good"),
        (F.col("attempts") > 1).alias("retried"),
        records.alias("records"),
        "total_reported",
    )


def good_page_docs(feed_pages: DataFrame) -> DataFrame:
    """Final attempts with the parsed body ``doc``, which is null for pages that are not good.

    Bad pages are not filtered out: a filter on the class would be moved below
    the parse and repeat it for every check.
    """
    final = classified_fetches(final_attempts(feed_pages))
    return final.select("run_id", "page_offset", F.when(F.col("class") == "ok", F.col("doc")).alias("doc"))


def pages_with_records(feed_pages: DataFrame) -> DataFrame:
    """Every page's outcome beside each of its records, from one parse; a page without records has one row.

    In that row ``position`` and the fields are null. Rows come in the order of their runs within a partition, so
    that readers of the stored table skip what other runs sent.
    """
    final = classified_fetches(final_attempts(feed_pages).sortWithinPartitions("run_id"))
    good = F.col("class") == "ok"
    docs = final.select(*PAGE_KEY, good.alias("good"), F.col("http_status").alias("final_status"), "total_reported", F.when(good, F.col("doc")).alias("doc"))
    data = F.try_variant_get(F.col("doc"), "$.response.data", "array<variant>")
    return record_fields(docs.select(*PAGE_KEY, *OUTCOME, F.posexplode_outer(data).alias("position", "rec")), *OUTCOME)


def explode_records(docs: DataFrame) -> DataFrame:
    """One row per element of ``response.data`` with its 0-based ``position`` and element ``rec``."""
    data = F.try_variant_get(F.col("doc"), "$.response.data", "array<variant>")
    return docs.select("run_id", "page_offset", F.posexplode_outer(data).alias("position", "rec")).where(
        F.col("position").isNotNull()
    )


RECORD_STRUCT = "struct<" + ",".join(f"{name}:string" for name in RAW_FIELDS) + ">"


def plain_number(text: Column, value: Column) -> Column:
    """A JSON value's ``text``, with numbers written as shortest decimals: no exponent and no ending ``.0``.

    Only numbers sent with an exponent arrive otherwise (1e3 as '1000.0', 1e-7 as '1.0E-7'). Texts of other values
    stay as they are, and so do numbers of more than 20 whole or 18 decimal places.
    """
    decimal = text.try_cast("decimal(38,18)")
    digits = F.regexp_replace(F.regexp_replace(decimal.cast("string"), r"^(-?)0E-18$", "${1}0"), r"\.?0+$", "")
    whole = F.when(decimal == F.floor(decimal), F.regexp_replace(decimal.cast("string"), r"(\.0+|E-18)$", "")).otherwise(digits)
    exact = decimal.cast("double") == text.try_cast("double")
    other = text.rlike(r"(\.0|E-?[0-9]+)$") & (F.schema_of_variant(value) == "DOUBLE") & exact
    return F.when(other, whole).otherwise(text)


def record_fields(rows: DataFrame, *also: str) -> DataFrame:
    """The record key and the seven required fields of each record element ``rec`` as text, exactly as sent.

    Strings are kept untrimmed; numbers become their shortest decimal text
    (1.50 gives '1.5'); booleans 'true'/'false'; an absent key or JSON null
    gives null, as does an element that is not an object. The element is
    converted to a struct of the seven fields in one step. The fields leave
    through a generator of one row, since filters do not move below it: they
    would convert the element anew for every field that they test.

    Few records hold a number that has to be rewritten. Only these go through
    :func:`plain_number`, in a lambda: written out for every field it made a
    method that the JVM is too careful to compile. Columns named in ``also``
    are kept.
    """
    sent = rows.select(*also, *RECORD_KEY, "rec", F.try_variant_get("rec", "$", RECORD_STRUCT).alias("sent"))
    as_sent = [F.col("sent")[name].alias(name) for name in RAW_FIELDS]

    def rewritten(row: Column) -> Column:
        return F.struct(*[plain_number(row["sent"][name], F.try_variant_get(row["rec"], f"$.{name}", "variant")).alias(name) for name in RAW_FIELDS])

    some_number = F.concat_ws("\n", *as_sent).rlike(r"(\.0|E-?[0-9]+)(\n|\z)")
    fields = F.when(some_number, F.transform(F.array(F.struct("sent", "rec")), rewritten)).otherwise(F.array(F.struct(*as_sent)))
    return sent.select(*also, *RECORD_KEY, F.inline(fields))


def page_records(feed_pages: DataFrame) -> DataFrame:
    """Every record of every good page, in arrival order (run_id, page_offset, position)."""
    return record_fields(explode_records(good_page_docs(feed_pages)))


def record_extra_fields(feed_pages: DataFrame) -> DataFrame:
    """Keys of each record beyond the seven required ones, with their values as text."""
    rows = explode_records(good_page_docs(feed_pages))
    as_map = F.try_variant_get(F.col("rec"), "$", "map<string,variant>")
    required = F.array(*[F.lit(c) for c in RAW_FIELDS])
    extra = F.map_filter(as_map, lambda k, v: ~F.array_contains(required, k))
    exploded = rows.select(*RECORD_KEY, F.explode(extra).alias("key", "val"))
    return exploded.select(
        *RECORD_KEY, "key", plain_number(F.col("val").cast("string"), F.col("val")).alias("value")
    )
