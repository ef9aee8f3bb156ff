"""Presence checks on feed records and the quarantine tables built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.parse import is_day, is_measure
from gridledger.schemas import MEASURE_FIELDS, RAW_FIELDS
from gridledger.functions.text import is_blank


def missing_fields(fields: Sequence[str] = RAW_FIELDS) -> Column:
    """Array of the required fields that are absent, null or blank, in declared order.

    Types and formats are not checked: '2026-02-30' and 'abc' count as present.
    """
    blank = F.array(*[F.when(is_blank(c), F.lit(c)) for c in fields])
    return F.array_compact(F.when(present_fields(fields), F.array(F.lit(None).cast("string"))).otherwise(blank))


def present_fields(fields: Sequence[str] = RAW_FIELDS) -> Column:
    """True when none of the required fields is null or blank (cheaper than sizing the array)."""
    cond = F.lit(True)
    for c in fields:
        cond = cond & ~is_blank(c)
    return cond


def with_missing(df: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Add ``missing`` (array) and ``valid`` (boolean) columns."""
    return df.withColumn("missing", missing_fields(fields)).withColumn(
        "valid", F.size("missing") == 0
    )


def split_valid(df: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their ``missing`` list)."""
    valid = df.where(present_fields(fields))
    rejects = df.withColumn("missing", missing_fields(fields)).where(F.size("missing") > 0)
    return valid, rejects


def raw_rejects(raw: DataFrame) -> DataFrame:
    """Raw landing rows with at least one blank required field, copies kept."""
    _, rejects = split_valid(raw)
    return rejects.select("load_id", "seq", "missing", *RAW_FIELDS)


def unparseable_fields() -> Column:
    """Array of the fields whose text would not parse, in the order period then the measures.

    The period is trimmed and must be a real year-month-day; measures are not
    trimmed and must be decimal numbers (NaN and infinity allowed).
    """
    checks = [F.when(~is_day("period"), F.lit("period"))]
    checks += [F.when(~is_measure(c), F.lit(c)) for c in MEASURE_FIELDS]
    return F.array_compact(F.array(*checks))
