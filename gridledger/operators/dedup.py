"""Keep-last deduplication by a key and an arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.validate import present_fields
from gridledger.schemas import RAW_FIELDS, RAW_KEY


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give descending columns for "last").

    Spark rows carry no arrival order, so the order must be explicit columns.
    The rank filter is planned as a window group limit, which keeps only the
    top row per key inside each map task before the shuffle, so a key with
    many copies costs one row of shuffle per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_raw(raw: DataFrame) -> DataFrame:
    """Keep the last-arrived valid record (largest load_id, then seq) per untrimmed raw key.

    Invalid rows never replace valid ones because they are dropped first.
    Values are returned as stored.
    """
    valid = raw.where(present_fields())
    kept = keep_last(valid, RAW_KEY, [F.col("load_id").desc(), F.col("seq").desc()])
    return kept.select(*RAW_FIELDS, "load_id", "seq")
