"""Application log hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.redact import redact_keys
from gridledger.plans import sqlparts as S
from gridledger.sources.tables import read_table


def redact_log(log: DataFrame) -> DataFrame:
    """Every log line with its API key values masked; other columns unchanged."""
    return log.withColumn("message", redact_keys("message"))


def redact_app_log(spark: SparkSession, folder: str) -> DataFrame:
    """The application log, safe to share or store."""
    return redact_log(read_table(spark, folder, "app_log")).select(
        "log_id", "logged_at", "level", "logger", "message"
    )


# Check SQL (DuckDB): the three key forms masked in order, every occurrence.
REDACT_APP_LOG_SQL = f"SELECT log_id, logged_at, level, logger, {S.redact('message')} AS message FROM app_log"
