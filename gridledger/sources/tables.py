"""Reading the stored tables of a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class MissingTableError(RuntimeError):
    """A table the job needs has not been written yet (for example, no model build has run)."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; a missing table raises :class:`MissingTableError`."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"table {name!r} not found at {path}") from exc
        raise


def stored_once(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to the new folder ``path`` and read it from there, for plans that use it in several places."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
