"""Any page of a huge sorted view, the last ones included, without sorting or counting the view again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.operators import views as V
from gridledger.plans.model import model_from_landing
from gridledger.plans.views import view_of
from gridledger.session import work_dir

# monotonically_increasing_id numbers the rows of a task in its lower 33 bits
ROW_BITS = (1 << 33) - 1


class SortedPages:
    """A sorted copy of a view in parts, and an index of the first row number of each part.

    The view is dealt by range and sorted inside each part, so no task orders all rows. A page is then found in
    the index and read from the parts that hold it, one or two, however far back it lies.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, view: DataFrame, view_name: str, sort_by: str | None = None, sort_order: str | None = None) -> SortedPages:
        order = V.sort_columns(V.check_view(view_name), sort_by, sort_order)
        parts = V.as_result(view).repartitionByRange(*order).sortWithinPartitions(*order)
        numbered = parts.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id().bitwiseAND(ROW_BITS))
        numbered.write.partitionBy("part").parquet(f"{self.folder}/rows")
        sizes = self._rows().groupBy("part").agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.orderBy("part"))  # one row for each part
        sizes.select("part", (upto - F.col("n")).alias("first"), upto.alias("upto")).coalesce(1).write.parquet(f"{self.folder}/index")
        return self

    def _rows(self) -> DataFrame:
        columns = ", ".join(f"{name} {kind}" for name, kind in V.RESULT_COLUMNS)
        return self.spark.read.schema(f"{columns}, at bigint, part int").parquet(f"{self.folder}/rows")

    def pages(self, page_size: int | None = None) -> DataFrame:
        """All rows with their number and page."""
        _, size = V.check_paging(1, page_size)
        index = self.spark.read.parquet(f"{self.folder}/index")
        row_no = (F.col("first") + F.col("at") + 1).alias("row_no")
        rows = self._rows().join(index, "part").select(row_no, *[name for name, _ in V.RESULT_COLUMNS])
        return rows.select(F.ceil(F.col("row_no") / size).cast("bigint").alias("page"), "*")

    def page(self, page: int, page_size: int | None = None) -> DataFrame:
        """One page; none of its rows for a number past the end."""
        page, size = V.check_paging(page, page_size)
        first, upto = (page - 1) * size, page * size
        index = self.spark.read.parquet(f"{self.folder}/index")
        holding = index.where((F.col("upto") > str(first)) & (F.col("first") < str(upto))).collect() if first < 2**62 else []
        rows = self._rows().where(F.col("part").isin([row["part"] for row in holding]))
        start = F.lit(0)
        for row in holding:  # at most page_size parts
            start = F.when(F.col("part") == row["part"], F.lit(row["first"])).otherwise(start)
        numbered = rows.withColumn("row_no", (start + F.col("at") + 1).cast("bigint"))
        return numbered.where(F.col("row_no").between(first + 1, upto) if holding else F.lit(False)).select("row_no", *[name for name, _ in V.RESULT_COLUMNS])


def deep_page_seek(
    spark: SparkSession, folder: str, view: str = "generator", sort_by: str = "period_date", sort_order: str = "asc", page_size: int = 20
) -> DataFrame:
    """A whole sorted view split into its numbered pages."""
    rows = view_of(model_from_landing(spark, folder), V.check_view(view))
    return SortedPages(spark, work_dir(spark, "deep_page_seek")).write(rows, view, sort_by, sort_order).pages(page_size)
