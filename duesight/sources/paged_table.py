"""A table stored in key order, from which any page is read at about the same cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class PagedTable:
    """Rows sorted by ``key`` in ranges, with the number of rows in each.

    A page reads only the ranges that it lies in, and sorts only those.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def store(self, rows: DataFrame) -> None:
        """Write ``rows`` (``key`` never null) in ranges of the key, and the ranges' row counts."""
        ranges = rows.orderBy(self.key).withColumn("range", F.spark_partition_id())
        ranges.write.partitionBy("range").parquet(f"{self.path}/rows")
        stored = self.spark.read.schema(ranges.schema).parquet(f"{self.path}/rows")
        stored.groupBy("range").agg(F.count("*").alias("rows")).coalesce(1).write.parquet(f"{self.path}/ranges")

    def read(self, page: int, page_size: int) -> DataFrame:
        """One page in ascending order of the key; pages count from 1, and one beyond the end is empty."""
        first = (page - 1) * page_size
        before = F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # One row per range, so a single ordered window is small.
        ranges = self.spark.read.parquet(f"{self.path}/ranges").withColumn("before", before)
        hit = ranges.where((F.col("before") < first + page_size) & (F.col("before") + F.col("rows") > first)).collect()
        stored = self.spark.read.parquet(f"{self.path}/rows").where(F.col("range").isin([r["range"] for r in hit])).drop("range")
        return stored.orderBy(self.key).offset(first - min((r["before"] for r in hit), default=first)).limit(page_size)
