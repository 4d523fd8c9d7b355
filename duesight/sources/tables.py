"""Reading the source tables into conformed DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duesight.sources.schemas import COLUMN_SPELLINGS, SCHEMAS


def _norm(name: str) -> str:
    return name.replace("_", "").lower()


def match_columns(columns: list[str], schema: StructType) -> dict[str, str]:
    """The column that holds each field of ``schema``, for fields that have one.

    Names match ignoring case and underscores (``LoanMstID`` is ``loan_mst_id``), plus the few
    spellings in ``COLUMN_SPELLINGS``.
    """
    by_norm: dict[str, str] = {}
    for name in columns:
        by_norm.setdefault(_norm(name), name)
    for alias, target in COLUMN_SPELLINGS.items():
        if _norm(target) not in by_norm and alias in by_norm:
            by_norm[_norm(target)] = by_norm[alias]
    return {f.name: by_norm[_norm(f.name)] for f in schema.fields if _norm(f.name) in by_norm}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: resolve spellings, cast, fill missing columns with typed nulls.

    The result is one ``select``, so it costs nothing at run time and keeps pruning intact.
    """
    matched = match_columns(df.columns, schema)
    cols = []
    for field in schema.fields:
        src = matched.get(field.name)
        value = F.lit(None) if src is None else F.col(f"`{src}`")
        same = src is not None and df.schema[src].dataType == field.dataType
        cols.append((value if same else value.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet source under its own column names and conform it to the declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel slices and conform it to the declared schema.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one range of the column, so extraction scales
    with the cluster instead of one cursor.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return conform(reader.load(), SCHEMAS[name])


class Sources:
    """The eleven source tables of one report run, as conformed DataFrames.

    Build it from a folder of Parquet files (``Sources.from_parquet``) or from
    frames you already have (``Sources(spark, {"voice_calls": df, ...})``);
    frames are conformed to the declared schemas on the way in.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None, root: str | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, SCHEMAS[name])

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(spark, root=root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.root is None:
                raise ValueError(f"source table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.path(name), name)
        return self._frames[name]

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
