"""A table with one row per key that upserts change in place, a part at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.sources.sinks import Scratch

PARTS = 64


class KeyedTable:
    """Rows in parts by a hash of their key, each part with versions of its own.

    An upsert reads the parts that hold its keys, and writes those whose rows change as part of a new
    version (``v=00000001/part=7`` ...). Readers take each part's newest version whose write completed,
    so a failed write never disturbs them. Writing a version again replaces it from the same state as
    before, so a retried upsert changes nothing. Choose ``parts`` so that a part fits one task, and keep
    the number for the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], parts: int = PARTS):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), keys, parts

    def _written(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [str(status.getPath()) for status in found or []]

    def versions(self) -> list[int]:
        """The completed versions, oldest first."""
        return sorted(int(p.split("/v=")[-1].split("/")[0]) for p in self._written("v=*/_SUCCESS"))

    def part_versions(self, before: int | None = None) -> dict[int, int]:
        """Each part's newest completed version, or its newest one below ``before``."""
        complete, newest = set(self.versions()), {}
        for p in self._written("v=*/part=*"):
            version, part = (int(x) for x in p.split("/v=")[-1].split("/part="))
            if version in complete and (before is None or version < before):
                newest[part] = max(version, newest.get(part, version))
        return newest

    def read(self, before: int | None = None, only: set[int] | None = None) -> DataFrame | None:
        """The table, or its state before a version, or only some parts of it; None where nothing is stored."""
        parts = [f"{self.path}/v={v:08d}/part={p}" for p, v in sorted(self.part_versions(before).items()) if only is None or p in only]
        return self.spark.read.parquet(*parts) if parts else None

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _contents(self, rows: DataFrame | None) -> dict[int, tuple]:
        """What tells a part's contents apart: its number of rows and two sums of their hashes."""
        if rows is None:
            return {}
        columns = sorted(rows.columns)
        sums = [F.bit_xor(F.xxhash64(*seed, *columns)) for seed in ([], [F.lit("second")])]
        return {r["part"]: tuple(r) for r in rows.groupBy(self._part().alias("part")).agg(F.count("*"), *sums).collect()}

    def replace(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        """The current rows but those with a key of the new ones, and the new ones."""
        new = rows.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
        same = [current[k].eqNullSafe(new[f"_new_{k}"]) for k in self.keys]
        return current.join(new, same, "left_anti").unionByName(rows)

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None, version: int | None = None) -> DataFrame:
        """Merge ``rows``, one per key, into the table and return it.

        ``merge`` gets the current and the new rows of the parts concerned and returns one row per key;
        by default new rows replace current ones. ``version`` is the one to write, by default the next.
        """
        version = version or max(self.versions(), default=0) + 1
        with Scratch(self.spark, "upsert") as scratch:
            rows = scratch.table(rows)  # used several times, but computed once
            touched = {r["part"] for r in rows.select(self._part().alias("part")).distinct().collect()}  # at most ``parts`` rows
            current = self.read(before=version, only=touched)
            merged = rows if current is None else (merge or self.replace)(current, rows)
            before, after = self._contents(current), self._contents(merged)
            changed = [part for part in after if after[part] != before.get(part)]
            if changed:
                own = merged.withColumn("part", self._part()).where(F.col("part").isin(changed))
                own.repartition(len(changed), "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/v={version:08d}")
        stored = self.read()
        return self.spark.createDataFrame([], rows.schema) if stored is None else stored.select(*rows.columns)
