"""Intermediate tables in the shared folder, and connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.sources.sinks import Scratch, run_dir, write_table


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, which cuts its lineage."""
    return write_table(df, run_dir(df.sparkSession, name))


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (a, b: long) with the smallest node of their component.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then itself and its smaller neighbours to the smallest. The number of steps
    grows with the logarithm of the longest path. The smallest neighbour is an aggregate that
    combines before the shuffle, so a node with very many links is no heavier than others.
    Self-links and repeated edges don't matter; nodes that are null are left out.
    Returns node, component; each step is written to the shared folder and replaces the one before.
    """
    steps = Scratch(edges.sparkSession, "components")
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = steps.table(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        small = small.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).where("a > b").distinct()
        after = steps.table(small)
        # Neither table repeats a pair, so one that is there once is in only one of them.
        changed = after.union(pairs).groupBy("a", "b").count().where("count = 1").limit(1).count()
        steps.drop(pairs)
        pairs = after
        if not changed:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
