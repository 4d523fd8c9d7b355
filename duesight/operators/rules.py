"""Disposition rule lookups and label resolution.

The alias and ranking tables are data. Each becomes a small dimension keyed
by the normalised label (edge white space removed, upper-cased) with one
winner per key, and is joined to the attempts with a size-checked broadcast,
so classification never shuffles the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.text import clean_label, label_key
from duesight.operators.common import MAX_BROADCAST_ROWS

# Cleaned voice labels that mark an attempt as the source of a promise to pay.
PTP_SOURCE_LABELS = (
    "PTP",
    "PTP - Date",
    "PTP Date",
    "PTP - Token Amount",
    "PTP (Promise to Pay) - Settlement",
    "Promise to Pay",
    "Pay Later",
    "Pending",
)


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One alias row per normalised raw label: the lowest ``rule_seq`` wins."""
    best = (
        aliases.where(F.col("raw_disposition").isNotNull())
        .groupBy(label_key("raw_disposition").alias("key"))
        .agg(F.min(F.struct("rule_seq", "normalized_disposition", "ranking_disposition")).alias("w"))
    )
    return best.select(
        "key",
        F.col("w.normalized_disposition").alias("normalized_disposition"),
        F.col("w.ranking_disposition").alias("ranking_disposition"),
    )


def rank_lookup(ranks: DataFrame) -> DataFrame:
    """One ranking row per normalised label: lowest rank, then category, then ``rule_seq``."""
    best = (
        ranks.where(F.col("label").isNotNull())
        .groupBy(label_key("label").alias("key"))
        .agg(F.min(F.struct("rank_val", "category", "rule_seq", "label")).alias("w"))
    )
    return best.select(
        "key",
        F.col("w.label").alias("label"),
        F.col("w.rank_val").alias("rank_val"),
        F.col("w.category").alias("category"),
    )


def spelling_lookup(ranks: DataFrame) -> DataFrame:
    """One ranking label per normalised key: the first declared (lowest ``rule_seq``), as stored."""
    best = (
        ranks.where(F.col("label").isNotNull())
        .groupBy(label_key("label").alias("key"))
        .agg(F.min(F.struct("rule_seq", "label")).alias("w"))
    )
    return best.select("key", F.col("w.label").alias("label"))


def rule_lookup_tables(ranks: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both lookups as one table: (lookup, key, target, rank_val, category)."""
    a = alias_lookup(aliases).select(
        F.lit("alias").alias("lookup"),
        "key",
        F.col("ranking_disposition").alias("target"),
        F.lit(None).cast("double").alias("rank_val"),
        F.lit(None).cast("string").alias("category"),
    )
    r = rank_lookup(ranks).select(F.lit("rank").alias("lookup"), "key", F.col("label").alias("target"), "rank_val", "category")
    return a.unionByName(r)


class RuleBook:
    """The two lookups of one run, checked for size once and broadcast to every join."""

    def __init__(self, ranks: DataFrame, aliases: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
        alias_dim, rank_dim = alias_lookup(aliases), rank_lookup(ranks)
        # One job counts both lookups (each up to one row past the bound).
        probe = alias_dim.select(F.lit("alias").alias("t")).limit(max_rows + 1).unionByName(
            rank_dim.select(F.lit("rank").alias("t")).limit(max_rows + 1)
        )
        sizes = {r.t: r.n for r in probe.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.aliases = F.broadcast(alias_dim) if sizes.get("alias", 0) <= max_rows else alias_dim
        self.ranks = F.broadcast(rank_dim) if sizes.get("rank", 0) <= max_rows else rank_dim
        # Same keys as the rank lookup, so the same bound holds.
        spellings = spelling_lookup(ranks)
        self.spellings = F.broadcast(spellings) if sizes.get("rank", 0) <= max_rows else spellings

    @classmethod
    def from_sources(cls, sources) -> "RuleBook":
        return cls(sources["disposition_ranks"], sources["disposition_aliases"])

    def with_alias(self, df: DataFrame, key: Column, prefix: str) -> DataFrame:
        """Left-join the alias row of ``key`` as ``{prefix}alias_norm`` and ``{prefix}alias_rank``."""
        a = self.aliases.select(
            F.col("key").alias(f"{prefix}akey"),
            F.col("normalized_disposition").alias(f"{prefix}alias_norm"),
            F.col("ranking_disposition").alias(f"{prefix}alias_rank"),
        )
        return df.join(a, key == F.col(f"{prefix}akey"), "left").drop(f"{prefix}akey")

    def with_rank(self, df: DataFrame, key: Column, prefix: str) -> DataFrame:
        """Left-join the ranking row of ``key`` as ``{prefix}rank_label``, ``_rank_val``, ``_category``."""
        r = self.ranks.select(
            F.col("key").alias(f"{prefix}rkey"),
            F.col("label").alias(f"{prefix}rank_label"),
            F.col("rank_val").alias(f"{prefix}rank_val"),
            F.col("category").alias(f"{prefix}rank_category"),
        )
        return df.join(r, key == F.col(f"{prefix}rkey"), "left").drop(f"{prefix}rkey")

    def with_spelling(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Left-join the first-declared ranking spelling of ``key`` as column ``name``."""
        sp = self.spellings.select(F.col("key").alias(f"_{name}_k"), F.col("label").alias(name))
        return df.join(sp, key == F.col(f"_{name}_k"), "left").drop(f"_{name}_k")

    def resolve(self, df: DataFrame, text: Column, connected: Column, out: str = "") -> DataFrame:
        """Resolve a raw label into ``label``, ``rank_val``, ``category`` and ``is_ptp_source``.

        The cleaned text (no edge white space, no trailing colons) is aliased
        first; the alias's ranking label, or the cleaned text itself, then picks
        the rank row. ``PTP - Date`` is ranked as ``PTP Date`` and keeps its
        own spelling. Unranked labels fall back to Other / No Answer (rank 999,
        Not Categorized / Not Contactable) by the connected flag.
        """
        p = f"_{out}r_"
        cleaned = f"{p}cleaned"
        conn = f"{p}conn"
        df = df.withColumn(cleaned, clean_label(text)).withColumn(conn, F.coalesce(connected, F.lit(False)))
        df = self.with_alias(df, label_key(F.col(cleaned)), p)
        is_ptp_date = F.col(cleaned) == "PTP - Date"
        rank_key = F.when(is_ptp_date, F.lit("PTP DATE")).otherwise(
            label_key(F.coalesce(F.col(f"{p}alias_rank"), F.col(cleaned)))
        )
        df = self.with_rank(df, rank_key, p)
        label = F.coalesce(
            F.when(is_ptp_date, F.col(cleaned)).otherwise(F.col(f"{p}alias_norm")),
            F.col(f"{p}rank_label"),
            F.when(F.col(conn), F.lit("Other")).otherwise(F.lit("No Answer")),
        )
        category = F.coalesce(
            F.col(f"{p}rank_category"),
            F.when(F.col(conn), F.lit("Not Categorized")).otherwise(F.lit("Not Contactable")),
        )
        df = df.withColumns(
            {
                f"{out}label": label,
                f"{out}rank_val": F.coalesce(F.col(f"{p}rank_val"), F.lit(999.0)),
                f"{out}category": category,
                f"{out}is_ptp_source": F.coalesce(F.col(cleaned).isin(*PTP_SOURCE_LABELS).cast("int"), F.lit(0)),
            }
        )
        return df.drop(*[c for c in df.columns if c.startswith(p)])
