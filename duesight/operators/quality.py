"""Data checks: column profiles, repeated queue ids, stage invariants and export column widths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from duesight.operators.attempts import BLASTER, VOICE, WHATSAPP


def _stacked(df: DataFrame, table_name: str) -> DataFrame:
    """One row per (table, column, value) cell, the value as two 64-bit hashes of its exact text.

    Text keeps its code points; numbers, decimals, dates and timestamps render
    one way per value (a negative zero is folded into zero), so equal values
    give equal text and different values different text. The hashes keep long
    texts out of the shuffle; they are null where the value is.
    """
    cells = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("double", "float"):
            c = c + F.lit(0.0)
        text = c.cast("string")
        value = F.when(c.isNotNull(), F.struct(F.xxhash64(text).alias("first"), F.xxhash64(F.lit("second"), text).alias("second")))
        cells.append(F.struct(F.lit(field.name.lower()).alias("column_name"), value.alias("value")))
    return df.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*cells)).alias("cell")).select(
        "table_name", "cell.column_name", "cell.value"
    )


def data_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values (null counts as one) and repeats.

    All tables are stacked into (table, column, value) cells and counted in
    one job: the first aggregation counts each value (combined map-side), the
    second folds the values of each column. Nothing is gathered in one place.
    """
    cells = reduce(DataFrame.unionByName, [_stacked(df, name) for name, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )
    return per_column.select(
        "table_name", "column_name", F.col("row_count").cast("long"), F.col("null_count").cast("long"),
        F.col("distinct_count").cast("long"), (F.col("row_count") - F.col("distinct_count")).cast("long").alias("duplicate_count"),
    )


def duplicate_queue_ids(voice: DataFrame, whatsapp: DataFrame, blaster: DataFrame) -> DataFrame:
    """Queue ids carried by two or more rows, per channel, over whole tables.

    Repeated ids are found from the id column alone; only rows of those ids
    are then compared in full (all columns, nulls equal) to tell exact copies
    from different records.
    """
    parts = []
    for channel, df, key in ((VOICE, voice, "voicebot_queue_id"), (WHATSAPP, whatsapp, "whatsapp_queue_id"), (BLASTER, blaster, "blaster_queue_id")):
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
        rows = df.join(repeated.select(key), key, "left_semi")
        detail = rows.groupBy(key).agg(
            F.countDistinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
            F.countDistinct("loan_mst_id").alias("loan_count"),
        )
        parts.append(
            repeated.join(detail, key, "inner").select(
                F.lit(channel).alias("channel"), F.col(key).alias("queue_id"), "row_count", "distinct_rows", "loan_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _rendered(c: str, dtype) -> F.Column:
    col = F.col(f"`{c}`")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_widths(df: DataFrame, min_width: int = 10, max_width: int = 50, padding: int = 3) -> DataFrame:
    """Export width per column: longest rendered value or header (code points) plus padding, clamped."""
    aggs = [F.max(F.char_length(_rendered(f.name, f.dataType))).alias(f"_l{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        longest = F.greatest(F.lit(len(f.name)), F.coalesce(F.col(f"_l{i}"), F.lit(0)))
        width = F.least(F.greatest(longest + padding, F.lit(min_width)), F.lit(max_width))
        rows.append(F.struct(F.lit(i + 1).alias("column_position"), F.lit(f.name).alias("column_name"), width.cast("int").alias("width")))
    return wide.select(F.explode(F.array(*rows)).alias("w")).select("w.*")


def stage_counts(stages: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and distinct keys of each stage, given as (table, key column), one row per stage."""
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")).select(F.lit(name).alias("stage"), "rows", "keys")
        for name, (df, key) in stages.items()
    ]
    return reduce(DataFrame.unionByName, counted)


def count_of(stage: str, column: str) -> Column:
    """Aggregate over ``stage_counts``: one stage's rows or keys."""
    return F.max(F.when(F.col("stage") == stage, F.col(column)))


def compare_counts(counts: DataFrame, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per check, given as (expected, actual) aggregates of ``counts``; it passes if they are equal."""
    both = [F.struct(F.lit(name).alias("check_name"), expected.alias("expected"), actual.alias("actual")) for name, (expected, actual) in checks.items()]
    rows = counts.agg(F.array(*both).alias("checks")).select(F.explode("checks").alias("c")).select("c.*")
    return rows.withColumn("passed", F.col("expected") == F.col("actual"))


class InvariantError(AssertionError):
    """A report stage broke a row-count or key-uniqueness invariant."""


def enforce(checks: DataFrame) -> DataFrame:
    """Fail when any check did not pass; the check table is a handful of rows."""
    failed = checks.where(~F.col("passed")).select("check_name").collect()
    if failed:
        raise InvariantError("failed checks: " + ", ".join(r.check_name for r in failed))
    return checks
