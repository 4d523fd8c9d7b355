"""Small relational helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Rows a dimension may hold before it is joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 100_000


def ts_lit(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal (folded, so it reaches the Parquet scan)."""
    return F.lit(day.isoformat() + " 00:00:00").cast(TimestampNTZType())


def in_days(ts: Column, start: dt.date, end: dt.date) -> Column:
    """The date of ``ts`` lies in ``[start, end]``, as a half-open timestamp range for pushdown."""
    return (ts >= ts_lit(start)) & (ts < ts_lit(end + dt.timedelta(days=1)))


def join_by_id(rows: DataFrame, other: DataFrame, key: str, spread: str, how: str) -> DataFrame:
    """Join on ``key``, which may be null in many of ``rows``.

    Null keys match nothing. They are dealt out by the column ``spread``, so that they don't all
    meet in one task. ``how`` is left or left_anti; ``other`` has no null keys.
    """
    missing = F.col(key).isNull()
    left = rows.withColumns({"_id": F.coalesce(F.col(key), F.col(spread)), "_missing": missing})
    right = other.withColumnRenamed(key, "_id").withColumn("_missing", F.lit(False))
    return left.join(right, ["_id", "_missing"], how).drop("_id", "_missing")
