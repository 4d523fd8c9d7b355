"""Top-1 per group as an aggregate.

``first_by(order, payload)`` is an aggregate expression that returns the
payload of the row sorting first under ``order``. It is computed as the
minimum of a struct whose leading fields encode the ordering, so Spark runs it
as a partial (map-side) aggregate: a key holding a third of all rows is
reduced inside each map task before the shuffle, and several top-1 choices,
counts and sums over the same key share one exchange. A window with
``row_number`` would sort every row of the key in one task instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    TimestampNTZType,
    TimestampType,
)



@dataclass(frozen=True)
class Key:
    """One sort key: a column, its type, direction and null placement."""

    col: Column
    dtype: object
    descending: bool = False
    nulls_last: bool = False


def asc(col, dtype, nulls_last: bool = False) -> Key:
    return Key(F.col(col) if isinstance(col, str) else col, dtype, False, nulls_last)


def desc(col, dtype, nulls_last: bool = True) -> Key:
    return Key(F.col(col) if isinstance(col, str) else col, dtype, True, nulls_last)


def _ntz_reverse(c: Column) -> Column:
    """Microseconds from ``c`` back to the epoch: decreasing as ``c`` increases."""
    epoch = F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())
    return F.timestamp_diff("MICROSECOND", c, epoch)


def _reverse(c: Column, dtype) -> Column:
    """An expression whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        return F.bitwise_not(c)  # -x - 1: order-reversing without overflow
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return -c
    if isinstance(dtype, BooleanType):
        return ~c
    if isinstance(dtype, DateType):
        return F.bitwise_not(F.unix_date(c))
    if isinstance(dtype, TimestampNTZType):
        return _ntz_reverse(c)
    if isinstance(dtype, TimestampType):
        return F.bitwise_not(F.unix_micros(c))
    if isinstance(dtype, StringType):
        raise TypeError("descending text keys are not supported by first_by; order text ascending")
    raise TypeError(f"unsupported sort key type {dtype}")


def _components(key: Key) -> list[Column]:
    value = _reverse(key.col, key.dtype) if key.descending else key.col
    # Struct comparison puts a null field first; a leading null indicator moves nulls last.
    if key.nulls_last:
        return [key.col.isNull(), value]
    return [value]


def first_by(order: list[Key], where: Column | None = None, **payload: Column) -> Column:
    """Aggregate: a struct of ``payload`` fields taken from the first row under ``order``.

    With ``where``, only rows meeting it compete; the result is null when none does.
    """
    fields = []
    for i, key in enumerate(order):
        for j, comp in enumerate(_components(key)):
            fields.append(comp.alias(f"_k{i}_{j}"))
    fields += [c.alias(name) for name, c in payload.items()]
    row = F.struct(*fields)
    return F.min(row if where is None else F.when(where, row))
