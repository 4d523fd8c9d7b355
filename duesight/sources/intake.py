"""Taking in deliveries of the source tables, whatever the spelling and order of their columns."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from duesight.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from duesight.sources.tables import conform, match_columns


class MissingColumnError(ValueError):
    """Raised instead of storing a delivery that lacks a required column."""


def load_delivery(spark: SparkSession, location: str, name: str, store: str) -> None:
    """Add the Parquet delivery at ``location`` to the stored table of source ``name`` below ``store``.

    Columns match ignoring case, underscores and order. Optional ones may be absent and are then null; a
    delivery without a required one is refused. A delivery loaded again replaces its earlier rows.
    """
    delivered = spark.read.parquet(location)
    matched = match_columns(delivered.columns, SCHEMAS[name])
    missing = [c for c in SCHEMAS[name].names if c not in matched and c not in OPTIONAL_COLUMNS.get(name, ())]
    if missing:
        raise MissingColumnError(f"the delivery of {name} at {location} lacks {', '.join(missing)}")
    own = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:16]
    conform(delivered, SCHEMAS[name]).write.mode("overwrite").parquet(f"{store.rstrip('/')}/{name}/delivery=d{own}")


def stored_source(spark: SparkSession, name: str, store: str) -> DataFrame:
    """All rows of source ``name`` from the deliveries loaded so far."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{store.rstrip('/')}/{name}").select(*SCHEMAS[name].names)
