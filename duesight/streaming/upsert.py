"""Upserting a streaming aggregate into a keyed table, exactly once per micro-batch.

The streaming aggregation runs in update mode, so each micro-batch carries
the complete new value of every key it touched (Spark's state store keeps
the running aggregates, checkpointed with the query). Micro-batch *b* becomes
version *b+1* of the table, which holds only the parts that it changes. A
micro-batch replayed after a failure rewrites the same version from the same
inputs, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.sources.keyed_table import KeyedTable


def start_upsert(
    aggregated: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream writing ``aggregated`` (a streaming aggregate) into ``table`` by its keys."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch_id: table.upsert(rows, version=batch_id + 1))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
