"""Customer chat messages: transcripts and reply days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.config import ReportRequest
from duesight.operators.common import in_days


def customer_messages(messages: DataFrame, cohort: DataFrame, request: ReportRequest) -> DataFrame:
    """Period messages of cohort loans not sent by the bot (sender null or not exactly the system name)."""
    return messages.where(
        in_days(F.col("message_date"), request.start_date, request.end_date)
        & ~F.col("assigned_to").eqNullSafe(F.lit(request.system_sender))
    ).join(cohort.select("loan_mst_id"), "loan_mst_id", "left_semi")


def message_transcript(rows: DataFrame) -> DataFrame:
    """Each loan's customer messages joined by `` | `` in time order (ties by text; null is an empty item).

    The transcript is the output itself, so a loan's messages meet in one
    task; the ordered aggregation sorts them there and never on the driver.
    """
    return rows.groupBy("loan_mst_id").agg(
        F.expr("listagg(coalesce(content, ''), ' | ') WITHIN GROUP (ORDER BY message_date, coalesce(content, ''))").alias(
            "all_messages"
        )
    )


def reply_days(rows: DataFrame) -> DataFrame:
    """Distinct (loan, day) on which the customer wrote."""
    return rows.select("loan_mst_id", F.to_date("message_date").alias("received_date")).distinct()
